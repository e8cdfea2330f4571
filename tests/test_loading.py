"""Stage loads, detail-store merges and the restartable refresh against the set-based stores."""

import pytest
from pyspark.sql import functions as F

from lendhouse.plans import loading, queries
from lendhouse.functions.columns import ntz
from lendhouse.plans.lending import Lending
from lendhouse.schemas import FEED_ORDER, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.store import shared_work_dir
from lendhouse.testing import diff_rows


def _expected_store(spark, root, cutoff):
    lend = Lending(Feeds.read(spark, root).up_to(cutoff))
    return {n: (lend.scd2(n) if n in HISTORY_TABLES else lend.dds(n)) for n in FEED_ORDER}


@pytest.fixture(scope="module")
def refreshed(spark, sf0001):
    feeds = Feeds.read(spark, sf0001)
    root = shared_work_dir(spark, "test-refresh")
    # Stop after two commits, then resume: the result must equal an uninterrupted run.
    loading.warehouse_refresh(spark, feeds, root, batches_per_commit=60, max_commits=2)
    summary = loading.warehouse_refresh(spark, feeds, root, batches_per_commit=60).collect()
    return feeds, root, summary


def test_refresh_equals_set_based_store(spark, sf0001, refreshed):
    feeds, root, summary = refreshed
    loaded = loading.loadable_batches(spark, feeds, loading.feed_batches(feeds))
    expected = _expected_store(spark, sf0001, loaded[-1])
    wh = loading.Warehouse(spark, feeds, root)
    for name in FEED_ORDER:
        d = diff_rows(wh.dds_table(name).collect(), expected[name].collect())
        assert not d, f"{name}: {d}"
    counts = {r.table_name: (r.row_count, r.open_versions) for r in summary}
    for name in FEED_ORDER:
        assert counts[name][0] == expected[name].count()


def test_refresh_marts_equal_set_based_marts(spark, sf0001, refreshed):
    feeds, root, _ = refreshed
    wh = loading.Warehouse(spark, feeds, root)
    loaded = loading.loadable_batches(spark, feeds, loading.feed_batches(feeds))
    if loaded[-1] == loading.feed_batches(feeds)[-1]:
        d = diff_rows(wh.table("marts", "applications_monthly").collect(),
                      queries.applications_monthly(spark, sf0001).collect())
        assert not d, d


def test_refresh_logs_each_table_and_batch_once(spark, refreshed):
    feeds, root, _ = refreshed
    wh = loading.Warehouse(spark, feeds, root)
    logs = wh.table("etl_logs", None)
    dup = logs.groupBy("process_name", "load_dttm").count().where("count > 1").count()
    assert dup == 0
    loads = logs.where(F.col("process_name").startswith("Load "))
    per_table = {r[0]: r[1] for r in loads.groupBy("target_table").count().collect()}
    assert set(per_table) == set(FEED_ORDER) and len(set(per_table.values())) == 1
    stage = loads.where("num_rows_extracted > 0").select(
        F.col("target_table").alias("table_name"), "load_dttm", "num_rows_extracted", "num_rows_loaded",
        "status", "notes")
    loaded = loading.loadable_batches(spark, feeds, loading.feed_batches(feeds))
    audit = queries.stage_audit(spark, feeds._root).where(F.col("load_dttm") <= ntz(loaded[-1])).select(
        F.col("target_table").alias("table_name"), "load_dttm", "num_rows_extracted", "num_rows_loaded",
        "status", "notes")
    d = diff_rows(stage.collect(), audit.collect())
    assert not d, d


def test_stage_load_day_matches_stage_audit(spark, sf0001):
    feeds = Feeds.read(spark, sf0001)
    batches = loading.feed_batches(feeds)
    b = batches[len(batches) // 2]
    got = {r.table_name: tuple(r)[1:] for r in queries.stage_load_day(spark, sf0001, b).collect()}
    if not got:
        ready, _ = loading.ready_days(spark, feeds, [b.date()])[b.date()]
        assert not ready
        return
    audit = {r.target_table: r for r in queries.stage_audit(spark, sf0001).where(F.col("load_dttm") == ntz(b)).collect()}
    for name in FEED_ORDER:
        a = audit.get(name)
        ext, ok = (a.num_rows_extracted, a.num_rows_loaded) if a else (0, 0)
        assert got[name][:3] == (ext, ok, ext - ok)


def _contents(wh):
    """Row counts and sizes of everything a load writes but the log."""
    stores = {n: wh.dds(n).count() for n in FEED_ORDER}
    staged = {n: wh.table("stage", n).count() for n in FEED_ORDER}
    return stores, staged, wh.table("quarantine", None).count(), wh.state["sizes"]


def test_merging_a_batch_again_changes_nothing(spark, sf0001):
    feeds = Feeds.read(spark, sf0001)
    opened = queries.dds_audit(spark, sf0001).where("target_table = 'borrowers' and num_rows_loaded > 0").select("load_dttm")
    rejected = queries.stage_audit(spark, sf0001).where("num_rows_loaded < num_rows_extracted").select("load_dttm")
    b = opened.intersect(rejected).orderBy(F.desc("load_dttm")).first()[0]
    root = shared_work_dir(spark, "test-dds-day")
    staged = loading.stage_load_day(spark, feeds, root, b).count()
    logged = loading.Warehouse(spark, feeds, root).table("etl_logs", None).count()
    got = {r.table_name: tuple(r)[1:] for r in loading.dds_load_day(spark, feeds, root, b).collect()}
    audit = {r.target_table: r for r in queries.dds_audit(spark, sf0001).where(F.col("load_dttm") == ntz(b)).collect()}
    for name in FEED_ORDER:
        a = audit.get(name)
        assert got[name][:2] == ((a.num_rows_extracted, a.num_rows_loaded) if a else (0, 0)), name
    assert got["borrowers"][1] > 0
    wh = loading.Warehouse(spark, feeds, root)
    before = _contents(wh)
    assert before[2] > 0 and before[3]["borrowers"] == before[0]["borrowers"]
    # Rows that the stage load logged are still there: one per table, or one per blocking table.
    assert logged == (7 if staged else logged) and wh.table("etl_logs", None).count() == logged + 14
    again = {r.table_name: tuple(r)[1:] for r in loading.dds_load_day(spark, feeds, root, b).collect()}
    assert all(v[1:] == (0, 0, "SUCCESS") for v in again.values())
    assert _contents(loading.Warehouse(spark, feeds, root)) == before


def test_an_older_batch_fails_only_tables_with_a_newer_one(spark, sf0001):
    feeds = Feeds.read(spark, sf0001)
    batches = loading.feed_batches(feeds)
    root = shared_work_dir(spark, "test-older")
    loading.dds_load_day(spark, feeds, root, batches[-1])
    newest = {n: feeds[n].agg(F.max("load_dttm")).first()[0] for n in FEED_ORDER}
    older = {r.table_name: r.status for r in loading.dds_load_day(spark, feeds, root, batches[-2]).collect()}
    assert older == {n: "FAILED" if newest[n] > batches[-2] else "SUCCESS" for n in FEED_ORDER}
    assert "FAILED" in older.values()


def test_a_feed_with_a_wrong_type_fails_only_its_table(spark, sf0001):
    import os
    import shutil
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="feeds-bad-")
    for name in ["credit_scores", "job_categories", "borrowers", "loan_products", "applications", "loans",
                 "data_load_status"]:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(os.path.join(sf0001, "loan_types.parquet"))
    # Made-up drift for the test: the type name arrives as an integer column.
    bad = table.set_column(1, "typename", pa.array(list(range(table.num_rows)), pa.int64()))
    pq.write_table(bad, os.path.join(root, "loan_types.parquet"))
    feeds = Feeds.read(spark, root)
    batch = loading.feed_batches(Feeds.read(spark, sf0001))[0]
    wh = loading.Warehouse(spark, feeds, shared_work_dir(spark, "test-bad-feed"))
    stage_rows, _ = wh.load_slice([batch])
    status = {r[0]: r[4] for r in stage_rows}
    assert status["loan_types"] == "FAILED"
    # Feeds that do not depend on loan types load; products lose their known types and cascade.
    assert status["credit_scores"] == status["job_categories"] == status["borrowers"] == "SUCCESS"
    products = wh.table("quarantine", None).where("table_name = 'loan_products'").select("reason").distinct()
    assert {r.reason for r in products.collect()} <= {"unknown_loan_type", "empty_name", "rate_out_of_range"}
    logs = wh.table("etl_logs", None).where("process_name = 'Load loan_types'").collect()
    assert logs and logs[0].status == "FAILED" and "typename" in logs[0].error_message
    assert wh.table("stage", "loan_types") is None
    ready = loading.loadable_batches(spark, feeds, [batch]) or loading.loadable_batches(spark, feeds, loading.feed_batches(feeds))
    day = {r.table_name: r.status for r in queries.stage_load_day(spark, root, ready[-1]).collect()}
    assert day["loan_types"] == "FAILED" and day["credit_scores"] == "SUCCESS"
