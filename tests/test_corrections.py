"""Late parents, withdrawn batches and stored latest states against recomputation from the feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendhouse.functions.columns import ntz
from lendhouse.plans import corrections, loading, queries
from lendhouse.plans.lending import Lending
from lendhouse.schemas import FEED_ORDER, FEEDS, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.keyed import LatestTable
from lendhouse.sources.store import shared_work_dir
from lendhouse.testing import diff_rows
from tests.builders import D, T0, feeds, frame

DAY = [T0 + dt.timedelta(days=i) for i in range(5)]
BORN, REGISTERED, LATER = dt.date(1990, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1)


def client(i, day, name="Ann", job=1):
    return i, name, BORN, "a@b.c", None, REGISTERED, job, 1, day


def application(i, who, day, product=1, amount="10.00"):
    return i, who, REGISTERED, D(amount), "Одобрена", 1, product, D("0.50"), day


@pytest.fixture(scope="module")
def late(spark):
    """The job category of client 7 and the product of application 2 arrive after their children."""
    return feeds(
        spark, loan_types=[(1, "car", DAY[0])], credit_scores=[(1, 700, DAY[0])],
        job_categories=[(1, "cook", DAY[0]), (2, "pilot", DAY[2])],
        borrowers=[client(1, DAY[0]), client(7, DAY[0], job=2), client(7, DAY[1], "", 2), client(7, DAY[3], "Bo")],
        loan_products=[(1, "A", 1, D("5.00"), DAY[0]), (2, "B", 1, D("5.00"), DAY[3])],
        applications=[application(1, 7, DAY[1]), application(2, 1, DAY[1], product=2), application(3, 1, DAY[1]),
                      application(4, 7, DAY[1], amount="0.00"), application(1, 7, DAY[4], amount="20.00")],
        loans=[(1, 1, D("5.00"), REGISTERED, LATER, "Активен", DAY[1])])


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()))


def test_late_parents_bring_their_children_back(spark, late):
    root = shared_work_dir(spark, "test-replay")
    found = corrections.quarantine_replay(spark, late, root)
    expected = [("applications", 1, 1, "unknown_client", 2, True), ("applications", 2, 1, "unknown_product", 3, True),
                ("borrowers", 7, 0, "unknown_job_category", 2, True), ("loans", 1, 1, "unknown_application", 2, True)]
    assert sorted((r.table_name, r.row_key, DAY.index(r.load_dttm), r.reason, DAY.index(r.replay_dttm), r.fills_gap)
                  for r in found.collect()) == expected
    wh = loading.Warehouse(spark, late, root)
    # The first application is stored as first sent, although its second delivery was stored before.
    assert rows(wh.dds("applications"), "applicationid", "requestedamount", "load_dttm") == [
        (1, D("10.00"), DAY[2]), (2, D("10.00"), DAY[3]), (3, D("10.00"), DAY[1])]
    assert rows(wh.dds("borrowers").where("clientid = 7"), "fullname", "valid_from_dttm") == [("Ann", DAY[2]), ("Bo", DAY[3])]
    assert rows(wh.table("quarantine", None), "table_name", "row_key", "reason") == [
        ("applications", 4, "unknown_client"), ("borrowers", 7, "empty_name_or_email")]
    before = {n: wh.dds(n).collect() for n in FEED_ORDER}
    assert sorted(map(tuple, corrections.quarantine_replay(spark, late, root).collect())) == sorted(map(tuple, found.collect()))
    wh = loading.Warehouse(spark, late, root)
    assert not any(diff_rows(wh.dds(n).collect(), before[n]) for n in FEED_ORDER)


def without(source, batch):
    return Feeds({n: source[n].where(F.col("load_dttm") != ntz(batch)) for n in FEED_ORDER}, source.load_status)


def stores(source):
    lend = Lending(source)
    return {n: lend.scd2(n) if n in HISTORY_TABLES else lend.dds(n) for n in FEED_ORDER}


@pytest.mark.parametrize("case", ["parents", "feeds"])
def test_a_withdrawn_batch_leaves_no_trace(spark, late, sf0001, case):
    source = late if case == "parents" else Feeds.read(spark, sf0001)
    batch = DAY[0] if case == "parents" else loading.feed_batches(source)[0]
    root = shared_work_dir(spark, "test-withdraw")
    found = {(r.table_name, r.row_key): (r.change, r.rows_before, r.rows_after)
             for r in corrections.withdraw_batch(spark, source, root, batch).collect()}
    wh, expected = loading.Warehouse(spark, source, root), {}
    old, new = stores(source), stores(without(source, batch))
    for name in FEED_ORDER:
        key, by_key = FEEDS[name].key, ({}, {})
        for side, table in zip(by_key, (old[name], new[name])):
            for r in table.collect():
                side.setdefault(r[key], []).append(repr(r))
        for k in by_key[0].keys() | by_key[1].keys():
            before, after = (sorted(side.get(k, [])) for side in by_key)
            if before != after:
                expected[name, k] = ("changed" if after else "removed", len(before), len(after))
        assert not diff_rows(wh.dds_table(name).collect(), new[name].select(*wh.dds_table(name).columns).collect()), name
    assert found == expected and found
    assert not diff_rows(wh.table("quarantine", None).collect(), Lending(without(source, batch)).quarantine().collect())
    assert wh.table("marts", "applications_monthly") is not None
    if case == "parents":
        assert corrections.withdraw_batch(spark, source, root, batch).count() == 0


def test_repaired_histories_are_those_of_changes_alone(spark, late):
    root = shared_work_dir(spark, "test-repair")
    first = corrections.repair_snapshot_histories(spark, late, root, batches_per_commit=2).count()
    wh = loading.Warehouse(spark, late, root)
    for name in HISTORY_TABLES:
        assert not diff_rows(wh.dds(name).collect(), Lending(late).scd2(name).collect())
    again = corrections.repair_snapshot_histories(spark, late, root)
    assert again.where("valid_from_dttm <> repaired_from_dttm").count() == 0 and again.count() <= first


def test_latest_table_rewrites_only_the_buckets_of_a_batch(spark):
    root = shared_work_dir(spark, "test-latest")
    types = [[(i, f"type {i}", DAY[0]) for i in range(40)], [(3, "type 3", DAY[1]), (4, None, DAY[1]), (50, "new", DAY[1])],
             [(4, None, DAY[2]), (4, None, DAY[2])], [(4, "late", DAY[1] - dt.timedelta(hours=1))]]
    made = lambda i: frame(spark, "loan_types", types[i])
    table = LatestTable(spark, FEEDS["loan_types"], root, buckets=16)
    table.merge(made(0), [DAY[0]])
    old = table.state["buckets"]
    table.merge(made(1), [DAY[1]])
    rewritten = {b for b, path in table.state["buckets"].items() if old.get(b) != path}
    assert 1 <= len(rewritten) <= 3 < len(old)
    table = LatestTable(spark, FEEDS["loan_types"], root)  # as stored
    table.merge(made(2).unionByName(made(2)), [DAY[2], DAY[3]])
    assert table.report == [(DAY[0], 40, 0, 0, 40), (DAY[1], 1, 1, 1, 41), (DAY[2], 0, 0, 1, 41), (DAY[3], 0, 0, 0, 41)]
    before = rows(table.read(), "loantypeid", "first_load_dttm", "last_load_dttm")
    assert (4, DAY[0], DAY[2]) in before and len(before) == 41
    table.merge(made(2), [DAY[2]])
    table.merge(made(3), [types[3][0][2]])  # comes after newer rows of its key
    assert rows(table.read(), "loantypeid", "first_load_dttm", "last_load_dttm") == before
    assert table.read().where("loantypeid = 4").first().typename is None


def test_latest_tables_equal_the_latest_deliveries(spark, sf0001):
    root = shared_work_dir(spark, "test-latest-load")
    queries.latest_state_load(spark, sf0001, root)
    for name, query in [("loans", queries.loans_latest_status), ("applications", queries.applications_latest_status)]:
        expected = query(spark, sf0001)
        stored = LatestTable(spark, FEEDS[name], f"{root}/{name}").read()
        assert not diff_rows(stored.collect(), expected.select(*stored.columns).collect())


def test_mart_changes_name_the_columns_and_both_values(spark):
    from lendhouse.operators.marts import mart_changes

    schema = "month timestamp_ntz, loans bigint, rate decimal(38,2), product string"
    old = spark.createDataFrame([(DAY[0], 1, D("0.10"), None), (DAY[1], 2, None, "a"), (DAY[2], 3, D("1.00"), "b")], schema)
    new = spark.createDataFrame([(DAY[0], 1, D("0.10"), None), (DAY[1], 2, D("7.00"), "A"), (DAY[3], 4, None, "c")], schema)
    assert rows(mart_changes("m", old, new), "mart", "month", "change", "changed_columns", "old_values", "new_values") == [
        ("m", DAY[1], "changed", ["rate", "product"], [None, "a"], ["7.00", "A"]),
        ("m", DAY[2], "removed", ["loans", "rate", "product"], ["3", "1.00", "b"], [None] * 3),
        ("m", DAY[3], "added", ["loans", "rate", "product"], [None] * 3, ["4", None, "c"])]
