"""The etl log of loads that succeed, fail and are held back, on hand-worked batches."""

import datetime as dt
import threading

import pytest

from lendhouse.operators import history
from lendhouse.plans import loading
from lendhouse.schemas import FEED_ORDER, LOAD_STATUS_SCHEMA
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.store import shared_work_dir
from tests.builders import T0, feeds

DAYS = [T0 + dt.timedelta(days=i) for i in range(4)]


def delivered(spark) -> Feeds:
    a, b, c, d = DAYS
    made = feeds(
        spark,
        loan_types=[(1, "car", a), (2, "", a), (3, "", b), (4, "home", c), (4, "boat", c), (5, "land", c), (6, "farm", d)],
        credit_scores=[(1, 700, a), (1, 700, a), (1, 650, c), (2, 900, c)],
        job_categories=[(1, "cook", a), (1, "cook", b), (1, "chef", c), (1, "head chef", d)])
    # The second day waits for the third; the fourth is never loaded.
    status = [("loan_types", b, "FAILED", None), ("credit_scores", b, "LATE", 1), ("loan_types", b, "DONE", 3), ("loans", d, "FAILED", 0)]
    return Feeds(made._tables, spark.createDataFrame(status, LOAD_STATUS_SCHEMA))


def log_rows(wh):
    return sorted((r.process_name, r.load_dttm, r.num_rows_extracted, r.num_rows_loaded, r.num_rows_after, r.status, r.error_message, r.notes)
                  for r in wh.table("etl_logs", None).collect())


@pytest.fixture(scope="module")
def warehouses(spark):
    source, out = delivered(spark), []
    for batches_per_commit in (1, 92):
        root = shared_work_dir(spark, "test-log")
        for _ in range(2):  # running again adds nothing
            loading.warehouse_refresh(spark, source, root, batches_per_commit)
        out.append(loading.Warehouse(spark, source, root))
    return out


def test_log_is_the_same_for_any_number_of_batches_per_commit(warehouses):
    one, many = map(log_rows, warehouses)
    assert one == many
    assert len(one) == 2 * 3 * len(FEED_ORDER) + 2
    ids = [r.log_id for r in warehouses[1].table("etl_logs", None).collect()]
    assert len(set(ids)) == len(ids)


def test_log_rows_of_hand_worked_batches(warehouses):
    rows = {(r[0], DAYS.index(r[1])): r[2:] for r in log_rows(warehouses[1])}
    assert rows["Load loan_types", 0] == (2, 1, 1, "SUCCESS", None, "2 empty_payload")
    # A rejected batch keeps the stage table of the day before, as does one with two rows for a key.
    assert rows["Load loan_types", 1] == (1, 0, 1, "FAILED", "all 1 rows were rejected", "3 empty_payload")
    assert rows["Load loan_types", 2] == (3, 0, 1, "FAILED", "1 keys have different rows in this batch, the smallest is 4", None)
    assert [rows["load_loan_types", i][:4] for i in range(3)] == [(1, 1, 1, "SUCCESS"), (0, 0, 1, "SUCCESS"), (0, 0, 1, "SUCCESS")]
    assert [rows["load_job_categories", i][:4] for i in range(3)] == [(1, 1, 1, "SUCCESS"), (1, 0, 1, "SUCCESS"), (1, 1, 2, "SUCCESS")]
    assert rows["Load loans", 1] == (0, 0, 0, "SUCCESS", None, None)
    assert rows["check_source_ready", 1] == (None, None, None, "FAILED", "source not ready: credit_scores, loan_types", None)
    assert rows["check_source_ready", 3][4] == "source not ready: loans"


def test_load_status_table_holds_reports_and_deliveries(warehouses):
    for wh in warehouses:
        rows = [(r.tablename, DAYS.index(r.loaddate), r.status, r.recordcount) for r in wh.load_status.collect()]
        assert len(set(rows)) == len(rows) == 4 + 8
        assert {("credit_scores", 0, "DONE", 1), ("credit_scores", 2, "DONE", 2), ("loan_types", 2, "DONE", 3)} <= set(rows)


def test_a_merge_that_fails_is_logged_and_leaves_other_tables_alone(spark, monkeypatch):
    source, merge = delivered(spark), history.merge_insert_only

    def broken(store, rows, key, cols):
        if key == "creditscoreid":
            raise OSError("disk full")
        return merge(store, rows, key, cols)

    monkeypatch.setattr(history, "merge_insert_only", broken)
    wh = loading.Warehouse(spark, source, shared_work_dir(spark, "test-broken-merge"))
    _, dds = wh.load_slice(DAYS[:1])
    assert {r[0] for r in dds if r[4] == "FAILED"} == {"credit_scores"}
    rows = {r[0]: r[2:] for r in log_rows(wh)}
    assert rows["load_credit_scores"] == (0, 0, 0, "FAILED", "disk full", None)
    assert rows["Load credit_scores"][3] == rows["load_loan_types"][3] == "SUCCESS"
    monkeypatch.undo()
    # The table takes the batch once the fault is gone.
    _, dds = wh.load_slice(DAYS[:1])
    assert [r[2:] for r in dds if r[0] == "credit_scores"] == [(1, 0, "SUCCESS")]


def test_tables_are_merged_while_their_children_are_staged(spark, monkeypatch):
    stage, merge, staged, waited = loading.Warehouse._stage, loading.Warehouse._merge, threading.Event(), {}

    def stage_and_tell(self, name, *rest):
        out = stage(self, name, *rest)
        if name == "loans":
            staged.set()
        return out

    def merge_last(self, name, *rest):
        waited[name] = staged.wait(40)
        return merge(self, name, *rest)

    monkeypatch.setattr(loading.Warehouse, "_stage", stage_and_tell)
    monkeypatch.setattr(loading.Warehouse, "_merge", merge_last)
    wh = loading.Warehouse(spark, delivered(spark), shared_work_dir(spark, "test-merge-beside"))
    _, dds = wh.load_slice(DAYS[:1])
    assert waited == dict.fromkeys(FEED_ORDER, True)
    assert [r[0] for r in dds] == list(FEED_ORDER) and {r[4] for r in dds} == {"SUCCESS"}


def test_a_commit_that_fails_leaves_the_data_as_it_was_and_a_log(spark, monkeypatch):
    root = shared_work_dir(spark, "test-broken-commit")
    wh = loading.Warehouse(spark, delivered(spark), root)
    commit, calls = wh.store.commit, []

    def once(manifest):
        calls.append(manifest)
        if len(calls) == 1:
            raise OSError("no connection")
        commit(manifest)

    monkeypatch.setattr(wh.store, "commit", once)
    with pytest.raises(OSError, match="no connection"):
        wh.load_slice(DAYS[:1])
    wh = loading.Warehouse(spark, wh.feeds, root)
    assert not wh.state["dds"] and not wh.state["stage"]
    assert {r[2:7] for r in log_rows(wh)} == {(0, 0, 0, "FAILED", "no connection")} and len(log_rows(wh)) == 14


def test_a_missing_feed_fails_only_its_table(spark, tmp_path):
    source = delivered(spark)
    for name, table in source._tables.items():
        if name != "credit_scores":
            table.write.parquet(f"{tmp_path}/{name}.parquet")
    source.load_status.write.parquet(f"{tmp_path}/data_load_status.parquet")
    found = {r.table_name: r.status for r in loading.stage_load_day(spark, Feeds.read(spark, str(tmp_path)), f"{tmp_path}/warehouse", DAYS[0]).collect()}
    assert {n for n, status in found.items() if status == "FAILED"} == {"credit_scores"}
