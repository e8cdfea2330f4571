"""Type 2 and insert-only histories on three snapshots, set-based and merged batch by batch."""

import datetime as dt

import pytest

from lendhouse.operators import history
from lendhouse.schemas import FEEDS, OPEN_END

T1, T2, T3 = dt.datetime(2024, 1, 1, 20), dt.datetime(2024, 1, 2, 20), dt.datetime(2024, 1, 3, 20)
SNAPSHOTS = {T1: [(1, "A"), (2, "B"), (3, "C")], T2: [(1, "A"), (2, "B2"), (4, "D")],
             T3: [(1, "A2"), (2, "B2"), (4, "D")]}
EXPECTED = {
    "changed_only": {(1, "A", T1, T3), (1, "A2", T3, OPEN_END), (2, "B", T1, T2), (2, "B2", T2, OPEN_END),
                     (3, "C", T1, OPEN_END), (4, "D", T2, OPEN_END)},
    "every_snapshot": {(1, "A", T1, T3), (1, "A", T2, T3), (1, "A2", T3, OPEN_END), (2, "B", T1, T2),
                       (2, "B2", T2, OPEN_END), (2, "B2", T3, OPEN_END), (3, "C", T1, OPEN_END),
                       (4, "D", T2, OPEN_END), (4, "D", T3, OPEN_END)},
}


def _batch(spark, t):
    return spark.createDataFrame([(k, v, t) for k, v in SNAPSHOTS[t]], FEEDS["job_categories"].schema)


def _all(spark):
    out = _batch(spark, T1)
    for t in (T2, T3):
        out = out.unionByName(_batch(spark, t))
    return out


@pytest.mark.parametrize("mode", ["changed_only", "every_snapshot"])
def test_set_based_history(spark, mode):
    got = history.scd2_versions(_all(spark), "jobcategoryid", ["categoryname"], mode).collect()
    assert {tuple(r) for r in got} == EXPECTED[mode]


@pytest.mark.parametrize("mode", ["changed_only", "every_snapshot"])
def test_merge_batch_by_batch_equals_set_based_and_replay_is_harmless(spark, mode):
    hist = None
    for t in (T1, T2, T3):
        hist, counts = history.merge_scd2(hist, _batch(spark, t), "jobcategoryid", ["categoryname"], mode)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert {tuple(r) for r in hist.collect()} == EXPECTED[mode]
    again, counts = history.merge_scd2(hist, _batch(spark, T3), "jobcategoryid", ["categoryname"], mode)
    assert {tuple(r) for r in again.collect()} == EXPECTED[mode]
    assert tuple(counts.first()) == (0, 0)


def test_merge_of_two_batches_at_once(spark):
    hist, counts = history.merge_scd2(None, _batch(spark, T1), "jobcategoryid", ["categoryname"])
    hist = spark.createDataFrame(hist.collect(), hist.schema)
    both = _batch(spark, T2).unionByName(_batch(spark, T3))
    hist, counts = history.merge_scd2(hist, both, "jobcategoryid", ["categoryname"])
    assert {tuple(r) for r in hist.collect()} == EXPECTED["changed_only"]
    assert tuple(counts.first()) == (3, 2)


def test_merge_into_a_history_shuffles_once(spark):
    hist, _ = history.merge_scd2(None, _batch(spark, T1), "jobcategoryid", ["categoryname"])
    hist = spark.createDataFrame(hist.collect(), hist.schema)
    merged, _ = history.merge_scd2(hist, _batch(spark, T2), "jobcategoryid", ["categoryname"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_insert_only_keeps_first_delivery(spark):
    got = history.first_delivery(_all(spark), "jobcategoryid", ["jobcategoryid", "categoryname"]).collect()
    assert {tuple(r) for r in got} == {(1, "A"), (2, "B"), (3, "C"), (4, "D")}


def test_null_safe_change_detection(spark):
    schema = FEEDS["job_categories"].schema
    rows = [(1, None, T1), (1, None, T2), (1, "x", T3), (2, "y", T1), (2, None, T2)]
    got = history.scd2_versions(spark.createDataFrame(rows, schema), "jobcategoryid", ["categoryname"]).collect()
    assert {tuple(r) for r in got} == {(1, None, T1, T3), (1, "x", T3, OPEN_END), (2, "y", T1, T2),
                                       (2, None, T2, OPEN_END)}


@pytest.mark.parametrize("mode", ["changed_only", "every_snapshot"])
def test_close_then_append_per_batch(spark, mode):
    hist = spark.createDataFrame([], "jobcategoryid bigint, categoryname string, valid_from_dttm timestamp_ntz, "
                                     "valid_to_dttm timestamp_ntz")
    for t in (T1, T2, T3):
        batch = _batch(spark, t)
        added = history.scd2_append(hist, batch, "jobcategoryid", ["categoryname"], mode)
        closed = history.scd2_close(hist, batch, "jobcategoryid", ["categoryname"])
        hist = spark.createDataFrame(closed.unionByName(added).collect(), closed.schema)
    assert {tuple(r) for r in hist.collect()} == EXPECTED[mode]
