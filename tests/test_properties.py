"""Properties of the type 2 histories on random small feeds, against a brute-force model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendhouse.operators import history
from lendhouse.schemas import FEEDS, OPEN_END

BATCHES = [dt.datetime(2024, 1, d, 20) for d in range(1, 7)]
VALUES = [None, "a", "b", "A", "a ", "b"]

deliveries = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.sampled_from(VALUES)),
                      min_size=1, max_size=18)


def _one_per_key_batch(rows):
    seen = {}
    for k, b, v in rows:
        seen.setdefault((k, BATCHES[b]), v)
    return sorted(((k, v, t) for (k, t), v in seen.items()), key=lambda r: (r[0], r[2]))


def _brute(rows, mode):
    out = set()
    by_key = {}
    for k, v, t in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        seq.sort()
        for i, (t, v) in enumerate(seq):
            changed = i == 0 or seq[i - 1][1] != v
            if mode == "changed_only" and not changed:
                continue
            end = next((t2 for t2, v2 in seq[i + 1:] if v2 != v), OPEN_END) if mode == "every_snapshot" else \
                next((t2 for j, (t2, v2) in enumerate(seq[i + 1:], i + 1) if seq[j - 1][1] != v2), OPEN_END)
            out.add((k, v, t, end))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries)
def test_history_modes_match_brute_force(spark, raw):
    rows = _one_per_key_batch(raw)
    df = spark.createDataFrame(rows, FEEDS["job_categories"].schema)
    for mode in ("changed_only", "every_snapshot"):
        got = {tuple(r) for r in history.scd2_versions(df, "jobcategoryid", ["categoryname"], mode).collect()}
        assert got == _brute(rows, mode), mode


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries)
def test_changed_only_invariants_and_incremental_merge(spark, raw):
    rows = _one_per_key_batch(raw)
    schema = FEEDS["job_categories"].schema
    full = {tuple(r) for r in history.scd2_versions(spark.createDataFrame(rows, schema), "jobcategoryid",
                                                   ["categoryname"]).collect()}
    per_key = {}
    for k, v, start, end in full:
        per_key.setdefault(k, []).append((start, end))
    for spans in per_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e == OPEN_END) == 1
        assert all(spans[i][1] == spans[i + 1][0] for i in range(len(spans) - 1))
        assert all(s < e for s, e in spans)
    hist = None
    for b in sorted({t for _, _, t in rows}):
        batch = spark.createDataFrame([r for r in rows if r[2] == b], schema)
        hist, _ = history.merge_scd2(hist, batch, "jobcategoryid", ["categoryname"])
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert {tuple(r) for r in hist.collect()} == full
