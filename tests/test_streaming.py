"""Streaming jobs equal their batch queries, whatever the micro-batches, file order or restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lendhouse.plans import queries
from lendhouse.sources.store import shared_work_dir
from lendhouse.streaming import jobs
from lendhouse.testing import FEED_TABLES, diff_rows


def _split_feeds(src: str, dst: str, parts: int, reverse: bool = False, only_first: int | None = None) -> None:
    """Copies each feed into a folder of files, one per group of batches."""
    for name in FEED_TABLES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        if name == "data_load_status":
            pq.write_table(table, os.path.join(folder, "part-0.parquet"))
            continue
        stamps = sorted(set(table.column("load_dttm").to_pylist()))
        groups = [stamps[i * len(stamps) // parts:(i + 1) * len(stamps) // parts] for i in range(parts)]
        order = list(range(parts))[::-1] if reverse else list(range(parts))
        for pos, g in enumerate(order[:only_first] if only_first else order):
            if not groups[g]:
                continue
            stamp_type = table.schema.field("load_dttm").type
            mask = pc.is_in(table.column("load_dttm"), value_set=pa.array(groups[g], stamp_type))
            pq.write_table(table.filter(mask), os.path.join(folder, f"part-{pos:03d}-{g:03d}.parquet"))


@pytest.fixture(scope="module")
def split_root(sf0001):
    root = tempfile.mkdtemp(prefix="feeds-split-")
    _split_feeds(sf0001, root, parts=6)
    return root


CASES = [
    ("stream_dedupe_borrowers", lambda s, r: s.read.parquet(os.path.join(r, "borrowers.parquet")).distinct()),
    ("stream_stage_applications", lambda s, r: queries._l(s, r).passing("applications").distinct()),
    ("stream_loan_status_upsert", queries.loans_latest_status),
    ("stream_scd2_borrowers", queries.scd2_borrowers),
    ("stream_applications_monthly", queries.applications_monthly),
]


@pytest.mark.parametrize("name,batch_query", CASES)
def test_stream_equals_batch(spark, sf0001, split_root, name, batch_query):
    got = getattr(jobs, name)(spark, split_root, shared_work_dir(spark, f"test-{name}"), max_files=2)
    d = diff_rows(got.collect(), batch_query(spark, sf0001).collect())
    assert not d, d


def _daily_batch(spark, root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    a = spark.read.parquet(os.path.join(root, "applications.parquet"))
    w = Window.partitionBy("applicationid").orderBy("load_dttm")
    first = a.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    return first.groupBy(F.to_date("applicationdate").alias("day"), F.col("status").alias("first_status")) \
        .agg(F.count(F.lit(1)).cast("long").alias("applications"))


def test_daily_counts_with_late_files_and_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feeds-late-")
    # Newest files first, and only half of them before the stop.
    _split_feeds(sf0001, root, parts=6, reverse=True, only_first=3)
    work = shared_work_dir(spark, "test-daily")
    jobs.stream_applications_daily(spark, root, work, max_files=1)
    _split_feeds(sf0001, root, parts=6, reverse=True)
    got = jobs.stream_applications_daily(spark, root, work, max_files=1)
    d = diff_rows(got.collect(), _daily_batch(spark, sf0001).collect())
    assert not d, d


def test_history_stream_resumes_after_a_stop(spark, sf0001):
    root = tempfile.mkdtemp(prefix="feeds-resume-")
    _split_feeds(sf0001, root, parts=4, only_first=2)
    work = shared_work_dir(spark, "test-resume")
    jobs.stream_scd2_borrowers(spark, root, work, max_files=1)
    _split_feeds(sf0001, root, parts=4)
    got = jobs.stream_scd2_borrowers(spark, root, work, max_files=1)
    d = diff_rows(got.collect(), queries.scd2_borrowers(spark, sf0001).collect())
    assert not d, d
