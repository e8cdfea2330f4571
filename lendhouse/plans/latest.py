"""Stored latest states of loans, applications and loan products, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.columns import ntz
from lendhouse.plans.lending import KeptLending
from lendhouse.schemas import FEEDS
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.keyed import LatestTable
from lendhouse.sources.store import WarehouseStore

LATEST_TABLES = ("loans", "applications", "loan_products")


def latest_state_load(spark: SparkSession, feeds: Feeds, root: str, batches_per_commit: int = 92) -> DataFrame:
    """Merges every batch that the stored tables lack and reports what each batch changed.

    Each table has a folder and commits of its own, so a stopped load goes on where it
    stopped. Batches of one commit are merged together, with the counts that merging them one by one gives.
    """
    lend, rows = KeptLending(feeds, WarehouseStore(spark, f"{root}/judged"), LATEST_TABLES), []
    for name in LATEST_TABLES:
        table = LatestTable(spark, FEEDS[name], f"{root}/{name}")
        done = {b for b, *_ in table.report}
        batches = sorted(r[0] for r in feeds[name].select("load_dttm").distinct().collect() if r[0] not in done)
        for i in range(0, len(batches), batches_per_commit):
            some = batches[i:i + batches_per_commit]
            table.merge(lend.passing(name).where(F.col("load_dttm").between(ntz(some[0]), ntz(some[-1]))), some)
        rows += [(name, *r) for r in table.report]
    return spark.createDataFrame(rows, "table_name string, load_dttm timestamp_ntz, rows_inserted bigint, rows_updated bigint, "
                                       "rows_unchanged bigint, rows_after bigint")
