"""A stored table with one row per key, kept in hash buckets.

Merging a slice of batches reads and rewrites only the buckets that hold its
keys; all other files stay as they are. A merge is published by one manifest,
so it counts completely or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.functions.columns import any_differs
from lendhouse.operators.history import BATCH
from lendhouse.schemas import FeedSpec
from lendhouse.sources.store import WarehouseStore

FIRST, LAST = "first_load_dttm", "last_load_dttm"


class LatestTable:
    """Each key of a feed with its latest row and the first and last batch that carried it.

    ``report`` in the manifest has what each merged batch did; it grows by one row per batch.
    """

    def __init__(self, spark: SparkSession, spec: FeedSpec, root: str, buckets: int = 64):
        self.spark, self.spec = spark, spec
        self.store = WarehouseStore(spark, root)
        self.state = self.store.latest_commit() or {"seq": 0, "n_buckets": buckets, "buckets": {}, "report": []}

    @property
    def report(self) -> list[tuple]:
        """``(batch, inserted, updated, unchanged, rows after)`` of every merged batch in time order."""
        return [(dt.datetime.fromisoformat(b), *counts) for b, *counts in self.state["report"]]

    def read(self, buckets: list[str] | None = None) -> DataFrame:
        """The stored rows, of all or of some buckets."""
        paths = [p for b, p in self.state["buckets"].items() if buckets is None or b in buckets]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.spec.schema if f.name != BATCH)
        schema += f", {FIRST} timestamp_ntz, {LAST} timestamp_ntz"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, batches: list[dt.datetime]) -> None:
        """Merges the valid rows of ``batches``; keys that they lack stay.

        Exact copies count once. A row that is not newer than the stored one changes
        nothing but the first batch of its key, so merging a batch again is harmless. A batch
        that was merged before keeps its report.
        """
        key, payload = self.spec.key, self.spec.payload
        bucket = F.pmod(F.xxhash64(key), F.lit(self.state["n_buckets"])).cast("int")
        touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
        stored = self.read(touched).select(*payload, FIRST, LAST, F.lit(True).alias("stored"))
        new = rows.select(*payload, F.col(BATCH).alias(FIRST), F.col(BATCH).alias(LAST), F.lit(False).alias("stored"))
        # Rows move once, to their bucket; everything after that looks at one key of one bucket.
        met = stored.unionByName(new).withColumn("bucket", bucket).repartition("bucket").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            met.count()  # Spark knows how the rows are dealt only once they are held
            changes = self._changes(met, key, [c for c in payload if c != key])
            done = {b for b, *_ in self.report}
            size, report = (self.state["report"] or [[None, 0, 0, 0, 0]])[-1][-1], []
            for b in sorted(set(batches) - done):
                counts = changes.get(b, (0, 0, 0))
                size += counts[0]
                report.append([b.isoformat(sep=" "), *counts, size])
            seq = self.state["seq"] + 1
            path = self._write(met, key, seq) if touched else None
            buckets = self.state["buckets"] | {b: f"{path}/bucket={b}" for b in touched}
            new_state = {**self.state, "seq": seq, "buckets": buckets, "report": self.state["report"] + report}
            self.store.commit(new_state)
            self.state = new_state
        finally:
            met.unpersist()

    @staticmethod
    def _changes(met, key, columns) -> dict[dt.datetime, tuple[int, int, int]]:
        """Rows inserted, updated and left alone by batch. Each row meets the one before it, or else the stored one."""
        rows_of_key = Window.partitionBy("bucket", key)
        before = rows_of_key.orderBy(LAST, "stored")  # the stored row follows those that are not newer
        stored_at = F.max(F.when(F.col("stored"), F.col(LAST))).over(rows_of_key)
        judged = met.select(
            LAST, "stored", F.coalesce(F.col(LAST) > stored_at, F.lit(True)).alias("newer"), F.lag(LAST).over(before).isNull().alias("is_new"),
            any_differs([(F.col(c), F.lag(c).over(before)) for c in columns]).alias("differs")).where(~F.col("stored"))
        inserted, updated = F.col("newer") & F.col("is_new"), F.col("newer") & ~F.col("is_new") & F.col("differs")
        counts = judged.groupBy(LAST).agg(F.count_if(inserted), F.count_if(updated), F.count_if(~inserted & ~updated))
        return {r[0]: tuple(r)[1:] for r in counts.collect()}

    def _write(self, met, key, seq) -> str:
        """Writes the touched buckets anew and returns their folder."""
        merged = (met.groupBy("bucket", key)
                  .agg(F.max_by(F.struct(*self.spec.payload), F.struct(LAST, "stored")).alias("row"), F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST))
                  .select("row.*", FIRST, LAST, "bucket"))
        path = self.store.new_dir("latest", self.spec.name, seq)
        merged.write.partitionBy("bucket").parquet(path)
        return path
