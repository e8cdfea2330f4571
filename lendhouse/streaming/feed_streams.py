"""Feeds read as streams and merged into a committed store micro-batch by micro-batch.

Each feed is read with ``readStream`` and handled in ``foreachBatch``. A
micro-batch is validated against the parents already in the store (parent
feeds are streamed first), and its results are merged into the store's
tables by key:

* ``stage``: distinct valid rows (exact copies arriving in different
  micro-batches appear once), ``quarantine``: rejects with their reason;
* ``first_valid``: per key the batch of its first valid delivery (what
  children validate against);
* ``dds``: per key its first valid delivery; ``latest``: per key its latest
  valid delivery with first and last batch;
* ``scd2``: the type 2 history (merged in batch order; rebuilt from the
  staged rows if a micro-batch brings rows older than the newest version).

Merges keep the smallest (or greatest) batch per key, so the result does not
depend on how the feed is cut into micro-batches or in which order files
arrive. Every micro-batch ends with one manifest commit that also records
the micro-batch id; a restarted query skips micro-batches already committed,
so nothing is applied twice.
"""

from __future__ import annotations

import copy
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.operators import history, quality
from lendhouse.plans.lending import Lending
from lendhouse.schemas import FEEDS, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds, feed_path
from lendhouse.sources.store import WarehouseStore

ANCESTORS = {
    "loan_types": [], "credit_scores": [], "job_categories": [],
    "borrowers": ["job_categories", "credit_scores"], "loan_products": ["loan_types"],
    "applications": ["job_categories", "credit_scores", "borrowers", "loan_types", "loan_products"],
    "loans": ["job_categories", "credit_scores", "borrowers", "loan_types", "loan_products", "applications"],
}


def feed_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A feed as a stream of its Parquet files (a folder of files, or a single file)."""
    path = feed_path(root, name)
    if not os.path.isdir(path):
        # A file source watches folders; a glob naming one file watches that file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(FEEDS[name].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class _StoreLending(Lending):
    """Validates one micro-batch of a feed against the parents already in the store."""

    def __init__(self, feeds: Feeds, store: "StreamStore"):
        super().__init__(feeds)
        self.store = store

    def first_valid(self, name: str) -> DataFrame:
        df = self.store.table("first_valid", name)
        if df is None:
            key = FEEDS[name].key
            return self.store.spark.createDataFrame(
                [], f"{key} bigint, first_valid_dttm timestamp_ntz")
        return df


class StreamStore:
    """The committed tables of one streaming warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = WarehouseStore(spark, root)
        self.state = self.store.latest_commit() or {"seq": 0, "tables": {}, "streams": {}}

    def table(self, kind: str, name: str) -> DataFrame | None:
        return self.store.read(self.state["tables"].get(f"{kind}/{name}"))

    def _put(self, new: dict, kind: str, name: str, df: DataFrame) -> DataFrame:
        entry = self.store.write(df, kind, name, new["seq"])
        new["tables"][f"{kind}/{name}"] = entry
        return self.store.read(entry)

    def apply(self, name: str, rows: DataFrame, batch_id: int, stream: str, outputs: set[str]) -> None:
        """Merges one micro-batch of feed ``name`` into the store and commits it."""
        if self.state["streams"].get(stream, -1) >= batch_id:
            return
        spec = FEEDS[name]
        key = spec.key
        new = copy.deepcopy(self.state)
        new["seq"] = self.state["seq"] + 1
        rows = rows.select(*spec.columns).persist(StorageLevel.MEMORY_AND_DISK)
        validated = _StoreLending(Feeds({name: rows}), self).validated(name).persist(StorageLevel.MEMORY_AND_DISK)
        passing = validated.where("passed").select(*spec.columns).distinct()
        old_stage = self.table("stage", name)
        fresh = passing if old_stage is None else passing.join(old_stage.select(key, "load_dttm"),
                                                               [key, "load_dttm"], "left_anti")
        stage = self._put(new, "stage", name, fresh if old_stage is None else old_stage.unionByName(fresh))
        rejects = quality.rejects(validated, name, key)
        old_q = self.table("quarantine", name)
        fresh_q = rejects if old_q is None else rejects.join(old_q.select("row_key", "load_dttm"),
                                                            ["row_key", "load_dttm"], "left_anti")
        self._put(new, "quarantine", name, fresh_q if old_q is None else old_q.unionByName(fresh_q))
        self._put(new, "first_valid", name, quality.first_valid(stage.withColumn("passed", F.lit(True)), key))
        if "dds" in outputs:
            self._put(new, "dds", name, history.first_delivery(stage, key, spec.payload))
        if "latest" in outputs:
            self._put(new, "latest", name, history.latest_delivery(stage, key, spec.payload))
        if "scd2" in outputs and name in HISTORY_TABLES:
            self._merge_history(new, name, fresh, stage)
        if "mart" in outputs and name == "applications":
            # The funnel mart is republished in the same commit as the micro-batch.
            from lendhouse.operators import marts

            products = self.store.read(new["tables"].get("dds/loan_products"))
            if products is None:
                products = self.spark.createDataFrame([], FEEDS["loan_products"].schema).drop("load_dttm")
            apps = self.store.read(new["tables"]["dds/applications"])
            self._put(new, "mart", "applications_monthly", marts.applications_monthly(apps, products))
        new["streams"][stream] = batch_id
        self.store.commit(new)
        self.state = new
        validated.unpersist()
        rows.unpersist()

    def _merge_history(self, new: dict, name: str, fresh: DataFrame, stage: DataFrame) -> None:
        spec = FEEDS[name]
        attrs = list(spec.history_attrs)
        current = self.table("scd2", name)
        newest = current.agg(F.max("valid_from_dttm")).first()[0] if current is not None else None
        oldest_fresh = fresh.agg(F.min("load_dttm")).first()[0]
        if oldest_fresh is None:
            if current is not None:
                new["tables"][f"scd2/{name}"] = self.state["tables"][f"scd2/{name}"]
            else:
                self._put(new, "scd2", name, history.scd2_versions(stage, spec.key, attrs))
            return
        if current is None or oldest_fresh >= newest:
            merged, _ = history.merge_scd2(current, fresh, spec.key, attrs)
        else:
            # Rows older than the newest version arrived late: rebuild from every staged row.
            merged = history.scd2_versions(stage, spec.key, attrs)
        self._put(new, "scd2", name, merged)


def drain(spark: SparkSession, feeds_root: str, store_root: str, name: str, outputs: set[str],
          max_files: int | None = None) -> None:
    """Streams one feed into the store until every available file is processed."""
    store = StreamStore(spark, store_root)
    stream = f"{name}:{','.join(sorted(outputs))}"

    def each(batch: DataFrame, batch_id: int) -> None:
        store.apply(name, batch, batch_id, stream, outputs)

    query = (feed_stream(spark, feeds_root, name, max_files).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{store_root}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def drain_with_parents(spark: SparkSession, feeds_root: str, store_root: str, name: str, outputs: set[str],
                       max_files: int | None = None,
                       parent_outputs: dict[str, set[str]] | None = None) -> StreamStore:
    """Streams the feed's ancestors (parents first) and then the feed itself."""
    for parent in ANCESTORS[name]:
        drain(spark, feeds_root, store_root, parent, (parent_outputs or {}).get(parent, set()), max_files)
    drain(spark, feeds_root, store_root, name, outputs, max_files)
    return StreamStore(spark, store_root)
