"""Streaming jobs: each drains the available feed files and returns its result table.

``feeds_root`` holds the feeds (a Parquet file or a folder of files per feed);
``work`` is the job's folder for checkpoints and committed tables. Running a
job again with the same ``work`` folder resumes from its checkpoints.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.schemas import FEEDS
from lendhouse.sources.store import WarehouseStore
from lendhouse.streaming.feed_streams import drain_with_parents, feed_stream


def stream_dedupe_borrowers(spark: SparkSession, feeds_root: str, work: str,
                            max_files: int | None = None) -> DataFrame:
    """Every distinct borrower row once, whichever micro-batches its copies arrive in.

    Streaming de-duplication on all columns keeps the rows seen so far in the
    checkpointed state store; the file sink commits output exactly once.
    """
    sink = f"{work}/borrowers_distinct"
    query = (feed_stream(spark, feeds_root, "borrowers", max_files).dropDuplicates()
             .writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", f"{work}/_checkpoints/dedupe")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(FEEDS["borrowers"].schema).parquet(sink)


def stream_applications_daily(spark: SparkSession, feeds_root: str, work: str,
                              max_files: int | None = None) -> DataFrame:
    """Applications per day and first reported status, kept current as rows stream in.

    A streaming aggregate keeps, per application, its earliest delivery in the
    checkpointed state store and emits the applications whose earliest delivery
    changed; each micro-batch upserts them into the committed table, so rows
    arriving months late move their application to the right day and status.
    """
    store = WarehouseStore(spark, work)
    first = (feed_stream(spark, feeds_root, "applications", max_files)
             .groupBy("applicationid")
             .agg(F.min(F.struct("load_dttm", "status", "applicationdate")).alias("f"))
             .select("applicationid", F.col("f.load_dttm").alias("load_dttm"), F.col("f.status").alias("first_status"),
                     F.to_date("f.applicationdate").alias("day")))

    def each(batch: DataFrame, batch_id: int) -> None:
        state = store.latest_commit() or {"seq": 0, "tables": {}, "streams": {}}
        if state["streams"].get("daily", -1) >= batch_id:
            return
        new = copy.deepcopy(state)
        new["seq"] += 1
        current = store.read(state["tables"].get("first_delivery"))
        merged = batch if current is None else current.join(batch.select("applicationid"), "applicationid",
                                                           "left_anti").unionByName(batch)
        new["tables"]["first_delivery"] = store.write(merged, "first_delivery", "applications", new["seq"])
        written = store.read(new["tables"]["first_delivery"])
        counts = written.groupBy("day", "first_status").agg(F.count(F.lit(1)).cast("long").alias("applications"))
        new["tables"]["daily"] = store.write(counts, "daily", "applications", new["seq"])
        new["streams"]["daily"] = batch_id
        store.commit(new)

    query = (first.writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", f"{work}/_checkpoints/daily").trigger(availableNow=True).start())
    query.awaitTermination()
    state = store.latest_commit()
    if state is None or "daily" not in state["tables"]:
        return spark.createDataFrame([], "day date, first_status string, applications bigint")
    return store.read(state["tables"]["daily"])


def _stored(spark, store, kind, name, schema) -> DataFrame:
    df = store.table(kind, name)
    return df if df is not None else spark.createDataFrame([], schema)


def stream_stage_applications(spark: SparkSession, feeds_root: str, work: str,
                              max_files: int | None = None) -> DataFrame:
    """Valid application rows staged continuously (rejects go to the quarantine)."""
    store = drain_with_parents(spark, feeds_root, work, "applications", set(), max_files)
    return _stored(spark, store, "stage", "applications", FEEDS["applications"].schema)


def stream_loan_status_upsert(spark: SparkSession, feeds_root: str, work: str,
                              max_files: int | None = None) -> DataFrame:
    """The latest valid state of every loan, upserted as loan rows stream in."""
    store = drain_with_parents(spark, feeds_root, work, "loans", {"latest"}, max_files)
    schema = ("loanid bigint, applicationid bigint, amount decimal(15,2), startdate timestamp_ntz, "
              "enddate timestamp_ntz, status string, first_load_dttm timestamp_ntz, last_load_dttm timestamp_ntz")
    return _stored(spark, store, "latest", "loans", schema)


def stream_scd2_borrowers(spark: SparkSession, feeds_root: str, work: str,
                          max_files: int | None = None) -> DataFrame:
    """The borrower type 2 history maintained from the borrower stream."""
    store = drain_with_parents(spark, feeds_root, work, "borrowers", {"scd2"}, max_files)
    schema = ("clientid bigint, fullname string, dateofbirth date, email string, phone string, "
              "registrationdate timestamp_ntz, jobcategoryid bigint, creditscoreid bigint, "
              "valid_from_dttm timestamp_ntz, valid_to_dttm timestamp_ntz")
    return _stored(spark, store, "scd2", "borrowers", schema)


def stream_applications_monthly(spark: SparkSession, feeds_root: str, work: str,
                                max_files: int | None = None) -> DataFrame:
    """The monthly funnel mart, republished after every application micro-batch."""
    store = drain_with_parents(spark, feeds_root, work, "applications", {"dds", "mart"}, max_files,
                               parent_outputs={"loan_products": {"dds"}})
    df = store.table("mart", "applications_monthly")
    if df is None:
        from lendhouse.operators import marts

        empty = spark.createDataFrame([], FEEDS["applications"].schema).drop("load_dttm")
        products = spark.createDataFrame([], FEEDS["loan_products"].schema).drop("load_dttm")
        return marts.applications_monthly(empty, products)
    return df
