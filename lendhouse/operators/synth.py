"""Table synthesis and surrogate keys.

Draws come from a 64-bit hash of (seed, row key, column tag), so a row's
values depend only on its key and the seed, never on partitioning or cluster
size. Dense keys are numbered through range partitions: each partition numbers
its rows locally, and one small table of per-partition offsets (one row per
partition) turns local numbers into global ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.schemas import APPROVED, ANALYSIS, CANCELED, LOAN_ACTIVE, LOAN_CLOSED, LOAN_OVERDUE, REJECTED

# Loan statuses drawn for stand-in loans, and application statuses for stand-in applications.
LOAN_STATUSES = (LOAN_ACTIVE, LOAN_OVERDUE, LOAN_CLOSED)
APPLICATION_STATUSES = (APPROVED, REJECTED, CANCELED, ANALYSIS)


def draw(seed: int, key: Column, tag: str, n: int) -> Column:
    """A uniform integer in ``[0, n)`` from the hash of (seed, key, tag)."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(tag)), F.lit(n))


def dense_keys(df: DataFrame, order_by: list[str], out: str = "surrogate_key") -> DataFrame:
    """Numbers rows 1..n without gaps in ascending ``order_by`` order (a total order).

    Rows are range-partitioned on the order columns and checkpointed so that
    counting and numbering see the same partitions; only the per-partition
    counts (one row per partition) reach the driver.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_by)
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    counts = sorted((r["__part"], r["n"]) for r in
                    ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for part, n in counts:
        offsets.append((part, acc))
        acc += n
    offset_df = spark.createDataFrame(offsets, "__part int, __offset long")
    w = Window.partitionBy("__part").orderBy(*order_by)
    numbered = ranged.withColumn("__rn", F.row_number().over(w))
    return (numbered.join(F.broadcast(offset_df), "__part")
            .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("long"))
            .drop("__part", "__offset", "__rn"))


def derive_loans(applications: DataFrame, seed: int) -> DataFrame:
    """Stand-in loans: one per approved application, 70-100% of the request, 30-1095 days.

    The amount factor is drawn in millionths from [0.700000, 1.000000] and the
    amount rounded half-up to cents; the loan starts a day after the
    application.
    """
    a = applications.where(F.col("status") == F.lit(APPROVED))
    key = F.col("applicationid")
    factor = ((F.lit(700_000) + draw(seed, key, "amount", 300_001)).cast("decimal(7,0)")
              / F.lit(1_000_000)).cast("decimal(7,6)")
    days = (F.lit(30) + draw(seed, key, "term", 1066)).cast("int")
    start = F.timestamp_add("DAY", F.lit(1), F.col("applicationdate"))
    status = F.element_at(F.array(*[F.lit(s) for s in LOAN_STATUSES]),
                          (draw(seed, key, "status", len(LOAN_STATUSES)) + 1).cast("int"))
    return a.select(key.alias("loanid"), key.alias("applicationid"),
                    F.round(F.col("requestedamount") * factor, 2).cast("decimal(15,2)").alias("amount"),
                    start.alias("startdate"), F.timestamp_add("DAY", days, start).alias("enddate"),
                    status.alias("status"))


@dataclass(frozen=True)
class IntRange:
    """Integers drawn uniformly from ``low`` to ``high`` inclusive."""

    low: int
    high: int


@dataclass(frozen=True)
class DecimalRange:
    """Decimals with ``scale`` places drawn uniformly from ``low`` to ``high`` inclusive."""

    low: str
    high: str
    scale: int = 2
    precision: int = 15


@dataclass(frozen=True)
class Choice:
    """One of ``values``, each equally likely."""

    values: tuple


@dataclass(frozen=True)
class Template:
    """``format_string(pattern, k)`` with ``k`` drawn from ``low`` to ``high`` inclusive."""

    pattern: str
    low: int
    high: int


@dataclass(frozen=True)
class InstantRange:
    """Timestamps without time zone drawn to the second within ``days`` days from ``start``."""

    start: dt.date
    days: int


def _column(spec, seed: int, key: Column, tag: str) -> Column:
    if isinstance(spec, IntRange):
        return (F.lit(spec.low) + draw(seed, key, tag, spec.high - spec.low + 1)).cast("long")
    if isinstance(spec, DecimalRange):
        unit = 10 ** spec.scale
        low, high = int(Decimal(spec.low) * unit), int(Decimal(spec.high) * unit)
        steps = (F.lit(low) + draw(seed, key, tag, high - low + 1)).cast(f"decimal({spec.precision},0)")
        return (steps / F.lit(unit)).cast(f"decimal({spec.precision},{spec.scale})")
    if isinstance(spec, Choice):
        return F.element_at(F.array(*[F.lit(v) for v in spec.values]),
                            (draw(seed, key, tag, len(spec.values)) + 1).cast("int"))
    if isinstance(spec, Template):
        return F.format_string(spec.pattern, F.lit(spec.low) + draw(seed, key, tag, spec.high - spec.low + 1))
    if isinstance(spec, InstantRange):
        start = F.lit(f"{spec.start.isoformat()} 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("SECOND", draw(seed, key, tag, spec.days * 86_400), start)
    raise TypeError(f"unknown column spec {spec!r}")


def synth_columns(spark: SparkSession, n: int, columns: dict, seed: int, key: str = "id") -> DataFrame:
    """A table of ``n`` rows keyed 1..n whose columns are drawn from the given specs.

    Each value depends only on (seed, key, column name), so the table is the
    same for any partitioning, and ``n`` can be any size.
    """
    k = F.col("id")
    return spark.range(1, n + 1).select(k.alias(key), *[_column(spec, seed, k, name).alias(name)
                                                         for name, spec in columns.items()])


def synth_applications(spark: SparkSession, n: int, seed: int,
                       first_day: dt.date = dt.date(2021, 4, 1), days: int = 1371) -> DataFrame:
    """``n`` stand-in applications with ids 1..n and values drawn from fixed ranges.

    Amounts 1,000-500,000, processing time 1-30, payment ratio 0.10-0.50, one
    of the four statuses and a date within ``days`` days of ``first_day``.
    """
    df = synth_columns(spark, n, {
        "applicationdate": InstantRange(first_day, days),
        "requestedamount": DecimalRange("1000.00", "500000.00"),
        "status": Choice(APPLICATION_STATUSES),
        "processingtime": IntRange(1, 30),
        "paymentratio": DecimalRange("0.10", "0.50", precision=5),
    }, seed, key="applicationid")
    return df.withColumn("processingtime", F.col("processingtime").cast("int"))


def append_unique(existing: DataFrame, candidates: DataFrame, cols: list[str], order_by: list[str]) -> DataFrame:
    """Candidates whose ``cols`` value is new to ``existing`` and first among the candidates.

    Within the candidates the first row in ``order_by`` order wins; the
    per-value ranking keeps only one row per value before the anti join.
    """
    w = Window.partitionBy(*cols).orderBy(*order_by)
    first = candidates.where(F.coalesce(*[F.col(c).isNotNull() for c in cols])) \
        .withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    return first.join(existing.select(*cols).distinct(), cols, "left_anti")


def assign_foreign_keys(child: DataFrame, key: str, parent_keys: DataFrame, parent_key: str, out: str,
                        seed: int) -> DataFrame:
    """Gives each child row a parent key drawn uniformly from ``parent_keys``.

    Parents are numbered 1..N by :func:`dense_keys`; each child draws a number
    from its own key and the seed and joins to it. Fails when there is no parent.
    """
    numbered = dense_keys(parent_keys.select(F.col(parent_key).alias(out)).distinct(), [out], "__pn")
    size = numbered.agg(F.count(F.lit(1))).first()[0]
    if size == 0:
        raise ValueError(f"no parent keys to draw {out} from")
    drawn = child.withColumn("__pn", (draw(seed, F.col(key), out, size) + 1).cast("long"))
    return drawn.join(numbered, "__pn").drop("__pn")
