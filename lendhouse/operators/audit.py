"""Load accounting: source load status, readiness gate, reconciliation, constraints.

These operators report on deliveries rather than change them: they count
rows per table and batch, decide whether a day may be loaded, and count
violations of declared column constraints.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.schemas import LOAD_DONE


def delivered_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Distinct delivered rows per feed and batch: (tablename, loaddate, recordcount)."""
    parts = [df.distinct().groupBy("load_dttm").agg(F.count(F.lit(1)).cast("long").alias("recordcount"))
             .select(F.lit(name).alias("tablename"), F.col("load_dttm").alias("loaddate"), "recordcount")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_load_status(feeds: dict[str, DataFrame]) -> DataFrame:
    """Load status rows rebuilt from the feeds: one DONE row per table and batch."""
    return delivered_counts(feeds).select("tablename", "loaddate", F.lit(LOAD_DONE).alias("status"),
                                          "recordcount")


def calendar(first_day: dt.date, last_day: dt.date, spark) -> DataFrame:
    """One row per date from ``first_day`` to ``last_day`` (column ``day``)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))


def source_ready_gate(load_status: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: ready, and the sorted distinct tables whose status rows block it.

    Any status other than exactly DONE on that day blocks it, even when a later
    DONE for the same table follows; a day without status rows is ready.
    """
    blocked = (load_status.where(~F.col("status").eqNullSafe(F.lit(LOAD_DONE)))
               .select(F.to_date("loaddate").alias("day"), "tablename")
               .groupBy("day").agg(F.array_sort(F.collect_set("tablename")).alias("blocking_tables")))
    empty = F.array().cast("array<string>")
    out = days.join(blocked, "day", "left").select(
        "day", F.coalesce("blocking_tables", empty).alias("blocking_tables"))
    return out.select("day", (F.size("blocking_tables") == 0).alias("ready"), "blocking_tables")


def load_status_reconciliation(load_status: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Reported source row counts per table and day against the rows delivered."""
    names = list(feeds)
    done = (load_status.where(F.col("status") == F.lit(LOAD_DONE))
            .withColumn("tablename", F.lower("tablename")).where(F.col("tablename").isin(names))
            .groupBy("tablename", F.to_date("loaddate").alias("day"))
            .agg(F.max(F.struct("loaddate", "recordcount")).alias("__l"))
            .select("tablename", "day", F.col("__l.recordcount").alias("reported_count")))
    delivered = (delivered_counts(feeds).groupBy("tablename", F.to_date("loaddate").alias("day"))
                 .agg(F.sum("recordcount").cast("long").alias("delivered_count")))
    df = done.join(delivered, ["tablename", "day"], "full")
    return df.select("tablename", "day", "reported_count",
                     F.coalesce("delivered_count", F.lit(0)).cast("long").alias("delivered_count"),
                     (F.col("reported_count") == F.coalesce("delivered_count", F.lit(0))).alias("matches"))


@dataclass(frozen=True)
class Constraint:
    """A declared column constraint: rule name and the violating-row predicate."""

    table: str
    column: str
    rule: str
    violated: Column


def not_null(table: str, column: str) -> Constraint:
    return Constraint(table, column, "not_null", F.col(column).isNull())


def max_length(table: str, column: str, n: int) -> Constraint:
    return Constraint(table, column, "max_length", F.coalesce(F.char_length(column) > n, F.lit(False)))


def value_check(table: str, column: str, ok: Column) -> Constraint:
    return Constraint(table, column, "check", F.coalesce(~ok, F.lit(False)))


def check_columns(tables: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """Distinct violating rows per declared constraint, zero counts included.

    One pass per table: every constraint of a table is one ``count_if`` of the
    same aggregate, then the counts are unpivoted to rows.
    """
    parts = []
    for name, df in tables.items():
        cs = [c for c in constraints if c.table == name]
        if not cs:
            continue
        counts = df.distinct().agg(*[F.count_if(c.violated).cast("long").alias(f"c{i}")
                                     for i, c in enumerate(cs)])
        rows = F.array(*[F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                  F.lit(c.rule).alias("rule"), F.col(f"c{i}").alias("violations"))
                         for i, c in enumerate(cs)])
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
