"""Data quality operators: ordered row rules, parent checks and constraint checks.

Rules run in order and a row reports only its first failing rule. A rule whose
value is null fails. Parent checks are point-in-time: a parent id is known at
batch ``b`` when some valid row of the parent feed with that id was delivered
at or before ``b``, so rejections cascade from parents to children.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = "load_dttm"


@dataclass(frozen=True)
class Rule:
    """A row predicate; rows where it is false or null fail with ``code``."""

    code: str
    predicate: Column


@dataclass(frozen=True)
class ParentRule:
    """The foreign key ``fk`` must be known in a parent at the row's batch.

    ``first_valid`` holds one row per parent id (column ``key``) with the batch of
    its first valid delivery (``first_valid_dttm``). ``spread`` joins through the
    distinct (fk, batch) pairs so a heavily used parent key is split across
    batches instead of landing in one task.
    """

    code: str
    fk: str
    first_valid: DataFrame
    key: str
    spread: bool = False


def non_empty(c: str) -> Column:
    """At least one character; white space counts, nothing is trimmed."""
    return F.length(F.col(c)) > 0


def first_valid(validated: DataFrame, key: str) -> DataFrame:
    """Per id, the batch of its first valid delivery (``first_valid_dttm``)."""
    return (validated.where("passed").groupBy(key)
            .agg(F.min(BATCH).alias("first_valid_dttm")))


def known_since(df: DataFrame, rule: ParentRule, out: str) -> DataFrame:
    """Adds the batch from which each row's parent is known, null if it never is."""
    parent = rule.first_valid.select(F.col(rule.key).alias("__pk"),
                                     F.col("first_valid_dttm").alias("__pfv"))
    if not rule.spread:
        joined = df.join(parent, df[rule.fk] == parent["__pk"], "left")
        return joined.withColumnRenamed("__pfv", out).drop("__pk")
    # Pre-aggregate to distinct (fk, batch) pairs: a hot parent id collapses to
    # one row per batch before any shuffle, then the pairs are joined back on
    # (fk, batch), which spreads the hot id over its batches.
    pairs = df.select(F.col(rule.fk).alias("__pk"), F.col(BATCH).alias("__b")) \
        .where(F.col("__pk").isNotNull()).distinct()
    since = pairs.join(parent, "__pk", "left").select("__pk", "__b", F.col("__pfv").alias(out))
    joined = df.join(since, (df[rule.fk] == since["__pk"]) & (df[BATCH] == since["__b"]), "left")
    return joined.drop("__pk", "__b")


def apply_rules(df: DataFrame, rules: list[Rule | ParentRule]) -> DataFrame:
    """Adds ``passed`` and ``reason`` (code of the first failing rule, else null)."""
    checks: list[tuple[str, Column]] = []
    out = df
    for i, r in enumerate(rules):
        if isinstance(r, ParentRule):
            since = f"__known_{i}"
            out = known_since(out, r, since)
            checks.append((r.code, F.col(since) <= F.col(BATCH)))
        else:
            checks.append((r.code, r.predicate))
    reason: Column = F.lit(None).cast("string")
    for code, pred in reversed(checks):
        reason = F.when(~F.coalesce(pred, F.lit(False)), F.lit(code)).otherwise(reason)
    out = out.withColumn("reason", reason).withColumn("passed", F.col("reason").isNull())
    return out.drop(*[c for c in out.columns if c.startswith("__known_")])


def validation_report(validated: DataFrame, key: str) -> DataFrame:
    """One row per distinct delivered row: key, batch, passed, reason."""
    return validated.select(key, BATCH, "passed", "reason").distinct()


def rejects(validated: DataFrame, table: str, key: str) -> DataFrame:
    """Rows that fail validation as quarantine rows (table, key, batch, reason)."""
    return (validated.where(~F.col("passed"))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                    F.col(BATCH), F.col("reason"))
            .distinct())


def reject_notes(quarantine: DataFrame, limit: int = 10) -> DataFrame:
    """Per table and batch, the ``limit`` rejects with the smallest keys as notes.

    ``row_number() <= limit`` lets Spark keep a partial top-k per partition before
    the shuffle, so a batch in which everything is rejected stays cheap.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("table_name", BATCH).orderBy("row_key")
    return (quarantine.withColumn("note_rank", F.row_number().over(w))
            .where(F.col("note_rank") <= limit)
            .select("table_name", BATCH, "row_key", "reason", F.col("note_rank").cast("int"),
                    F.concat(F.col("row_key").cast("string"), F.lit(" "), F.col("reason"))
                    .alias("note")))


def join_notes(notes: DataFrame) -> DataFrame:
    """Joins the ranked notes of each table and batch with newlines, in key order."""
    ordered = F.array_sort(F.collect_list(F.struct("note_rank", "note")))
    return (notes.groupBy("table_name", BATCH)
            .agg(F.array_join(F.transform(ordered, lambda s: s["note"]), "\n").alias("notes")))


def check_unique(distinct_rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values carried by more than one distinct row, with the row count."""
    return (distinct_rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") > 1))


def orphan_counts(child_distinct: DataFrame, fk: str, parent_keys: DataFrame, pk: str) -> DataFrame:
    """Orphan rows and distinct orphan values of a foreign key (nulls never orphan).

    Child rows are first counted per key value, so a heavily used key reaches the
    anti join as a single row.
    """
    per_value = (child_distinct.where(F.col(fk).isNotNull()).groupBy(fk)
                 .agg(F.count(F.lit(1)).alias("rows")))
    orphans = per_value.join(parent_keys.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).cast("long").alias("orphan_keys"))
