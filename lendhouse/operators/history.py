"""History operators: insert-only tables, upserts and type 2 (SCD2) histories.

The set-based functions derive a history from every valid delivery at once; the
``merge_*`` functions apply one slice of batches to a stored table. Both give
the same result, which is what makes a stopped load restartable and a
replayed batch harmless.

All per-key windows here are bounded: a key has at most one value set per
batch, so a key's window holds at most one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.columns import any_differs, ntz
from lendhouse.schemas import OPEN_END

BATCH = "load_dttm"
VALID_FROM, VALID_TO = "valid_from_dttm", "valid_to_dttm"


def open_end() -> Column:
    return ntz(OPEN_END)


# --------------------------------------------------------------------------- insert-only

def first_delivery(passing: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key: its valid row with the smallest batch (later re-sends ignored)."""
    return (passing.groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col(BATCH)).alias("__r"))
            .select("__r.*"))


def latest_delivery(passing: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Upsert view: one row per key with its latest valid row and first/last batch."""
    return (passing.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("__r"),
                 F.min(BATCH).alias("first_load_dttm"), F.max(BATCH).alias("last_load_dttm"))
            .select("__r.*", "first_load_dttm", "last_load_dttm"))


def merge_insert_only(store: DataFrame | None, slice_passing: DataFrame, key: str,
                      cols: list[str]) -> DataFrame:
    """Rows of a slice of batches whose key the store lacks (``ON CONFLICT DO NOTHING``)."""
    new = first_delivery(slice_passing, key, cols)
    if store is None:
        return new
    return new.join(store.select(key), key, "left_anti")


# --------------------------------------------------------------------------- type 2

def _one_per_batch(rows: DataFrame, key: str) -> DataFrame:
    # Exact copies of a (key, batch) row collapse to one. Partitioning by the key
    # first lets the de-duplication and the per-key windows share one shuffle.
    return rows.repartition(key).dropDuplicates([key, BATCH])


def change_flags(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Adds ``is_change``: the row is the key's first or differs from the previous row."""
    w = Window.partitionBy(key).orderBy(BATCH)
    first = F.lag(BATCH).over(w).isNull()
    diff = any_differs([(F.col(a), F.lag(a).over(w)) for a in attrs])
    return rows.withColumn("is_change", first | diff)


def scd2_versions(passing: DataFrame, key: str, attrs: list[str],
                  mode: str = "changed_only") -> DataFrame:
    """Type 2 history from all valid deliveries.

    ``changed_only`` opens a version only for a new key or a changed attribute;
    ``every_snapshot`` makes every delivery a version, closed when a later
    delivery differs from it, so unchanged re-sends pile up open versions.
    In both modes a version ends where the next change starts.
    """
    if mode not in ("changed_only", "every_snapshot"):
        raise ValueError(f"unknown history mode {mode!r}")
    rows = change_flags(_one_per_batch(passing.select(key, *attrs, BATCH), key), key, attrs)
    after = Window.partitionBy(key).orderBy(BATCH).rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn(
        VALID_TO, F.coalesce(F.min(F.when(F.col("is_change"), F.col(BATCH))).over(after), open_end()))
    if mode == "changed_only":
        rows = rows.where("is_change")
    return rows.select(key, *attrs, F.col(BATCH).alias(VALID_FROM), VALID_TO)


def scd2_changed_attributes(passing: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """For each version that replaces an earlier one, the attributes that changed."""
    rows = _one_per_batch(passing.select(key, *attrs, BATCH), key)
    w = Window.partitionBy(key).orderBy(BATCH)
    names = F.array(*[F.when(any_differs([(F.col(a), F.lag(a).over(w))]), F.lit(a)) for a in attrs])
    out = rows.select(key, BATCH, F.lag(BATCH).over(w).alias("__prev"),
                      F.filter(names, lambda x: x.isNotNull()).alias("changed_attributes"))
    return out.where(F.col("__prev").isNotNull() & (F.size("changed_attributes") > 0)) \
        .select(key, BATCH, "changed_attributes")


def scd2_changes(history: DataFrame, batch: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Open versions whose attributes differ (null-safe) from the key's row in ``batch``."""
    b = batch.select(key, *[F.col(a).alias(f"__new_{a}") for a in attrs], F.col(BATCH).alias("__b")).distinct()
    opened = history.where(F.col(VALID_TO) == open_end())
    return (opened.join(b, key).where(any_differs([(F.col(a), F.col(f"__new_{a}")) for a in attrs]))
            .select(*history.columns, "__b"))


def scd2_close(history: DataFrame, batch: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Ends changed open versions at the batch instant; keys missing from the batch stay open."""
    changed = scd2_changes(history, batch, key, attrs).select(key, VALID_FROM, "__b")
    return (history.join(changed, [key, VALID_FROM], "left")
            .withColumn(VALID_TO, F.coalesce(F.col("__b"), F.col(VALID_TO))).drop("__b")
            .select(*history.columns))


def scd2_append(history: DataFrame, batch: DataFrame, key: str, attrs: list[str],
                mode: str = "changed_only") -> DataFrame:
    """Versions a single batch adds, as open versions.

    ``every_snapshot`` adds every staged row unless its (key, instant) exists;
    ``changed_only`` adds only keys without an open version or whose open
    version differs.
    """
    rows = batch.select(key, *attrs, F.col(BATCH).alias(VALID_FROM)).dropDuplicates([key, VALID_FROM])
    rows = rows.join(history.select(key, VALID_FROM), [key, VALID_FROM], "left_anti")
    if mode == "changed_only":
        opened = history.where(F.col(VALID_TO) == open_end()).select(
            key, F.lit(True).alias("__has"), *[F.col(a).alias(f"__o_{a}") for a in attrs])
        rows = rows.join(opened, key, "left").where(
            F.col("__has").isNull() | any_differs([(F.col(a), F.col(f"__o_{a}")) for a in attrs]))
    return rows.select(key, *attrs, VALID_FROM, open_end().alias(VALID_TO))


def repaired_versions(history: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Every version with the bounds of the one that holds it once neighbours with equal attributes are merged.

    ``repaired_from_dttm`` is where such a run of versions starts; ``repaired_to_dttm`` is where the
    next one does, or the open end.
    """
    w = Window.partitionBy(key).orderBy(VALID_FROM)
    first = F.lag(VALID_FROM).over(w).isNull()
    starts = F.when(first | any_differs([(F.col(a), F.lag(a).over(w)) for a in attrs]), F.col(VALID_FROM))
    rows = history.withColumn("__start", starts)
    return (rows.withColumn("repaired_from_dttm", F.max("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("repaired_to_dttm", F.coalesce(F.min("__start").over(w.rowsBetween(1, Window.unboundedFollowing)), open_end()))
            .drop("__start"))


def versions_as_of(history: DataFrame, as_of) -> DataFrame:
    """Versions in force at ``as_of``: ``valid_from <= as_of < valid_to``."""
    t = ntz(as_of)
    return history.where((F.col(VALID_FROM) <= t) & (t < F.col(VALID_TO)))


def merge_scd2(history: DataFrame | None, slice_passing: DataFrame, key: str, attrs: list[str],
               mode: str = "changed_only") -> tuple[DataFrame, DataFrame]:
    """Applies a slice of batches (in batch order) to a stored type 2 history.

    Returns ``(new_history, counts)``; ``counts`` has one row with
    ``rows_inserted`` (versions opened) and ``versions_closed``. Only the open
    versions take part in the merge; closed ones pass through untouched. The
    caller must refuse slices older than the newest stored version. Replaying a
    batch that is already merged opens and closes nothing.
    """
    if mode not in ("changed_only", "every_snapshot"):
        raise ValueError(f"unknown history mode {mode!r}")
    seq = slice_passing.select(key, *attrs, BATCH, F.lit(False).alias("__stored"))
    if history is not None:
        # Closed versions only tell which batches are known, so their attributes stay behind.
        kept = [F.when(F.col(VALID_TO) == open_end(), F.col(a)).alias(a) for a in attrs]
        seq = history.select(key, *kept, F.col(VALID_FROM).alias(BATCH), F.lit(True).alias("__stored"), VALID_TO) \
            .unionByName(seq.withColumn(VALID_TO, open_end()))
    # Stored versions sort first among equal instants.
    order = [F.col(BATCH), F.col("__stored").desc()]
    w = Window.partitionBy(key).orderBy(*order)
    # Of a key's deliveries in one batch one counts, and none if a version of that instant is stored: then the
    # batch is replayed. All windows share one shuffle by the key and one sort.
    same = F.row_number().over(Window.partitionBy(key, BATCH).orderBy(F.col("__stored").desc()))
    seq = seq.repartition(key).withColumn("__same", same).where(F.col("__stored") | (F.col("__same") == 1)).drop("__same")
    if history is not None:
        seq = seq.where(F.col(VALID_TO) == open_end()).drop(VALID_TO)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    first = F.lag(BATCH).over(w).isNull()
    seq = seq.withColumn("is_change", first | any_differs([(F.col(a), F.lag(a).over(w)) for a in attrs]))
    seq = seq.withColumn("__next", F.min(F.when(F.col("is_change") & ~F.col("__stored"),
                                                F.col(BATCH))).over(after))
    if mode == "changed_only":
        seq = seq.where(F.col("__stored") | F.col("is_change"))
    touched = seq.select(key, *attrs, F.col(BATCH).alias(VALID_FROM),
                         F.coalesce("__next", open_end()).alias(VALID_TO), "__stored",
                         F.col("__next").isNotNull().alias("__closes"))
    counts = touched.agg(
        F.count_if(~F.col("__stored")).cast("long").alias("rows_inserted"),
        F.count_if(F.col("__stored") & F.col("__closes")).cast("long").alias("versions_closed"))
    merged = touched.select(key, *attrs, VALID_FROM, VALID_TO)
    if history is not None:
        merged = history.where(F.col(VALID_TO) != open_end()).unionByName(merged)
    return merged, counts
