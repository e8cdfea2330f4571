"""Corrections of a filled warehouse: late parents, faulty batches and overgrown histories.

Each correction changes the stored detail tables in one commit and returns what it
changed. It looks at the keys it concerns only: rejected rows, the keys of a
batch and those that depend on them, or the histories.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.columns import ntz
from lendhouse.operators import history, quality
from lendhouse.operators.quality import BATCH, ParentRule, Rule
from lendhouse.plans.lending import KeptLending, Lending
from lendhouse.plans.loading import Warehouse, feed_batches, seed_store
from lendhouse.schemas import FEED_ORDER, FEEDS, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.store import WarehouseStore

REJECT = ("table_name", "row_key", BATCH, "reason")


def filled_warehouse(spark: SparkSession, feeds: Feeds, root: str, lend: KeptLending | None = None) -> Warehouse:
    """The warehouse under ``root``; an empty one is filled with every batch of the feeds first, as judged by ``lend``."""
    wh = Warehouse(spark, feeds, root)
    if wh.state["last_batch"] is None and (batches := feed_batches(feeds)):
        seed_store(wh, feeds, batches[-1], quarantine=True, lend=lend)
    return wh


def stored_versions(lend: Lending, name: str, passing: DataFrame) -> DataFrame:
    """What the detail store keeps of a table's valid rows."""
    spec = FEEDS[name]
    if name in HISTORY_TABLES:
        return history.scd2_versions(passing, spec.key, list(spec.history_attrs))
    return history.first_delivery(passing, spec.key, spec.columns)


# ------------------------------------------------------------------ late parents

def replayed_rows(lend: KeptLending) -> dict[str, DataFrame]:
    """Per table, the rejected rows that pass at some batch, with all feed columns and
    ``reason``, ``replay_dttm`` and ``fills_gap``.

    A row that only lacked parents passes when the last of them is known. Parents come first, so
    one look at each table is enough however long the chain of late rows is.
    """
    known: dict[str, DataFrame] = {}
    out = {}
    for name in FEED_ORDER:
        spec, rules = FEEDS[name], lend.rules(name)
        times = lend.validated(name).where("passed").select(spec.key, F.col(BATCH).alias("at"))
        parents = [r for r in rules if isinstance(r, ParentRule)]
        if parents:
            rows = lend.validated(name).where(~F.col("passed")).select(*spec.columns, "reason").distinct()
            for rule in rules:
                if isinstance(rule, Rule):
                    rows = rows.where(F.coalesce(rule.predicate, F.lit(False)))
            at = F.col(BATCH)
            for i, rule in enumerate(parents):
                parent = next(n for n in FEED_ORDER if FEEDS[n].key == rule.key)
                rows = quality.known_since(rows, ParentRule(rule.code, rule.fk, known[parent], rule.key, rule.spread), f"known {i}")
                rows = rows.where(F.col(f"known {i}").isNotNull())
                at = F.greatest(at, F.col(f"known {i}"))
            rows = lend.kept(rows.withColumn("replay_dttm", at).select(*spec.columns, "reason", "replay_dttm"), "returning", name)
            times = times.unionByName(rows.select(spec.key, F.col("replay_dttm").alias("at")))
        known[name] = lend.kept(times.groupBy(spec.key).agg(F.min("at").alias("first_valid_dttm")), "known", name)
        if parents:
            out[name] = (rows.join(known[name], spec.key)
                         .withColumn("fills_gap", F.col("first_valid_dttm") == F.col("replay_dttm")).drop("first_valid_dttm"))
    return out


def quarantine_replay(spark: SparkSession, feeds: Feeds, root: str) -> DataFrame:
    """Loads rejected rows whose missing parent has arrived since, and takes them out of the quarantine.

    A row fills a gap when nothing of its key was valid before. Such a row enters the detail store
    as of the batch it passes at; other replayed rows are older news than what is stored. Rows that
    break a rule on their own values stay in the quarantine. Replaying again changes nothing.
    """
    lend = KeptLending(feeds, WarehouseStore(spark, root), FEED_ORDER)
    wh = filled_warehouse(spark, feeds, root, lend)
    seq, tables, quarantine, reports = wh.state["seq"] + 1, dict(wh.state["dds"]), list(wh.state["quarantine"]), []
    for name, rows in replayed_rows(lend).items():
        spec = FEEDS[name]
        entry = wh.store.write(rows, "replayed", name, seq)
        rows = wh.store.read(entry)
        reports.append(rows.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"), BATCH, "reason", "replay_dttm", "fills_gap").distinct())
        gaps = rows.where("fills_gap")
        if not gaps.isEmpty():
            late = gaps.groupBy(spec.key, "replay_dttm").agg(F.min_by(F.struct(*spec.payload), F.col(BATCH)).alias("r"))
            late = late.select("r.*", F.col("replay_dttm").alias(BATCH))
            keys = late.select(spec.key).distinct()
            own = lend.passing(name).join(keys, spec.key, "left_semi")
            # What a batch itself brought goes before what was replayed with it.
            mine = own.unionByName(late.join(own.select(spec.key, BATCH), [spec.key, BATCH], "left_anti"))
            tables[name] = wh.replaced_keys(name, keys, stored_versions(lend, name, mine), seq)
        own = [e for e in quarantine if e["table"] == name]
        if own:
            gone = rows.select(F.col(spec.key).cast("long").alias("row_key"), BATCH).distinct()
            left = wh.store.read(own).join(gone, ["row_key", BATCH], "left_anti").select(*REJECT)
            batches = sorted({b for e in own for b in e["batches"]})
            quarantine = [e for e in quarantine if e["table"] != name]
            quarantine.append({**wh.store.write(left, "quarantine", f"{name}-replayed", seq), "table": name, "batches": batches})
    wh.publish_tables(tables, quarantine)
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- faulty batches

class _Rejudged(Lending):
    """Rows judged against given parents."""

    def __init__(self, rows: dict[str, DataFrame], parents: dict[str, DataFrame]):
        super().__init__(Feeds(rows))
        self.parents = parents

    def first_valid(self, name: str) -> DataFrame:
        return self.parents[name]


def withdraw_batch(spark: SparkSession, feeds: Feeds, root: str, batch: dt.datetime) -> DataFrame:
    """Takes ``batch`` back out of the warehouse, as if it had never been delivered.

    Only the keys it delivered are judged again, and those of rows whose parent was first known from
    it or is known at another time now. Returns one row per table and key whose stored rows differ.
    """
    wh = filled_warehouse(spark, feeds, root)
    seq = wh.state["seq"] + 1
    parents, moved = wh.prior_first_valid(), {}
    tables, quarantine, reports = dict(wh.state["dds"]), [], []
    for name in FEED_ORDER:
        spec = FEEDS[name]
        key, feed = spec.key, feeds[name]
        concerned = feed.where(F.col(BATCH) == ntz(batch)).select(key)
        for rule in _Rejudged({name: feed}, parents).rules(name):
            if isinstance(rule, ParentRule) and (keys := moved[rule.key]) is not None:
                concerned = concerned.unionByName(feed.join(keys.toDF(rule.fk), rule.fk, "left_semi").select(key))
        keys = wh.store.read(wh.store.write(concerned.where(F.col(key).isNotNull()).distinct(), "withdrawn", f"{name}/keys", seq))
        if keys.isEmpty():
            moved[key] = None
            quarantine += [e for e in wh.state["quarantine"] if e["table"] == name]
            continue
        rest = feed.where(F.col(BATCH) != ntz(batch)).join(keys, key, "left_semi")
        lend = _Rejudged({name: rest}, parents)
        judged = wh.store.read(wh.store.write(lend.validated(name), "withdrawn", f"{name}/rows", seq))
        passing = judged.where("passed").select(*spec.columns)
        # A child is concerned only if this changes when its parent is known from.
        first = quality.first_valid(judged, key).select(key, F.col("first_valid_dttm").alias("now"))
        old = parents[name].join(keys, key, "left_semi")
        moved[key] = old.join(first, key, "full").where(~F.col("now").eqNullSafe(F.col("first_valid_dttm"))).select(key)
        parents[name] = parents[name].join(keys, key, "left_anti").unionByName(first.select(key, F.col("now").alias("first_valid_dttm")))
        before = wh.dds(name).join(keys, key, "left_semi")
        after = wh.store.read(wh.store.write(stored_versions(lend, name, passing), "withdrawn", f"{name}/versions", seq))
        reports.append(changed_keys(name, before, after))
        tables[name] = wh.replaced_keys(name, keys, after, seq)
        own = [e for e in wh.state["quarantine"] if e["table"] == name]
        if own:
            left = wh.store.read(own).join(keys.select(F.col(key).cast("long").alias("row_key")), "row_key", "left_anti")
            left = left.where(F.col(BATCH) != ntz(batch)).select(*REJECT).unionByName(quality.rejects(judged, name, key))
            quarantine.append({**wh.store.write(left, "quarantine", f"{name}-withdrawn", seq), "table": name,
                               "batches": sorted({b for e in own for b in e["batches"]})})
    empty = spark.createDataFrame([], "table_name string, row_key bigint, change string, rows_before bigint, rows_after bigint")
    report = wh.store.read(wh.store.write(reduce(DataFrame.unionByName, reports, empty), "withdrawn", "report", seq))
    wh.publish_tables(tables, quarantine)
    wh.rebuild_marts()
    return report


def changed_keys(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose stored rows differ, with the number of their rows on both sides. Load stamps of insert-only tables don't count."""
    key = FEEDS[name].key
    columns = [c for c in before.columns if c != BATCH]
    both = (before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new"))
            .unionByName(after.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))))
    per_row = both.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return (per_row.groupBy(F.col(key).cast("long").alias("row_key"))
            .agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.count_if(F.col("old") != F.col("new")).alias("different"))
            .where("different > 0")
            .select(F.lit(name).alias("table_name"), "row_key", F.when(F.col("rows_after") == 0, "removed").otherwise("changed").alias("change"),
                    "rows_before", "rows_after"))


# ------------------------------------------------------------- overgrown histories

def repair_snapshot_histories(spark: SparkSession, feeds: Feeds, root: str, batches_per_commit: int = 92) -> DataFrame:
    """Repairs a warehouse whose histories got a version from every delivery, changed or not.

    An empty warehouse under ``root`` is first filled in that mode. Versions that repeat unchanged values
    are merged. Returns each old version's key and start with the bounds of the repaired one that holds it.
    """
    wh = Warehouse(spark, feeds, root, history_mode="every_snapshot")
    tables = ("credit_scores", *HISTORY_TABLES)
    if wh.state["last_batch"] is None:
        batches = sorted(r[0] for r in reduce(DataFrame.unionByName, [feeds[n].select(BATCH) for n in tables]).distinct().collect())
        for i in range(0, len(batches), batches_per_commit):
            wh.load_slice(batches[i:i + batches_per_commit], tables=tables)
    seq, repaired, reports = wh.state["seq"] + 1, dict(wh.state["dds"]), []
    for name in sorted(set(HISTORY_TABLES) & set(repaired)):
        spec = FEEDS[name]
        versions = wh.store.read(wh.store.write(history.repaired_versions(wh.dds(name), spec.key, list(spec.history_attrs)), "repaired", name, seq))
        reports.append(versions.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_key"), history.VALID_FROM,
                                       "repaired_from_dttm", "repaired_to_dttm"))
        kept = versions.where(F.col(history.VALID_FROM) == F.col("repaired_from_dttm"))
        repaired[name] = wh.written_history(name, kept.select(spec.key, *spec.history_attrs, history.VALID_FROM,
                                                              F.col("repaired_to_dttm").alias(history.VALID_TO)), seq)
    wh.publish_tables(repaired, wh.state["quarantine"])
    return reduce(DataFrame.unionByName, reports)
