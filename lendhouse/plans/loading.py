"""Loads: source feeds to stage, stage to the detail store, and the full refresh.

A load step takes a *slice*: one or more consecutive batches, in time order,
that no earlier commit has merged. Per table it validates the slice's rows
against the parents known so far (keys already in the detail store plus
valid parent rows of the slice up to each row's batch), writes the passing
rows as the new stage table and the rejects to the quarantine, merges the
stage rows into the detail store (insert-only or type 2) and appends audit
rows to the etl log. The whole slice is published by one commit manifest, so
a slice is loaded completely or not at all, and a restarted refresh resumes
after the last committed slice.

Merging a slice of several batches gives exactly the state that merging its
batches one by one would give, so the slice size is a throughput setting,
not a semantic one. The etl log has the same rows for any slice size too, except that
the batches of one slice share their start and end times.

A table whose load fails for any reason leaves the others alone: it keeps what it had
and its log rows say why. If even the commit of a slice fails, the log still gets a
commit of its own.
"""

from __future__ import annotations

import copy
import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendhouse.functions.columns import ntz
from lendhouse.operators import audit, history, marts, quality
from lendhouse.plans.lending import DEFAULT_AS_OF, KeptLending, Lending
from lendhouse.schemas import FEED_ORDER, FEEDS, HISTORY_TABLES, LOAD_DONE, LOAD_STATUS_SCHEMA, OPEN_END
from lendhouse.sources.feeds import Feeds, SchemaMismatch
from lendhouse.sources.store import WarehouseStore

STAGE_RESULT = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("rows_extracted", T.LongType()),
                             T.StructField("rows_loaded", T.LongType()),
                             T.StructField("rows_rejected", T.LongType()),
                             T.StructField("status", T.StringType())])
DDS_RESULT = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_extracted", T.LongType()),
                           T.StructField("rows_inserted", T.LongType()),
                           T.StructField("versions_closed", T.LongType()),
                           T.StructField("status", T.StringType())])
ETL_LOG = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("process_name", T.StringType()),
    T.StructField("source_database", T.StringType()), T.StructField("source_table", T.StringType()),
    T.StructField("target_database", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("num_rows_extracted", T.LongType()), T.StructField("num_rows_loaded", T.LongType()),
    T.StructField("num_rows_after", T.LongType()), T.StructField("load_timestamp", T.TimestampNTZType()),
    T.StructField("end_timestamp", T.TimestampNTZType()), T.StructField("load_duration", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("notes", T.StringType()), T.StructField("load_dttm", T.TimestampNTZType())])
SUMMARY = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
                        T.StructField("open_versions", T.LongType())])
REFRESH_MARTS = ("applications_monthly", "loans_monthly", "clients_monthly")
# Feeds grouped by dependency: each level's parents are all in earlier levels.
LOAD_LEVELS = (("loan_types", "credit_scores", "job_categories"), ("borrowers", "loan_products"),
               ("applications",), ("loans",))
ERROR_LIMIT = 500


class StaleSlice(ValueError):
    """A table already holds a newer batch than the one to load."""


class SliceLending(Lending):
    """Validation of a slice: parents are known from the store or from the slice itself.

    ``stored`` has the keys of each table and the batches they are known from; keys may repeat.
    """

    def __init__(self, feeds: Feeds, stored: dict[str, DataFrame]):
        super().__init__(feeds)
        self.stored = stored

    def first_valid(self, name: str) -> DataFrame:
        stored = self.stored.get(name)
        if stored is None:
            return super().first_valid(name)
        # Stored keys and the slice's rows are grouped together, in one shuffle.
        key = FEEDS[name].key
        own = self.validated(name).where("passed").select(key, F.col(quality.BATCH).alias("first_valid_dttm"))
        return (own.unionByName(stored.select(key, "first_valid_dttm")).groupBy(key)
                .agg(F.min("first_valid_dttm").alias("first_valid_dttm")))


class _SlicedFeeds(Feeds):
    """Feeds restricted to a slice of batches, each read (and checked) on first use."""

    def __init__(self, base: Feeds, batches: list[dt.datetime]):
        super().__init__({}, None)
        self._base, self._batches = base, batches

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._base[name].where(_batch_col(self._batches))
        return self._tables[name]


def _no_rows(spark: SparkSession, name: str) -> DataFrame:
    """An empty validated feed: the feed's columns plus ``reason`` and ``passed``."""
    return (spark.createDataFrame([], FEEDS[name].schema)
            .withColumn("reason", F.lit(None).cast("string")).withColumn("passed", F.lit(True)))


def _empty_state() -> dict:
    return {"seq": 0, "last_batch": None, "newest": {}, "batches_loaded": 0, "stage": {}, "stage_sizes": {}, "dds": {},
            "sizes": {}, "quarantine": [], "etl_logs": [], "load_status": [], "blocked": [], "marts": {}}


def _error_text(error: Exception | str) -> str:
    """What the log says of an error: never empty, and cut to the log's column."""
    return (str(error) or type(error).__name__)[:ERROR_LIMIT]


def _iso(b: dt.datetime) -> str:
    return b.isoformat(sep=" ")


def _batch_col(batches: list[dt.datetime]):
    return F.col("load_dttm").isin([ntz(b) for b in batches])


class Warehouse:
    """The stage, detail store, quarantine, etl log, load status table and marts of one warehouse folder.

    ``history_mode`` is how type 2 histories grow (see :func:`~lendhouse.operators.history.scd2_versions`);
    a folder should keep to one mode until its histories are repaired.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, root: str, history_mode: str = "changed_only"):
        self.spark = spark
        self.feeds = feeds
        self.history_mode = history_mode
        self.store = WarehouseStore(spark, root)
        self.state = self._committed()

    def _committed(self) -> dict:
        return _empty_state() | (self.store.latest_commit() or {})

    def _publish(self, changes: dict) -> None:
        """Commits the current state with ``changes``."""
        new = {**copy.deepcopy(self.state), **changes, "seq": self.state["seq"] + 1}
        self.store.commit(new)
        self.state = new

    # ---------------------------------------------------------------- reading
    def dds(self, name: str) -> DataFrame | None:
        """A detail table as stored; a history is its closed parts plus its open versions."""
        entry = self.state["dds"].get(name)
        if entry is None:
            return None
        if name in HISTORY_TABLES:
            return self.store.read(entry["closed"] + [entry["open"]])
        return self.store.read(entry)

    def open_versions(self, name: str) -> DataFrame | None:
        entry = self.state["dds"].get(name)
        return None if entry is None else self.store.read(entry["open"])

    def dds_table(self, name: str) -> DataFrame:
        """A detail table as published: insert-only tables without their load stamp."""
        df = self.dds(name)
        if df is None:
            spec = FEEDS[name]
            df = self.spark.createDataFrame([], spec.schema)
            if name in HISTORY_TABLES:
                df = df.select(spec.key, *spec.history_attrs, F.col("load_dttm").alias("valid_from_dttm"),
                               F.col("load_dttm").alias("valid_to_dttm"))
        return df.drop("load_dttm") if name not in HISTORY_TABLES else df

    def table(self, kind: str, name: str) -> DataFrame | None:
        entry = self.state[kind] if kind in ("quarantine", "etl_logs", "load_status") else self.state[kind].get(name)
        return self.store.read(entry)

    def valid_deliveries(self) -> dict[str, DataFrame]:
        """Per table, stored keys with the batches they are known from: one row, or one per version of a history."""
        out = {}
        for name in FEED_ORDER:
            df = self.dds(name)
            if df is not None:
                batch = "valid_from_dttm" if name in HISTORY_TABLES else "load_dttm"
                out[name] = df.select(FEEDS[name].key, F.col(batch).alias("first_valid_dttm"))
        return out

    def prior_first_valid(self) -> dict[str, DataFrame]:
        """Per table, the batch of each key's first valid delivery, as far as stored."""
        return {name: df.groupBy(FEEDS[name].key).agg(F.min("first_valid_dttm").alias("first_valid_dttm"))
                if name in HISTORY_TABLES else df for name, df in self.valid_deliveries().items()}

    # ----------------------------------------------------------- load status
    @property
    def load_status(self) -> DataFrame:
        """The stored load status table: the source's reports and one row per table and loaded batch."""
        stored = self.table("load_status", None)
        return self.spark.createDataFrame([], LOAD_STATUS_SCHEMA) if stored is None else stored

    def take_load_status(self) -> None:
        """Appends what the source reports and the stored table lacks."""
        new = self.feeds.load_status.subtract(self.load_status)
        if self.state["load_status"] and new.isEmpty():
            return
        entry = self.store.write(new, "load_status", "load_status", self.state["seq"] + 1)
        self._publish({"load_status": self.state["load_status"] + [entry]})

    def log_blocked(self, blocked: dict[dt.datetime, list[str]]) -> None:
        """Logs, once for each batch, that its own day's sources were not ready and which tables block it."""
        new = {b: tables for b, tables in sorted(blocked.items()) if _iso(b) not in self.state["blocked"]}
        if not new:
            return
        now = dt.datetime.now()
        rows = [(0, "check_source_ready", "source", "data_load_status", None, None, None, None, None, now, now, Decimal("0.00"),
                 "FAILED", "source not ready: " + ", ".join(tables), None, b) for b, tables in new.items()]
        entry = self._write_logs(rows, self.state["seq"] + 1)
        self._publish({"etl_logs": self.state["etl_logs"] + [entry], "blocked": self.state["blocked"] + [_iso(b) for b in new]})

    # --------------------------------------------------------------- loading
    def load_slice(self, batches: list[dt.datetime], lend: Lending | None = None, merge: bool = True,
                   tables: tuple[str, ...] = FEED_ORDER) -> tuple[list[tuple], list[tuple]]:
        """Stages and (optionally) merges one slice of ``tables``; commits it. Returns result rows.

        ``lend`` decides which parents are known; by default they come from the
        committed store and the slice. A table that already holds a newer batch
        refuses the slice: it stays as it is and reports FAILED. So does a table
        whose load stops with an error. Batches in which a key has two different
        rows, or in which every row is rejected, fail for their table alone.
        Loading a slice again replaces its rejects and adds nothing to the detail store.
        """
        batches = sorted(batches)
        if lend is None:
            lend = SliceLending(_SlicedFeeds(self.feeds, batches), self.valid_deliveries())
        persisted: list[DataFrame] = []
        try:
            return self._load_slice(batches, lend, merge, tables, persisted)
        except Exception as error:
            try:
                self._log_failed_slice(batches, merge, tables, error)
            except Exception as log_error:
                raise ExceptionGroup("a load and the log of its failure both failed", [error, log_error]) from None
            raise
        finally:
            for v in persisted:
                v.unpersist()

    def _load_slice(self, batches, lend, merge, tables, persisted) -> tuple[list[tuple], list[tuple]]:
        seq = self.state["seq"] + 1
        new = copy.deepcopy(self.state)
        stage_rows, dds_rows, log_rows, delivered_rows = [], [], [], []

        def failed(layer: str, name: str, error: Exception, clock: float) -> list[tuple]:
            held = self.state["stage_sizes" if layer == "stage" else "sizes"].get(name, 0)
            return [self._log(layer, name, b, 0, 0, "FAILED", _error_text(error), None, clock, after=held) for b in batches]

        def merge_table(name: str, passing: DataFrame, counts: dict):
            clock, updates, logs = time.time(), {}, []
            try:
                return self._merge(name, passing, counts, updates, seq, logs), logs, updates
            except Exception as e:
                return [(name, 0, 0, 0, "FAILED")], failed("dds", name, e, clock), {}

        def stage_table(name: str):
            clock, updates = time.time(), {}
            try:
                passing, counts, stage_row, logs = self._stage(name, batches, lend, merge, seq, updates, persisted)
            except Exception as e:  # any error fails this table alone
                # Its children validate against the parents already stored.
                lend._validated[name] = _no_rows(self.spark, name)
                if merge:
                    dds_rows.append((name, 0, 0, 0, "FAILED"))
                return (name, 0, 0, 0, "FAILED"), [r for x in layers for r in failed(x, name, e, clock)], {}, []
            if merge:
                merges.append(merging.submit(merge_table, name, passing, counts))
            return stage_row, logs, updates, [(name, b, LOAD_DONE, n) for b, (n, _) in counts.items() if n]

        def take(updates: dict) -> None:
            for (kind, name), entry in updates.items():
                if kind == "quarantine":
                    new["quarantine"] = [e for e in new["quarantine"] if e["table"] != name] + entry
                elif kind == "dds_part":
                    new["dds"][name] = list(new["dds"].get(name, [])) + [entry]
                else:
                    new[kind][name] = entry

        # Tables of one level depend only on earlier levels, so a level is staged concurrently. Children
        # need their parents' staged rows, not the merged tables: merges go on beside the next levels.
        layers, merges = (("stage", "dds") if merge else ("stage",)), []
        with ThreadPoolExecutor(max_workers=len(FEED_ORDER)) as merging:
            for level in LOAD_LEVELS:
                with ThreadPoolExecutor(max_workers=len(level)) as pool:
                    results = list(pool.map(stage_table, [n for n in level if n in tables]))
                for stage_row, logs, updates, delivered in results:
                    stage_rows.append(stage_row)
                    log_rows += logs
                    delivered_rows += delivered
                    take(updates)
        for merged_rows, logs, updates in (m.result() for m in merges):
            dds_rows += merged_rows
            log_rows += logs
            take(updates)
        order = {n: i for i, n in enumerate(FEED_ORDER)}
        stage_rows.sort(key=lambda r: order[r[0]])
        dds_rows.sort(key=lambda r: order[r[0]])
        new["etl_logs"].append(self._write_logs(log_rows, seq))
        if delivered_rows:
            done = self.spark.createDataFrame(delivered_rows, LOAD_STATUS_SCHEMA).subtract(self.load_status)
            new["load_status"].append(self.store.write(done, "load_status", "load_status", seq))
        new["seq"] = seq
        if merge:
            new["last_batch"] = max(_iso(batches[-1]), self.state["last_batch"] or "")
            new["batches_loaded"] = self.state["batches_loaded"] + len(batches)
        self.store.commit(new)
        self.state = new
        return stage_rows, dds_rows

    def _stage(self, name, batches, lend, merge, seq, updates, persisted):
        """Validates and stages a table's part of a slice: its passing rows, counts by batch, result row and log rows."""
        spec, clock = FEEDS[name], time.time()
        newest = self.state["newest"].get(name)
        if merge and newest is not None and _iso(batches[0]) < newest:
            raise StaleSlice(f"{name} already holds the batch of {newest}")
        v = lend.validated(name).where(_batch_col(batches)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(v)
        repeated = (F.col("n") > 1) & F.col(spec.key).isNotNull()
        grouped = {r[0]: r[1:] for r in v.groupBy("load_dttm", spec.key)
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("passed").alias("ok")).groupBy("load_dttm")
                   .agg(F.sum("n"), F.sum("ok"), F.count_if(repeated), F.min(F.when(repeated, F.col(spec.key)))).collect()}
        counts, errors, unfit = {}, {}, []
        for b in batches:
            n, ok, keys, example = grouped.get(b, (0, 0, 0, None))
            if keys:
                errors[b] = f"{keys} keys have different rows in this batch, the smallest is {example}"
                unfit.append(b)
            elif n and not ok:
                errors[b] = f"all {n} rows were rejected"
            counts[b] = (n, 0 if keys else ok)
        if unfit:
            v = v.where(~_batch_col(unfit))
        if isinstance(lend, SliceLending):
            # Children of this table validate against the persisted rows.
            lend._validated[name] = v
        # Stage holds one batch: the newest that did not fail. With none, the previous stage table stays.
        fine = [b for b in batches if b not in errors]
        passing = v.where("passed").select(*spec.columns)
        if fine:
            updates["stage", name] = self.store.write(passing.where(_batch_col(fine[-1:])), "stage", name, seq)
        notes = {}
        updates["quarantine", name] = self._other_rejects(name, batches, seq)
        extracted, loaded = (sum(c[i] for c in counts.values()) for i in (0, 1))
        if extracted > loaded:
            q_entry = self.store.write(quality.rejects(v, name, spec.key), "quarantine", name, seq)
            updates["quarantine", name].append({**q_entry, "table": name, "batches": [_iso(b) for b in batches]})
            notes = {r["load_dttm"]: r["notes"] for r in
                     quality.join_notes(quality.reject_notes(self.store.read(q_entry))).collect()}
        held, logs = self.state["stage_sizes"].get(name, 0), []
        for b, (n, ok) in counts.items():
            held = held if b in errors else ok
            logs.append(self._log("stage", name, b, n, ok, "FAILED" if b in errors else "SUCCESS", errors.get(b),
                                  notes.get(b), clock, after=held))
        updates["stage_sizes", name] = held
        status = "FAILED" if extracted and not loaded else "SUCCESS"
        return passing, counts, (name, extracted, loaded, extracted - loaded, status), logs

    def _log_failed_slice(self, batches, merge, tables, error) -> None:
        """Commits one failed log row per layer, table and batch on top of the newest committed state."""
        self.state, clock = self._committed(), time.time()
        rows = [self._log(layer, name, b, 0, 0, "FAILED", _error_text(error), None, clock,
                          after=self.state["stage_sizes" if layer == "stage" else "sizes"].get(name, 0))
                for layer in (("stage", "dds") if merge else ("stage",)) for name in tables for b in batches]
        self._publish({"etl_logs": self.state["etl_logs"] + [self._write_logs(rows, self.state["seq"] + 1)]})

    def _other_rejects(self, name: str, batches: list[dt.datetime], seq: int) -> list[dict]:
        """The table's stored rejects of all batches but these."""
        loaded, kept = {_iso(b) for b in batches}, []
        for i, entry in enumerate(e for e in self.state["quarantine"] if e["table"] == name):
            rest = [b for b in entry["batches"] if b not in loaded]
            if len(rest) == len(entry["batches"]):
                kept.append(entry)
            elif rest:
                others = self.store.read(entry).where(~_batch_col(batches))
                kept.append({**self.store.write(others, "quarantine", f"{name}-{i}", seq), "table": name, "batches": rest})
        return kept

    def _merge(self, name, staged, counts, updates, seq, log_rows) -> list[tuple]:
        spec = FEEDS[name]
        key, clock = spec.key, time.time()
        if name in HISTORY_TABLES:
            # Only open versions take part in a merge; closed versions never change
            # again, so newly closed ones are appended as a part and the open set
            # is rewritten.
            before = self.open_versions(name)
            merged, _ = history.merge_scd2(before, staged, key, list(spec.history_attrs), self.history_mode)
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            is_open = F.col("valid_to_dttm") == ntz(OPEN_END)
            try:
                closed_entry = self.store.write(merged.where(~is_open), "dds", f"{name}/closed", seq)
                open_entry = self.store.write(merged.where(is_open), "dds", f"{name}/open", seq)
            finally:
                merged.unpersist()
            per_batch = lambda df, column: dict(df.where(F.col(column).isin([ntz(b) for b in counts])).groupBy(column).count().collect())
            opened = per_batch(self.store.read([closed_entry, open_entry]), "valid_from_dttm")
            closed = per_batch(self.store.read(closed_entry), "valid_to_dttm")
            # Versions that an earlier load of the same batch opened are not new.
            for b, n in (per_batch(before, "valid_from_dttm") if before is not None else {}).items():
                opened[b] = opened.get(b, 0) - n
            previous = self.state["dds"].get(name) or {"closed": []}
            updates["dds", name] = {"closed": list(previous["closed"]) + [closed_entry], "open": open_entry}
        else:
            added = history.merge_insert_only(self.dds(name), staged, key, spec.columns)
            entry = self.store.write(added, "dds", name, seq)
            opened = dict(self.store.read(entry).groupBy("load_dttm").count().collect())
            updates["dds_part", name] = entry
            closed = {}
        size, rows = int(self.state["sizes"].get(name, 0)), []
        for b, (_, ok) in sorted(counts.items()):
            size += opened.get(b, 0)
            rows.append((name, ok, opened.get(b, 0), closed.get(b, 0), "SUCCESS"))
            log_rows.append(self._log("dds", name, b, ok, opened.get(b, 0), "SUCCESS", None, None, clock, after=size))
        updates["sizes", name] = size
        delivered = [_iso(b) for b, (n, _) in sorted(counts.items()) if n]
        if delivered:
            updates["newest", name] = delivered[-1]
        return rows

    @staticmethod
    def _log(layer, name, batch, extracted, loaded, status, error, notes, clock, after):
        """One log row; ``clock`` is when the load began, and it ends now. ``after`` is the target table's size then."""
        if layer == "stage":
            process, src_db, dst_db = f"Load {name}", "source", "stage"
        else:
            process, src_db, dst_db = f"load_{name}", "stage", "dds"
        started, ended = dt.datetime.fromtimestamp(clock), dt.datetime.now()
        return (0, process, src_db, name, dst_db, name, extracted, loaded, after, started, ended,
                Decimal(str(round((ended - started).total_seconds(), 2))), status, error, notes, batch)

    def _write_logs(self, rows: list[tuple], seq: int) -> dict:
        frame = self.spark.createDataFrame(rows, ETL_LOG).withColumn(
            "log_id", F.xxhash64("process_name", "load_timestamp", "load_dttm"))
        return self.store.write(frame, "etl_logs", "etl_logs", seq)

    # ------------------------------------------------------------ corrections
    def written_history(self, name: str, versions: DataFrame, seq: int) -> dict:
        """Writes a whole type 2 history and returns its manifest entry."""
        is_open = F.col("valid_to_dttm") == ntz(OPEN_END)
        return {"closed": [self.store.write(versions.where(~is_open), "dds", f"{name}/closed", seq)],
                "open": self.store.write(versions.where(is_open), "dds", f"{name}/open", seq)}

    def replaced_keys(self, name: str, keys: DataFrame, rows: DataFrame, seq: int) -> dict | list[dict]:
        """Writes a detail table with ``rows`` in place of what it holds of ``keys``; returns its manifest entry."""
        stored = self.dds(name)
        whole = stored.join(keys, FEEDS[name].key, "left_anti").unionByName(rows.select(*stored.columns))
        return self.written_history(name, whole, seq) if name in HISTORY_TABLES else [self.store.write(whole, "dds", name, seq)]

    def publish_tables(self, tables: dict, quarantine: list[dict]) -> None:
        """Commits corrected detail tables and the quarantine that goes with them."""
        changed = {n: e for n, e in tables.items() if e != self.state["dds"].get(n)}
        sizes = {n: self.store.read(e["closed"] + [e["open"]] if n in HISTORY_TABLES else e).count() for n, e in changed.items()}
        self._publish({"dds": tables, "quarantine": quarantine, "sizes": self.state["sizes"] | sizes})

    # ------------------------------------------------------------------ marts
    def rebuild_marts(self, as_of=DEFAULT_AS_OF) -> None:
        """Replaces the three monthly marts, computed from the committed detail store."""
        frames = monthly_marts({n: self.dds_table(n) for n in FEED_ORDER}, as_of)
        seq = self.state["seq"] + 1
        new = copy.deepcopy(self.state)
        for name, df in frames.items():
            new["marts"][name] = self.store.write(df, "marts", name, seq)
        new["seq"] = seq
        self.store.commit(new)
        self.state = new

    def summary(self) -> DataFrame:
        """Row count and open versions of each committed detail table."""
        parts = []
        for name in FEED_ORDER:
            df = self.dds_table(name)
            opened = (F.count_if(F.col("valid_to_dttm") == ntz(OPEN_END)) if name in HISTORY_TABLES
                      else F.count(F.lit(1)))
            parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"),
                                opened.cast("long").alias("open_versions")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def monthly_marts(d: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The three monthly marts over a set of detail tables."""
    profile = marts.client_profile(history.versions_as_of(d["borrowers"], as_of), history.versions_as_of(d["job_categories"], as_of),
                                   d["credit_scores"], d["applications"], as_of)
    return {
        "applications_monthly": marts.applications_monthly(d["applications"], d["loan_products"]),
        "loans_monthly": marts.loans_monthly(d["loans"], d["applications"], d["loan_products"], d["loan_types"]),
        "clients_monthly": marts.clients_monthly(marts.client_month_activity(d["applications"]), profile),
    }


# ------------------------------------------------------------------- planning

def feed_batches(feeds: Feeds) -> list[dt.datetime]:
    """Distinct batch stamps over the seven feeds, in time order (one per delivery day)."""
    parts = []
    for name in FEED_ORDER:
        with suppress(SchemaMismatch, PySparkException):  # the load reports it for its table
            parts.append(feeds[name].select("load_dttm"))
    if not parts:
        return []
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return sorted(r[0] for r in df.distinct().collect())


def ready_days(spark: SparkSession, source: Feeds | Warehouse, days: list[dt.date]) -> dict[dt.date, tuple[bool, list[str]]]:
    """Gate decisions for the given days (one small row per day) by the load status table of ``source``."""
    if not days:
        return {}
    d = spark.createDataFrame([(x,) for x in sorted(set(days))], "day date")
    return {r["day"]: (r["ready"], list(r["blocking_tables"]))
            for r in audit.source_ready_gate(source.load_status, d).collect()}


def loadable_batches(spark: SparkSession, source: Feeds | Warehouse, batches: list[dt.datetime]) -> list[dt.datetime]:
    """Batches a refresh loads: a blocked day's batch waits for the next ready day's batch."""
    gate = ready_days(spark, source, [b.date() for b in batches])
    return _up_to_last_ready(batches, gate)


def _up_to_last_ready(batches, gate) -> list[dt.datetime]:
    ready = [b for b in batches if gate[b.date()][0]]
    return [b for b in batches if ready and b <= ready[-1]]


def warehouse_refresh(spark: SparkSession, feeds: Feeds, root: str, batches_per_commit: int = 92,
                      max_commits: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs every loadable batch in time order through stage and detail store, then the marts.

    Progress is the newest commit in ``root``: a restarted refresh continues
    after the last committed batch. ``max_commits`` stops after that many load
    commits without rebuilding the marts, as an interrupted run would.
    """
    wh = Warehouse(spark, feeds, root)
    wh.take_load_status()
    delivered = feed_batches(feeds)
    gate = ready_days(spark, wh, [b.date() for b in delivered])
    wh.log_blocked({b: gate[b.date()][1] for b in delivered if not gate[b.date()][0]})
    batches = _up_to_last_ready(delivered, gate)
    last = wh.state["last_batch"]
    pending = [b for b in batches if last is None or _iso(b) > last]
    commits = 0
    for i in range(0, len(pending), batches_per_commit):
        if max_commits is not None and commits >= max_commits:
            return wh.summary()
        wh.load_slice(pending[i:i + batches_per_commit])
        commits += 1
    wh.rebuild_marts(as_of)
    return wh.summary()


def stage_load_day(spark: SparkSession, feeds: Feeds, root: str, batch: dt.datetime) -> DataFrame:
    """Loads batch ``batch`` into stage: gate, validate parents first, stamp, replace, quarantine, log.

    Parents are known from every valid delivery up to ``batch``. When the gate
    blocks the batch's day, only that is logged and the result is empty.
    """
    wh = Warehouse(spark, feeds, root)
    wh.take_load_status()
    ready, blocking = ready_days(spark, wh, [batch.date()])[batch.date()]
    if not ready:
        wh.log_blocked({batch: blocking})
        return spark.createDataFrame([], STAGE_RESULT)
    stage_rows, _ = wh.load_slice([batch], lend=Lending(feeds.up_to(batch)), merge=False)
    return spark.createDataFrame(stage_rows, STAGE_RESULT)


def dds_load_day(spark: SparkSession, feeds: Feeds, root: str, batch: dt.datetime) -> DataFrame:
    """Merges batch ``batch`` into a detail store holding every earlier batch.

    The earlier state is built set-wise from the batches before ``batch`` and
    committed first; the batch is then staged and merged incrementally.
    """
    wh = Warehouse(spark, feeds, root)
    if wh.state["last_batch"] is None:
        earlier = [b for b in feed_batches(feeds) if b < batch]
        if earlier:
            seed_store(wh, feeds, earlier[-1])
    _, dds_rows = wh.load_slice([batch])
    per_table = {r[0]: r for r in dds_rows}
    rows = [per_table.get(n, (n, 0, 0, 0, "SUCCESS")) for n in FEED_ORDER]
    return spark.createDataFrame(rows, DDS_RESULT)


def seed_store(wh: Warehouse, feeds: Feeds, through: dt.datetime, quarantine: bool = False, lend: KeptLending | None = None) -> None:
    """Commits the detail store, and with ``quarantine`` the rejects, as loading every batch up to ``through`` would leave them.

    ``lend`` may bring the judged rows of these batches along.
    """
    lend = lend or KeptLending(feeds.up_to(through), wh.store, FEED_ORDER)
    seq = wh.state["seq"] + 1
    new = copy.deepcopy(wh.state)  # stage tables, rejects and logs of earlier stage loads stay

    def seed_table(name: str) -> tuple[str, object, int]:
        spec = FEEDS[name]
        v = lend.validated(name)
        newest = v.agg(F.max("load_dttm")).first()[0]
        if newest is not None:
            new["newest"][name] = _iso(newest)
        if quarantine:
            batches = sorted(_iso(r[0]) for r in v.select("load_dttm").distinct().collect())
            rejected = wh.store.write(quality.rejects(v, name, spec.key), "quarantine", name, seq)
            new["quarantine"] = [e for e in new["quarantine"] if e["table"] != name] + [{**rejected, "table": name, "batches": batches}]
        if name in HISTORY_TABLES:
            hist = lend.kept(lend.scd2(name), "versions", name)
            is_open = F.col("valid_to_dttm") == ntz(OPEN_END)
            closed = wh.store.write(hist.where(~is_open), "dds", f"{name}/closed", seq, metrics=[F.count(F.lit(1))])
            opened = wh.store.write(hist.where(is_open), "dds", f"{name}/open", seq, metrics=[F.count(F.lit(1))])
            size = int(closed.pop("metrics")[0]) + int(opened.pop("metrics")[0])
            return name, {"closed": [closed], "open": opened}, size
        df = history.first_delivery(lend.passing(name), spec.key, spec.columns)
        entry = wh.store.write(df, "dds", name, seq, metrics=[F.count(F.lit(1))])
        return name, [entry], int(entry.pop("metrics")[0])

    for level in LOAD_LEVELS:
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            for name, entry, size in pool.map(seed_table, level):
                new["dds"][name] = entry
                new["sizes"][name] = size
    new["seq"] = seq
    new["last_batch"] = _iso(through)
    wh.store.commit(new)
    wh.state = new
