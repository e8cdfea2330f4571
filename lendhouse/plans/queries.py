"""Query entry points: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet file per feed (``borrowers.parquet``
and so on). Every function reads the whole feeds and derives what it needs
through :class:`~lendhouse.plans.lending.Lending`; nothing is materialised
on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.columns import ntz
from lendhouse.operators import analytics, audit, history, marts, quality
from lendhouse.plans.lending import DEFAULT_AS_OF, PARENT_LINKS, KeptLending, Lending
from lendhouse.schemas import FEED_ORDER, FEEDS, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds

YEAR_START, YEAR_END = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
AS_OF_MIDYEAR = dt.datetime(2024, 7, 1)


def _l(spark: SparkSession, root: str) -> Lending:
    return Lending.read(spark, root)


def _kept(spark: SparkSession, root: str, name: str) -> KeptLending:
    """Tables written once to a fresh folder under the shared checkpoint folder, for queries that use them several times."""
    from lendhouse.sources.store import WarehouseStore, shared_work_dir

    return KeptLending(Feeds.read(spark, root), WarehouseStore(spark, shared_work_dir(spark, name)))


# ------------------------------------------------------------------ validation

def validate_loan_types(spark, root): return _l(spark, root).report("loan_types")
def validate_job_categories(spark, root): return _l(spark, root).report("job_categories")
def validate_credit_scores(spark, root): return _l(spark, root).report("credit_scores")
def validate_borrowers(spark, root): return _l(spark, root).report("borrowers")
def validate_loan_products(spark, root): return _l(spark, root).report("loan_products")
def validate_applications(spark, root): return _l(spark, root).report("applications")
def validate_loans(spark, root): return _l(spark, root).report("loans")


def stage_rejects_quarantine(spark, root):
    """Every rejected distinct row of every feed with its first failing rule."""
    return _l(spark, root).quarantine()


def reject_notes(spark, root):
    """Per feed and batch, the ten rejects with the smallest keys, as audit notes."""
    return quality.reject_notes(_l(spark, root).quarantine())


def all_rejected_batches(spark, root):
    """Feed batches with rows of which none is valid: their stage loads fail."""
    lend = _l(spark, root)
    parts = []
    for name in FEED_ORDER:
        v = lend.validated(name).distinct()
        parts.append(v.groupBy("load_dttm").agg(
            F.count(F.lit(1)).cast("long").alias("rows_extracted"),
            F.count_if("passed").alias("__ok"),
            F.mode("reason", deterministic=True).alias("first_reason"))
            .where(F.col("__ok") == 0)
            .select(F.lit(name).alias("table_name"), "load_dttm", "rows_extracted", "first_reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascaded_rejects(spark, root):
    """Rejects for an unknown parent that does exist in its feed (rejected or late)."""
    lend = _l(spark, root)
    parts = []
    for child, links in PARENT_LINKS.items():
        v = lend.validated(child).distinct()
        for code, fk, parent in links:
            keys = lend.feeds[parent].select(F.col(FEEDS[parent].key).alias(fk)).distinct() \
                .withColumn("__in", F.lit(True))
            per_value = v.where(F.col("reason") == code).groupBy(fk).agg(F.count(F.lit(1)).alias("__n"))
            df = per_value.join(keys, fk, "left")
            parts.append(df.groupBy().agg(
                F.sum(F.when(F.col("__in"), F.col("__n")).otherwise(0)).cast("long").alias("cascaded"),
                F.sum(F.when(F.col("__in"), 0).otherwise(F.col("__n"))).cast("long").alias("orphaned"),
                F.count(F.lit(1)).alias("__groups"))
                .where(F.col("__groups") > 0)
                .select(F.lit(child).alias("table_name"), F.lit(code).alias("reason"), "cascaded", "orphaned"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(spark, root):
    """Keys carrying two different rows within one batch of a feed."""
    feeds = Feeds.read(spark, root)
    parts = []
    for name in FEED_ORDER:
        key = FEEDS[name].key
        d = quality.check_unique(feeds[name].distinct(), [key, "load_dttm"])
        parts.append(d.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                              "load_dttm", F.col("distinct_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark, root):
    """Orphan rows and keys per foreign key, against every key of the parent feed."""
    feeds = Feeds.read(spark, root)
    parts = []
    for child, links in PARENT_LINKS.items():
        for _code, fk, parent in links:
            c = quality.orphan_counts(feeds[child].distinct(), fk, feeds[parent], FEEDS[parent].key)
            parts.append(c.select(F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
                                  F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lending_constraints() -> list[audit.Constraint]:
    """Declared constraints of the source schema."""
    out = []
    optional = {("borrowers", "phone"), ("data_load_status", "recordcount")}
    cols = {n: FEEDS[n].columns for n in FEED_ORDER}
    cols["data_load_status"] = ["tablename", "loaddate", "status", "recordcount"]
    for table, names in cols.items():
        out += [audit.not_null(table, c) for c in names if (table, c) not in optional]
    for table, c in [("loan_types", "typename"), ("job_categories", "categoryname"),
                     ("borrowers", "fullname"), ("borrowers", "email"),
                     ("loan_products", "productname"), ("data_load_status", "tablename")]:
        out.append(audit.max_length(table, c, 100))
    for table, c in [("borrowers", "phone"), ("applications", "status"), ("loans", "status"),
                     ("data_load_status", "status")]:
        out.append(audit.max_length(table, c, 20))
    out.append(audit.value_check("credit_scores", "score", F.col("score").between(300, 850)))
    return out


def check_columns(spark, root, folder=None):
    """Distinct rows breaking each declared column constraint of the source schema."""
    feeds = Feeds.read(spark, root)
    tables = dict(feeds.tables)
    tables["data_load_status"] = feeds.load_status
    from lendhouse.sources.store import shared_work_dir

    path = f"{folder or shared_work_dir(spark, 'check_columns')}/report"
    audit.check_columns(tables, lending_constraints()).write.parquet(path)
    return spark.read.parquet(path)


def check_unique_emails(spark, root):
    return analytics.check_unique_emails(Feeds.read(spark, root)["borrowers"])


def first_seen_emails(spark, root):
    return analytics.first_seen_emails(Feeds.read(spark, root)["borrowers"])


# ------------------------------------------------------------------- stores

def dds_loan_types(spark, root): return _l(spark, root).dds("loan_types")
def dds_credit_scores(spark, root): return _l(spark, root).dds("credit_scores")
def dds_loan_products(spark, root): return _l(spark, root).dds("loan_products")
def dds_applications(spark, root): return _l(spark, root).dds("applications")
def dds_loans(spark, root): return _l(spark, root).dds("loans")
def scd2_job_categories(spark, root): return _l(spark, root).scd2("job_categories")
def scd2_borrowers(spark, root): return _l(spark, root).scd2("borrowers")


def scd2_job_categories_every_snapshot(spark, root):
    return _l(spark, root).scd2("job_categories", "every_snapshot")


def scd2_borrowers_every_snapshot(spark, root):
    return _l(spark, root).scd2("borrowers", "every_snapshot")


def scd2_borrower_changes(spark, root):
    lend = _l(spark, root)
    spec = FEEDS["borrowers"]
    return history.scd2_changed_attributes(lend.passing("borrowers"), spec.key, list(spec.history_attrs))


def borrower_changes_monthly(spark, root):
    return analytics.borrower_changes_monthly(scd2_borrower_changes(spark, root))


def borrowers_as_of(spark, root, as_of=AS_OF_MIDYEAR):
    return _l(spark, root).borrowers_as_of(as_of).drop("valid_to_dttm")


def open_version_inflation(spark, root):
    return analytics.open_version_inflation(_l(spark, root).scd2("borrowers", "every_snapshot"))


def borrowers_source_snapshot(spark, root, batch=None):
    """Each client's latest delivered row at batch ``batch`` (default: the last batch)."""
    b = Feeds.read(spark, root)["borrowers"]
    if batch is not None:
        b = b.where(F.col("load_dttm") <= ntz(batch))
    return analytics.latest_rows(b, "clientid")


def _latest(spark, root, name):
    return _l(spark, root).latest(name)


def loans_latest_status(spark, root): return _latest(spark, root, "loans")


def applications_latest_status(spark, root):
    return _latest(spark, root, "applications")


def loan_products_latest(spark, root):
    lend = _l(spark, root)
    latest = lend.latest("loan_products").drop("first_load_dttm", "last_load_dttm")
    return latest.join(analytics.rate_changes(lend.passing("loan_products")), "loanproductid", "left") \
        .select("loanproductid", "productname", "loantypeid", "interestrate",
                F.coalesce("rate_changes", F.lit(0)).cast("long").alias("rate_changes"))


# ------------------------------------------------------------------- marts

def applications_monthly(spark, root):
    lend = _l(spark, root)
    return marts.applications_monthly(lend.dds("applications"), lend.dds("loan_products"))


def loans_monthly(spark, root):
    lend = _l(spark, root)
    return marts.loans_monthly(lend.dds("loans"), lend.dds("applications"), lend.dds("loan_products"),
                               lend.dds("loan_types"))


def _profile(lend: Lending, as_of):
    return marts.client_profile(lend.borrowers_as_of(as_of), lend.jobs_as_of(as_of),
                                lend.dds("credit_scores"), lend.dds("applications"), as_of)


def client_profile(spark, root, as_of=DEFAULT_AS_OF):
    return _profile(_l(spark, root), as_of)


def client_month_activity(spark, root):
    return marts.client_month_activity(_l(spark, root).dds("applications"))


def clients_monthly(spark, root, as_of=DEFAULT_AS_OF):
    lend = _l(spark, root)
    return marts.clients_monthly(marts.client_month_activity(lend.dds("applications")), _profile(lend, as_of))


def borrower_age_bands(spark, root, as_of=DEFAULT_AS_OF):
    return analytics.borrower_age_bands(_profile(_l(spark, root), as_of))


def applications_monthly_by_loan_type(spark, root):
    lend = _l(spark, root)
    return analytics.applications_monthly_by_loan_type(lend.dds("applications"), lend.dds("loan_products"),
                                                       lend.dds("loan_types"))


# --------------------------------------------------------------- analytics

def applications_with_borrower_as_of(spark, root):
    lend = _l(spark, root)
    return analytics.applications_with_borrower_as_of(lend.dds("applications"), lend.scd2_borrowers)


def approval_by_score_band(spark, root):
    lend = _l(spark, root)
    apps = lend.dds("applications")
    wb = analytics.applications_with_borrower_as_of(apps, lend.scd2_borrowers)
    return analytics.approval_by_score_band(wb, apps, lend.dds("credit_scores"))


def loan_performance_by_score_band(spark, root):
    lend = _l(spark, root)
    wb = analytics.applications_with_borrower_as_of(lend.dds("applications"), lend.scd2_borrowers)
    return analytics.loan_performance_by_score_band(lend.latest("loans"), wb, lend.dds("credit_scores"))


def top_products_monthly(spark, root):
    lend = _l(spark, root)
    return analytics.top_products_monthly(lend.dds("applications"), lend.dds("loan_products"))


def top_clients_by_applications(spark, root):
    return analytics.top_clients_by_applications(_l(spark, root).dds("applications"))


def first_application_cohorts(spark, root):
    return analytics.first_application_cohorts(_l(spark, root).dds("applications"))


def cohort_retention(spark, root):
    return analytics.cohort_retention(_l(spark, root).dds("applications"))


def processing_time_quantiles(spark, root):
    return analytics.processing_time_quantiles(_l(spark, root).dds("applications"))


def unique_clients_approx_monthly(spark, root):
    return analytics.unique_clients_approx_monthly(_l(spark, root).dds("applications"))


def requested_amount_quantiles_by_type(spark, root):
    lend = _l(spark, root)
    return analytics.requested_amount_quantiles_by_type(lend.dds("applications"), lend.dds("loan_products"),
                                                        lend.dds("loan_types"))


def decision_latency_monthly(spark, root):
    return analytics.decision_latency_monthly(Feeds.read(spark, root)["applications"])


def application_arrival_lag(spark, root):
    return analytics.application_arrival_lag(Feeds.read(spark, root)["applications"])


def application_status_transitions(spark, root):
    return analytics.status_transitions(Feeds.read(spark, root)["applications"], "applicationid", "applications")


def loan_status_transitions(spark, root):
    return analytics.status_transitions(Feeds.read(spark, root)["loans"], "loanid", "loans")


def repeat_applications_30d(spark, root):
    return analytics.repeat_applications_30d(_l(spark, root).dds("applications"))


def loans_on_unapproved_applications(spark, root):
    lend = _l(spark, root)
    return analytics.loans_on_unapproved_applications(lend.dds("loans"), lend.dds("applications"))


def multiple_loans_per_application(spark, root):
    return analytics.multiple_loans_per_application(_l(spark, root).dds("loans"))


def outstanding_portfolio_daily(spark, root):
    return analytics.outstanding_portfolio_daily(_l(spark, root).dds("loans"), YEAR_START, YEAR_END)


def stale_loan_statuses(spark, root):
    """Loans the insert-only history shows with an outdated status, per status pair."""
    lend = _l(spark, root)
    return analytics.stale_loan_statuses(lend.dds("loans"), lend.latest("loans"))


def loan_vintage_status(spark, root):
    return analytics.loan_vintage_status(_l(spark, root).latest("loans"))


# -------------------------------------------------------- load accounting

def source_load_status(spark, root):
    return audit.source_load_status(Feeds.read(spark, root).tables)


def load_status_reconciliation(spark, root):
    feeds = Feeds.read(spark, root)
    return audit.load_status_reconciliation(feeds.load_status, feeds.tables)


def source_ready_gate(spark, root, first_day=YEAR_START, last_day=YEAR_END):
    feeds = Feeds.read(spark, root)
    return audit.source_ready_gate(feeds.load_status, audit.calendar(first_day, last_day, spark))


def stage_audit(spark, root):
    """One stage audit row per feed and batch: extracted, loaded, status, notes."""
    lend = _l(spark, root)
    notes = quality.join_notes(quality.reject_notes(lend.quarantine()))
    parts = []
    for name in FEED_ORDER:
        v = lend.validated(name).distinct()
        parts.append(v.groupBy("load_dttm").agg(
            F.count(F.lit(1)).cast("long").alias("num_rows_extracted"),
            F.count_if("passed").cast("long").alias("num_rows_loaded"))
            .select(F.lit(name).alias("table_name"), "*"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    df = counts.join(notes, ["table_name", "load_dttm"], "left")
    failed = (F.col("num_rows_extracted") > 0) & (F.col("num_rows_loaded") == 0)
    return df.select(F.concat(F.lit("Load "), F.col("table_name")).alias("process_name"),
                     F.col("table_name").alias("source_table"), F.col("table_name").alias("target_table"),
                     "load_dttm", "num_rows_extracted", "num_rows_loaded",
                     F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"), "notes")


def dds_audit(spark, root):
    """One detail-store audit row per table and batch: staged rows and rows inserted."""
    lend = _l(spark, root)
    parts = []
    for name in FEED_ORDER:
        batches = lend.feeds[name].select("load_dttm").distinct()
        staged = lend.passing(name).distinct().groupBy("load_dttm").agg(
            F.count(F.lit(1)).cast("long").alias("num_rows_extracted"))
        if name in HISTORY_TABLES:
            opened = lend.scd2(name).groupBy(F.col("valid_from_dttm").alias("load_dttm"))
        else:
            opened = lend.first_valid(name).groupBy(F.col("first_valid_dttm").alias("load_dttm"))
        opened = opened.agg(F.count(F.lit(1)).cast("long").alias("num_rows_loaded"))
        df = batches.join(staged, "load_dttm", "left").join(opened, "load_dttm", "left")
        parts.append(df.select(
            F.lit(f"load_{name}").alias("process_name"), F.lit(name).alias("target_table"), "load_dttm",
            F.coalesce("num_rows_extracted", F.lit(0)).cast("long").alias("num_rows_extracted"),
            F.coalesce("num_rows_loaded", F.lit(0)).cast("long").alias("num_rows_loaded"),
            F.lit("SUCCESS").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------- loads

def _last_batch(feeds: Feeds):
    from lendhouse.plans.loading import feed_batches

    return feed_batches(feeds)[-1]


def stage_load_day(spark, root, batch=None):
    """Stages one batch (default: the last) into a fresh warehouse under the shared checkpoint folder."""
    from lendhouse.plans import loading
    from lendhouse.sources.store import shared_work_dir

    feeds = Feeds.read(spark, root)
    b = batch or _last_batch(feeds)
    return loading.stage_load_day(spark, feeds, shared_work_dir(spark, "stage_load_day"), b)


def dds_load_day(spark, root, batch=None):
    """Merges one batch (default: the last) into a detail store holding every earlier batch."""
    from lendhouse.plans import loading
    from lendhouse.sources.store import shared_work_dir

    feeds = Feeds.read(spark, root)
    b = batch or _last_batch(feeds)
    return loading.dds_load_day(spark, feeds, shared_work_dir(spark, "dds_load_day"), b)


def warehouse_refresh(spark, root, warehouse=None, batches_per_commit=92):
    """Loads every ready batch through stage and detail store, then rebuilds the marts.

    ``warehouse`` is the warehouse folder; pass the same folder again to resume
    a stopped refresh. By default a fresh folder under the shared checkpoint
    folder is used.
    """
    from lendhouse.plans import loading
    from lendhouse.sources.store import shared_work_dir

    target = warehouse or shared_work_dir(spark, "warehouse_refresh")
    return loading.warehouse_refresh(spark, Feeds.read(spark, root), target, batches_per_commit)


def etl_log_history(spark, root, warehouse=None):
    """The etl log that a full refresh leaves: every table load with its counts, times and errors, and every blocked day."""
    from lendhouse.plans import loading
    from lendhouse.sources.store import shared_work_dir

    target, feeds = warehouse or shared_work_dir(spark, "etl_log_history"), Feeds.read(spark, root)
    loading.warehouse_refresh(spark, feeds, target)
    return loading.Warehouse(spark, feeds, target).table("etl_logs", None).select(
        "log_id", "process_name", "load_dttm", "source_database", "source_table", "target_database", "target_table",
        "num_rows_extracted", "num_rows_loaded", "num_rows_after", "load_timestamp", "end_timestamp", "load_duration",
        "status", "error_message", "notes")


def latest_state_load(spark, root, folder=None):
    """Merges every batch of loans, applications and loan products into stored tables and reports what each batch changed."""
    from lendhouse.plans import latest
    from lendhouse.sources.store import shared_work_dir

    return latest.latest_state_load(spark, Feeds.read(spark, root), folder or shared_work_dir(spark, "latest_state_load"))


# ------------------------------------------------------------- corrections

def quarantine_replay(spark, root, warehouse=None):
    """Rejected rows whose missing parent arrived later, loaded after all, with the batch they pass at."""
    from lendhouse.plans import corrections
    from lendhouse.sources.store import shared_work_dir

    return corrections.quarantine_replay(spark, Feeds.read(spark, root), warehouse or shared_work_dir(spark, "quarantine_replay"))


def withdraw_batch(spark, root, batch=None, warehouse=None):
    """Takes one batch (default: the last of the first half year) out of the warehouse and lists the keys this changes."""
    from lendhouse.plans import corrections, loading
    from lendhouse.sources.store import shared_work_dir

    feeds = Feeds.read(spark, root)
    b = batch or max(x for x in loading.feed_batches(feeds) if x < AS_OF_MIDYEAR)
    return corrections.withdraw_batch(spark, feeds, warehouse or shared_work_dir(spark, "withdraw_batch"), b)


def repair_snapshot_histories(spark, root, warehouse=None):
    """Merges the versions that unchanged deliveries left in the histories; maps each old version to its repaired one."""
    from lendhouse.plans import corrections
    from lendhouse.sources.store import shared_work_dir

    return corrections.repair_snapshot_histories(spark, Feeds.read(spark, root), warehouse or shared_work_dir(spark, "repair_histories"))


def mart_refresh_diff(spark, root, first=dt.datetime(2024, 12, 1), second=DEFAULT_AS_OF, folder=None):
    """Months of the three monthly marts that changed between two refreshes, with old and new values.

    The detail tables are worked out once, for the later refresh. The earlier one finds its own in them:
    later batches only add keys and end versions.
    """
    from lendhouse.plans.loading import monthly_marts
    from lendhouse.sources.store import WarehouseStore, shared_work_dir

    store = WarehouseStore(spark, folder or shared_work_dir(spark, "mart_refresh_diff"))
    lend = KeptLending(Feeds.read(spark, root).up_to(max(first, second)), store)
    tables = {n: lend.kept(lend.scd2(n), "detail", n) if n in HISTORY_TABLES else lend.stamped(n) for n in FEED_ORDER}
    kept = []
    for i, at in enumerate((first, second), 1):
        held = {n: df if n in HISTORY_TABLES else df.where(F.col("load_dttm") <= ntz(at)).drop("load_dttm") for n, df in tables.items()}
        kept.append({n: store.read(store.write(df, "marts", n, i)) for n, df in monthly_marts(held, at).items()})
    old, new = kept
    changes = [marts.mart_changes(n, old[n], new[n]) for n in old]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])


def application_credit_history(spark, root):
    """What is known of each application's client at its moment: earlier applications, approvals and running loans."""
    lend = _kept(spark, root, "application_credit_history")
    return analytics.application_credit_history(lend.dds("applications"), lend.dds("loans"))


def loan_roll_rates_monthly(spark, root):
    """How loans and their amounts move between statuses from month end to month end."""
    return analytics.loan_roll_rates_monthly(_l(spark, root).passing("loans"), YEAR_START, dt.date(2024, 12, 1))


# --------------------------------------------------------------- streaming

def _stream(job_name):
    def run(spark, root, work=None, max_files=None):
        from lendhouse.sources.store import shared_work_dir
        from lendhouse.streaming import jobs

        return getattr(jobs, job_name)(spark, root, work or shared_work_dir(spark, job_name), max_files)

    run.__name__ = job_name
    run.__doc__ = f"Runs the streaming job ``{job_name}`` over the available feed files."
    return run


stream_dedupe_borrowers = _stream("stream_dedupe_borrowers")
stream_applications_daily = _stream("stream_applications_daily")
stream_stage_applications = _stream("stream_stage_applications")
stream_loan_status_upsert = _stream("stream_loan_status_upsert")
stream_scd2_borrowers = _stream("stream_scd2_borrowers")
stream_applications_monthly = _stream("stream_applications_monthly")


# ------------------------------------------------------------ more analytics

def borrower_identity_clusters(spark, root):
    """Clients that share a normalised e-mail or a phone, grouped transitively."""
    from lendhouse.operators.identity import identity_clusters

    return identity_clusters(Feeds.read(spark, root)["borrowers"])


def dense_borrower_keys(spark, root):
    """Every client numbered 1..n in (first registration date, client id) order."""
    from lendhouse.operators.synth import dense_keys

    clients = Feeds.read(spark, root)["borrowers"].groupBy("clientid").agg(
        F.min("registrationdate").alias("registrationdate"))
    return dense_keys(clients, ["registrationdate", "clientid"]).select("clientid", "registrationdate",
                                                                       "surrogate_key")


def derive_loans(spark, root, seed=42):
    """Stand-in loans derived from the approved applications of the detail store."""
    from lendhouse.operators.synth import derive_loans as derive

    return derive(_l(spark, root).dds("applications"), seed)


def assign_foreign_keys(spark, root, n=None, seed=42):
    """Stand-in applications (as many as the feed has keys) with drawn borrowers and products."""
    from lendhouse.operators import synth

    lend = _l(spark, root)
    if n is None:
        n = lend.feeds["applications"].select("applicationid").distinct().count()
    apps = synth.synth_applications(spark, n, seed).select("applicationid")
    clients = lend.scd2_borrowers.where(F.col("valid_to_dttm") == history.open_end()).select("clientid")
    products = lend.dds("loan_products").select("loanproductid")
    out = synth.assign_foreign_keys(apps, "applicationid", clients, "clientid", "clientid", seed)
    out = synth.assign_foreign_keys(out, "applicationid", products, "loanproductid", "loanproductid", seed)
    return out.select("applicationid", "clientid", "loanproductid")


def overdue_risk_scoring(spark, root, model_dir=None):
    """Overdue probability of held-out loans (loan id divisible by 5) from a model trained on the rest."""
    from lendhouse.operators import risk
    from lendhouse.sources.store import shared_work_dir

    lend = _kept(spark, root, "overdue_risk_scoring")
    applications = lend.dds("applications")  # first, as loans are judged by them
    features = risk.loan_features(lend.latest("loans"), applications, lend.dds("loan_products"),
                                  _profile(lend, DEFAULT_AS_OF))
    # Training reads the features several times, scoring once more.
    features = lend.kept(features, "features", "loans")
    path = model_dir or shared_work_dir(spark, "overdue_risk_model")
    return risk.overdue_risk(features, F.pmod(F.col("loanid"), F.lit(5)) == 0, path)
