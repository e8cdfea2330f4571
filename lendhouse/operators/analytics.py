"""Analytical operators over the detail store and the raw feeds.

Each function takes DataFrames and returns one; none collects rows to the
driver. Per-client work that could meet a hot client (one client may hold a
large share of all applications) is pre-aggregated or split before it is
grouped by client.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.columns import (band, exact_mean, floor_days, micros_between, month_start, ntz,
                                         pct, round2, seconds_decimal)
from lendhouse.schemas import APPROVED, LOAN_ACTIVE, LOAN_CLOSED, LOAN_OVERDUE, ANALYSIS
from lendhouse.operators.history import VALID_FROM, VALID_TO

DAY_MICROS = 86_400_000_000


def _count_eq(c: str, literal: str) -> Column:
    return F.count_if(F.col(c) == F.lit(literal)).cast("long")


# ----------------------------------------------------------------- as-of joins

def applications_with_borrower_as_of(applications: DataFrame, borrower_history: DataFrame) -> DataFrame:
    """Each application with the borrower version in force at its application time.

    An equi-join on the client with the validity interval as a join condition;
    the version side holds at most one row per client and batch, and adaptive
    execution splits a hot client's application partition.
    """
    a = applications.select("applicationid", "clientid", "applicationdate")
    v = borrower_history.select(F.col("clientid").alias("__c"), F.col(VALID_FROM).alias("version_valid_from"),
                                F.col(VALID_TO).alias("__to"), "jobcategoryid", "creditscoreid")
    cond = ((a["clientid"] == v["__c"]) & (v["version_valid_from"] <= a["applicationdate"])
            & (a["applicationdate"] < v["__to"]))
    return a.join(v, cond, "left").select("applicationid", "clientid", "applicationdate",
                                          "version_valid_from", "jobcategoryid", "creditscoreid")


def approval_by_score_band(with_borrower: DataFrame, applications: DataFrame,
                           credit_scores: DataFrame) -> DataFrame:
    """Approval rate per 50-point credit score band at application time."""
    scores = credit_scores.select("creditscoreid", "score")
    df = (with_borrower.select("applicationid", "creditscoreid")
          .join(applications.select("applicationid", "status"), "applicationid", "inner")
          .join(scores, "creditscoreid", "left")
          .withColumn("score_band", band("score", 50)))
    n = F.count(F.lit(1)).cast("long")
    return df.groupBy("score_band").agg(
        n.alias("applications"), _count_eq("status", APPROVED).alias("approved"),
        pct(_count_eq("status", APPROVED), n).alias("approval_rate"))


def loan_performance_by_score_band(latest_loans: DataFrame, with_borrower: DataFrame,
                                   credit_scores: DataFrame) -> DataFrame:
    """Overdue rate and mean amount of loans per score band at application time."""
    scores = credit_scores.select("creditscoreid", "score")
    df = (latest_loans.select("loanid", "applicationid", "amount", "status")
          .join(with_borrower.select("applicationid", "creditscoreid"), "applicationid", "inner")
          .join(scores, "creditscoreid", "left")
          .withColumn("score_band", band("score", 50)))
    n = F.count(F.lit(1)).cast("long")
    return df.groupBy("score_band").agg(
        n.alias("loans"), _count_eq("status", LOAN_OVERDUE).alias("overdue"),
        pct(_count_eq("status", LOAN_OVERDUE), n).alias("overdue_rate"),
        exact_mean("amount").alias("avg_amount"))


# ------------------------------------------------------------------- rankings

def top_products_monthly(applications: DataFrame, loan_products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested product names per month (ties by name)."""
    df = (applications.select("loanproductid", month_start("applicationdate").alias("month"))
          .join(loan_products.select("loanproductid", "productname"), "loanproductid", "inner")
          .where(F.col("productname").isNotNull())
          .groupBy("month", "productname").agg(F.count(F.lit(1)).cast("long").alias("applications")))
    w = Window.partitionBy("month").orderBy(F.col("applications").desc(), F.col("productname"))
    return (df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("month", "rank", "productname", "applications"))


def top_clients_by_applications(applications: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most applications and their share of all applications."""
    per_client = applications.groupBy("clientid").agg(F.count(F.lit(1)).cast("long").alias("applications"))
    total = applications.agg(F.count(F.lit(1)).cast("long")).scalar()
    # orderBy + limit plans a top-k: each partition keeps its own k rows first.
    top = per_client.orderBy(F.col("applications").desc(), F.col("clientid")).limit(k)
    w = Window.orderBy(F.col("applications").desc(), F.col("clientid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "clientid", "applications",
                      pct(F.col("applications"), total).alias("share"))


# -------------------------------------------------------------------- cohorts

def _client_months(applications: DataFrame) -> DataFrame:
    """Distinct (client, month) pairs: a hot client collapses to one row per month."""
    return applications.select("clientid", month_start("applicationdate").alias("month")).distinct()


def _cohorts(client_months: DataFrame) -> DataFrame:
    return client_months.groupBy("clientid").agg(F.min("month").alias("cohort_month"))


def first_application_cohorts(applications: DataFrame) -> DataFrame:
    """Per month: clients applying, first-time clients and returning clients."""
    cm = _client_months(applications)
    df = cm.join(_cohorts(cm), "clientid")
    first = F.count_if(F.col("month") == F.col("cohort_month")).cast("long")
    return df.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("active_clients"),
                                   first.alias("first_time_clients"),
                                   (F.count(F.lit(1)) - first).cast("long").alias("returning_clients"))


def cohort_retention(applications: DataFrame) -> DataFrame:
    """Cohort table: clients of each first-application month active in later months."""
    cm = _client_months(applications)
    df = cm.join(_cohorts(cm), "clientid").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    size = df.where(F.col("months_since") == 0).groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return (df.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("long").alias("active_clients"))
        .join(size, "cohort_month").select("cohort_month", "months_since", "active_clients", "cohort_size"))


def borrower_age_bands(profile: DataFrame) -> DataFrame:
    """Current borrowers per ten-year age band with mean score and mean applications."""
    return profile.withColumn("age_band", band("client_age", 10)).groupBy("age_band").agg(
        F.count(F.lit(1)).cast("long").alias("clients"),
        exact_mean("credit_score").alias("avg_credit_score"),
        exact_mean("applications_count").alias("avg_applications"))


# ------------------------------------------------------------------ quantiles

def _ranked_quantile(c: str, q: float) -> Column:
    # Relative rank error 1/10000: well inside a 1% rank tolerance.
    return F.percentile_approx(F.col(c), q, 10000)


def processing_time_quantiles(applications: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of processing time per month."""
    df = applications.where(F.col("processingtime").isNotNull()).withColumn(
        "month", month_start("applicationdate"))
    return df.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        _ranked_quantile("processingtime", 0.5).cast("int").alias("p50"),
        _ranked_quantile("processingtime", 0.9).cast("int").alias("p90"),
        _ranked_quantile("processingtime", 0.99).cast("int").alias("p99"))


def requested_amount_quantiles_by_type(applications: DataFrame, loan_products: DataFrame,
                                       loan_types: DataFrame) -> DataFrame:
    """Approximate quartiles of requested amount per loan type name."""
    df = (applications.select("loanproductid", "requestedamount")
          .join(loan_products.select("loanproductid", "loantypeid"), "loanproductid", "left")
          .join(loan_types.select("loantypeid", "typename"), "loantypeid", "left"))
    money = "decimal(15,2)"
    return df.groupBy("typename").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        _ranked_quantile("requestedamount", 0.25).cast(money).alias("q1"),
        _ranked_quantile("requestedamount", 0.5).cast(money).alias("median"),
        _ranked_quantile("requestedamount", 0.75).cast(money).alias("q3"))


def unique_clients_approx_monthly(applications: DataFrame) -> DataFrame:
    """Exact application count and HyperLogLog++ distinct client estimate per month."""
    df = applications.withColumn("month", month_start("applicationdate"))
    return df.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("applications"),
                                   F.approx_count_distinct("clientid", 0.01).cast("long").alias("approx_clients"))


# ------------------------------------------------------------- funnel by type

def applications_monthly_by_loan_type(applications: DataFrame, loan_products: DataFrame,
                                      loan_types: DataFrame) -> DataFrame:
    """Application funnel per month and loan type name (null type is its own group)."""
    df = (applications.select("applicationid", "applicationdate", "status", "requestedamount", "loanproductid")
          .join(loan_products.select("loanproductid", "loantypeid"), "loanproductid", "left")
          .join(loan_types.select("loantypeid", "typename"), "loantypeid", "left")
          .withColumn("month", month_start("applicationdate")))
    n = F.count(F.lit(1)).cast("long")
    return df.groupBy("month", "typename").agg(
        n.alias("total_applications"), _count_eq("status", APPROVED).alias("approved"),
        pct(_count_eq("status", APPROVED), n).alias("approval_rate"),
        F.sum("requestedamount").cast("decimal(25,2)").alias("total_requested_amount"))


# ------------------------------------------------------- feed-level analytics

def application_arrival_lag(applications: DataFrame) -> DataFrame:
    """Per batch: distinct rows, keys new to the feed, late rows and the largest lag."""
    rows = applications.distinct()
    first_seen = (rows.groupBy("applicationid").agg(F.min("load_dttm").alias("load_dttm"))
                  .groupBy("load_dttm").agg(F.count(F.lit(1)).cast("long").alias("new_keys")))
    lag_micros = micros_between("applicationdate", "load_dttm")
    per_batch = rows.groupBy("load_dttm").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("applicationdate") < F.col("load_dttm") - F.expr("INTERVAL 7 DAYS"))
        .cast("long").alias("late_rows"),
        F.max(floor_days(lag_micros)).cast("long").alias("max_lag_days"))
    return (per_batch.join(first_seen, "load_dttm", "left")
            .select("load_dttm", "row_count", F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
                    "late_rows", "max_lag_days"))


def status_transitions(rows: DataFrame, key: str, count_name: str) -> DataFrame:
    """Counts of status changes between consecutive deliveries of one key.

    Windows are per key, and a key has at most one value set per batch.
    """
    r = rows.select(key, "load_dttm", "status").distinct()
    w = Window.partitionBy(key).orderBy("load_dttm")
    t = r.select(key, F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                 F.lag("load_dttm").over(w).alias("__prev"))
    t = t.where(F.col("__prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return t.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct(key).cast("long").alias(count_name))


def decision_latency_monthly(applications: DataFrame) -> DataFrame:
    """Wait from a first 'under analysis' delivery to the first decision, per month."""
    r = applications.select("applicationid", "applicationdate", "status", "load_dttm").distinct()
    first = r.groupBy("applicationid").agg(F.min_by(F.struct("load_dttm", "status", "applicationdate"),
                                                    F.col("load_dttm")).alias("f"))
    started = first.where(F.col("f.status") == F.lit(ANALYSIS)).select(
        "applicationid", F.col("f.load_dttm").alias("t0"), F.col("f.applicationdate").alias("applicationdate"))
    decided = (r.where(~F.col("status").eqNullSafe(F.lit(ANALYSIS)))
               .select("applicationid", "load_dttm")
               .join(started.select("applicationid", "t0"), "applicationid")
               .where(F.col("load_dttm") > F.col("t0"))
               .groupBy("applicationid").agg(F.min("load_dttm").alias("t1")))
    df = (started.join(decided, "applicationid")
          .withColumn("__us", micros_between("t0", "t1"))
          .withColumn("month", month_start("applicationdate")))
    return df.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("decided"),
        round2(F.try_divide(F.sum(seconds_decimal(F.col("__us"))).cast("decimal(38,18)"),
                            F.count(F.lit(1)) * F.lit(86400))).alias("avg_wait_days"),
        F.max(floor_days(F.col("__us"))).cast("long").alias("max_wait_days"))


def repeat_applications_30d(applications: DataFrame, window_days: int = 30) -> DataFrame:
    """Per client: applications, repeats within ``window_days`` of the previous one, min gap.

    Gaps are taken inside (client, hour) buckets and then across consecutive
    buckets from one summary row per bucket, so even a client holding a large
    share of all applications never needs one task for all of its rows.
    """
    limit = window_days * DAY_MICROS
    epoch = ntz(dt.datetime(1970, 1, 1))
    a = applications.select("clientid", "applicationdate", "applicationid").withColumn(
        "__bucket", F.floor(micros_between(epoch, "applicationdate").cast("decimal(38,0)")
                            / F.lit(3_600_000_000)).cast("long"))
    w = Window.partitionBy("clientid", "__bucket").orderBy("applicationdate", "applicationid")
    gap = micros_between(F.lag("applicationdate").over(w), F.col("applicationdate"))
    inner = a.withColumn("__gap", gap).groupBy("clientid", "__bucket").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("__gap") <= limit).alias("__rep"),
        F.min("__gap").alias("__min"),
        F.min("applicationdate").alias("__first"), F.max("applicationdate").alias("__last"))
    wb = Window.partitionBy("clientid").orderBy("__bucket")
    edge = micros_between(F.lag("__last").over(wb), F.col("__first"))
    b = inner.withColumn("__edge", edge)
    out = b.groupBy("clientid").agg(
        F.sum("__n").cast("long").alias("applications"),
        (F.sum("__rep") + F.count_if(F.col("__edge") <= limit)).cast("long").alias("repeats"),
        F.least(F.min("__min"), F.min("__edge")).alias("__gap_us"))
    return out.select("clientid", "applications", "repeats",
                      F.floor(F.col("__gap_us").cast("decimal(38,0)") / F.lit(1_000_000))
                      .cast("long").alias("min_gap_seconds"))


# ----------------------------------------------------------------- loan book

def loans_on_unapproved_applications(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Loans whose application, as first loaded, is not approved."""
    a = applications.select("applicationid", F.col("status").alias("application_status"))
    return (loans.select("loanid", "applicationid", "amount").join(a, "applicationid", "inner")
            .where(~F.col("application_status").eqNullSafe(F.lit(APPROVED)))
            .select("loanid", "applicationid", "application_status", "amount"))


def stale_loan_statuses(first_loaded: DataFrame, latest: DataFrame) -> DataFrame:
    """Loans whose first-loaded status differs from their latest valid status, per status pair.

    The insert-only loan history keeps the status a loan had when first loaded;
    this shows how much of the book it reports with an outdated status.
    """
    f = first_loaded.select("loanid", F.col("status").alias("loaded_status"))
    last = latest.select("loanid", F.col("status").alias("latest_status"), "amount")
    return (f.join(last, "loanid").where(~F.col("loaded_status").eqNullSafe(F.col("latest_status")))
            .groupBy("loaded_status", "latest_status")
            .agg(F.count(F.lit(1)).cast("long").alias("loans"),
                 F.sum("amount").cast("decimal(25,2)").alias("latest_amount")))


def multiple_loans_per_application(loans: DataFrame) -> DataFrame:
    """Applications carrying two or more loans."""
    return (loans.groupBy("applicationid").agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.min("loanid").alias("first_loanid")).where(F.col("loans") >= 2))


def _ceil_day(ts: Column) -> Column:
    """Date of the first midnight at or after ``ts``."""
    d = F.to_date(ts)
    return F.when(ts == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def outstanding_portfolio_daily(loans: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Loans outstanding at the end of each day (``startdate <= next midnight < enddate``).

    Each loan becomes two events, +1 on its first outstanding day and -1 on the
    day after its last; events are summed per day with partial aggregation and
    a running sum over the days gives the book. The running sum sees one row
    per distinct event day, which is bounded by the calendar, not by the data.
    """
    first = F.date_sub(_ceil_day(F.col("startdate")), 1)
    stop = F.date_sub(_ceil_day(F.col("enddate")), 1)
    valid = loans.select("amount", first.alias("__a"), stop.alias("__b")).where(F.col("__a") < F.col("__b"))
    zero = F.lit(0).cast("decimal(15,2)")
    events = valid.select(F.col("__a").alias("day"), F.lit(1).alias("dn"), F.col("amount").alias("da")) \
        .unionByName(valid.select(F.col("__b").alias("day"), F.lit(-1).alias("dn"),
                                  (-F.col("amount")).alias("da")))
    spark = loans.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    allev = events.unionByName(days.select("day", F.lit(0).alias("dn"), zero.alias("da")))
    per_day = allev.groupBy("day").agg(F.sum("dn").alias("dn"), F.sum("da").alias("da"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = per_day.select("day", F.sum("dn").over(w).cast("long").alias("loans"),
                         F.sum("da").over(w).cast("decimal(25,2)").alias("outstanding_amount"))
    return run.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))


def loan_vintage_status(latest_loans: DataFrame) -> DataFrame:
    """Loans per start month with their latest status mix and overdue rate."""
    df = latest_loans.withColumn("start_month", month_start("startdate"))
    n = F.count(F.lit(1)).cast("long")
    return df.groupBy("start_month").agg(
        n.alias("loans"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        _count_eq("status", LOAN_ACTIVE).alias("active"), _count_eq("status", LOAN_OVERDUE).alias("overdue"),
        _count_eq("status", LOAN_CLOSED).alias("closed"),
        pct(_count_eq("status", LOAN_OVERDUE), n).alias("overdue_rate"))


def rate_changes(passing_products: DataFrame) -> DataFrame:
    """Per product, how many consecutive valid deliveries changed the interest rate."""
    r = passing_products.select("loanproductid", "interestrate", "load_dttm").dropDuplicates(
        ["loanproductid", "load_dttm"])
    w = Window.partitionBy("loanproductid").orderBy("load_dttm")
    prev = F.lag("interestrate").over(w)
    return r.withColumn("__chg", prev.isNotNull() & (prev != F.col("interestrate"))) \
        .groupBy("loanproductid").agg(F.count_if("__chg").cast("long").alias("rate_changes"))


# --------------------------------------------------------------- borrowers

def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Each key's row with the greatest batch, all columns, validity ignored."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.col("load_dttm")).alias("__r")) \
        .select("__r.*")


def check_unique_emails(borrowers: DataFrame) -> DataFrame:
    """E-mails held by two or more clients in each client's latest delivered row."""
    latest = latest_rows(borrowers.select("clientid", "email", "load_dttm"), "clientid")
    return (latest.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).cast("long").alias("clients"), F.min("clientid").alias("min_clientid"),
        F.max("clientid").alias("max_clientid")).where(F.col("clients") >= 2))


def first_seen_emails(borrowers: DataFrame) -> DataFrame:
    """Per e-mail, the first row carrying it in (batch, client) order: the accepted one.

    An accepted e-mail blocks every later equal one, so a row is accepted
    exactly when it is the first occurrence of its e-mail.
    """
    return (borrowers.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.min(F.struct("load_dttm", "clientid")).alias("__f"))
            .select("email", F.col("__f.clientid").alias("clientid"), F.col("__f.load_dttm").alias("load_dttm")))


def borrower_changes_monthly(changes: DataFrame) -> DataFrame:
    """Attribute changes per month and attribute, with distinct clients."""
    df = changes.select("clientid", month_start("load_dttm").alias("month"),
                        F.explode("changed_attributes").alias("attribute"))
    return df.groupBy("month", "attribute").agg(F.count(F.lit(1)).cast("long").alias("changes"),
                                                F.count_distinct("clientid").cast("long").alias("clients"))


def open_version_inflation(history: DataFrame, key: str = "clientid") -> DataFrame:
    """Keys with more than one open version, with open and total version counts."""
    from lendhouse.operators.history import open_end

    return (history.groupBy(key).agg(
        F.count_if(F.col(VALID_TO) == open_end()).cast("long").alias("open_versions"),
        F.count(F.lit(1)).cast("long").alias("versions")).where(F.col("open_versions") > 1))


def application_credit_history(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Each application with its client's earlier applications and approvals and the loans running at that moment.

    Applications, loan starts and loan ends are events of their client; what holds at an
    application is a running total over them. The totals run within a client's month and
    start from those of all its earlier months, so a client with very many events is spread over its months.
    """
    zero = F.lit(0).cast("decimal(15,2)")
    event = lambda at, app, approved, n, amount, key: (
        "clientid", F.col(at).alias("at"), app.cast("int").alias("app"), approved.cast("int").alias("approved"), n.alias("n"),
        amount.cast("decimal(16,2)").alias("amount"), key.cast("long").alias("applicationid"))
    none, no_key = F.lit(0), F.lit(None)
    change = lambda at, n, amount: F.struct(F.col(at).alias("at"), F.lit(n).alias("n"), amount.alias("amount"))
    running = (loans.select("applicationid", "amount", "startdate", "enddate").join(applications.select("applicationid", "clientid"), "applicationid")
               .select("clientid", F.inline(F.array(change("startdate", 1, F.col("amount")), change("enddate", -1, -F.col("amount"))))))
    events = (applications.select(*event("applicationdate", F.lit(1), F.coalesce(F.col("status") == APPROVED, F.lit(False)), none, zero, F.col("applicationid")))
              .unionByName(running.select(*event("at", none, none, F.col("n"), F.col("amount"), no_key)))
              .withColumn("month", F.trunc("at", "month")))
    sums = {c: F.sum(c) for c in ("app", "approved", "n", "amount")} | {"latest": F.max(F.when(F.col("app") == 1, F.col("at")))}
    months = events.groupBy("clientid", "month").agg(*[f.alias(c) for c, f in sums.items()])
    earlier = Window.partitionBy("clientid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("clientid", "month", *[(F.max(c) if c == "latest" else F.sum(c)).over(earlier).alias(f"{c} before") for c in sums])
    in_month = Window.partitionBy("clientid", "month").orderBy(F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', at)"))
    before, until = in_month.rangeBetween(Window.unboundedPreceding, -1), in_month.rangeBetween(Window.unboundedPreceding, 0)
    met = events.select("clientid", "month", "at", "applicationid",
                        *[f.over(until if c in ("n", "amount") else before).alias(c) for c, f in sums.items()]).where("applicationid is not null")
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c} before", F.lit(0))
    return met.join(months, ["clientid", "month"]).select(
        "applicationid", "clientid", F.col("at").alias("applicationdate"), total("app").cast("long").alias("earlier_applications"),
        total("approved").cast("long").alias("earlier_approved"),
        floor_days(micros_between(F.coalesce("latest", "latest before"), "at")).alias("days_since_previous"),
        total("n").cast("long").alias("running_loans"), total("amount").cast("decimal(25,2)").alias("running_amount"))


def loan_roll_rates_monthly(passing_loans: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """How loans and their amounts move between statuses from one month end to the next.

    A loan's rows give its changes. The months in which it keeps its status are not listed
    loan by loan: each status gains it the month after a change and loses it at the next one, and running
    sums over these few monthly totals say how many loans stayed.
    """
    month = F.trunc(F.to_date("load_dttm"), "month")
    ends = (passing_loans.groupBy("loanid", month.alias("month"))
            .agg(F.max_by(F.struct("status", "amount"), F.col("load_dttm")).alias("r")).select("loanid", "month", "r.*"))
    w = Window.partitionBy("loanid").orderBy("month")
    states = ends.select("month", "status", "amount", F.lag("status").over(w).alias("from_status"), F.lead("month").over(w).alias("next"))
    moves = (states.groupBy("month", "from_status", F.col("status").alias("to_status"))
             .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount")))

    stays = lambda at, sign: states.select("status", at.alias("month"), F.lit(sign).alias("n"), (F.col("amount") * sign).alias("amount"))
    gains = (stays(F.add_months("month", 1), 1).unionByName(stays(F.col("next"), -1).where("month is not null"))
             .groupBy("status", "month").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    by_month = Window.partitionBy("status").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.greatest(F.col("month"), F.lit(last_month)))
    kept = (gains.select("status", F.sum("n").over(by_month).alias("loans"), F.sum("amount").over(by_month).alias("amount"), "month", until.alias("until"))
            .where("loans > 0").withColumn("month", F.explode(F.sequence("month", "until", F.expr("interval 1 month")))))
    rows = (moves.unionByName(kept.select("month", F.col("status").alias("from_status"), F.col("status").alias("to_status"), "loans", "amount"))
            .where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
            .groupBy("month", "from_status", "to_status").agg(F.sum("loans").alias("loans"), F.sum("amount").alias("amount")))
    of_all = F.sum("loans").over(Window.partitionBy("month", "from_status"))
    return rows.select(F.col("month").cast("timestamp_ntz").alias("month"), "from_status", "to_status", "loans",
                       F.col("amount").cast("decimal(25,2)").alias("amount"), pct(F.col("loans"), of_all).alias("loans_share"))
