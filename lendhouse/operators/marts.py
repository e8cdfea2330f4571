"""The monthly marts: application funnel, loan book and client activity.

Months are application months: the application timestamp truncated to the
first instant of its month. Means and rates are exact decimal arithmetic
rounded half-up to 2 places. Modes ignore nulls and break ties by the
smallest value in binary order; their values come from the fixed-size lookup
tables (product, type and job names), so the per-group value maps of ``mode``
stay small at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.columns import exact_mean, month_start, ntz, pct, whole_years
from lendhouse.schemas import (ANALYSIS, APPROVED, CANCELED, LOAN_ACTIVE, LOAN_CLOSED, LOAN_OVERDUE,
                               REJECTED)


def _mode(c: str):
    return F.mode(F.col(c), deterministic=True)


def _distinct_per_month(df: DataFrame, c: str, name: str) -> DataFrame:
    """Distinct count of ``c`` per month as its own two-step aggregate.

    Keeping the distinct count out of the main aggregate avoids Spark's
    row-expanding rewrite of mixed distinct and object aggregates; the
    distinct (month, value) pairs are pre-aggregated before their shuffle.
    """
    return (df.select("month", c).where(F.col(c).isNotNull()).distinct()
            .groupBy("month").agg(F.count(F.lit(1)).cast("long").alias(name)))


def _count_eq(c: str, literal: str):
    return F.count_if(F.col(c) == F.lit(literal)).cast("long")


def applications_monthly(applications: DataFrame, loan_products: DataFrame) -> DataFrame:
    """Application funnel per month: volumes, clients, decisions, averages, top product name."""
    products = loan_products.select("loanproductid", "productname")
    a = applications.join(products, "loanproductid", "left").withColumn(
        "month", month_start("applicationdate"))
    total = F.count("applicationid").cast("long")
    clients = _distinct_per_month(a, "clientid", "unique_clients")
    return (a.groupBy("month").agg(
        total.alias("total_applications"),
        _count_eq("status", APPROVED).alias("approved"),
        _count_eq("status", REJECTED).alias("rejected"),
        _count_eq("status", CANCELED).alias("canceled"),
        _count_eq("status", ANALYSIS).alias("analysis"),
        pct(_count_eq("status", APPROVED), total).alias("approval_rate"),
        exact_mean("requestedamount").alias("avg_requested_amount"),
        exact_mean("processingtime").alias("avg_processing_seconds"),
        exact_mean("paymentratio").alias("avg_payment_ratio"),
        _mode("productname").alias("most_popular_product"))
        .join(clients, "month", "left")
        .select("month", "total_applications", F.coalesce("unique_clients", F.lit(0)).alias("unique_clients"),
                "approved", "rejected", "canceled", "analysis", "approval_rate", "avg_requested_amount",
                "avg_processing_seconds", "avg_payment_ratio", "most_popular_product")
        .orderBy("month"))


def loans_monthly(loans: DataFrame, applications: DataFrame, loan_products: DataFrame,
                  loan_types: DataFrame) -> DataFrame:
    """Loan book per application month: counts, amounts, popular product and type, statuses."""
    apps = applications.select("applicationid", "clientid", "applicationdate", "loanproductid")
    products = loan_products.select("loanproductid", "productname", "loantypeid", "interestrate")
    types = loan_types.select("loantypeid", "typename")
    df = (loans.select("loanid", "applicationid", "amount", "status")
          .join(apps, "applicationid", "inner")
          .join(products, "loanproductid", "left")
          .join(types, "loantypeid", "left")
          .withColumn("month", month_start("applicationdate")))
    issued = F.count("loanid").cast("long")
    clients = _distinct_per_month(df, "clientid", "unique_clients_with_loans")
    return (df.groupBy("month").agg(
        issued.alias("loans_issued"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount_issued"),
        exact_mean("amount").alias("avg_loan_amount"),
        _mode("productname").alias("most_popular_product"),
        _mode("typename").alias("most_popular_type"),
        _count_eq("status", LOAN_ACTIVE).alias("active_loans"),
        _count_eq("status", LOAN_OVERDUE).alias("overdue_loans"),
        _count_eq("status", LOAN_CLOSED).alias("closed_loans"),
        pct(_count_eq("status", LOAN_OVERDUE), issued).alias("overdue_rate"),
        exact_mean("interestrate").alias("avg_interest_rate"))
        .join(clients, "month", "left")
        .select("month", "loans_issued",
                F.coalesce("unique_clients_with_loans", F.lit(0)).alias("unique_clients_with_loans"),
                "total_amount_issued", "avg_loan_amount", "most_popular_product", "most_popular_type",
                "active_loans", "overdue_loans", "closed_loans", "overdue_rate", "avg_interest_rate")
        .orderBy("month"))


def application_counts(applications: DataFrame) -> DataFrame:
    """Lifetime application count per client (partial aggregation absorbs hot clients)."""
    return applications.groupBy("clientid").agg(F.count(F.lit(1)).cast("long").alias("applications_count"))


def client_profile(borrowers_now: DataFrame, jobs_now: DataFrame, credit_scores: DataFrame,
                   applications: DataFrame, as_of) -> DataFrame:
    """Every current borrower with age at ``as_of``, current job, score and application count.

    Applications are counted per client before the join, so the join sees one
    row per client however many applications a client has.
    """
    on_date = F.to_date(ntz(as_of))
    b = borrowers_now.select("clientid", "fullname", "dateofbirth", "jobcategoryid", "creditscoreid")
    jobs = jobs_now.select("jobcategoryid", F.col("categoryname").alias("job_category"))
    scores = credit_scores.select("creditscoreid", F.col("score").alias("credit_score"))
    return (b.join(jobs, "jobcategoryid", "inner")
            .join(scores, "creditscoreid", "inner")
            .join(application_counts(applications), "clientid", "left")
            .select("clientid", "fullname",
                    whole_years("dateofbirth", on_date).alias("client_age"),
                    "job_category", F.col("credit_score").cast("int"),
                    F.coalesce("applications_count", F.lit(0)).cast("long").alias("applications_count")))


def client_month_activity(applications: DataFrame) -> DataFrame:
    """Applications per application month and client."""
    return (applications.withColumn("month", month_start("applicationdate"))
            .groupBy("month", "clientid")
            .agg(F.count(F.lit(1)).cast("long").alias("monthly_applications")))


def clients_monthly(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Clients active each month with their profile: age, score, job, applications."""
    df = activity.where(F.col("month").isNotNull()).join(profile, "clientid", "inner")
    # The activity rows are already one per (month, client), so a plain count is distinct.
    return (df.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("new_clients"),
        exact_mean("client_age").alias("avg_client_age"),
        _mode("job_category").alias("most_common_job"),
        exact_mean("credit_score").alias("avg_credit_score"),
        F.sum("monthly_applications").cast("long").alias("total_applications"),
        exact_mean("applications_count").alias("avg_applications_per_client"))
        .orderBy("month"))


def mart_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Months whose values differ between two versions of a mart, with the differing columns and both their values as text."""
    columns = [c for c in old.columns if c != "month"]
    side = lambda df, at: df.select("month", F.lit(True).alias(f"{at} held"), *[F.col(c).cast("string").alias(f"{at} {c}") for c in columns])
    both = side(old, "old").join(side(new, "new"), "month", "full")
    change = F.when(F.col("old held").isNull(), "added").when(F.col("new held").isNull(), "removed").otherwise("changed")
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"old {c}").alias("old"), F.col(f"new {c}").alias("new")) for c in columns])
    differing = F.filter(values, lambda v: (F.col("change") != "changed") | ~v["old"].eqNullSafe(v["new"]))
    rows = both.withColumn("change", change).withColumn("v", differing).where(F.size("v") > 0)
    return rows.select(F.lit(name).alias("mart"), "month", "change", F.col("v.name").alias("changed_columns"),
                       F.col("v.old").alias("old_values"), F.col("v.new").alias("new_values"))
