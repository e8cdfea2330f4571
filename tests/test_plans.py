"""Plan guards: no Cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

import pytest

from lendhouse.functions.columns import ntz
from lendhouse.plans import queries
from lendhouse.sources.feeds import Feeds, batch_slice, load_stamp

GUARDED = ["validate_applications", "validate_loans", "dds_applications", "scd2_borrowers", "applications_monthly",
           "loans_monthly", "clients_monthly", "applications_with_borrower_as_of", "repeat_applications_30d",
           "cohort_retention", "outstanding_portfolio_daily", "top_clients_by_applications", "stage_audit",
           "check_foreign_keys", "cascaded_rejects", "dense_borrower_keys"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", GUARDED)
def test_plan_has_no_forbidden_operators(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_feed_scan_prunes_columns_and_pushes_batch_filters(spark, sf0001):
    import datetime as dt

    apps = Feeds.read(spark, sf0001)["applications"]
    df = batch_slice(apps, dt.date(2024, 3, 1)).select("applicationid")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_dttm)" in plan
    assert "ReadSchema: struct<applicationid:bigint,load_dttm:timestamp_ntz>" in plan
    assert all(r.applicationid is not None for r in df.collect())


def test_load_stamp_is_zone_free(spark):
    import datetime as dt

    df = load_stamp(spark.createDataFrame([(1,)], "id int"), dt.datetime(2024, 3, 10, 2, 30))
    assert df.first().load_dttm == dt.datetime(2024, 3, 10, 2, 30)
    assert df.where(df.load_dttm == ntz(dt.datetime(2024, 3, 10, 2, 30))).count() == 1


@pytest.mark.parametrize("name", ["applications_monthly", "scd2_borrowers", "repeat_applications_30d",
                                  "outstanding_portfolio_daily", "dense_borrower_keys"])
def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf0001, name):
    from lendhouse.testing import diff_rows

    base = getattr(queries, name)(spark, sf0001).collect()
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = getattr(queries, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    d = diff_rows(base, other)
    assert not d, d
