"""The monthly marts on a hand-worked case: ties, half-up rounding, leap-day age."""

import datetime as dt

from lendhouse.operators import marts
from lendhouse.plans.lending import Lending
from lendhouse.schemas import ANALYSIS, APPROVED, CANCELED, LOAN_ACTIVE, LOAN_OVERDUE, REJECTED
from tests.builders import D, T0, feeds

AS_OF = dt.datetime(2025, 2, 28)


def _lending(spark):
    ts = dt.datetime
    return Lending(feeds(
        spark,
        job_categories=[(1, "Analyst", T0), (2, "Baker", T0)],
        credit_scores=[(1, 600, T0), (2, 701, T0)],
        loan_types=[(1, "Auto", T0), (2, "Home", T0)],
        loan_products=[(1, "Express", 1, D("10.00"), T0), (2, "Basic", 2, D("15.25"), T0)],
        borrowers=[(1, "A", dt.date(2000, 2, 29), "a@x", None, ts(2020, 1, 1), 1, 1, T0),
                   (2, "B", dt.date(1990, 1, 15), "b@x", None, ts(2020, 1, 1), 2, 2, T0),
                   (3, "C", dt.date(1980, 6, 1), "c@x", None, ts(2020, 1, 1), 2, 1, T0)],
        applications=[
            (1, 1, ts(2025, 1, 5), D("1000.00"), APPROVED, 10, 1, D("0.10"), T0),
            (2, 1, ts(2025, 1, 20), D("2000.00"), REJECTED, 20, 2, D("0.20"), T0),
            (3, 2, ts(2025, 1, 31, 23, 59, 59), D("3000.01"), APPROVED, 5, 2, D("0.30"), T0),
            (4, 2, ts(2025, 1, 10), D("500.00"), ANALYSIS, 2, 1, D("0.50"), T0),
            (5, 1, ts(2025, 2, 1), D("700.00"), CANCELED, 7, None, D("0.25"), T0)],
        loans=[(1, 1, D("900.00"), ts(2025, 2, 10), ts(2026, 2, 10), LOAN_ACTIVE, T0),
               (2, 3, D("2500.01"), ts(2025, 2, 10), ts(2026, 2, 10), LOAN_OVERDUE, T0)]))


def test_applications_monthly(spark):
    lend = _lending(spark)
    # Application 5 has no product, so it fails validation; keep it by building the store directly.
    apps = lend.passing("applications").unionByName(
        lend.feeds["applications"].where("applicationid = 5")).drop("load_dttm")
    rows = marts.applications_monthly(apps, lend.dds("loan_products")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2025, 1, 1), 4, 2, 2, 1, 0, 1, D("50.00"), D("1625.00"), D("9.25"), D("0.28"), "Basic"),
        (dt.datetime(2025, 2, 1), 1, 1, 0, 0, 1, 0, D("0.00"), D("700.00"), D("7.00"), D("0.25"), None)]


def test_loans_monthly(spark):
    lend = _lending(spark)
    rows = marts.loans_monthly(lend.dds("loans"), lend.dds("applications"), lend.dds("loan_products"),
                               lend.dds("loan_types")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2025, 1, 1), 2, 2, D("3400.01"), D("1700.01"), "Basic", "Auto", 1, 1, 0, D("50.00"),
         D("12.63"))]


def test_clients_monthly(spark):
    lend = _lending(spark)
    apps = lend.passing("applications").unionByName(
        lend.feeds["applications"].where("applicationid = 5")).drop("load_dttm")
    profile = marts.client_profile(lend.borrowers_as_of(AS_OF), lend.jobs_as_of(AS_OF),
                                   lend.dds("credit_scores"), apps, AS_OF)
    rows = marts.clients_monthly(marts.client_month_activity(apps), profile).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2025, 1, 1), 2, D("29.50"), "Analyst", D("650.50"), 4, D("2.50")),
        (dt.datetime(2025, 2, 1), 1, D("24.00"), "Analyst", D("600.00"), 1, D("3.00"))]
    ages = {r.clientid: r.client_age for r in profile.collect()}
    assert ages == {1: 24, 2: 35, 3: 44}


def test_leap_day_age_turns_on_march_first(spark):
    lend = _lending(spark)
    on_mar_1 = dt.datetime(2025, 3, 1)
    profile = marts.client_profile(lend.borrowers_as_of(on_mar_1), lend.jobs_as_of(on_mar_1),
                                   lend.dds("credit_scores"), lend.dds("applications"), on_mar_1)
    assert {r.clientid: r.client_age for r in profile.collect()}[1] == 25
