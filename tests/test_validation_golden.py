"""Ordered validation rules: boundaries, first failing rule, null handling, cascades."""

import datetime as dt

from lendhouse.plans.lending import Lending
from lendhouse.schemas import APPROVED
from tests.builders import D, T0, feeds

T1 = T0 + dt.timedelta(days=1)


def _reasons(lend, name):
    return {(r[0], r[1]): r.reason for r in lend.report(name).collect()}


def test_lookup_payload_rules(spark):
    lend = Lending(feeds(spark, loan_types=[(1, "x", T0), (2, " ", T0), (3, "", T0), (4, None, T0)]))
    assert _reasons(lend, "loan_types") == {(1, T0): None, (2, T0): None, (3, T0): "empty_payload",
                                            (4, T0): "empty_payload"}


def test_credit_score_bounds(spark):
    lend = Lending(feeds(spark, credit_scores=[(1, 300, T0), (2, 850, T0), (3, 299, T0), (4, 851, T0),
                                               (5, None, T0)]))
    r = _reasons(lend, "credit_scores")
    assert [r[(i, T0)] for i in range(1, 6)] == [None, None] + ["score_out_of_range"] * 3


def test_borrower_rules_in_order_and_cascade(spark):
    lend = Lending(feeds(
        spark,
        job_categories=[(1, "Clerk", T0)],
        credit_scores=[(1, 600, T0), (2, 299, T0)],
        borrowers=[(1, "A", None, "@", None, T0, 1, 1, T0),            # passes: '@' alone and null phone
                   (2, "", None, "b@x", None, T0, 1, 1, T0),           # empty name
                   (3, "C", None, "", None, T0, 99, 1, T0),            # empty e-mail before unknown job
                   (4, "D", None, "ab", None, T0, 1, 1, T0),           # no '@'
                   (5, "E", None, "e@x", None, T0, 99, 1, T0),         # unknown job
                   (6, "F", None, "f@x", None, T0, None, 1, T0),       # null job
                   (7, "G", None, "g@x", None, T0, 1, 2, T0)],         # score 299 was rejected: cascades
        applications=[(10, 7, T0, D("1.00"), APPROVED, 1, None, D("0.50"), T0)]))
    r = _reasons(lend, "borrowers")
    assert r == {(1, T0): None, (2, T0): "empty_name_or_email", (3, T0): "empty_name_or_email",
                 (4, T0): "email_without_at", (5, T0): "unknown_job_category",
                 (6, T0): "unknown_job_category", (7, T0): "unknown_credit_score"}
    # The rejected client also rejects its application (reported before the missing product).
    assert _reasons(lend, "applications") == {(10, T0): "unknown_client"}


def test_parent_known_only_from_its_batch(spark):
    lend = Lending(feeds(
        spark,
        loan_types=[(1, "Auto", T1)],
        loan_products=[(1, "P", 1, D("0.00"), T0), (1, "P", 1, D("0.00"), T1),
                       (2, "Q", 1, D("100.00"), T1), (3, "R", 1, D("-0.01"), T1), (4, "S", 1, D("100.01"), T1),
                       (5, "", 7, D("5.00"), T1)]))
    r = _reasons(lend, "loan_products")
    assert r == {(1, T0): "unknown_loan_type", (1, T1): None, (2, T1): None, (3, T1): "rate_out_of_range",
                 (4, T1): "rate_out_of_range", (5, T1): "empty_name"}


def test_application_and_loan_rules(spark):
    lend = Lending(feeds(
        spark,
        job_categories=[(1, "Clerk", T0)], credit_scores=[(1, 600, T0)], loan_types=[(1, "Auto", T0)],
        loan_products=[(1, "P", 1, D("5.00"), T0)],
        borrowers=[(1, "A", None, "a@x", None, T0, 1, 1, T0)],
        applications=[(1, 1, T0, D("0.01"), "whatever", None, 1, D("0.00"), T0),
                      (2, 1, T0, D("5.00"), APPROVED, 1, 1, D("1.00"), T0),
                      (3, 9, T0, D("0.00"), APPROVED, 1, 1, D("0.50"), T0),     # unknown client wins
                      (4, 1, T0, D("5.00"), APPROVED, 1, 8, D("0.50"), T0),
                      (5, 1, T0, D("0.00"), APPROVED, 1, 1, D("0.50"), T0),
                      (6, 1, T0, D("5.00"), APPROVED, 1, 1, D("1.01"), T0)],
        loans=[(1, 1, D("1.00"), T0, T1, "x", T0),          # application not approved: still passes
               (2, 99, D("1.00"), T0, T1, "x", T0),
               (3, 2, D("0.00"), T0, T1, "x", T0),
               (4, 2, D("1.00"), T0, T0, "x", T0)]))
    assert _reasons(lend, "applications") == {
        (1, T0): None, (2, T0): None, (3, T0): "unknown_client", (4, T0): "unknown_product",
        (5, T0): "amount_not_positive", (6, T0): "ratio_out_of_range"}
    assert _reasons(lend, "loans") == {(1, T0): None, (2, T0): "unknown_application",
                                       (3, T0): "amount_not_positive", (4, T0): "start_not_before_end"}


def test_copies_report_once(spark):
    lend = Lending(feeds(spark, loan_types=[(1, "x", T0), (1, "x", T0)]))
    assert lend.report("loan_types").count() == 1
