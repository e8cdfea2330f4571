"""Identity clusters, dense keys, synthesis draws and the overdue model, against brute force."""

import datetime as dt
import os
from decimal import Decimal
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendhouse.operators import identity, synth
from lendhouse.plans import queries
from lendhouse.schemas import FEEDS
from tests.builders import T0


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_token = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        tokens = []
        if email is not None:
            e = unicodedata.normalize("NFC", email).strip().lower()
            if e and "@" in e:
                tokens.append("e:" + e)
        if phone is not None:
            tokens.append("p:" + phone)
        for t in tokens:
            if t in first_by_token:
                union(cid, first_by_token[t])
            else:
                first_by_token[t] = cid
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_identity_clusters_on_made_up_rows(spark):
    # Made-up e-mails and phones: case, spaces and NFD form must not matter; '' and no '@' never link.
    nfd = unicodedata.normalize("NFD", "élise@x.org")
    rows = [(1, "Élise@X.org ", None), (2, nfd, "+1"), (3, "c@x", "+1"), (4, "d@x", "+2"), (5, "D@X", None),
            (6, "", "+3"), (7, "", None), (8, "noat", None), (9, "noat", None), (10, "z@x", "+4"), (11, None, "+4"),
            (12, "q@x", None)]
    df = spark.createDataFrame([(c, "N", None, e, p, T0, 1, 1, T0) for c, e, p in rows], FEEDS["borrowers"].schema)
    got = {r.clientid: (r.cluster_id, r.cluster_size) for r in identity.identity_clusters(df).collect()}
    assert got == _union_find_clusters(rows)
    assert got[3] == (1, 3) and got[5] == (4, 2) and 6 not in got and 8 not in got


def test_identity_clusters_match_union_find(spark, sf0001):
    b = spark.read.parquet(os.path.join(sf0001, "borrowers.parquet"))
    rows = [tuple(r) for r in b.select("clientid", "email", "phone").collect()]
    got = {r.clientid: (r.cluster_id, r.cluster_size) for r in queries.borrower_identity_clusters(spark, sf0001).collect()}
    assert got == _union_find_clusters(rows)


def test_dense_keys_follow_registration_order(spark, sf0001):
    got = queries.dense_borrower_keys(spark, sf0001).collect()
    firsts = {}
    for r in spark.read.parquet(os.path.join(sf0001, "borrowers.parquet")).select("clientid", "registrationdate").collect():
        firsts[r.clientid] = min(firsts.get(r.clientid, r.registrationdate), r.registrationdate)
    expected = {cid: i + 1 for i, (cid, _) in enumerate(sorted(firsts.items(), key=lambda kv: (kv[1], kv[0])))}
    assert {r.clientid: r.surrogate_key for r in got} == expected


def test_derive_loans_ranges_and_repeatability(spark, sf0001):
    apps = queries._l(spark, sf0001).dds("applications")
    a = {r.loanid: r for r in synth.derive_loans(apps.repartition(3), 7).collect()}
    b = {r.loanid: r for r in synth.derive_loans(apps.repartition(11), 7).collect()}
    c = {r.loanid: r for r in synth.derive_loans(apps, 8).collect()}
    assert a == b and a != c
    approved = {r.applicationid: r for r in apps.where("status = 'Одобрена'").collect()}
    assert set(a) == set(approved)
    for lid, loan in a.items():
        req = approved[lid].requestedamount
        assert round(req * Decimal("0.70"), 2) <= loan.amount <= req
        assert loan.startdate == approved[lid].applicationdate + dt.timedelta(days=1)
        assert 30 <= (loan.enddate - loan.startdate).days <= 1095
        assert loan.status in synth.LOAN_STATUSES


def test_assign_foreign_keys_uniform_and_repeatable(spark, sf0001):
    lend = queries._l(spark, sf0001)
    products = lend.dds("loan_products").select("loanproductid")
    n_parents = products.count()
    n = 100 * n_parents
    apps = synth.synth_applications(spark, n, 3).select("applicationid")
    out = synth.assign_foreign_keys(apps.repartition(5), "applicationid", products, "loanproductid",
                                    "loanproductid", 3)
    again = synth.assign_foreign_keys(apps.repartition(2), "applicationid", products, "loanproductid",
                                      "loanproductid", 3)
    other = synth.assign_foreign_keys(apps, "applicationid", products, "loanproductid", "loanproductid", 4)
    rows = {r.applicationid: r.loanproductid for r in out.collect()}
    assert rows == {r.applicationid: r.loanproductid for r in again.collect()}
    assert rows != {r.applicationid: r.loanproductid for r in other.collect()}
    assert len(rows) == n
    counts = Counter(rows.values())
    allowed = {r.loanproductid for r in products.collect()}
    assert set(counts) <= allowed
    assert all(50 <= counts.get(k, 0) <= 200 for k in allowed)


def test_assign_foreign_keys_fails_without_parents(spark):
    apps = synth.synth_applications(spark, 10, 1).select("applicationid")
    empty = spark.createDataFrame([], "clientid bigint")
    with pytest.raises(ValueError):
        synth.assign_foreign_keys(apps, "applicationid", empty, "clientid", "clientid", 1)


def test_overdue_risk_beats_chance_on_held_out_loans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = queries.overdue_risk_scoring(spark, root)
    latest = queries.loans_latest_status(spark, root)
    held = latest.where(F.pmod("loanid", F.lit(5)) == 0)
    assert sorted(r.loanid for r in scored.collect()) == sorted(r.loanid for r in held.collect())
    joined = scored.join(held.select("loanid", "status"), "loanid").collect()
    pos = [r.risk for r in joined if r.status == "Просрочен"]
    neg = [r.risk for r in joined if r.status == "Закрыт"]
    assert all(0.0 <= r.risk <= 1.0 for r in joined)
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.60, auc


def test_synth_columns_ranges(spark):
    df = synth.synth_columns(spark, 2000, {
        "n": synth.IntRange(1, 3), "d": synth.DecimalRange("0.10", "0.50", precision=5),
        "c": synth.Choice(("a", "b")), "t": synth.Template("type_%d", 1, 100),
        "ts": synth.InstantRange(dt.date(2024, 1, 1), 10)}, seed=5)
    rows = df.collect()
    assert [r.id for r in rows] == list(range(1, 2001))
    assert {r.n for r in rows} == {1, 2, 3} and {r.c for r in rows} == {"a", "b"}
    assert all(Decimal("0.10") <= r.d <= Decimal("0.50") for r in rows)
    assert all(r.t.startswith("type_") and 1 <= int(r.t[5:]) <= 100 for r in rows)
    assert all(dt.datetime(2024, 1, 1) <= r.ts < dt.datetime(2024, 1, 11) for r in rows)
    assert rows == synth.synth_columns(spark, 2000, {
        "n": synth.IntRange(1, 3), "d": synth.DecimalRange("0.10", "0.50", precision=5),
        "c": synth.Choice(("a", "b")), "t": synth.Template("type_%d", 1, 100),
        "ts": synth.InstantRange(dt.date(2024, 1, 1), 10)}, seed=5).repartition(4).orderBy("id").collect()


def test_append_unique_keeps_new_values_once(spark):
    existing = spark.createDataFrame([("a@x",)], "email string")
    cand = spark.createDataFrame([(1, "a@x"), (2, "b@x"), (3, "b@x"), (4, None), (5, "c@x")],
                                 "clientid bigint, email string")
    got = synth.append_unique(existing, cand, ["email"], ["clientid"]).collect()
    assert sorted((r.clientid, r.email) for r in got) == [(2, "b@x"), (5, "c@x")]
