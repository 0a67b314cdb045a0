"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.operators import sketches
from claimlens.plans.layers import Layers
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lay(request, spark):
    return Layers(spark, data_root(request.param))


def _within(pairs):
    errs = [abs(a - e) for a, e in pairs]
    loose = all(abs(a - e) <= 0.15 * e + 1 for a, e in pairs)
    tight = sum(1 for a, e in pairs if abs(a - e) <= 0.05 * e + 1)
    return loose and tight >= 0.95 * len(pairs), max(errs, default=0)


def test_ip_claimants_daily(lay):
    got = {(r.ip_address, r.activity_date): (r.events, r.approx_claimants)
           for r in sketches.approx_ip_claimants_daily(lay.logs).collect()}
    rows = lay.logs.where(F.col("ip_address").isNotNull() & F.col("app_id").isNotNull()
                          & F.col("event_timestamp").isNotNull())
    exact = {(r.ip_address, r.d): (r.n, r.c) for r in rows.groupBy("ip_address", F.to_date("event_timestamp").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("app_id").alias("c")).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] and got[k][1] >= 1 for k in got)
    ok, _ = _within([(got[k][1], exact[k][1]) for k in got])
    assert ok


def test_amount_quantiles(lay):
    got = sketches.approx_amount_quantiles(lay.ledger).collect()
    rows = lay.ledger.where(F.col("amount").isNotNull() & F.col("merchant_category").isNotNull())
    amounts = {}
    for r in rows.select("merchant_category", "amount").collect():
        amounts.setdefault(r.merchant_category, []).append(r.amount)
    assert {r.merchant_category for r in got} == set(amounts)
    for r in got:
        values = amounts[r.merchant_category]
        n = len(values)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_heavy_hitters(lay):
    rows = lay.logs.where(F.col("ip_address").isNotNull())
    n = rows.count()
    exact = {r.ip_address: r.c for r in rows.groupBy("ip_address").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ip_address: r.approx_events for r in sketches.heavy_hitter_ips(lay.logs).collect()}
    assert {ip for ip, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[ip] >= 0.005 * n and abs(got[ip] - exact[ip]) <= 0.001 * n for ip in got)


def test_daily_active_and_provider_claimants(lay):
    pay = lay.ledger.select("app_id", F.to_date("transaction_at").alias("d"))
    web = lay.logs.select("app_id", F.to_date("event_timestamp").alias("d"))
    both = pay.unionByName(web).where(F.col("app_id").isNotNull() & F.col("d").isNotNull())
    exact = {r.d: r.c for r in both.groupBy("d").agg(F.count_distinct("app_id").alias("c")).collect()}
    got = {r.activity_date: r.approx_claimants
           for r in sketches.approx_daily_active_claimants(lay.ledger, lay.logs).collect()}
    assert got.keys() == exact.keys() and _within([(got[k], exact[k]) for k in got])[0]
    exact_p = {(r.merchant_category, r.mcc_code): (r.n, r.c) for r in lay.ledger.groupBy("merchant_category", "mcc_code")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("app_id").alias("c")).collect()}
    got_p = {(r.merchant_category, r.mcc_code): (r.payments, r.approx_claimants)
             for r in sketches.approx_provider_claimants(lay.ledger).collect()}
    assert got_p.keys() == exact_p.keys()
    assert all(got_p[k][0] == exact_p[k][0] for k in got_p)
    assert _within([(got_p[k][1], exact_p[k][1]) for k in got_p])[0]
