"""Invariants: row counts kept by staging, dollars conserved, results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.plans import detection, history, jobs
from claimlens.plans.layers import Layers
from tests.compare import spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(spark, data_root("odd"))


def test_staging_keeps_every_row(lay):
    assert lay.identities.count() == lay.raw.identities.count()
    assert lay.ledger.count() == lay.raw.ledger.count()
    assert lay.logs.count() == lay.raw.web_logs.count()


def test_scored_dollars_equal_the_ledger(spark, lay):
    root = data_root("odd")
    ledger_total = lay.ledger.agg(F.sum("amount")).first()[0]
    assert jobs.claimant_scores(spark, root).agg(F.sum("total_claimed_amount")).first()[0] == ledger_total
    summary = {r.risk_tier: r for r in detection.exposure_summary(spark, root).collect()}
    assert summary["ALL"].total_dollars == ledger_total
    assert sum(r.total_dollars for t, r in summary.items() if t != "ALL") == ledger_total
    assert sum(r.claimants for t, r in summary.items() if t != "ALL") == summary["ALL"].claimants


def test_hour_buckets_ignore_the_session_time_zone(spark):
    from claimlens.plans import streams
    root = data_root("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    outs = []
    try:
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for job in (history.claims_fact, streams.stream_ip_velocity):
                df = job(spark, root)
                outs.append(spark_rows(df, df.columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert outs[0] == outs[2] and outs[1] == outs[3]


def test_jobs_store_typed_log_columns_without_the_parsed_lines(spark):
    lay = Layers(spark, data_root("sf0.001"))
    assert lay.logs.columns == [c for c in lay.parsed_logs.columns if c != "log_json"]
    assert lay.logs.exceptAll(lay.parsed_logs.drop("log_json")).isEmpty() and lay.logs.count() == lay.parsed_logs.count()
