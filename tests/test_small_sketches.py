"""Sketches of small groups."""

from claimlens.operators.sketches import approx_ip_claimants_daily


def test_small_groups_are_counted_without_error(spark):
    # Made-up visits: 3,000 addresses with 14 claimants each.  Buckets of fixed size would mix up some of them.
    logs = spark.range(42_000).selectExpr("concat('ip', id % 3000) AS ip_address", "concat('A', id) AS app_id",
                                          "timestamp_ntz'2026-01-01 10:00:00' AS event_timestamp")
    assert [tuple(r) for r in approx_ip_claimants_daily(logs).select("events", "approx_claimants").distinct().collect()] == [(14, 14)]
