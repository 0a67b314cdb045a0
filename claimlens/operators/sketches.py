"""Approximate aggregates: distinct counts with HyperLogLog, quantiles with Greenwald-Khanna.

Both sketches merge partial states map-side, so a group of any size costs
one small state per partition instead of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# The same accuracy for sketches that start small: 2^14 buckets once a group has many values.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_ip_claimants_daily(logs: DataFrame) -> DataFrame:
    """Per (IP, day): exact line count and approximate distinct claimants.

    There are about as many groups as visits, most with one claimant.  So their
    sketches list the few values they have and grow only with more of them; one
    of fixed size would take 13 KB in every group.
    """
    rows = logs.where(F.col("ip_address").isNotNull() & F.col("app_id").isNotNull()
                      & F.col("event_timestamp").isNotNull())
    return rows.groupBy("ip_address", F.to_date("event_timestamp").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("app_id", SKETCH_BITS)), F.lit(1)).alias("approx_claimants"))


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Per category: exact payment count and approximate 50th, 90th and 99th percentile amounts."""
    rows = ledger.where(F.col("amount").isNotNull() & F.col("merchant_category").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = rows.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("payments"), q.alias("q"))
    return g.select("merchant_category", "payments", *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                                                       for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_ips(logs: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """IPs carrying more than ``share`` of all log lines with an IP, with their line counts.

    Counts are partial aggregates per IP; the total is a scalar subquery run once.
    """
    rows = logs.where(F.col("ip_address").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_ip = rows.groupBy("ip_address").agg(F.count(F.lit(1)).alias("approx_events"))
    return per_ip.where(F.col("approx_events") > total * F.lit(share))


def approx_daily_active_claimants(ledger: DataFrame, logs: DataFrame) -> DataFrame:
    """Per day: approximate distinct claimants active in payments or web logs (each id once)."""
    pay = ledger.select("app_id", F.to_date("transaction_at").alias("activity_date"))
    web = logs.select("app_id", F.to_date("event_timestamp").alias("activity_date"))
    rows = pay.unionByName(web).where(F.col("app_id").isNotNull() & F.col("activity_date").isNotNull())
    return rows.groupBy("activity_date").agg(F.approx_count_distinct("app_id", DISTINCT_RSD).alias("approx_claimants"))


def approx_provider_claimants(ledger: DataFrame) -> DataFrame:
    """Per (category, code): exact payment count and approximate distinct claimants."""
    return ledger.groupBy("merchant_category", "mcc_code").agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("app_id", DISTINCT_RSD).alias("approx_claimants"))
