"""Jobs of the approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import sketches
from claimlens.plans.layers import Layers


def approx_ip_claimants_daily(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_ip_claimants_daily(Layers(spark, root).logs)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_amount_quantiles(Layers(spark, root).ledger)


def heavy_hitter_ips(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_ips(Layers(spark, root).logs)


def approx_daily_active_claimants(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return sketches.approx_daily_active_claimants(lay.ledger, lay.logs)


def approx_provider_claimants(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_provider_claimants(Layers(spark, root).ledger)
