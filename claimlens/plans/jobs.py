"""Core jobs: staging, warehouse models, gold marts and data tests.

Each job takes a Spark session and a data root holding the raw tables and
returns the table it publishes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import fusion, marts, quality
from claimlens.plans.layers import Layers, published

log = logging.getLogger(__name__)


def stage_identities(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).identities


def stage_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).ledger


def stage_logs(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).parsed_logs


def profile_link(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return fusion.link_profiles(lay.identities, lay.logs, lay.ledger, lay.t)


def profile_link_merged(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return fusion.link_profiles(lay.identities, lay.logs, lay.ledger, lay.t, merge_orphans=True)


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return fusion.address_clusters(lay.identities, lay.t)


def device_attribution(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return fusion.device_attribution(lay.logs, lay.as_of, lay.t)


def merchant_integrity(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).merchant_integrity()


def claimant_scores(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).scores


def claimant_risk(spark: SparkSession, root: str) -> DataFrame:
    """Gold claimant risk table, published."""
    return published(spark, root, marts.claimant_risk(Layers(spark, root).scores), "claimant_risk", "GOLD")


def provider_status(spark: SparkSession, root: str) -> DataFrame:
    """Gold provider dimension, published, followed by its two data tests (failures are logged)."""
    table = published(spark, root, Layers(spark, root).provider_status, "provider_status", "GOLD")
    duplicates = quality.check_unique(table, "provider_key").count()
    missing = quality.check_not_null(table, "provider_key", "provider_name").count()
    if duplicates or missing:
        log.warning("provider_key data tests failed: %d duplicated keys, %d rows without a key", duplicates, missing)
    return table


def provider_status_attributed(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return marts.provider_status(lay.ledger, lay.scores, lay.as_of, lay.t, exposure="attributed")


def daily_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily velocity mart, published; read newest day first."""
    lay = Layers(spark, root)
    table = published(spark, root, marts.daily_velocity(lay.logs, lay.scores, lay.as_of, lay.t), "daily_velocity", "GOLD")
    return table.orderBy(F.col("activity_date").desc())


def daily_velocity_attributed(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return marts.daily_velocity(lay.logs, lay.scores, lay.as_of, lay.t, ledger=lay.ledger, exposure="attributed")


def fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily exposure mart, published; read newest day first, then tier descending."""
    lay = Layers(spark, root)
    table = published(spark, root, marts.fraud_exposure(lay.ledger, lay.logs, lay.scores), "fraud_exposure", "GOLD")
    return table.orderBy(F.col("event_date").desc(), F.col("risk_tier").desc())


def fraud_exposure_attributed(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return marts.fraud_exposure(lay.ledger, lay.logs, lay.scores, exposure="attributed")


def check_provider_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Provider keys held by several rows; their number is logged, and zero passes."""
    found = published(spark, root, quality.check_unique(Layers(spark, root).provider_status, "provider_key"),
                      "check_provider_key_unique", "DATA_TESTS")
    failed = quality.failures(found)
    log.log(logging.WARNING if failed else logging.INFO, "check_provider_key_unique: %d failures", failed)
    return found


def check_provider_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(Layers(spark, root).provider_status, "provider_key",
                                  "provider_name", "mcc_code", "total_claimants_served")
