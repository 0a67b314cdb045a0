"""Jobs of the detectors, evidence scoring and reports.

Each job takes a Spark session and a data root holding the raw tables and
returns the table it publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import cases, detectors, evidence, graph, marts, merchants, reports, rolling, scoring, staging
from claimlens.plans.layers import Layers, evidence_of, published
from claimlens.session import checkpoint_root


def canonical_addresses(spark: SparkSession, root: str) -> DataFrame:
    return detectors.canonical_addresses(Layers(spark, root).identities)


def building_rings(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.building_rings(detectors.canonical_addresses(lay.identities), lay.t)


def synthetic_identities(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.synthetic_identities(lay.identities, lay.ledger)


def provider_funnelling(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    addresses = detectors.canonical_addresses(lay.identities)
    cohort = detectors.ring_claimants(addresses, detectors.building_rings(addresses, lay.t))
    return detectors.provider_funnelling(lay.ledger_with_merchant, cohort, lay.t)


def bot_signals(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.bot_signals(lay.logs, lay.t)


def structuring(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.structuring(lay.ledger, lay.t)


def double_billing(spark: SparkSession, root: str) -> DataFrame:
    return detectors.double_billing(Layers(spark, root).raw.ledger)


def dedup_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated ledger, written as a silver table."""
    return published(spark, root, detectors.dedup_ledger(Layers(spark, root).raw.ledger), "dedup_ledger", "SILVER_WAREHOUSE")


def watchlist_payments(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.watchlist_payments(lay.identities, lay.ledger_with_merchant, lay.raw.watchlist)


def watchlist_sessions(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return detectors.watchlist_sessions(lay.identities, lay.logs, lay.raw.watchlist)


def evidence_scores(spark: SparkSession, root: str) -> DataFrame:
    return evidence.evidence_scores(evidence_of(Layers(spark, root)))


def referral_flags(spark: SparkSession, root: str) -> DataFrame:
    """The referral queue, published as a gold table."""
    ev = evidence_of(Layers(spark, root))
    return published(spark, root, evidence.referral_flags(ev, evidence.evidence_scores(ev)), "referral_flags", "GOLD")


def triangulate(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return evidence.triangulate(lay.identities, lay.ledger, lay.logs, lay.t)


def rescored_claimant_risk(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    scores = evidence.evidence_scores(evidence_of(lay))
    network = scoring.claimant_network(lay.logs)
    joined = scores.join(network, "app_id", "left").select(*scoring.SCORE_OUTPUT)
    return marts.claimant_risk(joined)


def rescored_provider_status(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return marts.provider_status(lay.ledger, evidence.evidence_scores(evidence_of(lay)), lay.as_of, lay.t)


def rescored_fraud_exposure(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return marts.fraud_exposure(lay.ledger, lay.logs, evidence.evidence_scores(evidence_of(lay)))


def siu_tier_backtest(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return reports.siu_tier_backtest(evidence.evidence_scores(evidence_of(lay)), lay.raw.siu_cases)


def whale_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.whale_concentration(Layers(spark, root).scores)


def ip_exposure(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return reports.ip_exposure(lay.logs, lay.scores)


def category_severity(spark: SparkSession, root: str) -> DataFrame:
    """Category severity report, published; read by dollars descending."""
    table = published(spark, root, reports.category_severity(Layers(spark, root).ledger), "category_severity", "GOLD")
    return table.orderBy(F.col("dollars").desc(), F.col("merchant_category").asc())


def exposure_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.exposure_summary(Layers(spark, root).scores)


def claimant_360(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return reports.claimant_360(lay.identities, lay.ledger, lay.logs, lay.raw.siu_cases)


def _payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments with their merchant, planned lazily: a job scans the columns that it needs."""
    return staging.ledger_columns(Layers(spark, root).raw.ledger, keep=("merchant_name",))


def merchant_overlap(spark: SparkSession, root: str) -> DataFrame:
    return merchants.merchant_overlap(_payments(spark, root))


def merchant_day_spikes(spark: SparkSession, root: str) -> DataFrame:
    return merchants.merchant_day_spikes(_payments(spark, root))


def rolling_spend(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_spend(_payments(spark, root))


def siu_case_packages(spark: SparkSession, root: str) -> DataFrame:
    """Investigation packages; the table of their members is published beside them."""
    lay = Layers(spark, root)
    checkpoint_root(spark)
    found = evidence_of(lay).checkpoint()
    scores = evidence.evidence_scores(found)
    referrals = evidence.referral_flags(found, scores)
    members = published(spark, root, cases.package_members(
        referrals, graph.identity_rings(lay.identities), graph.device_rings(lay.logs)), "siu_case_package_members", "GOLD")
    return published(spark, root, cases.case_packages(members, referrals, scores, lay.raw.siu_cases), "siu_case_packages", "GOLD")


def preventable_loss(spark: SparkSession, root: str) -> DataFrame:
    raw = Layers(spark, root).raw
    return cases.preventable_loss(staging.ledger_columns(raw.ledger), staging.stage_logs(raw.web_logs), raw.siu_cases)
