"""Jobs of the identity history and the star schema.

History jobs apply every identity extract in batch order into versioned
tables under a fresh folder of the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import history as hist
from claimlens.operators import reports, staging, star, timeline
from claimlens.plans.layers import Layers, published
from claimlens.session import run_folder
from claimlens.sources import bronze

IDENTITY_AS_OF = dt.datetime(2026, 2, 20, 0, 0, 0)


def _extracts(spark: SparkSession, root: str) -> DataFrame:
    raw = Layers(spark, root).raw
    return bronze.identity_extracts(raw.identities, raw.identity_batches)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    versions, _ = hist.identity_snapshot(spark, _extracts(spark, root), run_folder(spark, "identity-history"))
    return versions


def identity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_history(spark, root)


def identity_current(spark: SparkSession, root: str) -> DataFrame:
    state, _ = hist.identity_current(spark, _extracts(spark, root), run_folder(spark, "identity-current"))
    return state


def identity_as_of(spark: SparkSession, root: str) -> DataFrame:
    return hist.identity_as_of(snapshot_history(spark, root), IDENTITY_AS_OF)


def nurtured_accounts(spark: SparkSession, root: str) -> DataFrame:
    return hist.nurtured_accounts(snapshot_history(spark, root))


def claimant_dim(spark: SparkSession, root: str) -> DataFrame:
    return hist.claimant_dim(snapshot_history(spark, root))


def claims_fact(spark: SparkSession, root: str) -> DataFrame:
    """The claims fact, written partitioned by month of date_key and read back."""
    lay = Layers(spark, root)
    fact = star.claims_fact(lay.ledger_with_merchant, snapshot_history(spark, root), lay.logs)
    path = run_folder(spark, "claims-fact")
    star.write_claims_fact(fact, path)
    return spark.read.parquet(path).select(*star.FACT_COLUMNS)


def clinic_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.clinic_dim(Layers(spark, root).ledger_with_merchant)


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension; the link table from addresses to locations is written beside it."""
    extracts = _extracts(spark, root)
    published(spark, root, star.location_links(extracts), "location_links", "GOLD")
    return published(spark, root, star.location_dim(extracts), "location_dim", "GOLD")


def device_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.device_dim(Layers(spark, root).logs)


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return star.date_dim(lay.ledger, lay.logs)


def claimant_timeline(spark: SparkSession, root: str) -> DataFrame:
    raw = Layers(spark, root).raw
    return timeline.claimant_timeline(snapshot_history(spark, root), staging.ledger_columns(raw.ledger),
                                      staging.stage_logs(raw.web_logs), raw.siu_cases)


def exposure_cube(spark: SparkSession, root: str) -> DataFrame:
    return reports.exposure_cube(staging.ledger_columns(Layers(spark, root).raw.ledger), identity_current(spark, root))
