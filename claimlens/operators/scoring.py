"""Claimant scoring: lifetime totals, one IP and browser, three components and a tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import LOWEST_TIER, RISK_TIERS
from claimlens.operators.staging import staged_ctes

SCORE_OUTPUT = (
    "app_id", "total_claimed_amount", "ip_address", "browser", "digital_risk_score",
    "financial_risk_score", "provider_risk_score", "total_risk_score", "risk_tier",
)
# The published score gives every claimant 5 points in each component.
CONSTANT_COMPONENT = 5


def risk_tier(total: Column) -> Column:
    """Tier of a total score: CRITICAL at 15, HIGH at 10, MEDIUM at 5, else LOW."""
    expr = None
    for floor, tier in RISK_TIERS:
        expr = F.when(total >= floor, tier) if expr is None else expr.when(total >= floor, tier)
    return expr.otherwise(LOWEST_TIER)


def claimed_totals(ledger: DataFrame) -> DataFrame:
    """Sum of every payment per claimant, whatever its status (null app_id is one group)."""
    return ledger.groupBy("app_id").agg(F.sum("amount").alias("total_claimed_amount"))


def claimant_network(logs: DataFrame) -> DataFrame:
    """Greatest IP and greatest browser per claimant, taken separately."""
    return (logs.select("app_id", "ip_address", "browser").where(F.col("app_id").isNotNull())
            .groupBy("app_id").agg(F.max("ip_address").alias("ip_address"), F.max("browser").alias("browser")))


def score_claimants(ledger: DataFrame, logs: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Per ledger claimant: total claimed, one IP and browser, three component scores, total and tier.

    Without ``components`` each component is the constant 5, so every claimant
    totals 15 and is CRITICAL.  ``components`` (app_id and the three component
    columns) replaces them, claimants missing from it scoring 0.
    """
    base = claimed_totals(ledger).join(claimant_network(logs), "app_id", "left")
    if components is None:
        comp = {name: F.lit(CONSTANT_COMPONENT) for name in
                ("digital_risk_score", "financial_risk_score", "provider_risk_score")}
        scored = base.withColumns(comp)
    else:
        scored = base.join(components.select("app_id", "digital_risk_score", "financial_risk_score",
                                             "provider_risk_score"), "app_id", "left")
        scored = scored.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in
                                     ("digital_risk_score", "financial_risk_score", "provider_risk_score")})
    total = F.col("digital_risk_score") + F.col("financial_risk_score") + F.col("provider_risk_score")
    scored = scored.withColumn("total_risk_score", total)
    return scored.select(*SCORE_OUTPUT[:8], risk_tier(F.col("total_risk_score")).alias("risk_tier"))


# Reference SQL (DuckDB dialect) for the constant-component scores.

TIER_SQL = ("CASE WHEN total_risk_score >= 15 THEN 'CRITICAL' WHEN total_risk_score >= 10 THEN 'HIGH' "
            "WHEN total_risk_score >= 5 THEN 'MEDIUM' ELSE 'LOW' END")

SCORES_CTE = f""",
claimed AS (SELECT app_id, sum(amount) AS total_claimed_amount FROM stage_ledger GROUP BY 1),
network AS (SELECT app_id, max(ip_address) AS ip_address, max(browser) AS browser FROM stage_logs
            WHERE app_id IS NOT NULL GROUP BY 1),
components AS (SELECT c.app_id, CAST(c.total_claimed_amount AS DECIMAL(28,2)) AS total_claimed_amount,
                      n.ip_address, n.browser, 5 AS digital_risk_score, 5 AS financial_risk_score,
                      5 AS provider_risk_score, 15 AS total_risk_score
               FROM claimed c LEFT JOIN network n ON c.app_id = n.app_id),
claimant_scores AS (SELECT *, {TIER_SQL} AS risk_tier FROM components)"""

CLAIMANT_SCORES_SQL = staged_ctes() + SCORES_CTE + "\nSELECT * FROM claimant_scores"
