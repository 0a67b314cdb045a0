"""Evidence-based scoring: per-claimant flags from the detectors, scores and referral reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, Thresholds
from claimlens.operators import detectors, fusion
from claimlens.operators.scoring import risk_tier

# Reason labels of the referral queue, in the order they are listed, each with
# the evidence flag column it reads.
REASONS = (
    ("RING_DEVICE", "ring_device"),
    ("SHARED_PROXY_IP", "shared_proxy_ip"),
    ("SCRIPTED_CLIENT", "scripted_client"),
    ("FAST_DWELL", "fast_dwell"),
    ("ROUND_AMOUNT", "round_amount"),
    ("MANUAL_ENTRY", "manual_entry"),
    ("DAILY_VELOCITY", "daily_velocity"),
    ("SYNTHETIC_SIN", "synthetic_sin"),
    ("STRUCTURING", "structuring"),
    ("HIGH_RISK_MCC", "high_risk_mcc"),
    ("COLLUSION_GROUP", "collusion_group"),
    ("RING_BUILDING", "ring_building"),
    ("FUNNELLING_MERCHANT", "funnelling_merchant"),
)
FLAG_COLUMNS = tuple(col for _, col in REASONS)

# Points of each flag in its component; each component is capped at 5.
DIGITAL_POINTS = (("ring_device", 2), ("shared_proxy_ip", 2), ("scripted_client", 1), ("fast_dwell", 1))
FINANCIAL_POINTS = (("round_amount", 1), ("manual_entry", 1), ("daily_velocity", 1), ("synthetic_sin", 2),
                    ("structuring", 2))
PROVIDER_POINTS = (("high_risk_mcc", 2), ("collusion_group", 2), ("ring_building", 2), ("funnelling_merchant", 2))
COMPONENT_CAP = 5

REFERRAL_ACTIONS = (("CRITICAL", "REFER_TO_SIU"), ("HIGH", "MANUAL_REVIEW"), ("MEDIUM", "MONITOR"), ("LOW", "NONE"))


def claimant_evidence(identities: DataFrame, ledger: DataFrame, ledger_with_merchant: DataFrame,
                      logs: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per non-null ledger app_id: lifetime total and the 13 evidence flags.

    Every detector result is one row per claimant (or a distinct claimant
    list), so the claimant table is widened by key joins only.
    """
    payments = ledger.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.sum("amount").alias("total_claimed_amount"),
        F.bool_or(F.coalesce(F.col("is_suspicious_round_amount"), F.lit(False))).alias("round_amount"),
        F.bool_or(F.col("is_manual_entry_risk")).alias("manual_entry"),
        F.bool_or(F.coalesce(F.col("is_daily_velocity_risk"), F.lit(False))).alias("daily_velocity"),
        F.bool_or(F.col("is_high_risk_mcc")).alias("high_risk_mcc"),
    )
    bots = detectors.bot_signals(logs, t).select("app_id", "ring_device", "shared_proxy_ip", "scripted_client",
                                                 "fast_dwell")
    synthetic = detectors.synthetic_identities(identities, ledger).select("app_id", F.lit(True).alias("synthetic_sin"))
    struct = detectors.structuring(ledger, t).select("app_id", F.col("is_structuring").alias("structuring"))
    collusion = (fusion.merchant_integrity(ledger, t).where("is_merchant_collusion_risk")
                 .select("app_id").distinct().withColumn("collusion_group", F.lit(True)))
    addresses = detectors.canonical_addresses(identities)
    rings = detectors.building_rings(addresses, t)
    ring_ids = detectors.ring_claimants(addresses, rings)
    ring_building = ring_ids.withColumn("ring_building", F.lit(True))
    funnel = detectors.provider_funnelling(ledger_with_merchant, ring_ids, t)
    funnel_ids = detectors.funnelling_claimants(ledger_with_merchant, funnel) \
                          .withColumn("funnelling_merchant", F.lit(True))
    out = payments
    for side in (bots, synthetic, struct, collusion, ring_building, funnel_ids):
        out = out.join(side, "app_id", "left")
    return out.select("app_id", "total_claimed_amount",
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS])


def _points(table: tuple[tuple[str, int], ...]):
    total = None
    for col, pts in table:
        term = F.when(F.col(col), F.lit(pts)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return F.least(total, F.lit(COMPONENT_CAP)).cast("int")


def evidence_scores(evidence: DataFrame) -> DataFrame:
    """Three capped components from the evidence flags, their total and the tier."""
    scored = evidence.select(
        "app_id", F.col("total_claimed_amount").cast("decimal(28,2)").alias("total_claimed_amount"),
        _points(DIGITAL_POINTS).alias("digital_risk_score"),
        _points(FINANCIAL_POINTS).alias("financial_risk_score"),
        _points(PROVIDER_POINTS).alias("provider_risk_score"),
    )
    total = F.col("digital_risk_score") + F.col("financial_risk_score") + F.col("provider_risk_score")
    return scored.withColumn("total_risk_score", total).withColumn("risk_tier", risk_tier(total))


def referral_flags(evidence: DataFrame, scores: DataFrame) -> DataFrame:
    """Per scored claimant: ordered reason labels, their text and the referral action of its tier."""
    reasons = F.array_compact(F.array(*[F.when(F.col(col), F.lit(label)) for label, col in REASONS]))
    action = None
    for tier, act in REFERRAL_ACTIONS:
        action = F.when(F.col("risk_tier") == tier, act) if action is None else action.when(
            F.col("risk_tier") == tier, act)
    joined = scores.select("app_id", "risk_tier").join(evidence, "app_id", "left")
    return joined.select("app_id", "risk_tier", reasons.alias("reasons"),
                         F.array_join(reasons, ", ").alias("reason_text"), action.alias("action"))


def triangulate(identities: DataFrame, ledger: DataFrame, logs: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Claimants flagged at once in identity, payment and web-log evidence, with their row counts."""
    ident = identities.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("identity_rows"),
        F.bool_or(F.coalesce(F.col("is_duplicate_sin_risk"), F.lit(False))
                  | F.coalesce(F.col("is_high_occupancy_risk"), F.lit(False))).alias("__id_flag"))
    synth = detectors.synthetic_identities(identities, ledger).select("app_id", F.lit(True).alias("__synth"))
    pay = ledger.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.bool_or(F.coalesce(F.col("is_suspicious_round_amount"), F.lit(False)) | F.col("is_manual_entry_risk")
                  | F.coalesce(F.col("is_daily_velocity_risk"), F.lit(False))).alias("__pay_flag"))
    struct = detectors.structuring(ledger, t).select("app_id", "is_structuring")
    bots = detectors.bot_signals(logs, t).where("is_bot").select("app_id", "sessions")
    out = (bots.join(ident, "app_id", "inner").join(synth, "app_id", "left")
           .join(pay, "app_id", "inner").join(struct, "app_id", "left"))
    keep = ((F.col("__id_flag") | F.coalesce(F.col("__synth"), F.lit(False)))
            & (F.col("__pay_flag") | F.coalesce(F.col("is_structuring"), F.lit(False))))
    return out.where(keep).select("app_id", "identity_rows", "payments", "sessions")


# Reference SQL (DuckDB dialect) over the raw tables for the evidence scores,
# built from the detectors' reference SQL.
def _evidence_sql() -> str:
    from claimlens.operators.detectors import (ADDRESSES_CTE, BOT_SIGNALS_CTE, FUNNELLING_CTE, STRUCTURING_CTE,
                                               SYNTHETIC_CTE)
    from claimlens.operators.staging import staged_ctes
    return staged_ctes() + ADDRESSES_CTE + SYNTHETIC_CTE + BOT_SIGNALS_CTE + STRUCTURING_CTE + FUNNELLING_CTE + """,
collusion_groups AS (
  SELECT merchant_category, mcc_code FROM stage_ledger
  WHERE merchant_category IS NOT NULL AND mcc_code IS NOT NULL GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE is_suspicious_round_amount) / count(*) > 0.25 AND count(*) > 5),
funnel_ids AS (
  SELECT DISTINCT upper(trim(l.app_id, ' ')) AS app_id FROM ledger l
  JOIN provider_funnelling f ON upper(trim(l.merchant_name, ' ')) = f.merchant_name
  WHERE f.lift > 3 AND f.payments > 5),
pay AS (
  SELECT app_id, sum(amount) AS total_claimed_amount,
         bool_or(coalesce(is_suspicious_round_amount, false)) AS round_amount,
         bool_or(is_manual_entry_risk) AS manual_entry,
         bool_or(coalesce(is_daily_velocity_risk, false)) AS daily_velocity,
         bool_or(is_high_risk_mcc) AS high_risk_mcc
  FROM stage_ledger WHERE app_id IS NOT NULL GROUP BY 1),
collusion_ids AS (
  SELECT DISTINCT s.app_id FROM stage_ledger s JOIN collusion_groups g
    ON s.merchant_category = g.merchant_category AND s.mcc_code = g.mcc_code),
evidence AS (
  SELECT p.app_id, p.total_claimed_amount,
         coalesce(b.ring_device, false) AS ring_device, coalesce(b.shared_proxy_ip, false) AS shared_proxy_ip,
         coalesce(b.scripted_client, false) AS scripted_client, coalesce(b.fast_dwell, false) AS fast_dwell,
         p.round_amount, p.manual_entry, p.daily_velocity, si.app_id IS NOT NULL AS synthetic_sin,
         coalesce(st.is_structuring, false) AS structuring, p.high_risk_mcc,
         cg.app_id IS NOT NULL AS collusion_group, rc.app_id IS NOT NULL AS ring_building,
         fi.app_id IS NOT NULL AS funnelling_merchant
  FROM pay p
  LEFT JOIN bot_signals b ON p.app_id = b.app_id
  LEFT JOIN synthetic_identities si ON p.app_id = si.app_id
  LEFT JOIN structuring st ON p.app_id = st.app_id
  LEFT JOIN collusion_ids cg ON p.app_id = cg.app_id
  LEFT JOIN ring_claimants rc ON p.app_id = rc.app_id
  LEFT JOIN funnel_ids fi ON p.app_id = fi.app_id),
components AS (
  SELECT app_id, CAST(total_claimed_amount AS DECIMAL(28,2)) AS total_claimed_amount,
         CAST(least(5, 2 * ring_device::INT + 2 * shared_proxy_ip::INT + scripted_client::INT + fast_dwell::INT)
              AS INTEGER) AS digital_risk_score,
         CAST(least(5, round_amount::INT + manual_entry::INT + daily_velocity::INT + 2 * synthetic_sin::INT
                       + 2 * structuring::INT) AS INTEGER) AS financial_risk_score,
         CAST(least(5, 2 * high_risk_mcc::INT + 2 * collusion_group::INT + 2 * ring_building::INT
                       + 2 * funnelling_merchant::INT) AS INTEGER) AS provider_risk_score
  FROM evidence),
totals AS (SELECT *, digital_risk_score + financial_risk_score + provider_risk_score AS total_risk_score
           FROM components),
evidence_scores AS (
  SELECT *, CASE WHEN total_risk_score >= 15 THEN 'CRITICAL' WHEN total_risk_score >= 10 THEN 'HIGH'
                 WHEN total_risk_score >= 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier FROM totals)"""


EVIDENCE_CTE = _evidence_sql()

EVIDENCE_SCORES_SQL = EVIDENCE_CTE + "\nSELECT * FROM evidence_scores"

REFERRAL_FLAGS_SQL = EVIDENCE_CTE + """,
reasons AS (
  SELECT s.app_id, s.risk_tier, list_filter([
           CASE WHEN e.ring_device THEN 'RING_DEVICE' END, CASE WHEN e.shared_proxy_ip THEN 'SHARED_PROXY_IP' END,
           CASE WHEN e.scripted_client THEN 'SCRIPTED_CLIENT' END, CASE WHEN e.fast_dwell THEN 'FAST_DWELL' END,
           CASE WHEN e.round_amount THEN 'ROUND_AMOUNT' END, CASE WHEN e.manual_entry THEN 'MANUAL_ENTRY' END,
           CASE WHEN e.daily_velocity THEN 'DAILY_VELOCITY' END, CASE WHEN e.synthetic_sin THEN 'SYNTHETIC_SIN' END,
           CASE WHEN e.structuring THEN 'STRUCTURING' END, CASE WHEN e.high_risk_mcc THEN 'HIGH_RISK_MCC' END,
           CASE WHEN e.collusion_group THEN 'COLLUSION_GROUP' END, CASE WHEN e.ring_building THEN 'RING_BUILDING' END,
           CASE WHEN e.funnelling_merchant THEN 'FUNNELLING_MERCHANT' END], lambda x: x IS NOT NULL) AS reasons
  FROM evidence_scores s JOIN evidence e ON s.app_id = e.app_id)
SELECT app_id, risk_tier, reasons, array_to_string(reasons, ', ') AS reason_text,
       CASE risk_tier WHEN 'CRITICAL' THEN 'REFER_TO_SIU' WHEN 'HIGH' THEN 'MANUAL_REVIEW'
                      WHEN 'MEDIUM' THEN 'MONITOR' ELSE 'NONE' END AS action
FROM reasons
"""

SIU_TIER_BACKTEST_SQL = EVIDENCE_CTE + """,
closed AS (SELECT upper(trim(app_id, ' ')) AS app_id, bool_or(outcome = 'CONFIRMED_FRAUD') AS confirmed
           FROM siu_cases WHERE outcome IS NOT NULL GROUP BY 1)
SELECT s.risk_tier, count(*) AS claimants, count(c.app_id) AS investigated,
       count(*) FILTER (WHERE coalesce(c.confirmed, false)) AS confirmed,
       CASE WHEN count(c.app_id) > 0 THEN count(*) FILTER (WHERE coalesce(c.confirmed, false)) / count(c.app_id) END
         AS confirm_rate
FROM evidence_scores s LEFT JOIN closed c ON s.app_id = c.app_id GROUP BY 1
"""


def _rescored_prefix() -> str:
    return EVIDENCE_CTE + """,
claimant_scores AS (SELECT * FROM evidence_scores)"""


def _rescored_marts():
    from claimlens.operators import marts
    return (marts.provider_status_sql("lifetime", _rescored_prefix()),
            marts.fraud_exposure_sql("lifetime", _rescored_prefix()))


RESCORED_PROVIDER_STATUS_SQL, RESCORED_FRAUD_EXPOSURE_SQL = _rescored_marts()

RESCORED_CLAIMANT_RISK_SQL = EVIDENCE_CTE + """,
network AS (SELECT app_id, max(ip_address) AS ip_address, max(browser) AS browser FROM stage_logs
            WHERE app_id IS NOT NULL GROUP BY 1)
SELECT s.app_id, s.total_claimed_amount, n.ip_address, n.browser, s.digital_risk_score, s.financial_risk_score,
       s.provider_risk_score, s.total_risk_score, s.risk_tier,
       CASE WHEN n.browser = 'Python-Requests' THEN 1 ELSE 0 END AS is_bot_tool
FROM evidence_scores s LEFT JOIN network n ON s.app_id = n.app_id
"""

TRIANGULATE_SQL = EVIDENCE_CTE + """,
bots AS (SELECT app_id, sessions FROM bot_signals WHERE ring_device OR shared_proxy_ip OR scripted_client),
ident AS (SELECT app_id, count(*) AS identity_rows,
                 bool_or(coalesce(is_duplicate_sin_risk, false) OR coalesce(is_high_occupancy_risk, false)) AS flag
          FROM stage_identities WHERE app_id IS NOT NULL GROUP BY 1),
pays AS (SELECT app_id, count(*) AS payments,
                bool_or(coalesce(is_suspicious_round_amount, false) OR is_manual_entry_risk
                        OR coalesce(is_daily_velocity_risk, false)) AS flag
         FROM stage_ledger WHERE app_id IS NOT NULL GROUP BY 1)
SELECT b.app_id, i.identity_rows, p.payments, b.sessions
FROM bots b JOIN ident i ON b.app_id = i.app_id JOIN pays p ON b.app_id = p.app_id
LEFT JOIN synthetic_identities si ON b.app_id = si.app_id LEFT JOIN structuring st ON b.app_id = st.app_id
WHERE (i.flag OR si.app_id IS NOT NULL) AND (p.flag OR coalesce(st.is_structuring, false))
"""
