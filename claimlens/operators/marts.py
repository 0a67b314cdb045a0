"""Gold marts: claimant risk, provider status, daily velocity and daily exposure.

The published marts repeat a claimant's lifetime total once per payment,
login or active day (``exposure="lifetime"``).  ``exposure="attributed"``
counts each payment once instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, DEFAULT_AS_OF, HIGH_RISK_TIERS, SCRIPTED_BROWSER, Thresholds
from claimlens.functions import ntz, round2_ratio
from claimlens.operators.scoring import SCORES_CTE
from claimlens.operators.staging import staged_ctes

DECIMAL_TOTAL = "decimal(28,2)"


def claimant_risk(scores: DataFrame) -> DataFrame:
    """The scores with is_bot_tool: 1 when the (greatest) browser is exactly Python-Requests."""
    bot = F.col("browser").eqNullSafe(F.lit(SCRIPTED_BROWSER)).cast("int")
    return scores.select(*scores.columns, bot.alias("is_bot_tool"))


def provider_status(ledger: DataFrame, scores: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    t: Thresholds = DEFAULT, exposure: str = "lifetime") -> DataFrame:
    """Per (merchant category, code): claimants served, high-risk claimants, exposure, risk index, status.

    Each payment takes the score row of its claimant.  Exposure sums the
    claimant's lifetime total once per payment of a HIGH or CRITICAL claimant
    (``lifetime``) or the payment's own amount (``attributed``).  Groups with a
    null category or code report zero risk measures.  One aggregation pass
    computes every measure.
    """
    s = scores.select("app_id", F.col("total_claimed_amount").alias("__lifetime"), "total_risk_score",
                      F.col("risk_tier").isin(*HIGH_RISK_TIERS).alias("__high"))
    p = ledger.select("merchant_category", "mcc_code", "app_id", "amount")
    rows = p.join(s, "app_id", "left")
    dollars = F.col("__lifetime") if exposure == "lifetime" else F.col("amount")
    g = rows.groupBy("merchant_category", "mcc_code").agg(
        F.count_distinct("app_id").alias("total_claimants_served"),
        F.count_distinct(F.when(F.col("__high"), F.col("app_id"))).alias("__high_claimants"),
        F.sum(F.when(F.col("__high"), dollars)).alias("__exposure"),
        F.sum("total_risk_score").alias("__score_sum"),
        F.count("total_risk_score").alias("__score_n"),
    )
    keyed = F.col("merchant_category").isNotNull() & F.col("mcc_code").isNotNull()
    high = F.when(keyed, F.col("__high_claimants")).otherwise(F.lit(0)).cast("long")
    expo = F.when(keyed, F.coalesce(F.col("__exposure"), F.lit(0))).otherwise(F.lit(0)).cast(DECIMAL_TOTAL)
    index = F.when(keyed, F.coalesce(round2_ratio(F.col("__score_sum"), F.col("__score_n")), F.lit(0.0))) \
             .otherwise(F.lit(0.0))
    g = g.select("merchant_category", "mcc_code", "total_claimants_served",
                 high.alias("high_risk_claimant_count"), expo.alias("total_exposure_dollars"),
                 index.alias("provider_risk_index"))
    status = (F.when((F.col("total_exposure_dollars") > t.watchlist_exposure)
                     | (F.col("high_risk_claimant_count") > t.watchlist_high_risk), "CRITICAL_WATCHLIST")
               .when((F.col("total_exposure_dollars") > t.investigation_exposure)
                     | (F.col("high_risk_claimant_count") > t.investigation_high_risk), "UNDER_INVESTIGATION")
               .otherwise("ACTIVE"))
    return g.select(
        F.md5(F.concat(F.col("merchant_category"), F.col("mcc_code"))).alias("provider_key"),
        F.col("merchant_category").alias("provider_name"), "mcc_code", "total_claimants_served",
        "high_risk_claimant_count", "total_exposure_dollars", "provider_risk_index",
        status.alias("provider_status"), ntz(as_of).alias("last_audit_timestamp"),
    )


def daily_velocity(logs: DataFrame, scores: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   t: Thresholds = DEFAULT, ledger: DataFrame | None = None,
                   exposure: str = "lifetime") -> DataFrame:
    """Per log day: scored claimants active, their IPs, scripted claimants, exposure and threat level.

    Claimant-days are de-duplicated before the join to the scores, so each
    claimant counts once per day.  With ``exposure="attributed"`` (``ledger``
    required) the exposure is that day's payments of the active claimants.
    Ordered newest day first.
    """
    days = (logs.select("app_id", F.to_date("event_timestamp").alias("activity_date"))
            .where(F.col("activity_date").isNotNull() & F.col("app_id").isNotNull()).distinct())
    s = scores.select("app_id", "ip_address", "browser", "total_claimed_amount")
    active = days.join(s, "app_id", "inner")
    if exposure == "lifetime":
        active = active.withColumn("__dollars", F.col("total_claimed_amount"))
    else:
        if ledger is None:
            raise ValueError("attributed exposure needs the staged ledger")
        spent = (ledger.select("app_id", F.to_date("transaction_at").alias("activity_date"), "amount")
                 .where(F.col("activity_date").isNotNull())
                 .groupBy("app_id", "activity_date").agg(F.sum("amount").alias("__dollars")))
        active = active.join(spent, ["app_id", "activity_date"], "left")
    g = active.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("total_claims_filed"),
        F.count_distinct("ip_address").alias("unique_ip_count"),
        F.count_if(F.col("browser") == SCRIPTED_BROWSER).alias("bot_tool_claims"),
        F.sum("__dollars").alias("__exposure"),
    )
    ratio = F.try_divide(F.col("total_claims_filed"), F.col("unique_ip_count"))
    threat = (F.when((F.col("bot_tool_claims") > t.bot_attack_scripted) | (ratio > t.bot_attack_ratio),
                     "CRITICAL_BOT_ATTACK")
               .when(ratio > t.elevated_ratio, "ELEVATED_ACTIVITY")
               .otherwise("STABLE"))
    expo = F.col("__exposure")
    if exposure != "lifetime":
        expo = F.coalesce(expo, F.lit(0))
    return g.select(
        "activity_date", "total_claims_filed", "unique_ip_count", "bot_tool_claims",
        expo.cast(DECIMAL_TOTAL).alias("daily_exposure"),
        round2_ratio(F.col("total_claims_filed"), F.col("unique_ip_count")).alias("velocity_score"),
        threat.alias("threat_level"),
        ntz(as_of).alias("processed_at"),
    ).orderBy(F.col("activity_date").desc())


def fraud_exposure(ledger: DataFrame, logs: DataFrame, scores: DataFrame, exposure: str = "lifetime") -> DataFrame:
    """Per (day, risk tier) over payments and logins: active claimants, mean score, incidents, dollars at risk.

    Activity rows are first reduced to (claimant, day) with their row count and
    the day's payment sum, so the join to the scores sees one row per claimant
    and day instead of one per event.  Ordered newest day first, then tier in
    descending alphabetical order.
    """
    pay = ledger.select("app_id", F.to_date("transaction_at").cast("timestamp_ntz").alias("event_date"), "amount")
    log = logs.select("app_id", F.to_date("event_timestamp").cast("timestamp_ntz").alias("event_date"),
                      F.lit(None).cast("decimal(18,2)").alias("amount"))
    activity = (pay.unionByName(log).where(F.col("event_date").isNotNull())
                .groupBy("app_id", "event_date")
                .agg(F.count(F.lit(1)).alias("__n"), F.sum("amount").alias("__paid")))
    s = scores.select("app_id", "risk_tier", "total_risk_score", "total_claimed_amount")
    rows = activity.join(s, "app_id", "inner")
    critical = F.col("risk_tier") == "CRITICAL"
    if exposure == "lifetime":
        dollars = F.col("total_claimed_amount") * F.col("__n")
    else:
        dollars = F.col("__paid")
    g = rows.groupBy("event_date", "risk_tier").agg(
        F.count_distinct("app_id").alias("daily_active_claimants"),
        F.sum(F.col("total_risk_score") * F.col("__n")).alias("__score_sum"),
        F.sum(F.when(F.col("total_risk_score").isNotNull(), F.col("__n"))).alias("__score_n"),
        F.sum(F.when(critical, F.col("__n")).otherwise(0)).alias("critical_incident_count"),
        F.sum(F.when(critical, dollars)).alias("__dollars"),
    )
    return g.select(
        "event_date", "risk_tier", "daily_active_claimants",
        round2_ratio(F.col("__score_sum"), F.col("__score_n")).alias("avg_daily_risk_score"),
        F.col("critical_incident_count").cast("long").alias("critical_incident_count"),
        F.coalesce(F.col("__dollars"), F.lit(0)).cast(DECIMAL_TOTAL).alias("critical_dollars_at_risk"),
    ).orderBy(F.col("event_date").desc(), F.col("risk_tier").desc())


# Reference SQL (DuckDB dialect) over the raw tables for the gold marts.

_SCORED = staged_ctes() + SCORES_CTE

CLAIMANT_RISK_SQL = _SCORED + """
SELECT *, CASE WHEN browser = 'Python-Requests' THEN 1 ELSE 0 END AS is_bot_tool FROM claimant_scores
"""


def provider_status_sql(exposure: str, prefix: str = _SCORED) -> str:
    """Provider status SQL over a WITH-prefix that defines stage_ledger and claimant_scores."""
    dollars = "lifetime" if exposure == "lifetime" else "amount"
    return prefix + f""",
r AS (SELECT p.merchant_category, p.mcc_code, p.app_id, p.amount, s.total_claimed_amount AS lifetime,
             s.total_risk_score, s.risk_tier IN ('HIGH', 'CRITICAL') AS high
      FROM stage_ledger p LEFT JOIN claimant_scores s ON p.app_id = s.app_id),
g AS (SELECT merchant_category, mcc_code, count(DISTINCT app_id) AS served,
             count(DISTINCT CASE WHEN high THEN app_id END) AS hc,
             sum(CASE WHEN high THEN {dollars} END) AS expo,
             sum(total_risk_score) AS ss, count(total_risk_score) AS sn,
             merchant_category IS NOT NULL AND mcc_code IS NOT NULL AS keyed
      FROM r GROUP BY 1, 2),
m AS (SELECT merchant_category, mcc_code, served,
             CASE WHEN keyed THEN hc ELSE 0 END AS hc,
             CAST(CASE WHEN keyed THEN coalesce(expo, 0) ELSE 0 END AS DECIMAL(28,2)) AS expo,
             CASE WHEN keyed AND sn > 0 THEN CAST((200 * ss + sn) // (2 * sn) AS DOUBLE) / 100 ELSE 0.0 END AS idx
      FROM g)
SELECT md5(merchant_category || mcc_code) AS provider_key, merchant_category AS provider_name, mcc_code,
       served AS total_claimants_served, hc AS high_risk_claimant_count, expo AS total_exposure_dollars,
       idx AS provider_risk_index,
       CASE WHEN expo > 500000 OR hc > 15 THEN 'CRITICAL_WATCHLIST'
            WHEN expo > 100000 OR hc > 5 THEN 'UNDER_INVESTIGATION' ELSE 'ACTIVE' END AS provider_status,
       TIMESTAMP '2026-03-06 00:00:00' AS last_audit_timestamp
FROM m
"""


PROVIDER_STATUS_SQL = provider_status_sql("lifetime")
PROVIDER_STATUS_ATTRIBUTED_SQL = provider_status_sql("attributed")

CHECK_PROVIDER_KEY_UNIQUE_SQL = f"""
SELECT provider_key, count(*) AS n_rows FROM ({PROVIDER_STATUS_SQL}) ps
WHERE provider_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_PROVIDER_KEY_NOT_NULL_SQL = f"""
SELECT provider_name, mcc_code, total_claimants_served FROM ({PROVIDER_STATUS_SQL}) ps WHERE provider_key IS NULL
"""


def _daily_velocity_sql(exposure: str) -> str:
    if exposure == "lifetime":
        spend, dollars = "", "a.total_claimed_amount"
    else:
        spend = """,
spend AS (SELECT app_id, CAST(transaction_at AS DATE) AS activity_date, sum(amount) AS paid FROM stage_ledger
          WHERE transaction_at IS NOT NULL GROUP BY 1, 2)"""
        dollars = "coalesce(sp.paid, 0)"
    join = "" if exposure == "lifetime" else \
        " LEFT JOIN spend sp ON sp.app_id = a.app_id AND sp.activity_date = a.activity_date"
    expo = "sum(d)" if exposure == "lifetime" else "coalesce(sum(d), 0)"
    return _SCORED + spend + f""",
days AS (SELECT DISTINCT app_id, CAST(event_timestamp AS DATE) AS activity_date FROM stage_logs
         WHERE event_timestamp IS NOT NULL AND app_id IS NOT NULL),
a AS (SELECT days.activity_date, days.app_id, s.ip_address, s.browser, s.total_claimed_amount
      FROM days JOIN claimant_scores s ON days.app_id = s.app_id),
b AS (SELECT a.*, {dollars} AS d FROM a{join}),
g AS (SELECT activity_date, count(*) AS c, count(DISTINCT ip_address) AS ips,
             count(*) FILTER (WHERE browser = 'Python-Requests') AS bots, {expo} AS expo
      FROM b GROUP BY 1)
SELECT activity_date, c AS total_claims_filed, ips AS unique_ip_count, bots AS bot_tool_claims,
       CAST(expo AS DECIMAL(28,2)) AS daily_exposure,
       CASE WHEN ips > 0 THEN CAST((200 * c + ips) // (2 * ips) AS DOUBLE) / 100 END AS velocity_score,
       CASE WHEN bots > 50 OR (ips > 0 AND c / ips > 2.0) THEN 'CRITICAL_BOT_ATTACK'
            WHEN ips > 0 AND c / ips > 1.2 THEN 'ELEVATED_ACTIVITY' ELSE 'STABLE' END AS threat_level,
       TIMESTAMP '2026-03-06 00:00:00' AS processed_at
FROM g ORDER BY activity_date DESC
"""


DAILY_VELOCITY_SQL = _daily_velocity_sql("lifetime")
DAILY_VELOCITY_ATTRIBUTED_SQL = _daily_velocity_sql("attributed")


def fraud_exposure_sql(exposure: str, prefix: str = _SCORED) -> str:
    """Daily exposure SQL over a WITH-prefix that defines the staged tables and claimant_scores."""
    dollars = "total_claimed_amount" if exposure == "lifetime" else "amount"
    return prefix + f""",
act AS (SELECT app_id, CAST(CAST(transaction_at AS DATE) AS TIMESTAMP) AS event_date, amount FROM stage_ledger
        UNION ALL
        SELECT app_id, CAST(CAST(event_timestamp AS DATE) AS TIMESTAMP), NULL FROM stage_logs),
r AS (SELECT act.event_date, act.app_id, act.amount, s.risk_tier, s.total_risk_score, s.total_claimed_amount
      FROM act JOIN claimant_scores s ON act.app_id = s.app_id WHERE act.event_date IS NOT NULL)
SELECT event_date, risk_tier, count(DISTINCT app_id) AS daily_active_claimants,
       CASE WHEN count(total_risk_score) > 0 THEN
         CAST((200 * sum(total_risk_score) + count(total_risk_score)) // (2 * count(total_risk_score)) AS DOUBLE) / 100
       END AS avg_daily_risk_score,
       count(*) FILTER (WHERE risk_tier = 'CRITICAL') AS critical_incident_count,
       CAST(coalesce(sum(CASE WHEN risk_tier = 'CRITICAL' THEN {dollars} END), 0) AS DECIMAL(28,2))
         AS critical_dollars_at_risk
FROM r GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""


FRAUD_EXPOSURE_SQL = fraud_exposure_sql("lifetime")
FRAUD_EXPOSURE_ATTRIBUTED_SQL = fraud_exposure_sql("attributed")
