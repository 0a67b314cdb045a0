"""Silver warehouse: link the sources per claimant and add group measures to rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, DEFAULT_AS_OF, Thresholds
from claimlens.functions import ntz
from claimlens.operators.staging import staged_ctes

PROFILE_OUTPUT = (
    "app_id", "profile_integrity_status", "first_name", "last_name", "sin_hash",
    "total_claimed_amount", "total_log_events", "is_any_risk_flagged",
)


def _log_groups(logs: DataFrame) -> DataFrame:
    return logs.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total_log_events"),
        F.coalesce(F.bool_or("is_proxy"), F.lit(False)).alias("proxy_used"),
        F.lit(True).alias("has_logs"),
    )


def _payment_groups(ledger: DataFrame, t: Thresholds) -> DataFrame:
    return ledger.groupBy("app_id").agg(
        F.sum("amount").alias("total_claimed_amount"),
        F.coalesce(F.bool_or(F.col("amount") > t.big_payment), F.lit(False)).alias("big_payment"),
        F.lit(True).alias("has_payments"),
    )


def _profile_select(df: DataFrame) -> DataFrame:
    has_i = F.col("has_identity").isNotNull()
    has_p = F.col("has_payments").isNotNull()
    status = (F.when(has_p & ~has_i, "GHOST_CLAIM")
               .when(has_i & ~has_p, "INACTIVE_USER")
               .when(has_i & has_p, "COMPLETE_PROFILE")
               .otherwise("LOG_ONLY"))
    flagged = (F.coalesce(F.col("is_high_occupancy_risk"), F.lit(False))
               | F.coalesce(F.col("proxy_used"), F.lit(False))
               | F.coalesce(F.col("big_payment"), F.lit(False)))
    return df.select(
        F.col("app_id"), status.alias("profile_integrity_status"), "first_name", "last_name", "sin_hash",
        "total_claimed_amount", "total_log_events", flagged.alias("is_any_risk_flagged"),
    )


def link_profiles(identities: DataFrame, logs: DataFrame, ledger: DataFrame,
                  t: Thresholds = DEFAULT, merge_orphans: bool = False) -> DataFrame:
    """Reconcile identities, web logs and payments per claimant.

    Every identity row is kept, with the log and payment groups of its app_id.
    Log groups and payment groups without an identity are kept too.  Payment
    groups match on the identity's app_id only, so a claimant in logs and
    payments but without an identity yields a LOG_ONLY row and a GHOST_CLAIM
    row; ``merge_orphans=True`` matches payments on the merged id instead and
    yields one GHOST_CLAIM row carrying both measures.
    """
    i = identities.select("app_id", "first_name", "last_name", "sin_hash", "is_high_occupancy_risk",
                          F.lit(True).alias("has_identity")).alias("i")
    lg = _log_groups(logs).alias("l")
    pg = _payment_groups(ledger, t).withColumnRenamed("app_id", "p_app_id")
    il = i.join(lg, F.col("i.app_id") == F.col("l.app_id"), "full")
    il = il.select(F.col("i.app_id").alias("i_app_id"), F.col("l.app_id").alias("l_app_id"),
                   "first_name", "last_name", "sin_hash", "is_high_occupancy_risk", "has_identity",
                   "total_log_events", "proxy_used")
    # Claimants known only from logs keep their own id as key, so that they spread over all tasks; the second
    # key keeps them from meeting payments unless orphans are merged.
    meets = F.lit(True) if merge_orphans else F.col("i_app_id").isNotNull()
    il = il.withColumns({"__match": F.coalesce("i_app_id", "l_app_id"), "__meets": meets})
    pg = pg.withColumn("__pays", F.lit(True))
    full = il.join(pg, (F.col("__match") == F.col("p_app_id")) & (F.col("__meets") == F.col("__pays")), "full")
    full = full.withColumn("app_id", F.coalesce(F.col("i_app_id"), F.col("l_app_id"), F.col("p_app_id")))
    return _profile_select(full)


def address_clusters(identities: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Add building occupancy and mixed-surname measures to every cleaned identity row.

    Measures are over rows sharing (street_address, postal_code), both non-null:
    distinct claimants and distinct exact surnames.  Rows with a missing part of
    the address get null measures and no address risk.
    """
    keys = ["street_address", "postal_code"]
    groups = (identities.where(F.col("street_address").isNotNull() & F.col("postal_code").isNotNull())
              .groupBy(*keys)
              .agg(F.count_distinct("app_id").alias("claimant_count"),
                   (F.count_distinct("last_name") > 1).alias("is_multi_family_cluster")))
    out = identities.join(groups, keys, "left")
    return out.select(*identities.columns, "claimant_count", "is_multi_family_cluster",
                      F.coalesce(F.col("claimant_count") > t.address_claimants, F.lit(False)).alias("is_address_risk"))


def device_attribution(logs: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, t: Thresholds = DEFAULT) -> DataFrame:
    """Per (IP, browser): claimants, hits, proxy and bot flags, and the IP's recent claimants.

    The recent count takes rows of the IP (any browser) from 24 hours before
    ``as_of`` onwards, with no upper bound.
    """
    pairs = logs.groupBy("ip_address", "browser").agg(
        F.count_distinct("app_id").alias("unique_claimants_on_device"),
        F.count(F.lit(1)).alias("total_hits"),
        F.max(F.when(F.col("is_proxy"), 1).otherwise(0)).alias("vpn_flag"),
        F.max(F.when(F.col("seconds_on_page") < t.bot_dwell_seconds, 1).otherwise(0)).alias("bot_flag"),
    )
    since = ntz(as_of) - F.expr("INTERVAL 1 DAY")
    recent = (logs.where((F.col("event_timestamp") >= since) & F.col("ip_address").isNotNull()
                         & F.col("app_id").isNotNull())
              .groupBy("ip_address").agg(F.count_distinct("app_id").alias("apps_in_last_24h")))
    out = pairs.join(recent, "ip_address", "left")
    return out.select(
        "ip_address", "browser", "unique_claimants_on_device", "total_hits", "vpn_flag", "bot_flag",
        "apps_in_last_24h",
        F.coalesce(F.col("apps_in_last_24h") > t.ip_recent_claimants, F.lit(False)).alias("is_velocity_risk"),
        (F.col("unique_claimants_on_device") > t.device_mill_claimants).alias("is_device_mill_risk"),
    )


def merchant_integrity(ledger: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Add the category's mean payment, round-invoice ratio and collusion flag to each payment.

    Payments with a null category or code are dropped (inner join).  The group
    table has one row per (category, code); adaptive execution broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    keys = ["merchant_category", "mcc_code"]
    stats = (ledger.where(F.col("merchant_category").isNotNull() & F.col("mcc_code").isNotNull())
             .groupBy(*keys)
             .agg(F.avg("amount").alias("avg_txn_value"),
                  F.count_if(F.col("is_suspicious_round_amount")).alias("__round"),
                  F.count(F.lit(1)).alias("__rows")))
    stats = stats.select(
        *keys, "avg_txn_value",
        (F.col("__round") / F.col("__rows")).cast("double").alias("merchant_round_ratio"),
        ((F.col("__round") / F.col("__rows") > t.collusion_round_ratio)
         & (F.col("__rows") > t.collusion_min_payments)).alias("is_merchant_collusion_risk"),
    )
    return ledger.join(stats, keys, "inner").select(*ledger.columns, "avg_txn_value", "merchant_round_ratio",
                                                     "is_merchant_collusion_risk")


# Reference SQL (DuckDB dialect) over the raw tables for the warehouse jobs.


def _profile_link_sql(merge_orphans: bool) -> str:
    match = "coalesce(il.i_app, il.l_app)" if merge_orphans else "il.i_app"
    return staged_ctes() + f""",
l AS (SELECT app_id, count(*) AS total_log_events, coalesce(bool_or(is_proxy), false) AS proxy_used,
             true AS has_l FROM stage_logs GROUP BY app_id),
p AS (SELECT app_id, sum(amount) AS total_claimed_amount, coalesce(bool_or(amount > 2000), false) AS big,
             true AS has_p FROM stage_ledger GROUP BY app_id),
il AS (SELECT i.app_id AS i_app, l.app_id AS l_app, i.first_name, i.last_name, i.sin_hash,
              i.is_high_occupancy_risk, i.has_i, l.total_log_events, l.proxy_used
       FROM (SELECT *, true AS has_i FROM stage_identities) i FULL JOIN l ON i.app_id = l.app_id),
f AS (SELECT il.*, p.app_id AS p_app, p.total_claimed_amount, p.big, p.has_p
      FROM il FULL JOIN p ON {match} = p.app_id)
SELECT coalesce(i_app, l_app, p_app) AS app_id,
       CASE WHEN has_p AND has_i IS NULL THEN 'GHOST_CLAIM'
            WHEN has_i AND has_p IS NULL THEN 'INACTIVE_USER'
            WHEN has_i AND has_p THEN 'COMPLETE_PROFILE'
            ELSE 'LOG_ONLY' END AS profile_integrity_status,
       first_name, last_name, sin_hash,
       CAST(total_claimed_amount AS DECIMAL(28,2)) AS total_claimed_amount,
       total_log_events,
       coalesce(is_high_occupancy_risk, false) OR coalesce(proxy_used, false) OR coalesce(big, false)
         AS is_any_risk_flagged
FROM f
"""


PROFILE_LINK_SQL = _profile_link_sql(False)
PROFILE_LINK_MERGED_SQL = _profile_link_sql(True)

ADDRESS_CLUSTERS_SQL = staged_ctes() + """,
g AS (SELECT street_address, postal_code, count(DISTINCT app_id) AS claimant_count,
             count(DISTINCT last_name) > 1 AS is_multi_family_cluster
      FROM stage_identities WHERE street_address IS NOT NULL AND postal_code IS NOT NULL GROUP BY 1, 2)
SELECT s.*, g.claimant_count, g.is_multi_family_cluster,
       coalesce(g.claimant_count > 2, false) AS is_address_risk
FROM stage_identities s LEFT JOIN g
  ON s.street_address = g.street_address AND s.postal_code = g.postal_code
"""

DEVICE_ATTRIBUTION_SQL = staged_ctes() + """,
pairs AS (SELECT ip_address, browser, count(DISTINCT app_id) AS unique_claimants_on_device,
                 count(*) AS total_hits, max(CASE WHEN is_proxy THEN 1 ELSE 0 END) AS vpn_flag,
                 max(CASE WHEN seconds_on_page < 5 THEN 1 ELSE 0 END) AS bot_flag
          FROM stage_logs GROUP BY 1, 2),
recent AS (SELECT ip_address, count(DISTINCT app_id) AS apps_in_last_24h FROM stage_logs
           WHERE event_timestamp >= TIMESTAMP '2026-03-05 00:00:00' AND ip_address IS NOT NULL
             AND app_id IS NOT NULL GROUP BY 1)
SELECT p.*, r.apps_in_last_24h, coalesce(r.apps_in_last_24h > 3, false) AS is_velocity_risk,
       p.unique_claimants_on_device > 5 AS is_device_mill_risk
FROM pairs p LEFT JOIN recent r ON p.ip_address = r.ip_address
"""

MERCHANT_INTEGRITY_SQL = staged_ctes() + """,
g AS (SELECT merchant_category, mcc_code, sum(amount * 100)::HUGEINT AS cents, count(amount) AS k,
             count(*) FILTER (WHERE is_suspicious_round_amount) AS r, count(*) AS n
      FROM stage_ledger WHERE merchant_category IS NOT NULL AND mcc_code IS NOT NULL GROUP BY 1, 2)
SELECT s.*,
       CASE WHEN g.k > 0 THEN CAST(sign(g.cents) * ((2 * abs(g.cents) * 10000 + g.k) // (2 * g.k)) AS DECIMAL(38,0))
                              * CAST(0.000001 AS DECIMAL(7,6)) END::DECIMAL(22,6) AS avg_txn_value,
       g.r / g.n AS merchant_round_ratio,
       (g.r / g.n > 0.25 AND g.n > 5) AS is_merchant_collusion_risk
FROM stage_ledger s JOIN g ON s.merchant_category = g.merchant_category AND s.mcc_code = g.mcc_code
"""
