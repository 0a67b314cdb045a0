"""Reporting tables: concentration, exposure by IP and tier, category severity, claimant profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import clean
from claimlens.operators.ranking import rank_in_order

DECIMAL_TOTAL = "decimal(28,2)"


def whale_concentration(scores: DataFrame, fraction: float = 0.01) -> DataFrame:
    """The top ``ceil(fraction * n)`` claimants by dollars claimed and their cumulative share.

    Ties are broken by app_id, nulls sort last.  Ranks come from a distributed
    global sort, so the top slice is never gathered into one task.
    """
    rows = scores.where(F.col("app_id").isNotNull()).select("app_id", "total_claimed_amount")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("total_claimed_amount").alias("s")).first()
    k = math.ceil(fraction * totals["n"])
    denominator = totals["s"]
    ranked = rank_in_order(rows, [F.col("total_claimed_amount").desc_nulls_last(), F.col("app_id").asc()],
                           "total_claimed_amount")
    share = (F.col("running_value").cast("double") / float(denominator)) if denominator else F.lit(None)
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "app_id", "total_claimed_amount",
        share.cast("double").alias("cumulative_share"))


def ip_exposure(logs: DataFrame, scores: DataFrame) -> DataFrame:
    """Per IP: events, claimants seen, scored claimants and their dollars, each claimant once per IP."""
    rows = logs.where(F.col("ip_address").isNotNull())
    events = rows.groupBy("ip_address").agg(F.count(F.lit(1)).alias("events"))
    pairs = rows.where(F.col("app_id").isNotNull()).select("ip_address", "app_id").distinct()
    s = scores.where(F.col("app_id").isNotNull()).select("app_id", F.lit(True).alias("__scored"),
                                                         "total_claimed_amount")
    per_ip = pairs.join(s, "app_id", "left").groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("claimants"),
        F.count_if(F.col("__scored").isNotNull()).alias("scored_claimants"),
        F.sum("total_claimed_amount").alias("__dollars"))
    out = events.join(per_ip, "ip_address", "left")
    return out.select(
        "ip_address", "events", F.coalesce(F.col("claimants"), F.lit(0)).alias("claimants"),
        F.coalesce(F.col("scored_claimants"), F.lit(0)).alias("scored_claimants"),
        F.coalesce(F.col("__dollars"), F.lit(0)).cast(DECIMAL_TOTAL).alias("dollars"))


def category_severity(ledger: DataFrame) -> DataFrame:
    """Per merchant category: payments, claimants, dollars and mean dollars per payment and per claimant."""
    g = ledger.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("app_id").alias("claimants"),
        F.sum("amount").alias("__dollars"),
        F.count("amount").alias("__priced"),
    )
    dollars = F.coalesce(F.col("__dollars"), F.lit(0)).cast(DECIMAL_TOTAL)
    return g.select(
        "merchant_category", "payments", "claimants", dollars.alias("dollars"),
        F.when(F.col("__priced") > 0, dollars / F.col("__priced")).cast("decimal(38,6)").alias("mean_per_payment"),
        F.when(F.col("claimants") > 0, dollars / F.col("claimants")).cast("decimal(38,6)").alias("mean_per_claimant"),
    ).orderBy(F.col("dollars").desc(), F.col("merchant_category").asc())


def exposure_summary(scores: DataFrame) -> DataFrame:
    """Claimants and dollars per risk tier and overall (ALL), each dollar once, with shares of the total."""
    per_tier = scores.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("claimants"),
                                              F.sum("total_claimed_amount").alias("__dollars"))
    overall = scores.agg(F.count(F.lit(1)).alias("claimants"), F.sum("total_claimed_amount").alias("__dollars")) \
                    .select(F.lit("ALL").alias("risk_tier"), "claimants", "__dollars")
    both = per_tier.unionByName(overall)
    total = scores.agg(F.coalesce(F.sum("total_claimed_amount"), F.lit(0))).scalar()
    dollars = F.coalesce(F.col("__dollars"), F.lit(0)).cast(DECIMAL_TOTAL)
    return both.select("risk_tier", "claimants", dollars.alias("total_dollars"),
                       F.when(total != 0, dollars.cast("double") / total.cast("double")).alias("share_of_dollars"))


def clean_cases(siu_cases: DataFrame) -> DataFrame:
    """Investigation cases with the claimant id cleaned to the staged form."""
    return siu_cases.withColumn("app_id", clean(F.col("app_id")))


def claimant_360(identities: DataFrame, ledger: DataFrame, logs: DataFrame, siu_cases: DataFrame) -> DataFrame:
    """One wide profile per claimant found in any source.

    Each source is reduced to one row per claimant first; the four reductions
    are stacked and folded with one more aggregation instead of three outer joins.
    """
    zero = F.lit(0).cast("long")
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_amt = F.lit(None).cast(DECIMAL_TOTAL)

    def shaped(df, identity_rows=zero, payments=zero, claimed=none_amt, log_events=zero, devices=zero,
               ips=zero, first=none_ts, last=none_ts, cases=zero, confirmed=zero):
        return df.select("app_id", identity_rows.alias("identity_rows"), payments.alias("payments"),
                         claimed.alias("total_claimed_amount"), log_events.alias("log_events"),
                         devices.alias("distinct_devices"), ips.alias("distinct_ips"),
                         first.alias("first_seen"), last.alias("last_seen"), cases.alias("siu_cases"),
                         confirmed.alias("confirmed_fraud_cases"))

    ident = identities.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(F.count(F.lit(1)).alias("n"))
    pay = ledger.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
        F.min("transaction_at").alias("lo"), F.max("transaction_at").alias("hi"))
    log = logs.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("dev"),
        F.count_distinct("ip_address").alias("ip"),
        F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"))
    cases = clean_cases(siu_cases).where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "CONFIRMED_FRAUD").alias("c"))
    stacked = (shaped(ident, identity_rows=F.col("n"))
               .unionByName(shaped(pay, payments=F.col("n"), claimed=F.col("amt").cast(DECIMAL_TOTAL),
                                   first=F.col("lo"), last=F.col("hi")))
               .unionByName(shaped(log, log_events=F.col("n"), devices=F.col("dev"), ips=F.col("ip"),
                                   first=F.col("lo"), last=F.col("hi")))
               .unionByName(shaped(cases, cases=F.col("n"), confirmed=F.col("c"))))
    return stacked.groupBy("app_id").agg(
        F.sum("identity_rows").alias("identity_rows"), F.sum("payments").alias("payments"),
        F.sum("total_claimed_amount").cast(DECIMAL_TOTAL).alias("total_claimed_amount"),
        F.sum("log_events").alias("log_events"), F.sum("distinct_devices").alias("distinct_devices"),
        F.sum("distinct_ips").alias("distinct_ips"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("siu_cases").alias("siu_cases"),
        F.sum("confirmed_fraud_cases").alias("confirmed_fraud_cases"))


def siu_tier_backtest(scores: DataFrame, siu_cases: DataFrame) -> DataFrame:
    """Per risk tier: claimants, investigated (a closed case), confirmed fraud and the confirm rate."""
    closed = (clean_cases(siu_cases).where(F.col("outcome").isNotNull()).groupBy("app_id")
              .agg(F.bool_or(F.col("outcome") == "CONFIRMED_FRAUD").alias("__confirmed"))
              .withColumn("__investigated", F.lit(True)))
    g = scores.join(closed, "app_id", "left").groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("claimants"),
        F.count_if(F.col("__investigated").isNotNull()).alias("investigated"),
        F.count_if(F.coalesce(F.col("__confirmed"), F.lit(False))).alias("confirmed"))
    return g.withColumn("confirm_rate", F.when(F.col("investigated") > 0,
                                               F.col("confirmed") / F.col("investigated")).cast("double"))


# Reference SQL (DuckDB dialect) over the raw tables for the reports.

def _scored() -> str:
    from claimlens.operators.scoring import SCORES_CTE
    from claimlens.operators.staging import staged_ctes
    return staged_ctes() + SCORES_CTE


def _half_up_6(num: str, den: str) -> str:
    """num / den rounded half away from zero to 6 places, for a decimal num with 2 places and an integer den."""
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({den}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) * 10000 + ({den})) // (2 * ({den}))) "
            f"AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END")


IP_EXPOSURE_SQL = _scored() + """,
rows AS (SELECT * FROM stage_logs WHERE ip_address IS NOT NULL),
ev AS (SELECT ip_address, count(*) AS events FROM rows GROUP BY 1),
pairs AS (SELECT DISTINCT ip_address, app_id FROM rows WHERE app_id IS NOT NULL),
per_ip AS (SELECT p.ip_address, count(*) AS claimants, count(s.app_id) AS scored_claimants,
                  sum(s.total_claimed_amount) AS dollars
           FROM pairs p LEFT JOIN claimant_scores s ON p.app_id = s.app_id GROUP BY 1)
SELECT ev.ip_address, ev.events, coalesce(per_ip.claimants, 0) AS claimants,
       coalesce(per_ip.scored_claimants, 0) AS scored_claimants,
       CAST(coalesce(per_ip.dollars, 0) AS DECIMAL(28,2)) AS dollars
FROM ev LEFT JOIN per_ip ON ev.ip_address = per_ip.ip_address
"""

CATEGORY_SEVERITY_SQL = _scored() + f""",
g AS (SELECT merchant_category, count(*) AS payments, count(DISTINCT app_id) AS claimants,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS dollars, count(amount) AS priced
      FROM stage_ledger GROUP BY 1)
SELECT merchant_category, payments, claimants, dollars,
       {_half_up_6('dollars', 'priced')} AS mean_per_payment,
       {_half_up_6('dollars', 'claimants')} AS mean_per_claimant
FROM g ORDER BY dollars DESC, merchant_category ASC
"""

EXPOSURE_SUMMARY_SQL = _scored() + """,
tiers AS (SELECT risk_tier, count(*) AS claimants, CAST(coalesce(sum(total_claimed_amount), 0) AS DECIMAL(28,2)) AS total_dollars
          FROM claimant_scores GROUP BY 1
          UNION ALL
          SELECT 'ALL', count(*), CAST(coalesce(sum(total_claimed_amount), 0) AS DECIMAL(28,2)) FROM claimant_scores)
SELECT risk_tier, claimants, total_dollars,
       CASE WHEN (SELECT total_dollars FROM tiers WHERE risk_tier = 'ALL') <> 0
            THEN CAST(total_dollars AS DOUBLE) / CAST((SELECT total_dollars FROM tiers WHERE risk_tier = 'ALL') AS DOUBLE)
       END AS share_of_dollars
FROM tiers
"""

WHALE_CONCENTRATION_SQL = _scored() + """,
rows AS (SELECT app_id, total_claimed_amount FROM claimant_scores WHERE app_id IS NOT NULL),
ranked AS (SELECT app_id, total_claimed_amount,
                  row_number() OVER (ORDER BY total_claimed_amount DESC NULLS LAST, app_id ASC) AS rank,
                  sum(coalesce(total_claimed_amount, 0)) OVER (ORDER BY total_claimed_amount DESC NULLS LAST, app_id ASC
                                                              ROWS UNBOUNDED PRECEDING) AS running
           FROM rows)
SELECT CAST(rank AS INTEGER) AS rank, app_id, total_claimed_amount,
       CASE WHEN (SELECT sum(total_claimed_amount) FROM rows) <> 0
            THEN CAST(running AS DOUBLE) / CAST((SELECT sum(total_claimed_amount) FROM rows) AS DOUBLE) END
         AS cumulative_share
FROM ranked WHERE rank <= ceil(0.01 * (SELECT count(*) FROM rows))
"""

CLAIMANT_360_SQL = _scored() + """,
cases AS (SELECT upper(trim(app_id, ' ')) AS app_id, outcome FROM siu_cases),
ids AS (SELECT app_id FROM stage_identities UNION SELECT app_id FROM stage_ledger
        UNION SELECT app_id FROM stage_logs UNION SELECT app_id FROM cases),
i AS (SELECT app_id, count(*) AS n FROM stage_identities GROUP BY 1),
p AS (SELECT app_id, count(*) AS n, sum(amount) AS amt, min(transaction_at) AS lo, max(transaction_at) AS hi
      FROM stage_ledger GROUP BY 1),
l AS (SELECT app_id, count(*) AS n, count(DISTINCT device_id) AS dev, count(DISTINCT ip_address) AS ip,
             min(event_timestamp) AS lo, max(event_timestamp) AS hi FROM stage_logs GROUP BY 1),
c AS (SELECT app_id, count(*) AS n, count(*) FILTER (WHERE outcome = 'CONFIRMED_FRAUD') AS conf FROM cases GROUP BY 1)
SELECT ids.app_id, coalesce(i.n, 0) AS identity_rows, coalesce(p.n, 0) AS payments,
       CAST(p.amt AS DECIMAL(28,2)) AS total_claimed_amount, coalesce(l.n, 0) AS log_events,
       coalesce(l.dev, 0) AS distinct_devices, coalesce(l.ip, 0) AS distinct_ips,
       least(p.lo, l.lo) AS first_seen, greatest(p.hi, l.hi) AS last_seen,
       coalesce(c.n, 0) AS siu_cases, coalesce(c.conf, 0) AS confirmed_fraud_cases
FROM ids LEFT JOIN i ON ids.app_id = i.app_id LEFT JOIN p ON ids.app_id = p.app_id
LEFT JOIN l ON ids.app_id = l.app_id LEFT JOIN c ON ids.app_id = c.app_id
WHERE ids.app_id IS NOT NULL
"""


def exposure_cube(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Payments, claimants and dollars by month, city and merchant category, with every subtotal.

    A column that a subtotal leaves out is null and marked by all_months,
    all_cities or all_categories; a null that is not marked is a value of its own.
    Payments are folded per claimant, month and category first, so what
    the eight groupings repeat is the folded table and not the ledger.
    """
    folded = ledger.groupBy("app_id", F.date_format("transaction_at", "yyyy-MM").alias("month"), "merchant_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    cities = current.select("app_id", "city")
    marks = {"all_months": "month", "all_cities": "city", "all_categories": "merchant_category"}
    cube = folded.join(cities, "app_id", "left").cube(*marks.values()).agg(
        *[(F.grouping(c) == 1).alias(mark) for mark, c in marks.items()], F.sum("n").alias("payments"),
        F.count_distinct("app_id").alias("claimants"), F.sum("total").cast(DECIMAL_TOTAL).alias("total_amount"))
    return cube.select(*marks.values(), *marks, "payments", "claimants", "total_amount")


def _exposure_cube_sql() -> str:
    from claimlens.operators.history import IDENTITY_CURRENT_SQL
    from claimlens.operators.staging import staged_ctes
    return staged_ctes() + f""",
identity_current AS ({IDENTITY_CURRENT_SQL}),
paid AS (SELECT strftime(transaction_at, '%Y-%m') AS month, city, merchant_category, l.app_id, amount
         FROM stage_ledger l LEFT JOIN identity_current i ON l.app_id = i.app_id)
SELECT month, city, merchant_category, grouping(month) = 1 AS all_months, grouping(city) = 1 AS all_cities,
       grouping(merchant_category) = 1 AS all_categories, count(*) AS payments, count(DISTINCT app_id) AS claimants,
       sum(amount) AS total_amount
FROM paid GROUP BY CUBE (month, city, merchant_category)"""


EXPOSURE_CUBE_SQL = _exposure_cube_sql()
