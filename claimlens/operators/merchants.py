"""Merchants compared with each other and with their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, Thresholds
from claimlens.functions import clean
from claimlens.operators.grouping import join_group_measures
from claimlens.operators.staging import staged_ctes

#: A claimant's merchants are compared with each other in blocks of about this many.
BLOCK_MERCHANTS = 256
MEDIAN_DAYS = 28


def merchant_overlap(ledger: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Pairs of merchants with claimants in common, and how many more than chance explains.

    ``ledger`` needs app_id, merchant_name and amount.  A claimant with very many
    merchants has very many pairs: one side of these is dealt to blocks, each
    of which meets the whole other side, so that tasks share the work.
    """
    spend = (ledger.select("app_id", clean(F.col("merchant_name")).alias("merchant"), "amount")
             .where(F.col("app_id").isNotNull() & F.col("merchant").isNotNull())
             .groupBy("app_id", "merchant").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    claimants = spend.agg(F.count_distinct("app_id")).first()[0]
    sizes = spend.groupBy("merchant").agg(F.count(F.lit(1)).alias("claimants"))
    counted = join_group_measures(spend, ["app_id"], [F.ceil(F.count(F.lit(1)) / BLOCK_MERCHANTS).alias("blocks")])
    one = counted.select("app_id", F.col("merchant").alias("merchant_a"), F.col("amount").alias("amount_a"),
                         F.pmod(F.xxhash64("merchant"), F.col("blocks")).alias("block"))
    other = counted.select("app_id", F.col("merchant").alias("merchant_b"), F.col("amount").alias("amount_b"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = (one.join(other, ["app_id", "block"]).where("merchant_a < merchant_b").groupBy("merchant_a", "merchant_b")
             .agg(F.count(F.lit(1)).alias("shared_claimants"),
                  F.sum(F.col("amount_a") + F.col("amount_b")).cast("decimal(28,2)").alias("shared_amount")))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("merchant").alias(f"merchant_{side}"),
                                        F.col("claimants").alias(f"claimants_{side}")), f"merchant_{side}")
    lift = F.col("shared_claimants") * F.lit(float(claimants)) / (F.col("claimants_a") * F.col("claimants_b"))
    return pairs.select("merchant_a", "merchant_b", "claimants_a", "claimants_b", "shared_claimants", "shared_amount",
                        lift.alias("lift"),
                        ((lift > t.overlap_lift) & (F.col("shared_claimants") > t.overlap_claimants)).alias("is_suspicious"))


def merchant_day_spikes(ledger: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per merchant and day with payments: their number against the median of the 28 days before.

    ``ledger`` needs merchant_name, transaction_at and amount.  Days without
    payments count as 0; a merchant seen for less than 28 days has no median yet.
    """
    days = (ledger.select(clean(F.col("merchant_name")).alias("merchant_name"), F.to_date("transaction_at").alias("activity_date"),
                          "amount")
            .where(F.col("merchant_name").isNotNull() & F.col("activity_date").isNotNull())
            .groupBy("merchant_name", "activity_date")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount")))
    # A merchant has at most one row per calendar day here.
    by_day = Window.partitionBy("merchant_name").orderBy(F.unix_date("activity_date"))
    busy = F.array_sort(F.collect_list("payments").over(by_day.rangeBetween(-MEDIAN_DAYS, -1)))
    first = F.min("activity_date").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = days.select("*", busy.alias("busy"), F.datediff("activity_date", first).alias("age"))
    idle = F.array_repeat(F.lit(0).cast("long"), MEDIAN_DAYS - F.size("busy"))
    month = F.concat(idle, F.col("busy"))
    median = (F.get(month, F.lit(MEDIAN_DAYS // 2 - 1)) + F.get(month, F.lit(MEDIAN_DAYS // 2))) / 2.0
    found = seen.withColumn("trailing_median", F.when(F.col("age") >= MEDIAN_DAYS, median))
    spike = (F.col("payments") >= t.spike_payments) & (F.col("payments") > t.spike_ratio * F.col("trailing_median"))
    return found.select("merchant_name", "activity_date", "payments", "total_amount", "trailing_median",
                        F.coalesce(spike, F.lit(False)).alias("is_spike"))


# Reference SQL (DuckDB dialect).
MERCHANT_OVERLAP_SQL = staged_ctes() + """,
rows AS (SELECT app_id, upper(trim(merchant_name, ' ')) AS m, amount FROM stage_ledger_m WHERE merchant_name IS NOT NULL),
spend AS (SELECT app_id, m, coalesce(sum(amount), 0) AS amount FROM rows GROUP BY 1, 2),
sizes AS (SELECT m, count(*) AS claimants FROM spend GROUP BY 1),
pairs AS (SELECT a.m AS merchant_a, b.m AS merchant_b, count(*) AS shared_claimants, sum(a.amount + b.amount) AS shared_amount
          FROM spend a JOIN spend b ON a.app_id = b.app_id AND a.m < b.m GROUP BY 1, 2),
measured AS (SELECT p.*, x.claimants AS claimants_a, y.claimants AS claimants_b,
                    shared_claimants::DOUBLE * (SELECT count(DISTINCT app_id) FROM rows) / (x.claimants * y.claimants) AS lift
             FROM pairs p JOIN sizes x ON x.m = merchant_a JOIN sizes y ON y.m = merchant_b)
SELECT *, lift > 3 AND shared_claimants > 5 AS is_suspicious FROM measured
"""

MERCHANT_DAY_SPIKES_SQL = staged_ctes() + """,
days AS (SELECT upper(trim(merchant_name, ' ')) AS merchant_name, CAST(transaction_at AS DATE) AS activity_date,
                count(*) AS payments, coalesce(sum(amount), 0) AS total_amount
         FROM stage_ledger_m WHERE merchant_name IS NOT NULL AND transaction_at IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT merchant_name, min(activity_date) AS first_date FROM days GROUP BY 1),
calendar AS (SELECT d.merchant_name, d.activity_date, median(coalesce(p.payments, 0)) AS m
             FROM days d CROSS JOIN range(1, 29) r(back)
             LEFT JOIN days p ON p.merchant_name = d.merchant_name AND p.activity_date = d.activity_date - CAST(back AS INTEGER)
             GROUP BY 1, 2),
measured AS (SELECT d.*, CASE WHEN d.activity_date - first_date >= 28 THEN m END AS trailing_median
             FROM days d JOIN firsts USING (merchant_name) JOIN calendar USING (merchant_name, activity_date))
SELECT *, coalesce(payments >= 3 AND payments > 3 * trailing_median, false) AS is_spike FROM measured
"""
