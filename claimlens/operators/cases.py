"""Investigation cases: packages of claimants to investigate together, and what an earlier stop would have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, Thresholds
from claimlens.operators.detectors import is_bot_line
from claimlens.operators.graph import claimant_components
from claimlens.operators.reports import clean_cases
from claimlens.operators.staging import staged_ctes
from claimlens.session import checkpoint_root

#: Referral actions that put a claimant into a package.
REFERRED = ("REFER_TO_SIU", "MANUAL_REVIEW")
CONFIRMED = "CONFIRMED_FRAUD"
_MONEY = "decimal(28,2)"


def package_members(referrals: DataFrame, identity_rings: DataFrame, device_rings: DataFrame) -> DataFrame:
    """(package_id, app_id) of every referred claimant.

    Claimants in the same identity ring or the same device ring belong
    together, directly or through others; one without links is a package
    alone.  Each ring is a common place of its members, so it adds one link per
    referred member and never one per pair.
    """
    referred = referrals.where(F.col("action").isin(*REFERRED)).select("app_id").distinct()
    members = referred.select("app_id", F.lit(None).cast("string").alias("place"))
    for kind, rings in (("I|", identity_rings), ("U|", device_rings)):
        members = members.unionByName(referred.join(rings.select("app_id", "ring_id"), "app_id").select(
            "app_id", F.concat(F.lit(kind), "ring_id").alias("place")))
    return claimant_components(members).select(F.col("ring_id").alias("package_id"), "app_id")


def case_packages(members: DataFrame, referrals: DataFrame, scores: DataFrame, siu_cases: DataFrame) -> DataFrame:
    """One row per package: its claimants, their dollars and reasons, and the cases that they already have."""
    cases = clean_cases(siu_cases).groupBy("app_id").agg(
        F.count_if(F.col("outcome").isNull()).alias("open_cases"),
        F.coalesce(F.bool_or(F.col("outcome") == CONFIRMED), F.lit(False)).alias("confirmed"))
    known = (members.join(referrals.select("app_id", "risk_tier", "reasons"), "app_id")
             .join(scores.select("app_id", "total_claimed_amount"), "app_id", "left").join(cases, "app_id", "left"))
    # Distinct lists of at most 13 codes each, so the set stays small however many members a package has.
    reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons"))))
    return known.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("claimants"), F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical_claimants"),
        F.sum("total_claimed_amount").cast("decimal(38,2)").alias("total_claimed_amount"), reasons.alias("reasons"),
        F.coalesce(F.sum("open_cases"), F.lit(0)).alias("open_cases"), F.count_if("confirmed").alias("confirmed_claimants"))


def preventable_loss(ledger: DataFrame, logs: DataFrame, siu_cases: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per confirmed fraudster: what was paid after the first warning sign and after the case was opened.

    The first sign is the first web session of a bot or proxy, or the second
    payment in the structuring band, whichever came first.
    """
    checkpoint_root(ledger.sparkSession)
    cases = clean_cases(siu_cases).where(F.col("outcome") == CONFIRMED).groupBy("app_id").agg(
        F.min(F.col("opened_at").cast("timestamp_ntz")).alias("case_opened_at"),
        (F.coalesce(F.sum("recovered_cents"), F.lit(0)).cast("decimal(28,0)") / 100).cast(_MONEY).alias("recovered"))
    # Stored before the join: a filter on the claimant would otherwise parse every log line once more.
    bots = logs.groupBy("app_id").agg(F.min(F.when(is_bot_line(), F.col("event_timestamp"))).alias("bot_at")).checkpoint()
    payments = ledger.select("app_id", "transaction_at", "amount").join(cases.select("app_id"), "app_id", "left_semi")
    band = (F.col("amount") >= t.structuring_low) & (F.col("amount") < t.structuring_limit)
    # Spark cuts each claimant to two rows before the shuffle, since only the second is asked for.
    in_time = F.row_number().over(Window.partitionBy("app_id").orderBy("transaction_at"))
    second = (payments.where(band & F.col("transaction_at").isNotNull()).withColumn("nth", in_time).where("nth <= 2")
              .where("nth = 2").select("app_id", F.col("transaction_at").alias("second_at")))
    signs = cases.join(bots, "app_id", "left").join(second, "app_id", "left").select(
        "app_id", "case_opened_at", F.least("bot_at", "second_at").alias("first_signal_at"), "recovered")

    def paid(when, name: str):
        return F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0)).cast(_MONEY).alias(name)

    sums = payments.join(signs, "app_id").groupBy("app_id").agg(
        paid(F.lit(True), "paid_total"), paid(F.col("transaction_at") > F.col("first_signal_at"), "paid_after_signal"),
        paid(F.col("transaction_at") > F.col("case_opened_at"), "paid_after_opening"))
    none = F.lit(0).cast(_MONEY)
    return signs.join(sums, "app_id", "left").select(
        "app_id", "case_opened_at", "first_signal_at",
        *[F.coalesce(c, none).alias(c) for c in ("paid_total", "paid_after_signal", "paid_after_opening")], "recovered")


# Reference SQL (DuckDB dialect): plain look-ups per confirmed claimant.
PREVENTABLE_LOSS_SQL = staged_ctes() + """,
confirmed AS (SELECT upper(trim(app_id, ' ')) AS app_id, min(opened_at) AS case_opened_at,
                     coalesce(sum(recovered_cents), 0) / 100 AS recovered
              FROM siu_cases WHERE outcome = 'CONFIRMED_FRAUD' GROUP BY 1),
signs AS (
  SELECT c.*, least(
    (SELECT min(event_timestamp) FROM stage_logs l
     WHERE l.app_id = c.app_id AND (is_proxy OR browser IN ('Python-Requests', 'PostmanRuntime'))),
    (SELECT list(transaction_at ORDER BY transaction_at)[2] FROM stage_ledger p
     WHERE p.app_id = c.app_id AND amount >= 5000 AND amount < 10000 AND transaction_at IS NOT NULL)) AS first_signal_at
  FROM confirmed c)
SELECT s.app_id, case_opened_at, first_signal_at, coalesce(sum(amount), 0) AS paid_total,
       coalesce(sum(amount) FILTER (WHERE transaction_at > first_signal_at), 0) AS paid_after_signal,
       coalesce(sum(amount) FILTER (WHERE transaction_at > case_opened_at), 0) AS paid_after_opening, any_value(recovered) AS recovered
FROM signs s LEFT JOIN stage_ledger p ON p.app_id = s.app_id GROUP BY 1, 2, 3"""
