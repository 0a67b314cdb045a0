"""Trailing sums per claimant at every payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, Thresholds
from claimlens.operators.staging import staged_ctes

TRAILING_DAYS = (7, 30)
#: Running totals are made in parts of about this many payments each, so that a task needs no more memory for a longer ledger.
PAYMENTS_A_TASK = 250_000
_TYPES = {"payments": "bigint", "amount": "decimal(28,2)", "band_payments": "bigint"}


def rolling_spend(ledger: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Every payment with its claimant's payments, dollars and payments in the structuring band of the last 7 and 30 days.

    ``ledger`` needs transaction_id, app_id, transaction_at and amount.  A
    7-day sum holds the seven whole days before the payment's own day and that
    day up to the payment, less what was paid seven days ago or earlier.  For the
    last part every payment also goes to the day on which it leaves the window.
    So a task needs single days of a claimant, not all payments of a busy one.
    """
    paid = ledger.select("transaction_id", "app_id", "transaction_at", "amount")
    has_window = F.col("app_id").isNotNull() & F.col("transaction_at").isNotNull()
    dated = paid.where(has_window)
    slots = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(slots, -(-ledger.count() // PAYMENTS_A_TASK))

    band = (F.col("amount") >= t.structuring_low) & (F.col("amount") < t.structuring_limit)
    measures = {"payments": F.lit(1), "amount": F.col("amount"), "band_payments": F.when(band, 1)}
    # One row per claimant and calendar day.
    days = (dated.select("app_id", F.to_date("transaction_at").alias("day"), "amount").repartition(parts, "app_id", "day")
            .groupBy("app_id", "day").agg(*[F.sum(c).alias(m) for m, c in measures.items()]).repartition(parts, "app_id"))
    by_day = Window.partitionBy("app_id").orderBy(F.unix_date("day"))
    whole_days = days.select("app_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), *[
        F.sum(m).over(by_day.rangeBetween(-d, -1)).alias(f"{m}_{d}d") for d in TRAILING_DAYS for m in _TYPES])

    # Each payment on its own day, and on the days on which it leaves a window.
    moves = dated.withColumn("later", F.explode(F.array(*map(F.lit, (0, *TRAILING_DAYS)))))
    moves = moves.withColumns({"at": F.col("transaction_at") + F.make_dt_interval("later"),
                               "transaction_id": F.when(F.col("later") == 0, F.col("transaction_id"))}).drop("transaction_at")
    points = moves.withColumn("day", F.to_date("at")).unionByName(whole_days, allowMissingColumns=True).repartition(parts, "app_id", "day")
    so_far = Window.partitionBy("app_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(m: str, d: int) -> Column:
        change = F.when(F.col("later") == 0, measures[m]).when(F.col("later") == d, -measures[m]).otherwise(F.col(f"{m}_{d}d"))
        return F.coalesce(F.sum(change).over(so_far), F.lit(0)).cast(_TYPES[m]).alias(f"{m}_{d}d")

    found = points.select("transaction_id", "app_id", F.col("at").alias("transaction_at"), "amount", "later",
                          *[trailing(m, d) for d in TRAILING_DAYS for m in _TYPES]).where("later = 0").drop("later")
    return found.unionByName(paid.where(~has_window), allowMissingColumns=True)


def _measures_sql(days: int) -> str:
    in_band = "amount >= 5000 AND amount < 10000"
    return ", ".join(f"CASE WHEN transaction_at IS NOT NULL THEN {value} OVER last_{days} END AS {name}_{days}d" for name, value in (
        ("payments", "count(*)"), ("amount", "coalesce(sum(amount)"), ("band_payments", f"count(*) FILTER ({in_band})"))) \
        .replace(f"sum(amount) OVER last_{days}", f"sum(amount) OVER last_{days}, 0)")


# Reference SQL (DuckDB dialect): plain window frames.
ROLLING_SPEND_SQL = staged_ctes() + f"""
SELECT transaction_id, app_id, transaction_at, amount, {_measures_sql(7)}, {_measures_sql(30)}
FROM stage_ledger
WINDOW last_7 AS (PARTITION BY app_id ORDER BY transaction_at
                  RANGE BETWEEN INTERVAL '604799.999999 seconds' PRECEDING AND CURRENT ROW),
       last_30 AS (PARTITION BY app_id ORDER BY transaction_at
                   RANGE BETWEEN INTERVAL '2591999.999999 seconds' PRECEDING AND CURRENT ROW)
"""
