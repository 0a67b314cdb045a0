"""Everything known about a claimant in time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import clean
from claimlens.operators.history import SNAPSHOT_CTE
from claimlens.operators.ranking import number_in_groups
from claimlens.operators.staging import staged_ctes


def _events(df: DataFrame, kind: str, at: str, detail: str, amount: Column | None = None) -> DataFrame:
    return df.select(clean(F.col("app_id")).alias("app_id"), F.col(at).cast("timestamp_ntz").alias("event_at"),
                     F.lit(kind).alias("event_type"), F.col(detail).alias("detail"),
                     (F.lit(None) if amount is None else amount).cast("decimal(18,2)").alias("amount"))


def claimant_timeline(history: DataFrame, ledger: DataFrame, logs: DataFrame, siu_cases: DataFrame) -> DataFrame:
    """Address versions, payments, web sessions and cases of each claimant, numbered in time order.

    Events without a time come last.  A claimant's events are sorted over as
    many tasks as they fill, so a very busy claimant does not slow down the rest.
    """
    recovered = F.col("recovered_cents").cast("decimal(20,0)") / 100
    events = (_events(history, "ADDRESS", "valid_from", "street_address")
              .unionByName(_events(ledger, "PAYMENT", "transaction_at", "merchant_category", F.col("amount")))
              .unionByName(_events(logs, "SESSION", "event_timestamp", "ip_address"))
              .unionByName(_events(siu_cases, "CASE_OPENED", "opened_at", "referral_source"))
              .unionByName(_events(siu_cases.where("closed_at IS NOT NULL"), "CASE_CLOSED", "closed_at", "outcome", recovered)))
    order = [F.col(c).asc_nulls_last() for c in ("event_at", "event_type", "detail", "amount")]
    numbered = number_in_groups(events, "app_id", order, "event_at")
    return numbered.select("app_id", F.col("seq").cast("long").alias("seq"), "event_at", "event_type", "detail", "amount",
                           F.expr("timestampdiff(SECOND, previous_value, event_at)").alias("seconds_since_previous"))


# Reference SQL (DuckDB dialect): one window per claimant.
CLAIMANT_TIMELINE_SQL = staged_ctes() + ",\n" + SNAPSHOT_CTE[len("WITH"):] + """,
events AS (
  SELECT app_id, valid_from AS event_at, 'ADDRESS' AS event_type, street_address AS detail, NULL::DECIMAL(18,2) AS amount
  FROM identity_snapshot
  UNION ALL SELECT app_id, transaction_at, 'PAYMENT', merchant_category, amount FROM stage_ledger
  UNION ALL SELECT upper(trim(app_id, ' ')), event_timestamp, 'SESSION', ip_address, NULL FROM stage_logs
  UNION ALL SELECT upper(trim(app_id, ' ')), opened_at, 'CASE_OPENED', referral_source, NULL FROM siu_cases
  UNION ALL SELECT upper(trim(app_id, ' ')), closed_at, 'CASE_CLOSED', outcome, recovered_cents / 100
  FROM siu_cases WHERE closed_at IS NOT NULL)
SELECT app_id, row_number() OVER w AS seq, event_at, event_type, detail, amount,
       date_sub('second', lag(event_at) OVER w, event_at) AS seconds_since_previous
FROM events WHERE app_id IS NOT NULL
WINDOW w AS (PARTITION BY app_id ORDER BY event_at NULLS LAST, event_type, detail NULLS LAST, amount NULLS LAST)"""
