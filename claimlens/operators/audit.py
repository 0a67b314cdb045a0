"""Data-quality reporting: defect counts per raw source and pass/fail load checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import clean, integer_text, ledger_amount, ledger_time
from claimlens.functions.parse import event_time, is_json_object, json_double, json_field, json_object, json_text
from claimlens.operators.repair import kyc_date
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS

EXTREME_AMOUNT = "99999.99"


def _unpivot(counts: DataFrame, source: str) -> DataFrame:
    names = counts.columns
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"'{source}' AS source", f"stack({len(names)}, {stacked}) AS (defect, rows)") \
                 .withColumn("rows", F.col("rows").cast("long"))


def _repeats(df: DataFrame, columns) -> Column:
    """Rows minus distinct rows: every copy after the first."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("REPEATED_ROW"))


def _counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])


def identity_defects(raw: DataFrame) -> DataFrame:
    nine = F.col("sin").rlike(r"^[0-9]{9}$")
    age = integer_text(F.col("age"))
    counts = _counts(raw, {
        "ID_NOT_CLEAN": F.col("app_id") != clean(F.col("app_id")),
        "SIN_BARE": nine,
        "SIN_INVALID": F.col("sin").isNotNull() & ~F.regexp_replace(F.col("sin"), "-", "").rlike(r"^[0-9]{9}$"),
        "AGE_IMPOSSIBLE": F.col("age").isNotNull() & ~F.coalesce(age.between(18, 120), F.lit(False)),
        "CREDIT_MISSING": F.col("credit_score").isNull(),
        "KYC_DATE_BAD": F.col("kyc_last_verified_date").isNotNull() & kyc_date(F.col("kyc_last_verified_date")).isNull(),
    })
    return _unpivot(counts, "identities").unionByName(_unpivot(_repeats(raw, IDENTITY_COLUMNS), "identities"))


def ledger_defects(raw: DataFrame) -> DataFrame:
    amount = ledger_amount(F.col("amount"))
    counts = _counts(raw, {
        "AMOUNT_BAD": F.col("amount").isNotNull() & amount.isNull(),
        "AMOUNT_ZERO": amount == 0,
        "AMOUNT_EXTREME": amount >= F.lit(EXTREME_AMOUNT).cast("decimal(18,2)"),
        "TIME_BAD": ledger_time(F.col("txn_time")).isNull(),
        "MCC_QUOTED": F.col("mcc_code").contains("'"),
    })
    return _unpivot(_repeats(raw, LEDGER_COLUMNS), "ledger").unionByName(_unpivot(counts, "ledger"))


def log_defects(web_logs: DataFrame) -> DataFrame:
    valid = is_json_object(F.col("value"))
    j = json_object(F.col("value"))
    raw_time = json_text(json_field(j, "event_time"))
    counts = _counts(web_logs, {
        "JSON_INVALID": ~valid,
        "TIME_EPOCH": raw_time.rlike(r"^[0-9]{1,10}$"),
        "TIME_BAD": event_time(raw_time).isNull(),
        "DWELL_NEGATIVE": json_double(json_field(j, "seconds_on_page")) < 0,
        "SESSION_LOWER": json_text(json_field(j, "session_id")).rlike("[a-z]"),
    })
    redelivered = _repeats(web_logs, ["value"]).withColumnRenamed("REPEATED_ROW", "REDELIVERED")
    return _unpivot(counts, "web_logs").unionByName(_unpivot(redelivered, "web_logs"))


def audit_defects(identities: DataFrame, ledger: DataFrame, web_logs: DataFrame) -> DataFrame:
    """One row per (source, defect) with the number of raw rows showing it, zeros included.

    Each source is scanned once for its single-row defects; repeats need one
    grouping per source.  Each one-row aggregate is unpivoted into rows and
    the pieces are stacked.
    """
    return identity_defects(identities).unionByName(ledger_defects(ledger)).unionByName(log_defects(web_logs))


def validate_load(identities_raw: DataFrame, ledger_raw: DataFrame, web_logs: DataFrame,
                  stage_identities: DataFrame, stage_ledger: DataFrame, funnelling: DataFrame,
                  synthetic: DataFrame) -> DataFrame:
    """One pass/fail row per load check: source counts, id coverage, JSON validity, planted signals."""
    ids = stage_identities.select("app_id").where(F.col("app_id").isNotNull()).distinct() \
                          .withColumn("__known", F.lit(True))
    ledger_ids = stage_ledger.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    coverage = ledger_ids.join(ids, "app_id", "left").agg(
        F.coalesce(F.count_if(F.col("__known").isNotNull()) / F.count(F.lit(1)), F.lit(0.0)).alias("v"))
    json_ok = web_logs.agg(F.coalesce(F.count_if(is_json_object(F.col("value"))) / F.count(F.lit(1)),
                                      F.lit(0.0)).alias("v"))
    lift = funnelling.agg(F.coalesce(F.max("lift"), F.lit(0.0)).alias("v"))
    cohort = synthetic.where("is_999_prefix").select("app_id").distinct()
    in_range = (stage_ledger.where(F.col("amount").isNotNull()).join(cohort, "app_id", "left_semi")
                .agg(F.coalesce(F.count_if(F.col("amount").between(5000, 9500)) / F.count(F.lit(1)),
                                F.lit(0.0)).alias("v")))
    parts = [
        ("IDENTITY_ROWS", identities_raw.agg(F.count(F.lit(1)).alias("v")), 0.0, ">"),
        ("LEDGER_ROWS", ledger_raw.agg(F.count(F.lit(1)).alias("v")), 0.0, ">"),
        ("LOG_ROWS", web_logs.agg(F.count(F.lit(1)).alias("v")), 0.0, ">"),
        ("LEDGER_IDS_KNOWN", coverage, 0.95, ">="),
        ("LOG_JSON_VALID", json_ok, 0.99, ">="),
        ("FUNNELLING_LIFT", lift, 3.0, ">"),
        ("SYNTHETIC_AMOUNT_RANGE", in_range, 0.9, ">="),
    ]
    out = None
    for name, df, threshold, op in parts:
        v = F.col("v").cast("double")
        passed = v > threshold if op == ">" else v >= threshold
        row = df.select(F.lit(name).alias("check_name"), v.alias("observed"),
                        F.lit(threshold).alias("threshold"), passed.alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def require_passed(checks: DataFrame) -> None:
    """Fail the run when any load check failed."""
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise RuntimeError(f"load checks failed: {', '.join(failed)}")


# Reference SQL (DuckDB dialect) for the defect counts and the load checks.
def _audit_sql() -> str:
    from claimlens.operators.repair import KYC_DATE_SQL
    from claimlens.operators.staging import staged_lines_sql
    age = ("CASE WHEN regexp_full_match(age, '-?[0-9]+(\\.0)?') "
           "THEN try_cast(regexp_extract(age, '^(-?[0-9]+)', 1) AS INTEGER) END")
    amount = ("CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]{1,2})?') "
              "THEN try_cast(amount AS DECIMAL(18,2)) END")
    when = ("CASE WHEN regexp_full_match(txn_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_cast(replace(txn_time, 'T', ' ') AS TIMESTAMP) END")
    return f"""
WITH lines AS ({staged_lines_sql('web_logs')}),
ids AS (SELECT * FROM identities), led AS (SELECT *, {amount} AS amt, {when} AS ts FROM ledger)
SELECT 'identities' AS source, d AS defect, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'ID_NOT_CLEAN' AS d, count(*) FILTER (WHERE app_id <> upper(trim(app_id, ' '))) AS n FROM ids UNION ALL
  SELECT 'SIN_BARE', count(*) FILTER (WHERE regexp_full_match(sin, '[0-9]{{9}}')) FROM ids UNION ALL
  SELECT 'SIN_INVALID', count(*) FILTER (WHERE sin IS NOT NULL
                                         AND NOT regexp_full_match(replace(sin, '-', ''), '[0-9]{{9}}')) FROM ids UNION ALL
  SELECT 'AGE_IMPOSSIBLE', count(*) FILTER (WHERE age IS NOT NULL AND NOT coalesce({age} BETWEEN 18 AND 120, false))
    FROM ids UNION ALL
  SELECT 'CREDIT_MISSING', count(*) FILTER (WHERE credit_score IS NULL) FROM ids UNION ALL
  SELECT 'KYC_DATE_BAD', count(*) FILTER (WHERE kyc_last_verified_date IS NOT NULL
                                          AND {KYC_DATE_SQL.format(c='kyc_last_verified_date')} IS NULL) FROM ids
  UNION ALL
  SELECT 'REPEATED_ROW', (SELECT count(*) FROM ids) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ids)))
UNION ALL
SELECT 'ledger', d, CAST(n AS BIGINT) FROM (
  SELECT 'REPEATED_ROW' AS d, (SELECT count(*) FROM ledger) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS n
  UNION ALL
  SELECT 'AMOUNT_BAD', count(*) FILTER (WHERE amount IS NOT NULL AND amt IS NULL) FROM led UNION ALL
  SELECT 'AMOUNT_ZERO', count(*) FILTER (WHERE amt = 0) FROM led UNION ALL
  SELECT 'AMOUNT_EXTREME', count(*) FILTER (WHERE amt >= 99999.99) FROM led UNION ALL
  SELECT 'TIME_BAD', count(*) FILTER (WHERE ts IS NULL) FROM led UNION ALL
  SELECT 'MCC_QUOTED', count(*) FILTER (WHERE contains(mcc_code, '''')) FROM led)
UNION ALL
SELECT 'web_logs', d, CAST(n AS BIGINT) FROM (
  SELECT 'JSON_INVALID' AS d, count(*) FILTER (WHERE log_json IS NULL) AS n FROM lines UNION ALL
  SELECT 'TIME_EPOCH', count(*) FILTER (WHERE regexp_full_match(raw_event_time, '[0-9]{{1,10}}')) FROM lines UNION ALL
  SELECT 'TIME_BAD', count(*) FILTER (WHERE event_timestamp IS NULL) FROM lines UNION ALL
  SELECT 'DWELL_NEGATIVE', count(*) FILTER (WHERE seconds_on_page < 0) FROM lines UNION ALL
  SELECT 'SESSION_LOWER', count(*) FILTER (WHERE regexp_matches(session_id, '[a-z]')) FROM lines UNION ALL
  SELECT 'REDELIVERED', count(*) - count(DISTINCT value) FROM web_logs)
"""


AUDIT_DEFECTS_SQL = _audit_sql()


def _validate_sql() -> str:
    from claimlens.operators.detectors import ADDRESSES_CTE, FUNNELLING_CTE, SYNTHETIC_CTE
    from claimlens.operators.staging import LOG_LINE_VALID_SQL, staged_ctes
    return staged_ctes() + ADDRESSES_CTE + SYNTHETIC_CTE + FUNNELLING_CTE + f""",
checks AS (
  SELECT 'IDENTITY_ROWS' AS check_name, CAST((SELECT count(*) FROM identities) AS DOUBLE) AS observed, 0.0 AS threshold
  UNION ALL SELECT 'LEDGER_ROWS', (SELECT count(*) FROM ledger), 0.0
  UNION ALL SELECT 'LOG_ROWS', (SELECT count(*) FROM web_logs), 0.0
  UNION ALL SELECT 'LEDGER_IDS_KNOWN',
    coalesce((SELECT count(*) FILTER (WHERE i.app_id IS NOT NULL) / count(*)
              FROM (SELECT DISTINCT app_id FROM stage_ledger WHERE app_id IS NOT NULL) l
              LEFT JOIN (SELECT DISTINCT app_id FROM stage_identities) i ON l.app_id = i.app_id), 0.0), 0.95
  UNION ALL SELECT 'LOG_JSON_VALID',
    coalesce((SELECT count(*) FILTER (WHERE {LOG_LINE_VALID_SQL}) / count(*) FROM web_logs), 0.0), 0.99
  UNION ALL SELECT 'FUNNELLING_LIFT', coalesce((SELECT max(lift) FROM provider_funnelling), 0.0), 3.0
  UNION ALL SELECT 'SYNTHETIC_AMOUNT_RANGE',
    coalesce((SELECT count(*) FILTER (WHERE amount BETWEEN 5000 AND 9500) / count(*) FROM stage_ledger
              WHERE amount IS NOT NULL AND app_id IN (SELECT app_id FROM synthetic_identities WHERE is_999_prefix)),
             0.0), 0.9)
SELECT check_name, observed, threshold,
       CASE WHEN check_name IN ('IDENTITY_ROWS', 'LEDGER_ROWS', 'LOG_ROWS', 'FUNNELLING_LIFT')
            THEN observed > threshold ELSE observed >= threshold END AS passed
FROM checks"""


VALIDATE_LOAD_SQL = _validate_sql()
