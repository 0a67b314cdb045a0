"""Repaired silver tables: defects fixed where the intended value is clear, nulled otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import clean, digits_only, integer_text, ledger_amount, ledger_time, sin_digits
from claimlens.functions.parse import is_json_object
from claimlens.operators import staging
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS

# Formats of the KYC verification date found in identity extracts.
KYC_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy", "MMM dd, yyyy")
EXTREME_AMOUNT = 99999.99


def squeeze(c: Column) -> Column:
    """Inner white-space runs collapsed to one space, outer spaces removed."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def squeeze_upper(c: Column) -> Column:
    return F.upper(squeeze(c))


def kyc_date(c: Column) -> Column:
    """A date in any of the known KYC formats (English month names, any case), else null."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in KYC_DATE_FORMATS])


def repair_identities(raw: DataFrame) -> DataFrame:
    """One row per distinct raw identity row with formats unified and impossible values nulled."""
    rows = raw.select(*IDENTITY_COLUMNS).dropDuplicates()
    postal = F.regexp_replace(squeeze_upper(F.col("postal_code")), r"\s", "")
    postal = F.when(F.length(postal) == 6, F.concat(F.substring(postal, 1, 3), F.lit(" "), F.substring(postal, 4, 3))) \
              .otherwise(postal)
    age = integer_text(F.col("age"))
    credit = integer_text(F.col("credit_score"))
    phone = digits_only(F.col("phone_number"))
    phone = F.when((F.length(phone) == 11) & phone.startswith("1"), F.substring(phone, 2, 10)).otherwise(phone)
    return rows.select(
        squeeze_upper(F.col("app_id")).alias("app_id"),
        squeeze(F.col("full_name")).alias("full_name"),
        sin_digits(F.col("sin")).alias("sin_digits"),
        squeeze_upper(F.col("address")).alias("street_address"),
        squeeze_upper(F.col("city")).alias("city"),
        postal.alias("postal_code"),
        F.when(age.between(18, 120), age).alias("age"),
        squeeze_upper(F.col("occupation")).alias("occupation"),
        phone.alias("phone_clean"),
        squeeze_upper(F.col("phone_type")).alias("phone_type"),
        squeeze_upper(F.col("kyc_status")).alias("kyc_status"),
        kyc_date(F.col("kyc_last_verified_date")).alias("kyc_last_verified"),
        F.when(credit.between(300, 900), credit).alias("credit_score"),
    )


def repaired_amount(c: Column) -> Column:
    """Amount text with a leading currency sign and thousands commas removed, then read as staged."""
    text = F.regexp_replace(F.regexp_replace(c, r"^(-?)\$", "$1"), ",", "")
    return ledger_amount(text)


def repair_ledger(raw: DataFrame) -> DataFrame:
    """One row per distinct raw payment with amounts and codes repaired and odd amounts marked."""
    rows = raw.select(*LEDGER_COLUMNS).dropDuplicates()
    mcc = F.regexp_replace(F.col("mcc_code"), r"['\s]", "")
    out = rows.select(
        clean(F.col("txn_id")).alias("transaction_id"),
        clean(F.col("app_id")).alias("app_id"),
        ledger_time(F.col("txn_time")).alias("transaction_at"),
        repaired_amount(F.col("amount")).alias("amount"),
        clean(F.col("merchant_name")).alias("merchant_name"),
        clean(F.col("merchant_cat")).alias("merchant_category"),
        F.when(mcc.rlike(r"^[0-9]{4}$"), mcc).alias("mcc_code"),
        clean(F.col("entry_mode")).alias("entry_mode"),
        F.lower(F.trim(F.col("status"))).alias("status"),
    )
    return out.withColumns({
        "is_zero_amount": F.col("amount") == 0,
        "is_extreme_amount": F.col("amount") >= F.lit(EXTREME_AMOUNT).cast("decimal(18,2)"),
        "is_reversal": F.col("amount") < 0,
    })


def repair_logs(web_logs: DataFrame) -> DataFrame:
    """Valid log lines, each distinct line once (earliest delivery), ids case-folded, bad dwell nulled.

    Re-deliveries are removed by grouping on the line text and keeping the
    least (received_at, file_name, line_no); only the chosen lines are parsed.
    """
    valid = web_logs.where(is_json_object(F.col("value")))
    first = (valid.groupBy("value")
             .agg(F.min(F.struct("received_at", "file_name", "line_no")).alias("first"))
             .select(F.col("first.file_name").alias("file_name"), F.col("first.line_no").alias("line_no"),
                     F.col("first.received_at").alias("received_at"), "value"))
    parsed = staging.stage_logs(first, keep=("file_name", "line_no", "received_at"))
    return parsed.select(
        "file_name", "line_no", "received_at",
        clean(F.col("session_id")).alias("session_id"), clean(F.col("app_id")).alias("app_id"),
        clean(F.col("device_id")).alias("device_id"), "ip_address", "browser", "is_proxy",
        F.when(F.col("seconds_on_page") >= 0, F.col("seconds_on_page")).alias("seconds_on_page"),
        "request_path", "response_code", "event_timestamp",
    )


# Reference SQL (DuckDB dialect) for the repaired ledger.
REPAIR_LEDGER_SQL = r"""
WITH rows AS (SELECT DISTINCT * FROM ledger),
typed AS (
  SELECT upper(trim(txn_id, ' ')) AS transaction_id, upper(trim(app_id, ' ')) AS app_id,
         CASE WHEN regexp_full_match(txn_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(replace(txn_time, 'T', ' ') AS TIMESTAMP) END AS transaction_at,
         replace(regexp_replace(amount, '^(-?)\$', '\1'), ',', '') AS amount_text,
         upper(trim(merchant_name, ' ')) AS merchant_name, upper(trim(merchant_cat, ' ')) AS merchant_category,
         regexp_replace(mcc_code, '[''\s]', '', 'g') AS mcc,
         upper(trim(entry_mode, ' ')) AS entry_mode, lower(trim(status, ' ')) AS status
  FROM rows),
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]{1,2})?')
                 THEN try_cast(amount_text AS DECIMAL(18,2)) END AS amount
  FROM typed)
SELECT transaction_id, app_id, transaction_at, amount, merchant_name, merchant_category,
       CASE WHEN regexp_full_match(mcc, '[0-9]{4}') THEN mcc END AS mcc_code, entry_mode, status,
       amount = 0 AS is_zero_amount, amount >= 99999.99 AS is_extreme_amount, amount < 0 AS is_reversal
FROM amounts
"""

_SQUEEZE = "upper(trim(regexp_replace({c}, '\\s+', ' ', 'g'), ' '))"


def _sq(c: str) -> str:
    return _SQUEEZE.format(c=c)


def _int_text(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0)?') "
            f"THEN try_cast(regexp_extract({c}, '^(-?[0-9]+)', 1) AS INTEGER) END")


KYC_DATE_SQL = ("CAST(coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%d/%m/%Y'), "
                "try_strptime({c}, '%m-%d-%Y'), try_strptime({c}, '%b %d, %Y')) AS DATE)")

REPAIR_IDENTITIES_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM identities),
parts AS (
  SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
         regexp_replace({_sq('postal_code')}, '\\s', '', 'g') AS postal,
         regexp_replace(sin, '[^0-9]', '', 'g') AS sin_d,
         {_int_text('age')} AS age_i, {_int_text('credit_score')} AS credit_i
  FROM rows)
SELECT {_sq('app_id')} AS app_id, trim(regexp_replace(full_name, '\\s+', ' ', 'g'), ' ') AS full_name,
       CASE WHEN length(sin_d) = 9 THEN sin_d END AS sin_digits,
       {_sq('address')} AS street_address, {_sq('city')} AS city,
       CASE WHEN length(postal) = 6 THEN substr(postal, 1, 3) || ' ' || substr(postal, 4, 3) ELSE postal END
         AS postal_code,
       CASE WHEN age_i BETWEEN 18 AND 120 THEN age_i END AS age,
       {_sq('occupation')} AS occupation,
       CASE WHEN length(phone) = 11 AND starts_with(phone, '1') THEN substr(phone, 2) ELSE phone END AS phone_clean,
       {_sq('phone_type')} AS phone_type, {_sq('kyc_status')} AS kyc_status,
       {KYC_DATE_SQL.format(c='kyc_last_verified_date')} AS kyc_last_verified,
       CASE WHEN credit_i BETWEEN 300 AND 900 THEN credit_i END AS credit_score
FROM parts
"""


def _repair_logs_sql() -> str:
    from claimlens.operators.staging import LOG_LINE_VALID_SQL, staged_lines_sql
    first = f"""first_lines AS (
  SELECT arg_min(file_name, struct_pack(r := received_at, f := file_name, l := line_no)) AS file_name,
         arg_min(line_no, struct_pack(r := received_at, f := file_name, l := line_no)) AS line_no,
         min(received_at) AS received_at, value
  FROM web_logs WHERE {LOG_LINE_VALID_SQL} GROUP BY value)"""
    return f"WITH {first}, staged AS ({staged_lines_sql('first_lines')})" + """
SELECT file_name, line_no, received_at, upper(trim(session_id, ' ')) AS session_id,
       upper(trim(app_id, ' ')) AS app_id, upper(trim(device_id, ' ')) AS device_id, ip_address, browser, is_proxy,
       CASE WHEN seconds_on_page >= 0 THEN seconds_on_page END AS seconds_on_page, request_path, response_code,
       event_timestamp
FROM staged"""


REPAIR_LOGS_SQL = _repair_logs_sql()
