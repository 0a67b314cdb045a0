"""Silver staging: clean the three raw feeds, keeping every row, and add row flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, HIGH_RISK_MCC, MANUAL_ENTRY_MODE, Thresholds
from claimlens.functions import (
    clean,
    digits_only,
    event_time,
    integer_text,
    json_boolean,
    json_double,
    json_fields,
    json_integer,
    json_text,
    json_object,
    ledger_amount,
    ledger_time,
    trim_spaces,
)
from claimlens.operators.grouping import join_group_measures

IDENTITY_OUTPUT = (
    "app_id", "first_name", "last_name", "sin_hash", "street_address", "city", "postal_code", "age",
    "occupation", "phone_clean", "phone_type", "kyc_status", "credit_score",
    "is_duplicate_sin_risk", "is_high_occupancy_risk", "is_low_credit_risk",
)
LEDGER_OUTPUT = (
    "transaction_id", "app_id", "transaction_at", "amount", "merchant_category", "mcc_code",
    "entry_mode", "status", "is_suspicious_round_amount", "is_manual_entry_risk", "is_high_risk_mcc",
    "is_daily_velocity_risk",
)
LOG_OUTPUT = (
    "log_json", "session_id", "app_id", "device_id", "ip_address", "browser", "is_proxy",
    "seconds_on_page", "raw_event_time", "request_path", "response_code", "event_timestamp",
)

#: Keys of a log line.
LOG_KEYS = ("session_id", "app_id", "device_id", "ip_address", "browser", "proxy_detected", "seconds_on_page", "event_time",
            "request_path", "response_code")


def identity_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and normalised identity columns, before the cross-row flags."""
    first = F.split_part(F.col("full_name"), F.lit(" "), F.lit(1))
    second = F.split_part(F.col("full_name"), F.lit(" "), F.lit(2))
    return raw.select(
        clean(F.col("app_id")).alias("app_id"),
        trim_spaces(first).alias("first_name"),
        trim_spaces(second).alias("last_name"),
        trim_spaces(F.col("sin")).alias("sin_hash"),
        clean(F.col("address")).alias("street_address"),
        clean(F.col("city")).alias("city"),
        clean(F.col("postal_code")).alias("postal_code"),
        integer_text(F.col("age")).alias("age"),
        clean(F.col("occupation")).alias("occupation"),
        digits_only(F.col("phone_number")).alias("phone_clean"),
        clean(F.col("phone_type")).alias("phone_type"),
        clean(F.col("kyc_status")).alias("kyc_status"),
        integer_text(F.col("credit_score")).alias("credit_score"),
        *[F.col(c) for c in keep],
    )


def stage_identities(raw: DataFrame, t: Thresholds = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean identity records and flag shared SINs, crowded addresses and low credit.

    One row per input row.  The two cross-row flags count rows sharing a SIN or
    an address (null values forming one group each), computed as group counts
    joined back rather than windows so a crowded building does not land in one task.
    """
    base = identity_columns(raw, keep)
    with_sin = join_group_measures(base, ["sin_hash"], [F.count(F.lit(1)).alias("__sin_rows")])
    with_addr = join_group_measures(with_sin, ["street_address", "postal_code"],
                                    [F.count(F.lit(1)).alias("__addr_rows")], counted=base)
    return with_addr.select(
        *IDENTITY_OUTPUT[:13],
        (F.col("__sin_rows") > t.shared_sin_rows).alias("is_duplicate_sin_risk"),
        (F.col("__addr_rows") > t.crowded_address_rows).alias("is_high_occupancy_risk"),
        (F.col("credit_score") < t.low_credit_score).alias("is_low_credit_risk"),
        *keep,
    )


def ledger_columns(raw: DataFrame, t: Thresholds = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and normalised payment columns with the single-row flags."""
    amount = ledger_amount(F.col("amount"))
    mcc = trim_spaces(F.replace(F.col("mcc_code"), F.lit("'"), F.lit("")))
    entry = clean(F.col("entry_mode"))
    typed = raw.select(
        clean(F.col("txn_id")).alias("transaction_id"),
        clean(F.col("app_id")).alias("app_id"),
        ledger_time(F.col("txn_time")).alias("transaction_at"),
        amount.alias("amount"),
        clean(F.col("merchant_cat")).alias("merchant_category"),
        mcc.alias("mcc_code"),
        entry.alias("entry_mode"),
        F.lower(trim_spaces(F.col("status"))).alias("status"),
        *[F.col(c) for c in keep],
    )
    return typed.withColumns({
        "is_suspicious_round_amount": (F.col("amount") > t.round_amount_floor)
        & (F.col("amount") % t.round_amount_unit == 0),
        "is_manual_entry_risk": F.col("entry_mode").eqNullSafe(F.lit(MANUAL_ENTRY_MODE)),
        "is_high_risk_mcc": F.coalesce(F.col("mcc_code").isin(*HIGH_RISK_MCC), F.lit(False)),
    })


def stage_ledger(raw: DataFrame, t: Thresholds = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and normalise payments and flag round, hand-keyed, risky-category and high daily-spend rows.

    The daily-spend flag marks every row of a claimant's calendar day whose
    amounts sum above the limit (rows without a day forming one group).
    """
    typed = ledger_columns(raw, t, keep).withColumn("__day", F.to_date("transaction_at"))
    flagged = join_group_measures(typed, ["app_id", "__day"], [F.sum("amount").alias("__day_total")])
    return flagged.select(
        *LEDGER_OUTPUT[:11],
        (F.col("__day_total") > t.daily_spend_limit).alias("is_daily_velocity_risk"),
        *keep,
    )


def stage_logs(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse landed JSON log lines into typed columns, keeping every row.

    A line that is not exactly one JSON object without repeated keys yields
    nulls rather than failing the job; the bronze quarantine lists such lines.
    """
    parsed = raw.select(json_object(F.col("value")).alias("log_json"), *[F.col(c) for c in keep])
    found = parsed.select("log_json", json_fields(F.col("log_json"), LOG_KEYS).alias("__fields"), *keep)
    fields = found.select(
        "log_json",
        json_text(F.col("__fields.session_id")).alias("session_id"),
        json_text(F.col("__fields.app_id")).alias("app_id"),
        json_text(F.col("__fields.device_id")).alias("device_id"),
        json_text(F.col("__fields.ip_address")).alias("ip_address"),
        json_text(F.col("__fields.browser")).alias("browser"),
        json_boolean(F.col("__fields.proxy_detected")).alias("is_proxy"),
        json_double(F.col("__fields.seconds_on_page")).alias("seconds_on_page"),
        json_text(F.col("__fields.event_time")).alias("raw_event_time"),
        json_text(F.col("__fields.request_path")).alias("request_path"),
        json_integer(F.col("__fields.response_code")).alias("response_code"),
        *keep,
    )
    return fields.select(*LOG_OUTPUT[:11], event_time(F.col("raw_event_time")).alias("event_timestamp"), *keep)


# Reference SQL (DuckDB dialect) over the raw tables, stating what each staging
# job returns.  Tests run it next to the Spark job and compare the rows.

STAGE_IDENTITIES_SQL = r"""
WITH base AS (
  SELECT upper(trim(app_id, ' ')) AS app_id,
         trim(split_part(full_name, ' ', 1), ' ') AS first_name,
         trim(split_part(full_name, ' ', 2), ' ') AS last_name,
         trim(sin, ' ') AS sin_hash,
         upper(trim(address, ' ')) AS street_address,
         upper(trim(city, ' ')) AS city,
         upper(trim(postal_code, ' ')) AS postal_code,
         CASE WHEN regexp_full_match(age, '-?[0-9]+(\.0)?')
              THEN try_cast(regexp_extract(age, '^(-?[0-9]+)', 1) AS INTEGER) END AS age,
         upper(trim(occupation, ' ')) AS occupation,
         regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_clean,
         upper(trim(phone_type, ' ')) AS phone_type,
         upper(trim(kyc_status, ' ')) AS kyc_status,
         CASE WHEN regexp_full_match(credit_score, '-?[0-9]+(\.0)?')
              THEN try_cast(regexp_extract(credit_score, '^(-?[0-9]+)', 1) AS INTEGER) END AS credit_score
  FROM identities)
SELECT *,
       count(*) OVER (PARTITION BY sin_hash) > 1 AS is_duplicate_sin_risk,
       count(*) OVER (PARTITION BY street_address, postal_code) > 2 AS is_high_occupancy_risk,
       credit_score < 500 AS is_low_credit_risk
FROM base
"""

STAGE_LEDGER_SQL = r"""
WITH typed AS (
  SELECT upper(trim(txn_id, ' ')) AS transaction_id,
         upper(trim(app_id, ' ')) AS app_id,
         CASE WHEN regexp_full_match(txn_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(replace(txn_time, 'T', ' ') AS TIMESTAMP) END AS transaction_at,
         CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN try_cast(amount AS DECIMAL(18,2)) END AS amount,
         upper(trim(merchant_cat, ' ')) AS merchant_category,
         trim(replace(mcc_code, '''', ''), ' ') AS mcc_code,
         upper(trim(entry_mode, ' ')) AS entry_mode,
         lower(trim(status, ' ')) AS status
  FROM ledger)
SELECT *,
       amount > 500 AND amount % 100 = 0 AS is_suspicious_round_amount,
       coalesce(entry_mode = 'MANUAL_KEY_IN', false) AS is_manual_entry_risk,
       coalesce(mcc_code IN ('7549', '8111', '6011'), false) AS is_high_risk_mcc,
       sum(amount) OVER (PARTITION BY app_id, CAST(transaction_at AS DATE)) > 10000 AS is_daily_velocity_risk
FROM typed
"""

_NUMBER_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _sql_text(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(j, '$.{key}') END")


def _sql_boolean(key: str) -> str:
    return (f"CASE json_type(j, '$.{key}') WHEN 'BOOLEAN' THEN json_extract(j, '$.{key}')::BOOLEAN "
            f"WHEN 'VARCHAR' THEN CASE json_extract_string(j, '$.{key}') WHEN 'true' THEN true "
            f"WHEN 'false' THEN false END END")


def _sql_double(key: str) -> str:
    s = f"json_extract_string(j, '$.{key}')"
    return (f"CASE WHEN json_type(j, '$.{key}') IN {_NUMBER_JSON_TYPES} THEN json_extract(j, '$.{key}')::DOUBLE "
            f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND "
            f"regexp_full_match({s}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?') "
            f"THEN try_cast({s} AS DOUBLE) END")


def _sql_integer(key: str) -> str:
    s = f"json_extract_string(j, '$.{key}')"
    d = f"json_extract(j, '$.{key}')::DOUBLE"
    return (f"CASE WHEN json_type(j, '$.{key}') IN {_NUMBER_JSON_TYPES} AND {d} = floor({d}) "
            f"THEN try_cast({d} AS INTEGER) "
            f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') "
            f"THEN try_cast({s} AS INTEGER) END")


# A line is valid when it is one JSON object whose top-level keys are distinct.
LOG_LINE_VALID_SQL = ("CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN "
                      "len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END "
                      "ELSE false END")

STAGE_LOGS_SQL = f"""
WITH lines AS (
  SELECT CASE WHEN {LOG_LINE_VALID_SQL} THEN value END AS j FROM web_logs),
fields AS (
  SELECT j AS log_json,
         {_sql_text('session_id')} AS session_id,
         {_sql_text('app_id')} AS app_id,
         {_sql_text('device_id')} AS device_id,
         {_sql_text('ip_address')} AS ip_address,
         {_sql_text('browser')} AS browser,
         {_sql_boolean('proxy_detected')} AS is_proxy,
         {_sql_double('seconds_on_page')} AS seconds_on_page,
         {_sql_text('event_time')} AS raw_event_time,
         {_sql_text('request_path')} AS request_path,
         {_sql_integer('response_code')} AS response_code
  FROM lines)
SELECT *,
       CASE WHEN regexp_full_match(raw_event_time, '[0-9]{{1,10}}')
              THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(raw_event_time::BIGINT)
            WHEN regexp_full_match(raw_event_time,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
              THEN try_cast(replace(raw_event_time, 'T', ' ') AS TIMESTAMP) END AS event_timestamp
FROM fields
"""


def staged_lines_sql(source: str) -> str:
    """Staged log SQL over ``source`` (a relation with the landed-line columns), keeping the lineage columns."""
    return STAGE_LOGS_SQL.replace(
        f"SELECT CASE WHEN {LOG_LINE_VALID_SQL} THEN value END AS j FROM web_logs",
        f"SELECT CASE WHEN {LOG_LINE_VALID_SQL} THEN value END AS j, file_name, line_no, received_at, value "
        f"FROM {source}"
    ).replace("SELECT j AS log_json,", "SELECT j AS log_json, file_name, line_no, received_at, value,")


STAGE_LEDGER_MERCHANT_SQL = STAGE_LEDGER_SQL.replace(
    "lower(trim(status, ' ')) AS status\n  FROM ledger)",
    "lower(trim(status, ' ')) AS status,\n         merchant_name\n  FROM ledger)")


def staged_ctes() -> str:
    """A WITH clause naming the staged tables, for reference SQL of later jobs.

    ``stage_ledger_m`` is the staged ledger with the raw merchant name.
    """
    return (f"WITH stage_identities AS ({STAGE_IDENTITIES_SQL}),\n"
            f"stage_ledger AS ({STAGE_LEDGER_SQL}),\n"
            f"stage_ledger_m AS ({STAGE_LEDGER_MERCHANT_SQL}),\n"
            f"stage_logs AS ({STAGE_LOGS_SQL})")
