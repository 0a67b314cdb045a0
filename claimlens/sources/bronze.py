"""Bronze landing: raw rows kept unchanged, with lineage, restartable without duplicates.

Every landing appends its rows as a new attempt partition and then records
the attempt in the table's commit log; readers see committed attempts only.
A run that stops part way leaves an uncommitted attempt that is never read,
the next run lands the same batches or files again under a new attempt, and
batches or files already committed are skipped.  Nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import FIRST_BATCH_AT, FIRST_BATCH_NO
from claimlens.functions.parse import json_problem, ntz
from claimlens.sources.storage import (
    ATTEMPT,
    append_commits,
    child_dirs,
    committed_rows,
    new_attempt,
    read_commits,
    utc_now,
    write_attempt,
)
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS, WEB_LOG_COLUMNS


def identity_extracts(identities: DataFrame, identity_batches: DataFrame,
                      first_batch_no: int = FIRST_BATCH_NO, first_batch_at: dt.datetime = FIRST_BATCH_AT) -> DataFrame:
    """All identity extracts as one table: the first extract as batch 1, then the later batches."""
    first = identities.select(F.lit(first_batch_no).cast("int").alias("batch_no"),
                              ntz(first_batch_at).alias("batch_at"), *IDENTITY_COLUMNS)
    later = identity_batches.select(F.col("batch_no").cast("int"), F.col("batch_at").cast("timestamp_ntz"),
                                    *IDENTITY_COLUMNS)
    return first.unionByName(later)


def land_identities(extracts: DataFrame, table: str) -> DataFrame:
    """Append the batches of ``extracts`` not yet committed to the bronze identity table.

    The table is partitioned by attempt and batch_no.  Batch numbers already
    committed are skipped; the others are written as one attempt and
    committed together.
    """
    spark = extracts.sparkSession
    done = read_commits(spark, table)
    todo = extracts if done is None else extracts.join(done.select("batch_no").distinct(), "batch_no", "left_anti")
    batches = sorted(r[0] for r in todo.select("batch_no").distinct().collect())
    if batches:
        attempt = new_attempt()
        write_attempt(todo, table, attempt, ("batch_no",))
        append_commits(spark, table, [(int(b), attempt, utc_now()) for b in batches],
                       f"batch_no int, {ATTEMPT} string, committed_at timestamp_ntz")
    return read_identities(spark, table)


def read_identities(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of the bronze identity table, in source column order."""
    rows = committed_rows(spark, table, ("batch_no", ATTEMPT))
    if rows is None:
        return spark.createDataFrame([], "batch_no int, batch_at timestamp_ntz, " +
                                     ", ".join(f"{c} string" for c in IDENTITY_COLUMNS))
    return rows.select(F.col("batch_no").cast("int"), F.col("batch_at").cast("timestamp_ntz"), *IDENTITY_COLUMNS)


def land_ledger(raw_ledger: DataFrame, table: str) -> DataFrame:
    """Land the raw ledger in full as a new committed version; the newest version is the bronze ledger."""
    spark = raw_ledger.sparkSession
    attempt = new_attempt()
    write_attempt(raw_ledger.select(*LEDGER_COLUMNS), table, attempt)
    append_commits(spark, table, [(attempt, utc_now())], f"{ATTEMPT} string, committed_at timestamp_ntz")
    return read_ledger(spark, table)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of the bronze ledger."""
    latest = read_commits(spark, table).agg(F.max(ATTEMPT)).first()[0]
    return spark.read.parquet(table).where(F.col(ATTEMPT) == latest).select(*LEDGER_COLUMNS)


def mark_lines(web_logs: DataFrame) -> DataFrame:
    """Landed log lines with their landing date, validity mark and the reason a line is invalid."""
    problem = json_problem(F.col("value"))
    return web_logs.select(*WEB_LOG_COLUMNS, F.to_date("received_at").alias("landing_date"),
                           problem.isNull().alias("is_valid_json"), problem.alias("reason"))


def land_web_logs(web_logs: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append log lines of files not yet landed, routing invalid lines to the quarantine table.

    Both tables are partitioned by attempt and landing_date.  Files already
    committed are skipped; lines of an attempt that was never committed are
    landed again under a new attempt.
    """
    spark = web_logs.sparkSession
    done = read_commits(spark, table)
    todo = web_logs if done is None else web_logs.join(done.select("file_name").distinct(), "file_name", "left_anti")
    files = sorted(r[0] for r in todo.select("file_name").distinct().collect())
    if files:
        attempt = new_attempt()
        write_attempt(mark_lines(todo).drop("reason"), table, attempt, ("landing_date",))
        # The few invalid lines are read back and told apart again, so that nothing holds all lines in memory.
        invalid = spark.read.parquet(table).where((F.col(ATTEMPT) == attempt) & ~F.col("is_valid_json"))
        write_attempt(mark_lines(invalid).select(*WEB_LOG_COLUMNS, "reason", "landing_date"), quarantine, attempt, ("landing_date",))
        append_commits(spark, table, [(f, attempt, utc_now()) for f in files],
                       f"file_name string, {ATTEMPT} string, committed_at timestamp_ntz")
    return read_web_logs(spark, table)


def _committed_attempts(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    done = read_commits(spark, table)
    if done is None:
        return rows.limit(0)
    return rows.join(F.broadcast(done.select(ATTEMPT).distinct()), ATTEMPT, "left_semi")


def read_web_logs(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows of the bronze log table."""
    rows = _committed_attempts(spark, table, spark.read.parquet(table))
    return rows.select(*WEB_LOG_COLUMNS, "landing_date", "is_valid_json")


def read_quarantine(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Committed rows of the quarantine table, as log_quarantine lists them."""
    if not child_dirs(spark, quarantine):
        return spark.createDataFrame([], "file_name string, line_no bigint, received_at timestamp_ntz, value string, "
                                         "reason string")
    rows = _committed_attempts(spark, table, spark.read.parquet(quarantine))
    return rows.select(*WEB_LOG_COLUMNS, "reason")


def log_quarantine(web_logs: DataFrame) -> DataFrame:
    """Landed lines that are not exactly one JSON object without repeated keys, with the reason."""
    return mark_lines(web_logs).where(~F.col("is_valid_json")).select(*WEB_LOG_COLUMNS, "reason")


# Reference SQL (DuckDB dialect): invalid landed lines with the reason.  DuckDB
# sees repeated keys of the outermost object only, which is where log lines keep them.
LOG_QUARANTINE_SQL = """
SELECT file_name, line_no, received_at, value,
       CASE WHEN json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
            THEN 'DUPLICATE_KEY' ELSE 'UNPARSABLE' END AS reason
FROM web_logs
WHERE NOT (CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
             len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END ELSE false END)
"""

_RAW_IDENTITY = ("app_id, full_name, sin, address, city, postal_code, age, occupation, phone_number, phone_type, "
                 "kyc_status, kyc_last_verified_date, credit_score")

INGEST_IDENTITIES_SQL = f"""
SELECT CAST(1 AS INTEGER) AS batch_no, TIMESTAMP '2026-01-05 00:00:00' AS batch_at, {_RAW_IDENTITY} FROM identities
UNION ALL
SELECT CAST(batch_no AS INTEGER), batch_at, {_RAW_IDENTITY} FROM identity_batches
"""

INGEST_LEDGER_SQL = """
SELECT txn_id, app_id, txn_time, amount, merchant_name, merchant_cat, mcc_code, entry_mode, status FROM ledger
"""

INGEST_WEB_LOGS_SQL = """
SELECT file_name, line_no, received_at, value, CAST(received_at AS DATE) AS landing_date,
       CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
         len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END ELSE false END AS is_valid_json
FROM web_logs
"""
