"""Identity history: a validity-interval (SCD2) table and a current-state table.

Plain Parquet has no MERGE, so each applied batch writes a complete new
version of the table into a fresh folder and then appends the batch number
and that folder to a commit log.  A batch is never written over its own
input, nothing is overwritten, a committed batch is skipped, and a restart
resumes from the last committed version (an uncommitted folder of a stopped
run is never read).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import clean, digits_only, ntz, trim_spaces
from claimlens.sources.storage import append_commits, new_attempt, read_commits

HISTORY_COLUMNS = ("app_id", "street_address", "city", "valid_from", "valid_to", "is_current")
CURRENT_COLUMNS = ("app_id", "full_name", "sin_hash", "street_address", "city", "postal_code", "phone_clean",
                   "kyc_status", "last_batch_no", "updated_at")


def batch_times(extracts: DataFrame) -> DataFrame:
    """One row per batch number with the moment it is applied: its earliest batch_at."""
    return extracts.groupBy("batch_no").agg(F.min(F.col("batch_at").cast("timestamp_ntz")).alias("batch_at"))


def tracked_addresses(extracts: DataFrame) -> DataFrame:
    """(batch, app_id, street_address, city) cleaned as in staging, each distinct row once per batch."""
    return extracts.select(
        "batch_no", clean(F.col("app_id")).alias("app_id"), clean(F.col("address")).alias("street_address"),
        clean(F.col("city")).alias("city"),
    ).where(F.col("app_id").isNotNull()).distinct()


def current_records(extracts: DataFrame) -> DataFrame:
    """Identity records cleaned for the current-state table, each distinct row once per batch."""
    return extracts.select(
        "batch_no", clean(F.col("app_id")).alias("app_id"), trim_spaces(F.col("full_name")).alias("full_name"),
        trim_spaces(F.col("sin")).alias("sin_hash"), clean(F.col("address")).alias("street_address"),
        clean(F.col("city")).alias("city"), clean(F.col("postal_code")).alias("postal_code"),
        digits_only(F.col("phone_number")).alias("phone_clean"), clean(F.col("kyc_status")).alias("kyc_status"),
    ).where(F.col("app_id").isNotNull()).distinct()


def split_conflicts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of keys with one row in the batch, keys with differing rows in the batch)."""
    counts = batch.groupBy("app_id").agg(F.count(F.lit(1)).alias("__rows"))
    conflicts = counts.where(F.col("__rows") > 1).select("app_id")
    clean_rows = batch.join(conflicts, "app_id", "left_anti")
    return clean_rows, conflicts


def apply_address_batch(history: DataFrame | None, batch: DataFrame, batch_at: dt.datetime) -> DataFrame:
    """History after one batch: new keys open a version; a changed address or city closes and reopens."""
    at = ntz(batch_at)
    incoming = batch.select("app_id", F.col("street_address").alias("new_street"), F.col("city").alias("new_city"))
    if history is None:
        return incoming.select("app_id", F.col("new_street").alias("street_address"), F.col("new_city").alias("city"),
                               at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                               F.lit(True).alias("is_current"))
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    has_open = F.col("valid_from").isNotNull()
    has_new = F.col("__in").isNotNull()
    both = open_rows.join(incoming.withColumn("__in", F.lit(True)), "app_id", "full")
    changed = has_open & has_new & ~(F.col("street_address").eqNullSafe(F.col("new_street"))
                                     & F.col("city").eqNullSafe(F.col("new_city")))
    kept = both.where(has_open).select(
        "app_id", "street_address", "city", "valid_from",
        F.when(changed, at).otherwise(F.col("valid_to")).alias("valid_to"))
    opened = both.where(has_new & (~has_open | changed)).select(
        "app_id", F.col("new_street").alias("street_address"), F.col("new_city").alias("city"),
        at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    out = closed.select("app_id", "street_address", "city", "valid_from", "valid_to") \
                .unionByName(kept).unionByName(opened)
    return out.withColumn("is_current", F.col("valid_to").isNull())


def apply_current_batch(state: DataFrame | None, batch: DataFrame, batch_no: int, batch_at: dt.datetime) -> DataFrame:
    """Current state after one batch: the batch's row inserts or replaces its key, other keys stay."""
    incoming = batch.select(*CURRENT_COLUMNS[:8], F.lit(batch_no).cast("int").alias("last_batch_no"),
                            ntz(batch_at).alias("updated_at"))
    if state is None:
        return incoming
    return state.join(incoming.select("app_id"), "app_id", "left_anti").unionByName(incoming)


def _batches(times: DataFrame) -> list[tuple[int, dt.datetime]]:
    # One row per extract batch: a handful of rows, ordered on the driver.
    return sorted((r["batch_no"], r["batch_at"]) for r in times.collect())


def run_versions(spark: SparkSession, table: str, batches_df: DataFrame, times: DataFrame, step,
                 columns) -> tuple[DataFrame, DataFrame]:
    """Apply every uncommitted batch in order, one new table version per batch.

    Returns the latest committed version and the keys found in conflict in
    the batches applied by this run.  A batch that turns up after a later one
    was applied stops the run: the history has to be built anew with it.
    """
    done = read_commits(spark, table)
    last, last_time, state = None, None, None
    applied = set()
    if done is not None:
        # One row per extract batch.
        applied = {r["batch_no"] for r in done.select("batch_no").distinct().collect()}
        newest = done.orderBy(F.col("batch_no").desc()).first()
        last, last_time = newest["batch_no"], newest["batch_at"]
        state = spark.read.parquet(newest["path"])
    conflicts = None
    for batch_no, batch_at in _batches(times):
        if batch_no in applied:
            continue
        if last is not None and batch_no < last:
            raise ValueError(f"batch {batch_no} arrived after batch {last} was applied; build {table} anew")
        if last_time is not None and batch_at < last_time:
            raise ValueError(f"batch {batch_no} goes back in time")
        rows, bad = split_conflicts(batches_df.where(F.col("batch_no") == batch_no))
        bad = bad.withColumn("batch_no", F.lit(batch_no).cast("int"))
        # Keys left unchanged by this batch because its rows disagree, kept as a report.
        bad.write.mode("append").parquet(f"{table}/_conflicts")
        conflicts = bad if conflicts is None else conflicts.unionByName(bad)
        nxt = step(state, rows, batch_no, batch_at)
        path = f"{table}/v{batch_no}-{new_attempt()}"
        nxt.select(*columns).write.parquet(path)
        append_commits(spark, table, [(batch_no, batch_at, path)], "batch_no int, batch_at timestamp_ntz, path string")
        state = spark.read.parquet(path)
        last, last_time = batch_no, batch_at
    if state is None:
        raise ValueError("no identity batch to apply")
    empty = spark.createDataFrame([], "app_id string, batch_no int")
    return state.select(*columns), (conflicts if conflicts is not None else empty)


def identity_snapshot(spark: SparkSession, extracts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Validity-interval history of each claimant's (street_address, city) across the extracts."""
    return run_versions(spark, table, tracked_addresses(extracts), batch_times(extracts),
                        lambda state, rows, no, at: apply_address_batch(state, rows, at), HISTORY_COLUMNS)


def identity_current(spark: SparkSession, extracts: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Latest cleaned record per claimant, merged batch by batch."""
    return run_versions(spark, table, current_records(extracts), batch_times(extracts), apply_current_batch,
                        CURRENT_COLUMNS)


def identity_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each claimant's address and city valid at ``as_of``."""
    at = ntz(as_of)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))) \
                  .select("app_id", "street_address", "city", "valid_from")


def claimant_dim(history: DataFrame) -> DataFrame:
    """One row per history version with its version number in valid_from order.

    The window partition is one claimant's versions, bounded by the number of
    extracts, not by the data volume.
    """
    w = Window.partitionBy("app_id").orderBy("valid_from")
    return history.select("app_id", "valid_from", "valid_to", "is_current", "street_address", "city",
                          F.row_number().over(w).cast("int").alias("version_no"))


def nurtured_accounts(history: DataFrame, min_changes: int = 2) -> DataFrame:
    """Claimants whose street address changed at least ``min_changes`` times across versions."""
    w = Window.partitionBy("app_id").orderBy("valid_from")
    prev = F.lag("street_address").over(w)
    first = F.row_number().over(w) == 1
    marked = history.select("app_id", "valid_from",
                            (~first & ~F.col("street_address").eqNullSafe(prev)).alias("__changed"))
    g = marked.groupBy("app_id").agg(F.count(F.lit(1)).alias("versions"),
                                     F.count_if("__changed").alias("address_changes"),
                                     F.min("valid_from").alias("first_valid_from"),
                                     F.max("valid_from").alias("last_valid_from"))
    return g.where(F.col("address_changes") >= min_changes)


# Reference SQL (DuckDB dialect) over the raw tables.  With every batch known at
# once, a key's versions are the runs of equal (street_address, city) over its
# non-conflicting batches in batch order, which is what applying the batches one
# by one produces.
_EXTRACTS_SQL = """
ext AS (
  SELECT 1 AS batch_no, TIMESTAMP '2026-01-05 00:00:00' AS batch_at, app_id, full_name, sin, address, city,
         postal_code, phone_number, kyc_status FROM identities
  UNION ALL
  SELECT batch_no, batch_at, app_id, full_name, sin, address, city, postal_code, phone_number, kyc_status
  FROM identity_batches),
times AS (SELECT batch_no, min(batch_at) AS t FROM ext GROUP BY 1)"""

SNAPSHOT_CTE = "WITH" + _EXTRACTS_SQL + """,
tracked AS (SELECT DISTINCT batch_no, upper(trim(app_id, ' ')) AS app_id, upper(trim(address, ' ')) AS street_address,
                   upper(trim(city, ' ')) AS city FROM ext WHERE app_id IS NOT NULL),
single AS (SELECT r.* FROM tracked r
           JOIN (SELECT batch_no, app_id FROM tracked GROUP BY 1, 2 HAVING count(*) = 1) k
             ON r.batch_no = k.batch_no AND r.app_id = k.app_id),
seq AS (SELECT s.*, times.t,
               lag(s.street_address) OVER w AS prev_street, lag(s.city) OVER w AS prev_city,
               lag(s.batch_no) OVER w AS prev_batch
        FROM single s JOIN times ON s.batch_no = times.batch_no
        WINDOW w AS (PARTITION BY s.app_id ORDER BY s.batch_no)),
starts AS (SELECT * FROM seq WHERE prev_batch IS NULL OR prev_street IS DISTINCT FROM street_address
                                OR prev_city IS DISTINCT FROM city),
identity_snapshot AS (
  SELECT app_id, street_address, city, t AS valid_from,
         lead(t) OVER (PARTITION BY app_id ORDER BY batch_no) AS valid_to,
         lead(t) OVER (PARTITION BY app_id ORDER BY batch_no) IS NULL AS is_current
  FROM starts)"""

IDENTITY_SNAPSHOT_SQL = SNAPSHOT_CTE + "\nSELECT * FROM identity_snapshot"

IDENTITY_AS_OF_SQL = SNAPSHOT_CTE + """
SELECT app_id, street_address, city, valid_from FROM identity_snapshot
WHERE valid_from <= TIMESTAMP '2026-02-20 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-02-20 00:00:00' < valid_to)"""

CLAIMANT_DIM_SQL = SNAPSHOT_CTE + """
SELECT app_id, valid_from, valid_to, is_current, street_address, city,
       CAST(row_number() OVER (PARTITION BY app_id ORDER BY valid_from) AS INTEGER) AS version_no
FROM identity_snapshot"""

NURTURED_ACCOUNTS_SQL = SNAPSHOT_CTE + """,
marked AS (SELECT app_id, valid_from,
                  row_number() OVER w > 1 AND street_address IS DISTINCT FROM lag(street_address) OVER w AS changed
           FROM identity_snapshot WINDOW w AS (PARTITION BY app_id ORDER BY valid_from))
SELECT app_id, count(*) AS versions, count(*) FILTER (WHERE changed) AS address_changes,
       min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM marked GROUP BY 1 HAVING count(*) FILTER (WHERE changed) >= 2"""

IDENTITY_CURRENT_SQL = "WITH" + _EXTRACTS_SQL + """,
recs AS (SELECT DISTINCT batch_no, upper(trim(app_id, ' ')) AS app_id, trim(full_name, ' ') AS full_name,
                trim(sin, ' ') AS sin_hash, upper(trim(address, ' ')) AS street_address,
                upper(trim(city, ' ')) AS city, upper(trim(postal_code, ' ')) AS postal_code,
                regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_clean,
                upper(trim(kyc_status, ' ')) AS kyc_status
         FROM ext WHERE app_id IS NOT NULL),
single AS (SELECT r.* FROM recs r
           JOIN (SELECT batch_no, app_id FROM recs GROUP BY 1, 2 HAVING count(*) = 1) k
             ON r.batch_no = k.batch_no AND r.app_id = k.app_id),
ranked AS (SELECT single.*, times.t, row_number() OVER (PARTITION BY app_id ORDER BY single.batch_no DESC) AS r
           FROM single JOIN times ON single.batch_no = times.batch_no)
SELECT app_id, full_name, sin_hash, street_address, city, postal_code, phone_clean, kyc_status,
       CAST(batch_no AS INTEGER) AS last_batch_no, t AS updated_at
FROM ranked WHERE r = 1"""
