"""Nightly load of arriving log lines into tables that last from run to run.

One folder holds them all, each under its own name:

* ``log_lines``: the staged lines, one per distinct line text, stored by activity day;
* ``replaced_lines``: staged lines whose text also came in an earlier line that was loaded later;
* ``activity_days``: lines and distinct claimants per activity day, one version per refresh;
* ``load_counts``: how many lines each load date brought, and how many of them were staged;
* ``loaded_files``: the files loaded so far.

A run loads the files that are new, however old their lines are, and reads only
the activity days that these lines touch.  Everything it writes belongs to one
attempt, which counts from the moment that it is recorded in the commit log.
What a stopped run leaves behind is never read, and the next run loads the same
files again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.staging import staged_lines_sql
from claimlens.session import run_folder
from claimlens.sources.storage import ATTEMPT, append_commits, new_attempt, read_commits, utc_now, write_attempt
from claimlens.streaming.jobs import STAGED_LOG_COLUMNS, parse_arrivals, staged_schema

LINE_KEY = ("received_at", "file_name", "line_no")
SCHEMAS = {
    "log_lines": f"{staged_schema()}, text_digest binary, load_date date, activity_date date",
    "replaced_lines": "file_name string, line_no bigint, activity_date date",
    "activity_days": "activity_date date, lines bigint, claimants bigint",
    "load_counts": "load_date date, activity_date date, lines bigint, invalid_lines bigint, staged_lines bigint",
    "loaded_files": "file_name string",
}


def _rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Rows of a table that belong to finished runs, with their attempt."""
    commits = read_commits(spark, warehouse)
    if commits is None:
        return spark.createDataFrame([], f"{SCHEMAS[name]}, {ATTEMPT} string")
    rows = spark.read.schema(f"{SCHEMAS[name]}, {ATTEMPT} string").parquet(f"{warehouse}/{name}")
    return rows.join(F.broadcast(commits.select(ATTEMPT)), ATTEMPT, "left_semi")  # one row per nightly run


def _standing(lines: DataFrame, replaced: DataFrame) -> DataFrame:
    return lines.join(replaced.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")


def staged_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """The staged log lines of all runs, each distinct text once, as its first arrival."""
    return _standing(_rows(spark, warehouse, "log_lines"), _rows(spark, warehouse, "replaced_lines")) \
        .select(*STAGED_LOG_COLUMNS, "load_date", "activity_date")


def activity_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines and distinct claimants per activity day, as last refreshed."""
    days = _rows(spark, warehouse, "activity_days").groupBy("activity_date") \
        .agg(F.max(F.struct(ATTEMPT, "lines", "claimants")).alias("last"))
    return days.select("activity_date", "last.lines", "last.claimants")


def _arrivals(lines: DataFrame) -> DataFrame:
    """New lines parsed once and stored for the steps of this run."""
    parsed = parse_arrivals(lines).select(
        *STAGED_LOG_COLUMNS, "is_valid_json", F.unhex(F.sha2("value", 256)).alias("text_digest"),
        F.to_date("received_at").alias("load_date"), F.to_date("event_timestamp").alias("activity_date"))
    path = run_folder(lines.sparkSession, "arrived-lines")
    parsed.write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _on_days(touched: list) -> Column:
    """Rows of the touched activity days; a filter on the partition column, so other days are not read."""
    day = F.col("activity_date")
    dated = day.isin([d for d in touched if d is not None])
    return dated | day.isNull() if None in touched else dated


def load_log_lines(web_logs: DataFrame, warehouse: str) -> None:
    """Load the lines of all files that are not loaded yet.

    A line text counts once, at its first arrival by (received_at, file_name,
    line_no).  If that arrival is loaded after a later one, it takes the later
    one's place, so the tables do not depend on how files are dealt to runs.
    """
    spark = web_logs.sparkSession
    new = web_logs.join(_rows(spark, warehouse, "loaded_files"), "file_name", "left_anti")
    arrived = _arrivals(new)
    if arrived.isEmpty():
        return
    attempt = new_attempt()
    columns = [c for c in arrived.columns if c != "is_valid_json"]
    firsts = arrived.where("is_valid_json").groupBy("text_digest").agg(
        F.min_by(F.struct(*columns), F.struct(*LINE_KEY)).alias("line")).select("line.*")

    # Equal texts have equal event times, so an earlier copy lies on the same activity day.  One value per calendar day.
    touched = [r[0] for r in arrived.where("is_valid_json").select("activity_date").distinct().collect()]
    lines, replaced = _rows(spark, warehouse, "log_lines"), _rows(spark, warehouse, "replaced_lines")
    known = _standing(lines.where(_on_days(touched)), replaced.where(_on_days(touched)))
    copies = known.select("text_digest", F.struct(*LINE_KEY).alias("known"), F.col("load_date").alias("known_load_date"))
    staged = firsts.join(copies, "text_digest", "left").where(
        F.col("known").isNull() | (F.struct(*LINE_KEY) < F.col("known")))
    path = run_folder(spark, "newly-staged-lines")
    staged.write.parquet(path)
    staged = spark.read.parquet(path)
    displaced = staged.where(F.col("known").isNotNull())

    write_attempt(staged.select(*columns), f"{warehouse}/log_lines", attempt, ("activity_date",))
    write_attempt(displaced.select("known.file_name", "known.line_no", "activity_date"), f"{warehouse}/replaced_lines",
                  attempt, ("activity_date",))
    write_attempt(arrived.select("file_name").distinct(), f"{warehouse}/loaded_files", attempt)

    zero, one, no_day = F.lit(0), F.lit(1), F.lit(None).cast("date").alias("activity_date")
    changes = (
        arrived.select("load_date", no_day, one.alias("lines"), (~F.col("is_valid_json")).cast("int").alias("invalid_lines"),
                       zero.alias("staged_lines"))
        .unionByName(staged.select("load_date", "activity_date", zero.alias("lines"), zero.alias("invalid_lines"),
                                   one.alias("staged_lines")))
        .unionByName(displaced.select(F.col("known_load_date").alias("load_date"), "activity_date", zero.alias("lines"),
                                      zero.alias("invalid_lines"), F.lit(-1).alias("staged_lines"))))
    counts = changes.groupBy("load_date", "activity_date").agg(
        *[F.sum(c).alias(c) for c in ("lines", "invalid_lines", "staged_lines")])
    write_attempt(counts, f"{warehouse}/load_counts", attempt)

    # A displaced line gives way to one of the same claimant and day.
    active = known.select("activity_date", "app_id").unionByName(
        staged.where(F.col("known").isNull()).select("activity_date", "app_id"))
    write_attempt(active.groupBy("activity_date").agg(F.count(F.lit(1)).alias("lines"),
                                                      F.count_distinct("app_id").alias("claimants")),
                  f"{warehouse}/activity_days", attempt)
    append_commits(spark, warehouse, [(attempt, utc_now())], f"{ATTEMPT} string, committed_at timestamp_ntz")


def load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per load date: its lines, those invalid, repeated or staged, and the activity days that the staged ones touch."""
    per_day = _rows(spark, warehouse, "load_counts").groupBy("load_date", "activity_date").agg(
        *[F.sum(c).alias(c) for c in ("lines", "invalid_lines", "staged_lines")])
    touched = F.when(F.col("staged_lines") > 0, F.col("activity_date"))
    per_load = per_day.groupBy("load_date").agg(
        *[F.sum(c).alias(c) for c in ("lines", "invalid_lines", "staged_lines")],
        F.count(touched).alias("touched_days"), F.min(touched).alias("oldest_day"))
    # One row per calendar day.
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.select(
        "load_date", "lines", "invalid_lines",
        (F.col("lines") - F.col("invalid_lines") - F.col("staged_lines")).alias("repeated_lines"), "staged_lines",
        F.sum("staged_lines").over(so_far).alias("staged_total"), "touched_days", "oldest_day")


# Reference SQL (DuckDB dialect): the report after all lines are loaded.
NIGHTLY_LOG_LOAD_SQL = f"""
WITH lines AS (SELECT *, CAST(received_at AS DATE) AS load_date FROM ({staged_lines_sql('web_logs')})),
marked AS (
  SELECT *, log_json IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY received_at, file_name, line_no) = 1 AS staged
  FROM lines),
per_load AS (
  SELECT load_date, count(*) AS lines, count(*) FILTER (WHERE log_json IS NULL) AS invalid_lines,
         count(*) FILTER (WHERE log_json IS NOT NULL AND NOT staged) AS repeated_lines,
         count(*) FILTER (WHERE staged) AS staged_lines,
         count(DISTINCT CAST(event_timestamp AS DATE)) FILTER (WHERE staged) AS touched_days,
         min(CAST(event_timestamp AS DATE)) FILTER (WHERE staged) AS oldest_day
  FROM marked GROUP BY load_date)
SELECT *, sum(staged_lines) OVER (ORDER BY load_date) AS staged_total FROM per_load
"""
