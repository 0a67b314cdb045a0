"""Streaming jobs over arriving log lines and payments.

Each job takes the arriving rows as a streaming DataFrame, a folder for its
tables and checkpoints, and static tables where it needs them.  It runs
until the available input is processed and returns its published table read
back as a batch DataFrame.  Rerunning with the same folder resumes from the
checkpoint without repeating or losing rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, DEFAULT_AS_OF, Thresholds
from claimlens.functions import hour_start
from claimlens.operators import detectors, marts, scoring, staging
from claimlens.sources.bronze import log_quarantine, mark_lines
from claimlens.sources.tables import LEDGER_COLUMNS, WEB_LOG_COLUMNS
from claimlens.streaming.runtime import (
    BATCH_COLUMN,
    latest,
    read_batches,
    run_available,
    write_batch,
)

STAGED_LOG_COLUMNS = ("file_name", "line_no", "received_at", "session_id", "app_id", "device_id", "ip_address",
                      "browser", "is_proxy", "seconds_on_page", "raw_event_time", "request_path", "response_code",
                      "event_timestamp")
QUARANTINE_COLUMNS = (*WEB_LOG_COLUMNS, "reason")


def parse_arrivals(lines: DataFrame) -> DataFrame:
    """Arriving log lines parsed as in staging, with lineage, validity and the reason a line is invalid."""
    marked = mark_lines(lines)
    parsed = staging.stage_logs(marked, keep=("file_name", "line_no", "received_at", "is_valid_json", "reason",
                                              "value"))
    return parsed


def valid_arrivals(lines: DataFrame) -> DataFrame:
    """The staged log rows of the valid lines among those that arrived."""
    staged = staging.stage_logs(lines, keep=("file_name", "line_no", "received_at"))
    # A filter on the parsed lines would parse each of them once more; one on rows taken from arrays comes after these.
    row = F.struct(F.lit(True).alias("valid"), *STAGED_LOG_COLUMNS)
    rows = staged.select(F.inline_outer(F.when(F.col("log_json").isNotNull(), F.array(row))))
    return rows.where("valid").select(*STAGED_LOG_COLUMNS)


def stream_stage_logs(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse arriving lines into the staged log table; invalid lines go to the quarantine table.

    Returns (staged, quarantine).
    """
    staged_path, quarantine_path = f"{folder}/staged", f"{folder}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The arrived files are read once for each table: kept in memory, a task's parsed lines would take many times their size.
        write_batch(valid_arrivals(batch), staged_path, batch_id)
        write_batch(log_quarantine(batch), quarantine_path, batch_id)

    run_available(lines, f"{folder}/_checkpoint", handle)
    staged = read_batches(spark, staged_path, staged_schema()).select(*STAGED_LOG_COLUMNS)
    quarantine = read_batches(spark, quarantine_path, "file_name string, line_no bigint, received_at timestamp_ntz, "
                                                      "value string, reason string").select(*QUARANTINE_COLUMNS)
    return staged, quarantine


def staged_schema() -> str:
    return ("file_name string, line_no bigint, received_at timestamp_ntz, session_id string, app_id string, "
            "device_id string, ip_address string, browser string, is_proxy boolean, seconds_on_page double, "
            "raw_event_time string, request_path string, response_code int, event_timestamp timestamp_ntz")


def stream_ledger_dedup(spark: SparkSession, payments: DataFrame, folder: str) -> DataFrame:
    """Emit each distinct raw payment row once, however repeats are spread over batches.

    The de-duplication state holds a 256-bit digest of each distinct row
    (nulls and text kept exact by the JSON encoding), not the row itself.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in LEDGER_COLUMNS])), 256)
    distinct = payments.withColumn("__row", digest).dropDuplicates(["__row"]).drop("__row")
    sink = f"{folder}/silver_ledger"
    run_available(distinct, f"{folder}/_checkpoint", sink=sink)
    return spark.read.parquet(sink).select(*LEDGER_COLUMNS)


def stream_daily_spend_alerts(spark: SparkSession, payments: DataFrame, folder: str,
                              t: Thresholds = DEFAULT) -> DataFrame:
    """Claimant-days whose payments sum above the daily limit, kept current as payments arrive.

    A streaming aggregation per (claimant, day) sends each updated day to a
    change table; the published alerts are the days whose latest total is
    above the limit, so a day that falls back under it drops out.
    """
    staged = staging.ledger_columns(payments, t).select(
        "app_id", F.to_date("transaction_at").alias("spend_date"), "amount")
    days = (staged.where(F.col("app_id").isNotNull() & F.col("spend_date").isNotNull())
            .groupBy("app_id", "spend_date")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("day_total"), F.count(F.lit(1)).alias("payments")))
    changes = f"{folder}/day_totals"
    run_available(days, f"{folder}/_checkpoint", lambda df, bid: write_batch(df, changes, bid), output_mode="update")
    current = latest(read_batches(spark, changes, "app_id string, spend_date date, day_total decimal(28,2), "
                                                  "payments bigint"),
                     ["app_id", "spend_date"], ["day_total", "payments"])
    return current.where(F.col("day_total") > t.daily_spend_limit)


LATE_AFTER = "24 hours"


def stream_ip_velocity(spark: SparkSession, staged: DataFrame, folder: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Hourly distinct claimants per IP from the staged log stream, dropping lines over a day late.

    ``staged`` is the stream of staged log rows (the output of
    ``stream_stage_logs``), so lines are parsed once, upstream, and the
    filters here read typed columns.  Lateness is judged per line (received
    more than 24 hours after its event), never by what arrived before it.
    Each micro-batch appends its line counts per (IP, hour, claimant), and
    the windows are summed up from these once the available lines are
    through.  So the result does not depend on the order or the batches in
    which lines arrive, and no state is kept between batches.  Late lines are
    counted per landing day; see ``late_line_counts``.
    """
    timed = staged.where(F.col("event_timestamp").isNotNull() & F.col("ip_address").isNotNull())
    late = F.col("received_at") > F.col("event_timestamp") + F.expr(f"INTERVAL {LATE_AFTER}")
    # Late lines have no hour, which tells them apart below.
    marked = timed.select("ip_address", "app_id", F.when(~late, hour_start(F.col("event_timestamp"))).alias("window_start"),
                          F.to_date("received_at").alias("landing_date"))
    counts, late_counts = f"{folder}/hour_counts", f"{folder}/late_lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("window_start").isNotNull())
        write_batch(kept.groupBy("ip_address", "window_start", "app_id").agg(F.count(F.lit(1)).alias("events")),
                    counts, batch_id)
        dropped = batch.where(F.col("window_start").isNull())
        write_batch(dropped.groupBy("landing_date").agg(F.count(F.lit(1)).alias("late_lines")), late_counts, batch_id)

    run_available(marked, f"{folder}/_checkpoint", handle)
    found = read_batches(spark, counts, "ip_address string, window_start timestamp_ntz, app_id string, events bigint")
    per_claimant = found.groupBy("ip_address", "window_start", "app_id").agg(F.sum("events").alias("events"))
    windows = per_claimant.groupBy("ip_address", "window_start").agg(F.count("app_id").alias("claimants"),
                                                                     F.sum("events").alias("events"))
    return windows.withColumn("is_velocity_risk", F.col("claimants") > t.ip_recent_claimants)


def late_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(landing_date, late_lines) that ``stream_ip_velocity`` dropped in its runs with this folder."""
    return read_batches(spark, f"{folder}/late_lines", "landing_date date, late_lines bigint") \
        .groupBy("landing_date").agg(F.sum("late_lines").alias("late_lines"))


def stream_late_logs(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Per landing day: lines, lines over an hour late, lines without event time and the worst delay."""
    parsed = parse_arrivals(lines)
    delay = F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("received_at"))
    per_day = parsed.groupBy(F.to_date("received_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > F.col("event_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("late_rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("untimed_rows"),
        F.max(delay).alias("max_delay_seconds"))
    changes = f"{folder}/lateness"
    run_available(per_day, f"{folder}/_checkpoint", lambda df, bid: write_batch(df, changes, bid),
                  output_mode="update")
    return latest(read_batches(spark, changes, "landing_date date, rows bigint, late_rows bigint, "
                                               "untimed_rows bigint, max_delay_seconds bigint"),
                  ["landing_date"], ["rows", "late_rows", "untimed_rows", "max_delay_seconds"])


def _nth_first_arrival(first_seen: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per key, the n-th smallest first arrival, found without sorting a whole key in one task.

    Rows are first ranked inside (key, salt) slices; only each slice's n
    smallest survive, so the final per-key ranking sees at most n rows per slice.
    """
    salt = F.abs(F.xxhash64("app_id")) % 64
    sliced = Window.partitionBy(*keys, "__salt").orderBy("first")
    whole = Window.partitionBy(*keys).orderBy("first")
    tops = (first_seen.withColumn("__salt", salt).withColumn("__r", F.row_number().over(sliced))
            .where(F.col("__r") <= n).drop("__r", "__salt"))
    return tops.withColumn("__r", F.row_number().over(whole)).where(F.col("__r") == n) \
               .select(*keys, F.col("first.received_at").alias("alert_at"))


def stream_device_mill_alerts(spark: SparkSession, staged: DataFrame, folder: str,
                              t: Thresholds = DEFAULT) -> DataFrame:
    """(IP, browser) pairs used by more than five claimants, alerted at the sixth claimant's first line.

    ``staged`` is the stream of staged log rows.  State is one row per (pair,
    claimant) holding its first arrival (received_at,
    file_name, line_no).  Each micro-batch publishes alerts for pairs that
    crossed the limit and were not alerted before, so every alert is
    published once; the returned table pairs each alert with the final
    claimant count.
    """
    parsed = staged.where(F.col("ip_address").isNotNull() & F.col("app_id").isNotNull())
    keys = ["ip_address", "browser"]
    first = parsed.groupBy(*keys, "app_id").agg(F.min(F.struct("received_at", "file_name", "line_no")).alias("first"))
    changes, alerts = f"{folder}/first_seen", f"{folder}/alerts"
    schema = ("ip_address string, browser string, app_id string, "
              "first struct<received_at:timestamp_ntz,file_name:string,line_no:bigint>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        touched = batch.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct()
        seen = latest(read_batches(spark, changes, schema), [*keys, "app_id"], ["first"])
        seen = seen.join(touched, [seen[k].eqNullSafe(touched[f"__t_{k}"]) for k in keys], "left_semi")
        crossed = _nth_first_arrival(seen, keys, t.device_mill_claimants + 1)
        done = read_batches(spark, alerts, "ip_address string, browser string, alert_at timestamp_ntz") \
            .select(*[F.col(k).alias(f"__d_{k}") for k in keys])
        fresh = crossed.join(done, [crossed[k].eqNullSafe(done[f"__d_{k}"]) for k in keys], "left_anti")
        write_batch(fresh, alerts, batch_id)

    run_available(first, f"{folder}/_checkpoint", handle, output_mode="update")
    seen = latest(read_batches(spark, changes, schema), [*keys, "app_id"], ["first"])
    final = seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("claimants_final"))
    # The final table takes alert_at from the first arrivals of the whole stream, so it does not depend
    # on how lines were batched; the alert log above keeps what was published at the time.
    crossed = _nth_first_arrival(seen, keys, t.device_mill_claimants + 1) \
        .select(*[F.col(k).alias(f"__c_{k}") for k in keys], "alert_at")
    cond = [crossed[f"__c_{k}"].eqNullSafe(final[k]) for k in keys]
    return crossed.join(final, cond, "inner").select(*keys, "alert_at", "claimants_final")


BOT_LOOK_BACK = "24 hours"
_FLAG = "bot_sessions bigint, last_bot_at timestamp_ntz, last_bot_ip string"


def _bot_flags(moments: DataFrame, lines: DataFrame) -> DataFrame:
    """(app_id, transaction_at) with at least one bot line in the 24 hours before, and what these lines tell.

    An interval join on claimant and day: a line is looked for on its own day and on the next.
    """
    day = F.to_date("event_timestamp")
    near = lines.withColumn("day", F.explode(F.array(day, F.date_add(day, 1))))
    pay = moments.withColumn("day", F.to_date("transaction_at"))
    met = pay.join(near, ["app_id", "day"]).where(
        (F.col("event_timestamp") <= F.col("transaction_at"))
        & (F.col("event_timestamp") >= F.col("transaction_at") - F.expr(f"INTERVAL {BOT_LOOK_BACK}")))
    last = F.max(F.struct("event_timestamp", "ip_address"))  # a null address comes before all others
    return met.groupBy("app_id", "transaction_at").agg(F.count_distinct("session_id").alias("bot_sessions"), last.alias("last")) \
              .select("app_id", "transaction_at", "bot_sessions", F.col("last.event_timestamp").alias("last_bot_at"),
                      F.col("last.ip_address").alias("last_bot_ip"))


def stream_bot_payments(spark: SparkSession, payments: DataFrame, lines: DataFrame, folder: str,
                        t: Thresholds = DEFAULT) -> DataFrame:
    """Payments whose claimant had a bot or proxy session in the 24 hours before, flagged as both arrive.

    Payments and log lines are one stream of two kinds of rows.  Each
    micro-batch stores its rows and works out the flags of all payments near
    them anew, from everything that has arrived.  A changed flag is published
    again and its newest version holds, so neither the order of arrival nor the
    split into batches matters and nothing comes too late.
    """
    paid, seen, flags = f"{folder}/payments", f"{folder}/sessions", f"{folder}/flags"
    pay_schema = "transaction_id string, app_id string, transaction_at timestamp_ntz, amount decimal(18,2)"
    line_schema = "app_id string, event_timestamp timestamp_ntz, session_id string, ip_address string, is_bot boolean"
    arrivals = payments.select(F.struct(*LEDGER_COLUMNS).alias("payment")).unionByName(
        lines.select(F.struct(*WEB_LOG_COLUMNS).alias("line")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_payments = staging.ledger_columns(batch.where("payment IS NOT NULL").select("payment.*"), t)
        write_batch(new_payments.select("transaction_id", "app_id", "transaction_at", "amount"), paid, batch_id)
        # Stored before they are filtered: a filter on parsed fields would parse every line once more.
        new_lines = parse_arrivals(batch.where("line IS NOT NULL").select("line.*"))
        write_batch(new_lines.select("app_id", "event_timestamp", "session_id", "ip_address", detectors.is_bot_line().alias("is_bot")),
                    seen, batch_id)

        timed = read_batches(spark, paid, pay_schema).where(F.col("transaction_at").isNotNull())
        bots = read_batches(spark, seen, line_schema).where(
            F.col("is_bot") & F.col("event_timestamp").isNotNull() & F.col("app_id").isNotNull()).drop("is_bot")
        fresh = F.col(BATCH_COLUMN) == batch_id
        day = F.to_date("event_timestamp")
        # Claimant days whose flags this batch can change.
        touched = timed.where(fresh).select("app_id", F.to_date("transaction_at").alias("day")).unionByName(
            bots.where(fresh).select("app_id", F.explode(F.array(day, F.date_add(day, 1))).alias("day"))).distinct()
        moments = timed.select("app_id", "transaction_at", F.to_date("transaction_at").alias("day")).distinct() \
                       .join(touched, ["app_id", "day"], "left_semi").drop("day")
        write_batch(_bot_flags(moments, bots.drop(BATCH_COLUMN)), flags, batch_id)

    run_available(arrivals, f"{folder}/_checkpoint", handle)
    found = latest(read_batches(spark, flags, f"app_id string, transaction_at timestamp_ntz, {_FLAG}"),
                   ["app_id", "transaction_at"], ["bot_sessions", "last_bot_at", "last_bot_ip"])
    return read_batches(spark, paid, pay_schema).join(found, ["app_id", "transaction_at"]).select(
        "transaction_id", "app_id", "transaction_at", "amount", "bot_sessions", "last_bot_at", "last_bot_ip")


def stream_watchlist_hits(spark: SparkSession, staged: DataFrame, identities: DataFrame, watchlist: DataFrame,
                          folder: str) -> DataFrame:
    """Arriving staged sessions matching the watchlist, appended to an alert table exactly once."""
    hits = detectors.watchlist_sessions(identities, staged.select(*staging.LOG_OUTPUT[1:]), watchlist)
    sink = f"{folder}/alerts"
    run_available(hits, f"{folder}/_checkpoint", sink=sink)
    return spark.read.parquet(sink).select("session_id", "app_id", "ip_address", "device_id", "event_timestamp",
                                           "matched_entries")


def stream_daily_velocity(spark: SparkSession, lines: DataFrame, ledger: DataFrame, folder: str,
                          as_of: dt.datetime = DEFAULT_AS_OF, t: Thresholds = DEFAULT) -> DataFrame:
    """Keep the daily velocity mart current as log lines arrive.

    Each micro-batch appends its staged lines, then recomputes only the days
    it can change: the days on which any claimant of the batch is active,
    since a new line moves that claimant's greatest IP and browser.  Those
    day rows are upserted, so no day appears twice.
    """
    staged_path, days_path = f"{folder}/staged_logs", f"{folder}/days"
    log_schema = staged_schema()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_arrivals(batch), staged_path, batch_id)
        logs = read_batches(spark, staged_path, log_schema)
        batch_apps = read_batches(spark, staged_path, log_schema).where(F.col(BATCH_COLUMN) == batch_id) \
            .where(F.col("app_id").isNotNull()).select("app_id").distinct()
        affected_days = (logs.join(batch_apps, "app_id", "left_semi")
                         .select(F.to_date("event_timestamp").alias("activity_date")).distinct())
        day_logs = logs.join(affected_days, F.to_date(logs.event_timestamp) == affected_days.activity_date,
                             "left_semi")
        day_apps = day_logs.select("app_id").where(F.col("app_id").isNotNull()).distinct()
        scores = scoring.score_claimants(ledger.join(day_apps, "app_id", "left_semi"),
                                         logs.join(day_apps, "app_id", "left_semi"))
        write_batch(marts.daily_velocity(day_logs, scores, as_of, t), days_path, batch_id)

    run_available(lines, f"{folder}/_checkpoint", handle)
    days = read_batches(spark, days_path, "activity_date date, total_claims_filed bigint, unique_ip_count bigint, "
                                          "bot_tool_claims bigint, daily_exposure decimal(28,2), "
                                          "velocity_score double, threat_level string, processed_at timestamp_ntz")
    values = ["total_claims_filed", "unique_ip_count", "bot_tool_claims", "daily_exposure", "velocity_score",
              "threat_level", "processed_at"]
    return latest(days, ["activity_date"], values).orderBy(F.col("activity_date").desc())


# Reference SQL (DuckDB dialect) for the final tables of the streams, once every line has arrived.
def _reference_sql():
    from claimlens.operators import detectors, marts
    from claimlens.operators.staging import LOG_LINE_VALID_SQL, STAGE_LOGS_SQL, staged_ctes
    staged_lines = STAGE_LOGS_SQL.replace(
        f"SELECT CASE WHEN {LOG_LINE_VALID_SQL} THEN value END AS j FROM web_logs",
        f"SELECT CASE WHEN {LOG_LINE_VALID_SQL} THEN value END AS j, file_name, line_no, received_at FROM web_logs"
    ).replace("SELECT j AS log_json,", "SELECT j AS log_json, file_name, line_no, received_at,")
    lines_cte = f"WITH staged_lines AS ({staged_lines})"
    stage = lines_cte + """
SELECT file_name, line_no, received_at, session_id, app_id, device_id, ip_address, browser, is_proxy,
       seconds_on_page, raw_event_time, request_path, response_code, event_timestamp
FROM staged_lines WHERE log_json IS NOT NULL"""
    late = lines_cte + """
SELECT CAST(received_at AS DATE) AS landing_date, count(*) AS rows,
       count(*) FILTER (WHERE received_at > event_timestamp + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS untimed_rows,
       max(CAST(trunc(epoch(received_at) - epoch(event_timestamp)) AS BIGINT)) AS max_delay_seconds
FROM staged_lines GROUP BY 1"""
    velocity = lines_cte + """
SELECT ip_address, CAST(date_trunc('hour', event_timestamp) AS TIMESTAMP) AS window_start,
       count(DISTINCT app_id) AS claimants, count(*) AS events, count(DISTINCT app_id) > 3 AS is_velocity_risk
FROM staged_lines
WHERE log_json IS NOT NULL AND event_timestamp IS NOT NULL AND ip_address IS NOT NULL
  AND received_at <= event_timestamp + INTERVAL 24 HOUR
GROUP BY 1, 2"""
    spend = staged_ctes() + """
SELECT app_id, CAST(transaction_at AS DATE) AS spend_date, CAST(sum(amount) AS DECIMAL(28,2)) AS day_total,
       count(*) AS payments
FROM stage_ledger WHERE app_id IS NOT NULL AND transaction_at IS NOT NULL GROUP BY 1, 2
HAVING sum(amount) > 10000"""
    mill = lines_cte + """,
firsts AS (SELECT ip_address, browser, app_id,
                  min(struct_pack(r := received_at, f := file_name, l := line_no)) AS first
           FROM staged_lines WHERE log_json IS NOT NULL AND ip_address IS NOT NULL AND app_id IS NOT NULL
           GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ip_address, browser ORDER BY first) AS k,
                  count(*) OVER (PARTITION BY ip_address, browser) AS n FROM firsts)
SELECT ip_address, browser, first.r AS alert_at, n AS claimants_final FROM ranked WHERE k = 6"""
    bots = staged_ctes() + """,
bots AS (SELECT * FROM stage_logs WHERE event_timestamp IS NOT NULL
         AND (is_proxy OR browser IN ('Python-Requests', 'PostmanRuntime'))),
moments AS (SELECT DISTINCT app_id, transaction_at FROM stage_ledger),
flags AS (SELECT p.app_id, p.transaction_at, count(DISTINCT session_id) AS bot_sessions, max(event_timestamp) AS last_bot_at
          FROM moments p JOIN bots b ON b.app_id = p.app_id AND event_timestamp <= transaction_at
               AND event_timestamp >= transaction_at - INTERVAL 24 HOUR GROUP BY 1, 2)
SELECT p.transaction_id, p.app_id, p.transaction_at, p.amount, bot_sessions, last_bot_at,
       (SELECT max(ip_address) FROM bots b WHERE b.app_id = f.app_id AND b.event_timestamp = f.last_bot_at) AS last_bot_ip
FROM stage_ledger p JOIN flags f ON p.app_id = f.app_id AND p.transaction_at = f.transaction_at"""
    return (bots, stage, detectors.DEDUP_LEDGER_SQL, spend, velocity, late, detectors.WATCHLIST_SESSIONS_SQL,
            marts.DAILY_VELOCITY_SQL, mill)


(STREAM_BOT_PAYMENTS_SQL, STREAM_STAGE_LOGS_SQL, STREAM_LEDGER_DEDUP_SQL, STREAM_DAILY_SPEND_ALERTS_SQL, STREAM_IP_VELOCITY_SQL,
 STREAM_LATE_LOGS_SQL, STREAM_WATCHLIST_HITS_SQL, STREAM_DAILY_VELOCITY_SQL,
 STREAM_DEVICE_MILL_ALERTS_SQL) = _reference_sql()
