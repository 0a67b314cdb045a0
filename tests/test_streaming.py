"""Streaming jobs end where their batch counterparts are, however arrivals are split or restarted."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import detectors, marts, scoring, staging
from claimlens.plans.layers import Layers
from claimlens.sources.tables import LEDGER_COLUMNS
from claimlens.streaming import jobs as live, runtime
from claimlens.streaming.runtime import BATCH_COLUMN, batch_stream, ledger_stream, log_stream, read_batches, write_batch
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_root


def _arrivals(df, order, parts, folder, first=None):
    """Write the rows as ``parts`` files in arrival order; with ``first`` only that many files."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, (first or parts) + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(runtime, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(spark, data_root("odd"))


@pytest.fixture(scope="module")
def log_files(lay):
    folder = tempfile.mkdtemp(prefix="arrivals-logs-")
    _arrivals(lay.raw.web_logs, ["received_at", "file_name", "line_no"], 4, f"{folder}/in")
    return f"{folder}/in"


def _staged_stream(spark, log_files):
    folder = tempfile.mkdtemp()
    live.stream_stage_logs(spark, log_stream(spark, log_files), folder)
    return batch_stream(spark, f"{folder}/staged", live.STAGED_LOG_COLUMNS)


def _same(a, b, columns):
    assert spark_rows(a, columns) == spark_rows(b, columns)


def test_stage_logs_stream_equals_batch(spark, lay, log_files):
    staged, quarantine = live.stream_stage_logs(spark, log_stream(spark, log_files), tempfile.mkdtemp())
    batch = staging.stage_logs(lay.raw.web_logs, keep=("file_name", "line_no", "received_at", "value")) \
                   .where(F.col("log_json").isNotNull())
    _same(staged, batch, list(live.STAGED_LOG_COLUMNS))
    want_q = detectors_quarantine(lay)
    _same(quarantine, want_q, list(live.QUARANTINE_COLUMNS))


def detectors_quarantine(lay):
    from claimlens.sources.bronze import log_quarantine
    return log_quarantine(lay.raw.web_logs)


def test_ledger_dedup_survives_restart(spark, lay):
    base = tempfile.mkdtemp(prefix="arrivals-ledger-")
    src, out = f"{base}/in", f"{base}/out"
    # Arrival order differs from file order: rows are spread by a hash, so repeats land in different files.
    shuffled = lay.raw.ledger.withColumn("__k", F.xxhash64(*LEDGER_COLUMNS, F.monotonically_increasing_id()))
    parts = shuffled.withColumn("__part", F.ntile(3).over(Window.orderBy("__k"))).drop("__k").persist()
    for p in (1, 2):
        parts.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(src)
    live.stream_ledger_dedup(spark, ledger_stream_cols(spark, src), out)
    # More payments arrive after the stop; the restarted query reads only the new file.
    parts.where(F.col("__part") == 3).drop("__part").coalesce(1).write.mode("append").parquet(src)
    result = live.stream_ledger_dedup(spark, ledger_stream_cols(spark, src), out)
    assert result.count() == detectors.dedup_ledger(lay.raw.ledger).count()
    _same(result, detectors.dedup_ledger(lay.raw.ledger), list(LEDGER_COLUMNS))


def ledger_stream_cols(spark, path):
    return ledger_stream(spark, path).select(*LEDGER_COLUMNS)


def test_daily_spend_alerts_equal_batch(spark, lay):
    base = tempfile.mkdtemp(prefix="arrivals-spend-")
    _arrivals(lay.raw.ledger, ["txn_id", "txn_time"], 3, f"{base}/in")
    got = live.stream_daily_spend_alerts(spark, ledger_stream(spark, f"{base}/in"), f"{base}/out")
    typed = staging.ledger_columns(lay.raw.ledger).select("app_id", F.to_date("transaction_at").alias("spend_date"),
                                                          "amount")
    want = (typed.where(F.col("app_id").isNotNull() & F.col("spend_date").isNotNull())
            .groupBy("app_id", "spend_date").agg(F.sum("amount").cast("decimal(28,2)").alias("day_total"),
                                                 F.count(F.lit(1)).alias("payments"))
            .where(F.col("day_total") > 10000))
    _same(got, want, ["app_id", "spend_date", "day_total", "payments"])


def test_late_logs_equal_batch(spark, lay, log_files):
    got = live.stream_late_logs(spark, log_stream(spark, log_files), tempfile.mkdtemp())
    rows = staging.stage_logs(lay.raw.web_logs, keep=("received_at",))
    want = rows.groupBy(F.to_date("received_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > F.col("event_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("late_rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("untimed_rows"),
        F.max(F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("received_at"))).alias("max_delay_seconds"))
    _same(got, want, ["landing_date", "rows", "late_rows", "untimed_rows", "max_delay_seconds"])


@pytest.mark.parametrize("order, parts", [
    ("received_at", 1), ("xxhash64(file_name, line_no)", 4), ("-unix_micros(cast(received_at as timestamp))", 4)],
    ids=["one file", "shuffled files", "newest first"])
def test_ip_velocity_equals_batch_in_any_order(spark, lay, order, parts):
    folder, out = tempfile.mkdtemp(prefix="arrivals-velocity-"), tempfile.mkdtemp()
    _arrivals(lay.raw.web_logs, [F.expr(order)], parts, f"{folder}/in")
    live.stream_stage_logs(spark, log_stream(spark, f"{folder}/in"), folder)
    # A batch that was written once more after a restart counts once.
    staged = f"{folder}/staged"
    again = read_batches(spark, staged, live.staged_schema()).where(F.col(BATCH_COLUMN) == 0).drop(BATCH_COLUMN)
    write_batch(again, staged, 0)
    got = live.stream_ip_velocity(spark, batch_stream(spark, staged, live.STAGED_LOG_COLUMNS), out)
    rows = staging.stage_logs(lay.raw.web_logs, keep=("received_at",))
    kept = rows.where(F.col("event_timestamp").isNotNull() & F.col("ip_address").isNotNull()
                      & (F.col("received_at") <= F.col("event_timestamp") + F.expr("INTERVAL 24 HOURS")))
    want = kept.groupBy("ip_address", F.date_trunc("HOUR", "event_timestamp").cast("timestamp_ntz").alias("window_start")) \
               .agg(F.count_distinct("app_id").alias("claimants"), F.count(F.lit(1)).alias("events"))
    _same(got, want, ["ip_address", "window_start", "claimants", "events"])
    late = rows.where(F.col("ip_address").isNotNull()
                      & (F.col("received_at") > F.col("event_timestamp") + F.expr("INTERVAL 24 HOURS")))
    assert (live.late_line_counts(spark, out).agg(F.sum("late_lines")).first()[0] or 0) == late.count()


def test_device_mill_alerts_match_arrival_replay(spark, lay, log_files):
    got = {(r.ip_address, r.browser): (r.alert_at, r.claimants_final)
           for r in live.stream_device_mill_alerts(spark, _staged_stream(spark, log_files), tempfile.mkdtemp()).collect()}
    rows = (staging.stage_logs(lay.raw.web_logs, keep=("file_name", "line_no", "received_at"))
            .where(F.col("log_json").isNotNull() & F.col("ip_address").isNotNull() & F.col("app_id").isNotNull())
            .select("ip_address", "browser", "app_id", "received_at", "file_name", "line_no").collect())
    seen, want = {}, {}
    for r in sorted(rows, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        apps = seen.setdefault((r.ip_address, r.browser), set())
        if r.app_id not in apps:
            apps.add(r.app_id)
            if len(apps) == 6:
                want[(r.ip_address, r.browser)] = r.received_at
    want = {k: (v, len(seen[k])) for k, v in want.items()}
    assert got == want


def test_watchlist_hits_equal_sessions(spark, lay, log_files):
    got = live.stream_watchlist_hits(spark, _staged_stream(spark, log_files), lay.identities, lay.raw.watchlist,
                                     tempfile.mkdtemp())
    want = detectors.watchlist_sessions(lay.identities, lay.logs, lay.raw.watchlist)
    _same(got, want, ["session_id", "app_id", "ip_address", "device_id", "event_timestamp", "matched_entries"])


def test_daily_velocity_stream_equals_batch(spark, lay, log_files):
    got = live.stream_daily_velocity(spark, log_stream(spark, log_files), lay.ledger, tempfile.mkdtemp())
    want = marts.daily_velocity(lay.logs, scoring.score_claimants(lay.ledger, lay.logs))
    _same(got, want, list(want.columns))


@pytest.mark.parametrize("newest_first", [False, True])
def test_bot_payment_flags_do_not_depend_on_arrival_order(spark, lay, newest_first):
    """Payments and lines in several files, oldest or newest first; a restart repeats nothing."""
    folder = tempfile.mkdtemp(prefix="bot-payments-")
    when = F.col("received_at").desc() if newest_first else F.col("received_at")
    _arrivals(lay.raw.ledger, [F.col("txn_time").desc()], 3, f"{folder}/ledger")
    out = f"{folder}/out"
    for files in (1, 3):
        _arrivals(lay.raw.web_logs, [when, "file_name", "line_no"], 3, f"{folder}/logs-{files}", first=files)
    early = live.stream_bot_payments(spark, ledger_stream(spark, f"{folder}/ledger"), log_stream(spark, f"{folder}/logs-1"),
                                     tempfile.mkdtemp()).count()
    got = live.stream_bot_payments(spark, ledger_stream(spark, f"{folder}/ledger"), log_stream(spark, f"{folder}/logs-3"), out)
    assert 0 < early < got.count()
    assert_same(got, duck(data_root("odd")), live.STREAM_BOT_PAYMENTS_SQL)
    again = live.stream_bot_payments(spark, ledger_stream(spark, f"{folder}/ledger"), log_stream(spark, f"{folder}/logs-3"), out)
    assert_same(again, duck(data_root("odd")), live.STREAM_BOT_PAYMENTS_SQL)
