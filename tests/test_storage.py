"""Append-only storage: uncommitted attempts are invisible, replayed batches count once, streams resume."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import staging
from claimlens.plans.layers import Layers
from claimlens.sources import bronze
from claimlens.sources.storage import new_attempt, write_attempt
from claimlens.streaming import jobs as live
from claimlens.streaming.runtime import log_stream, read_batches, write_batch
from tests.compare import spark_rows
from tests.conftest import data_root


def test_uncommitted_landing_is_ignored_and_landed_again(spark):
    raw = Layers(spark, data_root("odd")).raw
    extracts = bronze.identity_extracts(raw.identities, raw.identity_batches)
    table = tempfile.mkdtemp() + "/bronze"
    # A stopped run: rows of batch 2 written, never committed.
    write_attempt(extracts.where(F.col("batch_no") == 2), table, new_attempt(), ("batch_no",))
    assert bronze.read_identities(spark, table).count() == 0
    landed = bronze.land_identities(extracts, table)
    cols = landed.columns
    assert spark_rows(landed, cols) == spark_rows(extracts, cols)


def test_a_replayed_batch_is_read_once(spark):
    table = tempfile.mkdtemp() + "/changes"
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    write_batch(first, table, 0)
    write_batch(spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int"), table, 1)
    # The same batch id written again, as after a restart: only its newest attempt counts.
    write_batch(spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int"), table, 1)
    rows = sorted((r.k, r.v, r.batch_id) for r in read_batches(spark, table, "k string, v int").collect())
    assert rows == [("a", 1, 0), ("a", 2, 1), ("b", 3, 1)]


def test_staged_log_stream_resumes_after_new_files(spark):
    raw = Layers(spark, data_root("odd")).raw.web_logs
    base = tempfile.mkdtemp()
    parts = raw.withColumn("__p", F.ntile(4).over(Window.orderBy("received_at", "file_name", "line_no"))).persist()
    for p in (1, 2):
        parts.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(f"{base}/in")
    live.stream_stage_logs(spark, log_stream(spark, f"{base}/in"), f"{base}/out")
    for p in (3, 4):
        parts.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(f"{base}/in")
    staged, _ = live.stream_stage_logs(spark, log_stream(spark, f"{base}/in"), f"{base}/out")
    want = staging.stage_logs(raw, keep=("file_name", "line_no", "received_at")).where(F.col("log_json").isNotNull())
    cols = list(live.STAGED_LOG_COLUMNS)
    assert spark_rows(staged, cols) == spark_rows(want, cols)


def test_log_lines_are_never_held_in_memory(spark, tmp_path, monkeypatch):
    # Made-up log lines, one of them broken on purpose.
    at = dt.datetime(2026, 1, 5)
    lines = spark.createDataFrame([("f", 1, at, '{"app_id": "A"}'), ("f", 2, at, '{"app_id": "B'), ("f", 3, at, '{"app_id": "C"} ] {}')],
                                  "file_name string, line_no bigint, received_at timestamp_ntz, value string")
    lines.write.parquet(f"{tmp_path}/arrived")

    def refuse(*_):
        raise AssertionError("a task's lines would take many times their size")

    monkeypatch.setattr(type(lines), "persist", refuse)
    staged, kept_out = live.stream_stage_logs(spark, log_stream(spark, f"{tmp_path}/arrived"), f"{tmp_path}/stream")
    landed = bronze.land_web_logs(lines, f"{tmp_path}/bronze", f"{tmp_path}/quarantine")
    assert [(r.line_no, r.app_id) for r in staged.collect()] == [(1, "A")]
    assert sorted((r.line_no, r.is_valid_json) for r in landed.collect()) == [(1, True), (2, False), (3, False)]
    for table in (kept_out, bronze.read_quarantine(spark, f"{tmp_path}/bronze", f"{tmp_path}/quarantine")):
        assert sorted((r.line_no, r.reason) for r in table.collect()) == [(2, "UNPARSABLE"), (3, "UNPARSABLE")]
