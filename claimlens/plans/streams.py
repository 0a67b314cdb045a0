"""Jobs of the streaming layer, replaying the raw tables of a data root as arriving files.

Each job streams the landed files of a raw table (``web_logs`` or ``ledger``)
through its streaming query until every file has been processed, in a fresh
folder of the session's shared work folder, and returns the published table.
Log streams that filter on parsed fields read the staged (silver) log stream,
so each line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.layers import Layers
from claimlens.session import run_folder
from claimlens.streaming import jobs as live
from claimlens.streaming.runtime import batch_stream, ledger_stream, log_stream


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return log_stream(spark, f"{root.rstrip('/')}/web_logs.parquet")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_stream(spark, f"{root.rstrip('/')}/ledger.parquet")


def _staged(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Stage the arriving lines once into a silver folder and stream the staged rows from there."""
    live.stream_stage_logs(spark, _logs(spark, root), f"{folder}/silver")
    return batch_stream(spark, f"{folder}/silver/staged", live.STAGED_LOG_COLUMNS)


def stream_stage_logs(spark: SparkSession, root: str) -> DataFrame:
    staged, _ = live.stream_stage_logs(spark, _logs(spark, root), run_folder(spark, "stream-stage-logs"))
    return staged


def stream_ledger_dedup(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_ledger_dedup(spark, _ledger(spark, root), run_folder(spark, "stream-ledger-dedup"))


def stream_daily_spend_alerts(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_daily_spend_alerts(spark, _ledger(spark, root), run_folder(spark, "stream-spend-alerts"))


def stream_ip_velocity(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream-ip-velocity")
    return live.stream_ip_velocity(spark, _staged(spark, root, folder), folder)


def stream_device_mill_alerts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream-device-mill")
    return live.stream_device_mill_alerts(spark, _staged(spark, root, folder), folder)


def stream_bot_payments(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_bot_payments(spark, _ledger(spark, root), _logs(spark, root), run_folder(spark, "stream-bot-payments"))


def stream_daily_velocity(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return live.stream_daily_velocity(spark, _logs(spark, root), lay.ledger, run_folder(spark, "stream-velocity"),
                                      lay.as_of, lay.t)


def stream_late_logs(spark: SparkSession, root: str) -> DataFrame:
    return live.stream_late_logs(spark, _logs(spark, root), run_folder(spark, "stream-late-logs"))


def stream_watchlist_hits(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    folder = run_folder(spark, "stream-watchlist")
    return live.stream_watchlist_hits(spark, _staged(spark, root, folder), lay.identities, lay.raw.watchlist, folder)
