"""The full build: raw tables through bronze, silver, gold and history, in dependency order.

Every table is written to its layer's namespace of the run,
``<warehouse>/runs/<run>/<LAYER>/<table>-<attempt>``, and downstream tables
read the published upstream tables back from storage, so each intermediate
is computed once per run and the lineage is cut at every layer.  A run
records each published table and its folder in the run log; a run that
stopped part way is resumed by the next call, which skips what it already
published, and a completed run is followed by a full rebuild into a new run
namespace, which replaces the earlier outputs as the published ones.  Bronze
landing and the history are shared by all runs: they only add the batches
and files they have not seen.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, DEFAULT_AS_OF, Thresholds
from claimlens.operators import fusion, history, marts, quality, scoring, staging
from claimlens.sources import bronze
from claimlens.sources.storage import new_attempt, path_exists
from claimlens.sources.tables import RawTables, WEB_LOG_COLUMNS

LAYERS = ("BRONZE", "SILVER_STAGING", "SILVER_WAREHOUSE", "GOLD", "SNAPSHOTS")


class Refresh:
    """One run of the build over a warehouse folder."""

    def __init__(self, spark: SparkSession, raw: RawTables, warehouse: str, as_of: dt.datetime, t: Thresholds):
        self.spark, self.raw, self.warehouse, self.as_of, self.t = spark, raw, warehouse.rstrip("/"), as_of, t
        self.runs = f"{self.warehouse}/_runs"
        self.run_id, self.done = self._open_run()

    def _open_run(self) -> tuple[str, dict[str, str]]:
        if path_exists(self.spark, self.runs):
            log = self.spark.read.parquet(self.runs)
            last = log.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
            finished = log.where((F.col("run_id") == last["run_id"]) & (F.col("event") == "finished")).count()
            if not finished:
                tables = {r["table_name"]: r["path"] for r in
                          log.where((F.col("run_id") == last["run_id"]) & (F.col("event") == "published")).collect()}
                return last["run_id"], tables
        run_id = new_attempt()
        self._log(run_id, "started", None)
        return run_id, {}

    def _log(self, run_id: str, event: str, table: str | None, layer: str | None = None, rows: int | None = None,
             path: str | None = None):
        self.spark.createDataFrame(
            [(run_id, event, layer, table, rows, path, dt.datetime.now())],
            "run_id string, event string, layer string, table_name string, row_count bigint, path string, "
            "started_at timestamp_ntz",
        ).coalesce(1).write.mode("append").parquet(self.runs)

    def shared(self, layer: str, name: str) -> str:
        """Folder of a table shared by all runs (bronze landing, history)."""
        return f"{self.warehouse}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.done[name]
        if name == "ingest_identities":
            return bronze.read_identities(self.spark, path)
        if name == "ingest_web_logs":
            return bronze.read_web_logs(self.spark, path)
        if name == "ingest_ledger":
            return bronze.read_ledger(self.spark, path)
        return self.spark.read.parquet(path)

    def publish(self, layer: str, name: str, build, shared: bool = False) -> None:
        """Write a table unless this run already published it, then record its folder and row count.

        ``build`` returns the DataFrame to write into a fresh folder of the run, where rows are counted as they are written,
        or, for a shared table, lands its rows itself and returns None.
        """
        if name in self.done:
            return
        if shared:
            path = self.shared(layer, name)
            build(path)
            self.done[name] = path
            rows = self.read(layer, name).count()  # the table also holds the rows of earlier runs
        else:
            path = f"{self.warehouse}/runs/{self.run_id}/{layer}/{name}-{new_attempt()}"
            written = Observation()
            build().observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
            rows = written.get["rows"]
            self.done[name] = path
        self._log(self.run_id, "published", name, layer, rows, path)

    def report(self) -> DataFrame:
        log = self.spark.read.parquet(self.runs)
        return (log.where((F.col("run_id") == self.run_id) & (F.col("event") == "published"))
                .groupBy("layer", "table_name").agg(F.max("row_count").alias("row_count"))
                .select("layer", "table_name", "row_count"))


def gold_refresh(spark: SparkSession, raw: RawTables, warehouse: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 t: Thresholds = DEFAULT) -> DataFrame:
    """Run (or resume) the build and return one row per published table: layer, table_name, row_count."""
    run = Refresh(spark, raw, warehouse, as_of, t)
    b = "BRONZE"
    run.publish(b, "ingest_identities", lambda path: bronze.land_identities(
        bronze.identity_extracts(raw.identities, raw.identity_batches), path), shared=True)
    run.publish(b, "ingest_ledger", lambda path: bronze.land_ledger(raw.ledger, path), shared=True)
    run.publish(b, "ingest_web_logs", lambda path: bronze.land_web_logs(
        raw.web_logs, path, run.shared(b, "log_quarantine")), shared=True)
    bronze_ids = run.read(b, "ingest_identities")
    first_extract = bronze_ids.where(F.col("batch_no") == 1).drop("batch_no", "batch_at")
    bronze_ledger = run.read(b, "ingest_ledger")
    bronze_logs = run.read(b, "ingest_web_logs").select(*WEB_LOG_COLUMNS)

    s = "SILVER_STAGING"
    run.publish(s, "stage_identities", lambda: staging.stage_identities(first_extract, t))
    run.publish(s, "stage_ledger", lambda: staging.stage_ledger(bronze_ledger, t))
    run.publish(s, "stage_logs", lambda: staging.stage_logs(bronze_logs))
    idents, ledger, logs = run.read(s, "stage_identities"), run.read(s, "stage_ledger"), run.read(s, "stage_logs")

    w = "SILVER_WAREHOUSE"
    run.publish(w, "profile_link", lambda: fusion.link_profiles(idents, logs, ledger, t))
    run.publish(w, "address_clusters", lambda: fusion.address_clusters(idents, t))
    run.publish(w, "device_attribution", lambda: fusion.device_attribution(logs, as_of, t))
    run.publish(w, "merchant_integrity", lambda: fusion.merchant_integrity(ledger, t))
    run.publish(w, "claimant_scores", lambda: scoring.score_claimants(ledger, logs))
    scores = run.read(w, "claimant_scores")

    g = "GOLD"
    run.publish(g, "claimant_risk", lambda: marts.claimant_risk(scores))
    run.publish(g, "provider_status", lambda: marts.provider_status(ledger, scores, as_of, t))
    run.publish(g, "daily_velocity", lambda: marts.daily_velocity(logs, scores, as_of, t))
    run.publish(g, "fraud_exposure", lambda: marts.fraud_exposure(ledger, logs, scores))
    providers = run.read(g, "provider_status")
    run.publish("DATA_TESTS", "check_provider_key_unique", lambda: quality.check_unique(providers, "provider_key"))
    run.publish("DATA_TESTS", "check_provider_key_not_null", lambda: quality.check_not_null(
        providers, "provider_key", "provider_name", "mcc_code", "total_claimants_served"))

    run.publish("SNAPSHOTS", "identity_snapshot", lambda: history.identity_snapshot(
        spark, bronze_ids, run.shared("SNAPSHOTS", "identity_snapshot_versions"))[0])
    run._log(run.run_id, "finished", None)
    return run.report().where(F.col("layer").isin(*LAYERS))


def _gold_refresh_sql() -> str:
    from claimlens.operators import fusion, marts, scoring, staging
    from claimlens.operators.history import IDENTITY_SNAPSHOT_SQL
    from claimlens.sources.bronze import INGEST_IDENTITIES_SQL, INGEST_LEDGER_SQL, INGEST_WEB_LOGS_SQL
    tables = [
        ("BRONZE", "ingest_identities", INGEST_IDENTITIES_SQL), ("BRONZE", "ingest_ledger", INGEST_LEDGER_SQL),
        ("BRONZE", "ingest_web_logs", INGEST_WEB_LOGS_SQL),
        ("SILVER_STAGING", "stage_identities", staging.STAGE_IDENTITIES_SQL),
        ("SILVER_STAGING", "stage_ledger", staging.STAGE_LEDGER_SQL),
        ("SILVER_STAGING", "stage_logs", staging.STAGE_LOGS_SQL),
        ("SILVER_WAREHOUSE", "profile_link", fusion.PROFILE_LINK_SQL),
        ("SILVER_WAREHOUSE", "address_clusters", fusion.ADDRESS_CLUSTERS_SQL),
        ("SILVER_WAREHOUSE", "device_attribution", fusion.DEVICE_ATTRIBUTION_SQL),
        ("SILVER_WAREHOUSE", "merchant_integrity", fusion.MERCHANT_INTEGRITY_SQL),
        ("SILVER_WAREHOUSE", "claimant_scores", scoring.CLAIMANT_SCORES_SQL),
        ("GOLD", "claimant_risk", marts.CLAIMANT_RISK_SQL), ("GOLD", "provider_status", marts.PROVIDER_STATUS_SQL),
        ("GOLD", "daily_velocity", marts.DAILY_VELOCITY_SQL), ("GOLD", "fraud_exposure", marts.FRAUD_EXPOSURE_SQL),
        ("SNAPSHOTS", "identity_snapshot", IDENTITY_SNAPSHOT_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t"
        for layer, name, sql in tables)


# Reference SQL (DuckDB dialect): the published tables and their row counts.
GOLD_REFRESH_SQL = _gold_refresh_sql()
