"""The staged silver tables of one data root, built once and shared by a job.

Staging parses JSON and text, so it is the costly part of every job.  Each
staged table is written once as typed Parquet into the job's work folder
(or read from an existing silver folder) and read back, so a job that uses
the staged ledger in eight detectors cleans it once, and later filters and
projections reach a Parquet scan instead of re-running the parser.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.config import DEFAULT, DEFAULT_AS_OF, Thresholds
from claimlens.operators import fusion, marts, scoring, staging
from claimlens.session import lasting_folder, run_folder
from claimlens.sources import RawTables
from claimlens.sources.storage import ATTEMPT, append_commits, new_attempt, read_commits, utc_now


@dataclass
class Layers:
    """Lazily built silver and gold tables over the raw tables of ``root``."""

    spark: SparkSession
    root: str
    as_of: dt.datetime = DEFAULT_AS_OF
    t: Thresholds = DEFAULT
    silver: str | None = None

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.root)

    @cached_property
    def _folder(self) -> str:
        return self.silver or run_folder(self.spark, "silver")

    def _stored(self, name: str, build) -> DataFrame:
        path = f"{self._folder}/{name}"
        if self.silver is None:
            build().write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def identities(self) -> DataFrame:
        return self._stored("stage_identities", lambda: staging.stage_identities(self.raw.identities, self.t))

    @cached_property
    def ledger_with_merchant(self) -> DataFrame:
        return self._stored("stage_ledger_merchant",
                            lambda: staging.stage_ledger(self.raw.ledger, self.t, keep=("merchant_name",)))

    @cached_property
    def ledger(self) -> DataFrame:
        return self.ledger_with_merchant.select(*staging.LEDGER_OUTPUT)

    @cached_property
    def logs(self) -> DataFrame:
        """Typed log columns; the parsed lines themselves, larger than all of these, are not stored."""
        return self._stored("stage_logs", lambda: staging.stage_logs(self.raw.web_logs).select(*staging.LOG_OUTPUT[1:]))

    @cached_property
    def parsed_logs(self) -> DataFrame:
        """As ``logs``, with the parsed lines."""
        return self._stored("stage_parsed_logs", lambda: staging.stage_logs(self.raw.web_logs))

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.score_claimants(self.ledger, self.logs)

    @cached_property
    def provider_status(self) -> DataFrame:
        return marts.provider_status(self.ledger, self.scores, self.as_of, self.t)

    def merchant_integrity(self) -> DataFrame:
        return fusion.merchant_integrity(self.ledger, self.t)


def evidence_of(lay: Layers):
    """Per-claimant evidence flags over the layers of one root."""
    from claimlens.operators import evidence
    return evidence.claimant_evidence(lay.identities, lay.ledger, lay.ledger_with_merchant, lay.logs, lay.t)


def _table_folder(spark: SparkSession, root: str, name: str, layer: str) -> str:
    return f"{lasting_folder(spark, root)}/{layer}/{name}"


def published(spark: SparkSession, root: str, df: DataFrame, name: str, layer: str) -> DataFrame:
    """Store a job's result as the newest version of the table ``name`` of its layer and return the stored rows.

    Tables of a data root keep their names from run to run; ``published_table`` reads them.
    """
    table, attempt = _table_folder(spark, root, name, layer), new_attempt()
    df.write.parquet(f"{table}/{ATTEMPT}={attempt}")
    append_commits(spark, table, [(attempt, utc_now())], f"{ATTEMPT} string, committed_at timestamp_ntz")
    return published_table(spark, root, name, layer)


def published_table(spark: SparkSession, root: str, name: str, layer: str) -> DataFrame:
    """The newest finished version of a published table."""
    table = _table_folder(spark, root, name, layer)
    commits = read_commits(spark, table)
    if commits is None:
        raise LookupError(f"{layer}.{name} has not been published yet")
    return spark.read.parquet(f"{table}/{ATTEMPT}={commits.agg(F.max(ATTEMPT)).first()[0]}")
