"""Access to the raw tables of one data root.

A data root is a folder holding one Parquet dataset per raw table
(``identities.parquet``, ``ledger.parquet`` and so on).  Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

IDENTITY_COLUMNS = (
    "app_id", "full_name", "sin", "address", "city", "postal_code", "age", "occupation",
    "phone_number", "phone_type", "kyc_status", "kyc_last_verified_date", "credit_score",
)
LEDGER_COLUMNS = (
    "txn_id", "app_id", "txn_time", "amount", "merchant_name", "merchant_cat", "mcc_code",
    "entry_mode", "status",
)
WEB_LOG_COLUMNS = ("file_name", "line_no", "received_at", "value")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under the data root.

    Row-level cleaning and parsing are CPU-bound, so a table that scans into
    fewer splits than the session has task slots (a small file, or one
    written as a single row group) is spread round-robin over all slots.  A
    large table scans into many splits and is read as it is.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one run, read lazily from a data root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def identities(self) -> DataFrame:
        return self.table("identities").select(*IDENTITY_COLUMNS)

    @property
    def identity_batches(self) -> DataFrame:
        return self.table("identity_batches").select("batch_no", "batch_at", *IDENTITY_COLUMNS)

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger").select(*LEDGER_COLUMNS)

    @property
    def web_logs(self) -> DataFrame:
        return self.table("web_logs").select(*WEB_LOG_COLUMNS)

    @property
    def siu_cases(self) -> DataFrame:
        return self.table("siu_cases")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")
