"""Append-only table storage: attempts, commit logs and readers of committed data.

No job here deletes or overwrites anything.  Each write goes to a fresh
attempt (a new folder, or a new ``attempt`` partition value) and a small commit
log records the attempts that finished.  Readers look at committed attempts
only, so the leftovers of a stopped run are never read and never removed, and
a rerun that "replaces" a table simply commits a newer attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
ATTEMPT = "attempt"


def new_attempt() -> str:
    """A fresh attempt id; ids sort by creation time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_commits(spark: SparkSession, table: str) -> DataFrame | None:
    """The commit log of a table, or None before its first commit."""
    path = f"{table}/{COMMITS}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_commits(spark: SparkSession, table: str, rows: list[tuple], schema: str) -> None:
    """Append rows to the commit log; each append is one small file written by one job."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{table}/{COMMITS}")


def write_attempt(df: DataFrame, table: str, attempt: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` as a new attempt partition of ``table`` (nothing existing is touched)."""
    df.withColumn(ATTEMPT, F.lit(attempt)).write.mode("append").partitionBy(ATTEMPT, *partition_by).parquet(table)


def committed_rows(spark: SparkSession, table: str, keys: tuple[str, ...] = (ATTEMPT,)) -> DataFrame | None:
    """Rows of ``table`` whose ``keys`` appear in its commit log (None before the first commit)."""
    commits = read_commits(spark, table)
    if commits is None:
        return None
    done = F.broadcast(commits.select(*keys).distinct())
    return spark.read.parquet(table).join(done, list(keys), "left_semi")


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
