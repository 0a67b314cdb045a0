"""Intermediate tables, joins with sides of a checked size, and Python steps over Arrow batches."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import claimlens
from claimlens.session import run_folder

#: Sides of at most this many narrow rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 300_000

_PACKAGE = "claimlens-source.zip"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(wide: DataFrame, narrow: DataFrame, on: str, how: str = "inner", items: str = "") -> DataFrame:
    """Join wide rows with a stored table of a few numbers per key.

    A narrow side of up to ``BROADCAST_ROWS`` rows (or elements of its array
    column ``items``) is broadcast, so the wide rows stay where they are;
    beyond it Spark shuffles both sides.  The result is the same.
    """
    size = F.sum(F.size(items)) if items else F.count(F.lit(1))
    small = (narrow.agg(size).first()[0] or 0) <= BROADCAST_ROWS
    return wide.join(F.broadcast(narrow) if small else narrow, on, how)


def by_row(texts: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(texts)``, one result row per row of ``texts`` (doc_id, text) also where a doc_id is null or repeated.

    ``step`` tells rows apart by doc_id.  Where ids don't do that, it gets the
    stored rows under numbers of their own, and the ids are put back afterwards.
    """
    unclear = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return step(texts)
    numbered = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    found = step(numbered.select(F.col("row").alias("doc_id"), "text"))
    names = numbered.select("row", F.col("doc_id").alias("id"))
    return found.withColumnRenamed("doc_id", "row").join(names, "row").select(
        F.col("id").alias("doc_id"), *[c for c in found.columns if c != "doc_id"])


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per Spark application."""
    context = spark.sparkContext
    if any(f.endswith(_PACKAGE) for f in context.listFiles):
        return
    top = os.path.dirname(claimlens.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="claimlens-"), _PACKAGE)
    with zipfile.ZipFile(path, "w") as bundle:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    bundle.write(full, os.path.relpath(full, os.path.dirname(top)))
    context.addPyFile(path)


def map_batches(df: DataFrame, step: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(step, schema)`` with this package at hand on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)
