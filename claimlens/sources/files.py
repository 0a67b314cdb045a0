"""Readers of delivered files and the publish step.

Identity and ledger extracts arrive as headed CSV with every field as text;
web logs arrive as newline-delimited JSON files.  The readers keep every
value as delivered (staging does the cleaning) and add file lineage to log
lines.  ``publish`` names a result as a view or stores it as a table in its
layer's namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.storage import new_attempt
from claimlens.sources.tables import IDENTITY_COLUMNS, LEDGER_COLUMNS

TEXT_SCHEMA_IDENTITY = T.StructType([T.StructField(c, T.StringType()) for c in IDENTITY_COLUMNS])
TEXT_SCHEMA_LEDGER = T.StructType([T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS])


def _csv(spark: SparkSession, path: str, schema: T.StructType, header_names: tuple[str, ...]) -> DataFrame:
    # Headers are matched by position; values stay text with their outer spaces; an unquoted empty field is
    # null and a quoted empty field is an empty string.
    return (spark.read.option("header", True).option("escape", '"').option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path).select(*header_names))


def read_identities_csv(spark: SparkSession, path: str) -> DataFrame:
    """Identity extract files: headed CSV, 13 text columns in the delivered order."""
    return _csv(spark, path, TEXT_SCHEMA_IDENTITY, IDENTITY_COLUMNS)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payment ledger files: headed CSV, 9 text columns in the delivered order."""
    return _csv(spark, path, TEXT_SCHEMA_LEDGER, LEDGER_COLUMNS)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed web-log files as lines: file_name, line_no (from 1), received_at (file time) and the text.

    Line numbers need each file read in order, so a file is one unit of work
    (landed log files are bounded in size); many files spread over all tasks.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
                     F.regexp_replace("value", r"\r?\n$", "").alias("text")))
    lines = files.select("file_name", "received_at", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "value"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "received_at", "value")


def publish(df: DataFrame, name: str, kind: str = "view", root: str | None = None, layer: str | None = None) -> str:
    """Make a result available under ``name``.

    ``kind="view"`` registers a temporary view and stores nothing.
    ``kind="table"`` writes the rows to a new folder ``<root>/<layer>/<name>-<attempt>``
    and registers a view over it; the folder is returned.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return name
    if kind != "table" or root is None or layer is None:
        raise ValueError("a table needs kind='table', a root and a layer")
    path = f"{root.rstrip('/')}/{layer}/{name}-{new_attempt()}"
    df.write.parquet(path)
    df.sparkSession.read.parquet(path).createOrReplaceTempView(name)
    return path
