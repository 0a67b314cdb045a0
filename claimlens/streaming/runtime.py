"""Stream sources, runs to completion and exactly-once batch tables.

Micro-batch outputs go through ``foreachBatch`` and are appended as a
partition (batch id, attempt).  A batch replayed after a restart has the same
id and is written again under a new attempt; readers take one attempt per
batch id (a replay computes the same rows), so the table holds each batch
once and nothing is overwritten.  Together with the query checkpoint this
makes the sinks exactly-once.  Tables updated in place keep one change row
per key and batch, and readers take each key's latest change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.sources.storage import ATTEMPT, child_dirs, is_dir, new_attempt
from claimlens.sources.tables import LEDGER_COLUMNS, WEB_LOG_COLUMNS

BATCH_COLUMN = "batch_id"
# Input of one micro-batch: whole files of about this many bytes, one at least.
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A streaming read of the Parquet files under ``path`` with the schema of the files already there.

    A stream source watches a folder; a table held in one file is watched
    through a pattern that matches exactly that file.
    """
    schema = spark.read.parquet(path).select(*columns).schema
    watched = path.rstrip("/")
    if not is_dir(spark, watched):
        watched = f"{watched[:-1]}[{watched[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(watched)


def batch_stream(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """A streaming read of a table written by ``write_batch``, each batch once.

    Attempts that a replay has written again are left out.  Start it after the
    stream that writes the table has finished its run.
    """
    replayed = [a for _, attempts in _attempts(spark, table) for a in attempts[:-1]]
    return file_stream(spark, table, [*columns, ATTEMPT]).where(~F.col(ATTEMPT).isin(replayed)).select(*columns)


def log_stream(spark: SparkSession, path: str) -> DataFrame:
    return file_stream(spark, path, WEB_LOG_COLUMNS)


def ledger_stream(spark: SparkSession, path: str) -> DataFrame:
    return file_stream(spark, path, LEDGER_COLUMNS)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", sink: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop.

    Either ``handler`` (run per micro-batch) or a Parquet ``sink`` folder
    receives the output.  The checkpoint lets a stopped run resume where it left off.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch's rows under its batch id and a new attempt."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).withColumn(ATTEMPT, F.lit(new_attempt()))
     .write.mode("append").partitionBy(BATCH_COLUMN, ATTEMPT).parquet(table))


def _attempts(spark: SparkSession, table: str) -> list[tuple[int, list[str]]]:
    """Per batch id of a table its attempts, oldest first."""
    found = []
    for batch_dir in child_dirs(spark, table):
        if batch_dir.startswith(f"{BATCH_COLUMN}="):
            attempts = sorted(a.split("=", 1)[1] for a in child_dirs(spark, f"{table}/{batch_dir}")
                              if a.startswith(f"{ATTEMPT}="))
            found.append((int(batch_dir.split("=", 1)[1]), attempts))
    return found


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch``, one attempt per batch id.

    A second attempt of a batch exists only when an earlier one did not
    finish, and the stream moves on only after an attempt finishes, so the
    newest attempt of each batch is the complete one.  Attempts are listed
    on the driver: one entry per micro-batch and attempt, not per row.  An
    empty frame of ``schema`` is returned before the first batch.
    """
    chosen = [(batch_id, attempts[-1]) for batch_id, attempts in _attempts(spark, table) if attempts]
    if not chosen:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    picks = F.broadcast(spark.createDataFrame(chosen, f"{BATCH_COLUMN} long, {ATTEMPT} string"))
    rows = spark.read.parquet(table).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
    return rows.join(picks, [BATCH_COLUMN, ATTEMPT], "left_semi").drop(ATTEMPT)


def latest(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values from its newest change row."""
    packed = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    return changes.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
