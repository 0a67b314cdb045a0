"""Global ranks and running totals without funnelling the data through one task.

A window ordered over the whole table has no partition key, so Spark runs it
in a single task.  Here the table is range-partitioned by a global sort and
materialised with ``checkpoint()``; each partition's row count and value sum
(one small row per partition) give every partition its starting rank and
running total, and rows are then numbered inside their own partition.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.session import checkpoint_root


def rank_in_order(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """``df`` with ``rank`` (1-based position in ``order``) and ``running_value``.

    ``running_value`` is the sum of ``value`` (nulls as 0) over ranks 1 to this
    rank.  ``order`` must be a total order for the ranks to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    value_type = df.schema[value].dataType
    sum_type = value_type if isinstance(value_type, T.DecimalType) else T.DoubleType()
    zero = F.lit(0).cast(sum_type)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__pos", F.monotonically_increasing_id())
                   .checkpoint())
    per_part = (sorted_rows.groupBy("__pid")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col(value).cast(sum_type), zero)).alias("s"))
                .collect())
    offsets, rank_off = [], 0
    sum_off = decimal.Decimal(0) if isinstance(sum_type, T.DecimalType) else 0.0
    for r in sorted(per_part, key=lambda r: r["__pid"]):
        offsets.append((r["__pid"], rank_off, sum_off))
        rank_off += r["n"]
        sum_off += r["s"] or 0
    schema = T.StructType([T.StructField("__pid", T.IntegerType()), T.StructField("__rank0", T.LongType()),
                           T.StructField("__sum0", sum_type)])
    # One row per partition of the sorted table: bounded by the partition count.
    base = F.broadcast(spark.createDataFrame(offsets, schema))
    in_part = Window.partitionBy("__pid").orderBy("__pos")
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = sorted_rows.join(base, "__pid", "left").select(
        *df.columns,
        (F.col("__rank0") + F.row_number().over(in_part)).alias("rank"),
        (F.col("__sum0") + F.sum(F.coalesce(F.col(value).cast(sum_type), zero)).over(running)).alias("running_value"),
    )
    return out


def number_in_groups(df: DataFrame, group: str, order: Sequence[Column], previous: str) -> DataFrame:
    """``df`` with ``seq`` (1, 2, 3 and so on in ``order`` within ``group``) and ``previous_value``.

    ``previous_value`` is the value of column ``previous`` in the row before, null
    for the first row of a group.  The table is sorted by group and order
    over all tasks, so a group of any size is spread over as many partitions as
    it fills; what the partitions before hold of it is added afterwards.
    Rows with a null group are left out.
    """
    checkpoint_root(df.sparkSession)
    rows = (df.orderBy(F.col(group), *order)
            .withColumns({"__pid": F.spark_partition_id(), "__pos": F.monotonically_increasing_id()})
            .checkpoint().where(F.col(group).isNotNull()))
    pieces = rows.groupBy(group, "__pid").agg(F.count(F.lit(1)).alias("n"), F.max_by(previous, "__pos").alias("last"))
    by_piece = Window.partitionBy(group).orderBy("__pid")
    carried = pieces.select(
        group, "__pid", F.sum("n").over(by_piece.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.lag("last").over(by_piece).alias("__last")).where("__before IS NOT NULL")
    # At most one group reaches into a partition from the one before: one row per partition.
    joined = rows.join(F.broadcast(carried), [group, "__pid"], "left")
    inside = Window.partitionBy(group, "__pid").orderBy("__pos")
    place = F.row_number().over(inside)
    return joined.select(
        *df.columns, (F.coalesce(F.col("__before"), F.lit(0)) + place).alias("seq"),
        F.when(place == 1, F.col("__last")).otherwise(F.lag(previous).over(inside)).alias("previous_value"))
