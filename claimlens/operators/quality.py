"""Data tests: each returns the offending rows, and an empty result passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by more than one row, with n_rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def check_not_null(df: DataFrame, column: str, *carry: str) -> DataFrame:
    """Rows whose ``column`` is null, with the ``carry`` columns."""
    return df.where(F.col(column).isNull()).select(*carry)


def failures(check: DataFrame) -> int:
    """Number of offending rows of a data test (zero passes)."""
    return check.count()
