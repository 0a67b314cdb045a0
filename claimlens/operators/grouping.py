"""Group measures joined back onto rows, without whole-group windows.

A window partitioned by a key puts every row of that key in one task, and a
fraud ring is by definition a hot key.  Aggregating first (partial aggregation
collapses each key map-side) and joining the one-row-per-key result back
keeps every task small: adaptive execution splits an oversized partition of
the row side and broadcasts the measure side when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_group_measures(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    nulls_match: bool = True,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``rows`` with per-group ``measures`` over ``keys`` added as columns.

    With ``nulls_match`` a null key value is a group of its own (as in a window
    partition); otherwise rows with a null key get null measures.  ``counted``
    holds the rows to measure where ``rows`` is itself a join of them, so that
    the join is not run a second time for the measures.
    """
    tag = "__g_"
    groups = (rows if counted is None else counted).groupBy(*keys).agg(*measures)
    renamed = groups.select(*[F.col(k).alias(tag + k) for k in keys],
                            *[c for c in groups.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(tag + k)) if nulls_match else F.col(k) == F.col(tag + k)
        cond = eq if cond is None else cond & eq
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[tag + k for k in keys])
