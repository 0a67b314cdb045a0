"""Exact rounding of ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 2 places, for non-negative integers.

    Rounding a floating-point quotient can land on the wrong side of a tie
    (201 / 200 is stored just below 1.005).  Here the quotient is rounded in
    integers, floor((200 num + den) / (2 den)), and only then scaled, so the
    result is the exact decimal answer.  Null when den is 0 or null.
    """
    n = num.cast("long") * F.lit(200) + den.cast("long")
    d = den.cast("long") * F.lit(2)
    q = (n - F.pmod(n, d)) / d
    return F.when(den.cast("long") > 0, q / F.lit(100.0))
