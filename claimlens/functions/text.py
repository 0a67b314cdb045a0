"""Text normalisation used by every staging step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove outer space characters only; tabs and other white space stay."""
    return F.trim(c)


def clean(c: Column) -> Column:
    """Outer spaces removed, then upper-cased: the form ids and codes are compared in."""
    return F.upper(F.trim(c))


def strip_ws(c: Column) -> Column:
    """Remove outer white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def digits_only(c: Column) -> Column:
    """Every character that is not an ASCII digit removed."""
    return F.regexp_replace(c, "[^0-9]", "")


def sin_digits(c: Column) -> Column:
    """Digits of a SIN when exactly nine remain, else null; hyphenated and bare forms agree."""
    d = digits_only(c)
    return F.when(F.length(d) == 9, d)
