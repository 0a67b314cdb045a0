"""Tolerant readers for raw text fields.

Raw feeds hold text with defects.  Every reader here returns null for text that
does not have the expected form instead of failing the job, and accepts only
the forms listed, so that, for example, ``2026`` is not read as a timestamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)

# Text forms accepted by the readers.
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_INTEGER_TEXT = r"^-?[0-9]+(\.0)?$"
_LEDGER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_EPOCH_SECONDS = r"^[0-9]{1,10}$"
_NUMERIC_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
_INTEGRAL_TEXT = r"^-?[0-9]+$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def ntz(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone can shift it."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, computed without any time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """The zone-less timestamp that many seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds, ntz(EPOCH))


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp truncated to its hour, independent of the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ledger_amount(c: Column) -> Column:
    """Decimal(18,2) from text with an optional leading minus and at most 2 decimals."""
    return F.when(c.rlike(_AMOUNT), c.try_cast("decimal(18,2)"))


def integer_text(c: Column) -> Column:
    """Integer from text that is an integer or an integer followed by ``.0``; else null."""
    return F.when(c.rlike(_INTEGER_TEXT), F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("int"))


def _zone_less(text: Column) -> Column:
    return F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")


def ledger_time(c: Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` with a space or ``T``; else null."""
    return F.when(c.rlike(_LEDGER_TIME), _zone_less(c))


def event_time(c: Column) -> Column:
    """Zone-less event time from epoch seconds (1-10 digits) or ISO text, else null."""
    epoch = F.timestamp_add("SECOND", c.try_cast("bigint"), ntz(EPOCH))
    return (F.when(c.rlike(_EPOCH_SECONDS), epoch)
             .when(c.rlike(_EVENT_TIME), _zone_less(c)))


def is_json_object(text: Column) -> Column:
    """True when the text, outer white space ignored, is one JSON object with no repeated key.

    ``try_parse_json`` rejects repeated keys but ignores text after the first
    value, so the line is also parsed as the only element of an array, and as
    the first of two: trailing text breaks one of those arrays, even if it
    starts by closing the first.
    """
    return json_object(text).isNotNull()


def json_object(text: Column) -> Column:
    """The parsed value of a text that ``is_json_object`` accepts; null for any other."""
    # Where the only closing brace ends the text, nothing can follow the object, and parsing it once tells all.
    closed = F.startswith(text, F.lit("{")) & (F.instr(text, "}") == F.length(text))
    return F.when(closed | _syntax_object(text), F.try_parse_json(text))


def _syntax_object(text: Column) -> Column:
    alone = F.concat(F.lit("["), text, F.lit("]"))
    followed = F.concat(F.lit("["), text, F.lit(",1]"))
    # Only a text with a bracket can close the first array, and most lines have none.
    inside = ~F.contains(text, F.lit("]")) | (F.json_array_length(followed) == 2)
    return F.coalesce(
        text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & (F.json_array_length(alone) == 1) & inside,
        F.lit(False),
    )


def json_problem(text: Column) -> Column:
    """Why a line is not one JSON object: DUPLICATE_KEY, UNPARSABLE, or null when it is one."""
    return (F.when(json_object(text).isNotNull(), F.lit(None).cast("string"))
             .when(_syntax_object(text), F.lit("DUPLICATE_KEY"))
             .otherwise(F.lit("UNPARSABLE")))


def json_fields(v: Column, keys: Sequence[str]) -> Column:
    """A struct of the values that a parsed object has under ``keys``, found in one pass over it."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{k}: variant' for k in keys)}>")


def json_field(v: Column, key: str) -> Column:
    """The value that a parsed object has under ``key``."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_text(e: Column) -> Column:
    """The text of a JSON string or number; null for any other value."""
    s = e.cast("string")
    # Only such texts can come from other values, so the type is looked up for few.
    unclear = s.isin("true", "false") | F.startswith(s, F.lit("{")) | F.startswith(s, F.lit("["))
    return F.when(~unclear | (F.schema_of_variant(e) == "STRING"), s)


def json_boolean(e: Column) -> Column:
    """JSON true/false or the strings "true"/"false"; null otherwise."""
    s = e.cast("string")
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def json_double(e: Column) -> Column:
    """A JSON number or a string holding a decimal number, as a double; null otherwise."""
    s = e.cast("string")
    return (F.when(s.rlike(_NUMERIC_TEXT), s.try_cast("double"))
             .when(F.schema_of_variant(e).rlike(_NUMBER_TYPES), F.try_variant_get(e, "$", "double")))


def json_integer(e: Column) -> Column:
    """An integral JSON number or a string holding an integer, as an int; null otherwise."""
    s = e.cast("string")
    d = F.try_variant_get(e, "$", "double")
    return (F.when(s.rlike(_INTEGRAL_TEXT), s.try_cast("int"))
             .when(F.schema_of_variant(e).rlike(_NUMBER_TYPES) & (d == F.floor(d)), F.try_variant_get(e, "$", "int")))
