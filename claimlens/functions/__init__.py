"""Column-level building blocks: text cleaning, tolerant parsing and exact rounding."""

from claimlens.functions.text import clean, digits_only, sin_digits, trim_spaces, strip_ws
from claimlens.functions.parse import (
    integer_text,
    json_boolean,
    json_double,
    json_fields,
    json_integer,
    json_text,
    json_object,
    json_problem,
    ledger_amount,
    ledger_time,
    event_time,
    is_json_object,
    ntz,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
)
from claimlens.functions.numeric import round2_ratio

__all__ = [
    "clean",
    "digits_only",
    "sin_digits",
    "trim_spaces",
    "strip_ws",
    "integer_text",
    "json_boolean",
    "json_double",
    "json_fields",
    "json_integer",
    "json_text",
    "json_object",
    "json_problem",
    "ledger_amount",
    "ledger_time",
    "event_time",
    "is_json_object",
    "ntz",
    "epoch_seconds",
    "from_epoch_seconds",
    "hour_start",
    "round2_ratio",
]
