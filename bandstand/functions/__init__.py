"""Column expressions used across the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from bandstand.functions.casts import (
    approx_age,
    lenient_double,
    lenient_int,
    safe_ratio,
    strict_int,
    whole_decimal,
)
from bandstand.functions.text import split_item, strip_pattern
from bandstand.functions.time import (
    WEEKDAY_CONVENTIONS,
    calendar_parts,
    epoch_hour,
    epoch_millis,
    epoch_seconds,
    play_hash_key,
    sas_date,
    weekday_number,
)

__all__ = [
    "WEEKDAY_CONVENTIONS",
    "approx_age",
    "calendar_parts",
    "epoch_hour",
    "epoch_millis",
    "epoch_seconds",
    "lenient_double",
    "lenient_int",
    "play_hash_key",
    "safe_ratio",
    "sas_date",
    "split_item",
    "strict_int",
    "strip_pattern",
    "weekday_number",
    "whole_decimal",
]
