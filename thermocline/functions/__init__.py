"""Column expressions used inside the jobs: all built-in Spark functions,
evaluated in the JVM with whole-stage code generation (no Python UDFs)."""

from thermocline.functions.geo import grid_cell, haversine_km
from thermocline.functions.numeric import (
    coerce_number,
    combined_uncertainty,
    nan_to_null,
    round_half_even,
)
from thermocline.functions.time import (
    day_of,
    epoch_micros,
    format_iso_utc,
    hour_of,
    local_to_utc,
    minute_of,
    parse_day_first,
    parse_iso_utc,
    span_days,
    span_hours,
    span_minutes,
    span_seconds,
)

__all__ = [
    "coerce_number",
    "combined_uncertainty",
    "day_of",
    "epoch_micros",
    "format_iso_utc",
    "grid_cell",
    "haversine_km",
    "hour_of",
    "local_to_utc",
    "minute_of",
    "nan_to_null",
    "parse_day_first",
    "parse_iso_utc",
    "round_half_even",
    "span_days",
    "span_hours",
    "span_minutes",
    "span_seconds",
]
