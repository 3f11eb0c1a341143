"""Time parsing, shifting, bucketing and formatting.

Instants are Spark ``TIMESTAMP`` values; logger clocks are zone-less wall time
(``TIMESTAMP_NTZ``) shifted by a fixed number of hours, never by a region's
daylight-saving rules. Differences are taken in microseconds so fractions of a
minute, hour or day are kept (whole-unit ``timestampdiff`` would truncate).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Day-first telemetry times: day/month/year hour:minute, seconds optional,
# one- or two-digit day, month and hour.
DAY_FIRST_PATTERNS = ("d/M/yyyy H:mm:ss", "d/M/yyyy H:mm")

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_to_utc(local_time: Column | str, offset_hours: Column | str) -> Column:
    """Wall-clock logger time plus a fixed hour offset, as a UTC instant."""
    wall = _col(local_time).cast("timestamp")
    return F.timestamp_micros(
        F.unix_micros(wall) + _col(offset_hours).cast("long") * F.lit(MICROS_PER_HOUR)
    )


def parse_iso_utc(text: Column | str) -> Column:
    """ISO 8601 text to an instant: trimmed, any offset converted, no zone = UTC.

    Unparseable text (empty, ``n/a``, impossible dates) gives NULL.
    """
    return F.trim(_col(text)).try_cast("timestamp")


def parse_day_first(
    text: Column | str, patterns: tuple[str, ...] = DAY_FIRST_PATTERNS
) -> Column:
    """Day-before-month text taken as UTC; NULL when no pattern matches."""
    trimmed = F.trim(_col(text))
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(p)) for p in patterns])


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def _floor_to(ts: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))


def minute_of(ts: Column | str) -> Column:
    """The instant floored to its UTC minute."""
    return _floor_to(ts, MICROS_PER_MINUTE)


def hour_of(ts: Column | str) -> Column:
    """The instant floored to its UTC hour."""
    return _floor_to(ts, MICROS_PER_HOUR)


def day_of(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def _span(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(
        float(unit_micros)
    )


def span_seconds(start: Column | str, end: Column | str) -> Column:
    return _span(start, end, MICROS_PER_SECOND)


def span_minutes(start: Column | str, end: Column | str) -> Column:
    return _span(start, end, MICROS_PER_MINUTE)


def span_hours(start: Column | str, end: Column | str) -> Column:
    return _span(start, end, MICROS_PER_HOUR)


def span_days(start: Column | str, end: Column | str) -> Column:
    return _span(start, end, MICROS_PER_DAY)


def midpoint(start: Column | str, end: Column | str) -> Column:
    s = F.unix_micros(_col(start))
    e = F.unix_micros(_col(end))
    return F.timestamp_micros(s + F.floor((e - s) / F.lit(2)).cast("long"))


def format_iso_utc(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` in UTC (the session zone is pinned to UTC)."""
    return F.date_format(_col(ts), ISO_UTC_FORMAT)
