"""Platform position interpolated onto logger readings.

Latitude and longitude are interpolated separately and linearly in time
between the platform's last fix at or before a reading and its first fix at or
after it, then rounded half-even to six places. There is no gap limit, no
extrapolation and no date-line wrap; a neighbour with a NULL coordinate blanks
that coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.numeric import round_half_even
from thermocline.operators.asof import asof_neighbours, interpolate_linear

POSITION_PLACES = 6
# Readings and fixes meet in per-platform slices of this many seconds.
SLICE_SECONDS = 3600


def interpolate_positions(
    readings: DataFrame, fixes: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add ``latitude_deg`` and ``longitude_deg`` to readings carrying ``platform_id``."""
    looked = asof_neighbours(
        readings,
        fixes.select("platform_id", "datetime_utc", "message_id", "latitude_deg", "longitude_deg"),
        ["platform_id"],
        left_time="datetime_utc",
        right_time="datetime_utc",
        right_tiebreak="message_id",
        payload=["latitude_deg", "longitude_deg"],
        bucket_seconds=slice_seconds,
        before="_fix_before",
        after="_fix_after",
    )
    t = F.unix_micros("datetime_utc")
    return looked.withColumns(
        {
            name: round_half_even(
                interpolate_linear(t, "_fix_before", "_fix_after", name), POSITION_PLACES
            )
            for name in ("latitude_deg", "longitude_deg")
        }
    ).drop("_fix_before", "_fix_after")
