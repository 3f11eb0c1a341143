"""Deployment state from the raw temperature series.

A logger starts on deck, warm, and cools into the sea. A reading still looks
out of the water while it is above ``max_water_c`` or while the five-row
smoothed temperature falls faster than ``max_cooling_c`` per row (warming
does not count). The state latches: ``pre_water`` until the first reading that
looks immersed, ``in_water`` from there on, never reverting. Neighbours are
rows in ``row_no`` order; time gaps are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.operators.joins import join_per_key
from thermocline.operators.ordered import Stage, bounded_window, first_where
from thermocline.sources.readings import SLICE_COLUMN

MAX_WATER_C = 17.0
MAX_COOLING_C = 0.05
SMOOTHING_HALF_WIDTH = 2
SERIES_KEYS = ["deployment_id"]
SERIES_ORDER = ["row_no"]


def reading_slice() -> F.Column:
    """Slice column of clean readings (see :func:`clean_readings`)."""
    return F.col(SLICE_COLUMN)


def smoothed_series(readings: DataFrame, more: Stage | None = None) -> DataFrame:
    """Add ``smoothed_c`` (centred five-row mean) and ``slope_c`` (its change).

    ``more`` are further columns of the same pass, looking at most two rows away.
    """
    h = SMOOTHING_HALF_WIDTH
    return bounded_window(
        readings,
        SERIES_KEYS,
        SERIES_ORDER,
        reading_slice(),
        [
            {"smoothed_c": lambda w: F.avg("temp_c_raw").over(w.rowsBetween(-h, h)), **(more or {})},
            {"slope_c": lambda w: F.col("smoothed_c") - F.lag("smoothed_c", 1).over(w)},
        ],
        reach=h + 1,
    )


def immersion_flags(
    smoothed: DataFrame, max_water_c: float | Column = MAX_WATER_C, max_cooling_c: float | Column = MAX_COOLING_C
) -> DataFrame:
    """Add ``too_warm``, ``cooling_fast`` and ``is_pre`` (still out of the water)."""
    too_warm = F.coalesce(F.col("temp_c_raw") > max_water_c, F.lit(False))
    cooling = F.coalesce(F.col("slope_c") < -max_cooling_c, F.lit(False))
    return smoothed.withColumns(
        {"too_warm": too_warm, "cooling_fast": cooling, "is_pre": too_warm | cooling}
    )


def latch_state(flags: DataFrame, key_bound: int | None = None, readings: DataFrame | None = None) -> DataFrame:
    """Add ``deployment_state`` from ``is_pre`` with the one-way latch.

    The latch row is a per-deployment minimum (a partial aggregate), joined
    back, so no window ever spans a whole deployment. It is joined onto ``readings``
    if they are given: who needs only the state is spared the smoothed columns.
    """
    first = first_where(flags, SERIES_KEYS, ~F.col("is_pre"), SERIES_ORDER, "_latch")
    joined = join_per_key(flags if readings is None else readings, first, SERIES_KEYS, "left", key_bound)
    latched = F.col("_latch").isNotNull() & (F.col("row_no") >= F.col("_latch.row_no"))
    return joined.withColumn(
        "deployment_state", F.when(latched, F.lit("in_water")).otherwise(F.lit("pre_water"))
    ).drop("_latch")


def deployment_states(
    readings: DataFrame,
    key_bound: int | None = None,
    max_water_c: float | Column = MAX_WATER_C,
    max_cooling_c: float | Column = MAX_COOLING_C,
) -> DataFrame:
    """Readings with smoothing, flags and the latched state."""
    return latch_state(immersion_flags(smoothed_series(readings), max_water_c, max_cooling_c), key_bound)


def recovery_states(
    readings: DataFrame,
    key_bound: int | None = None,
    max_water_c: float | Column = MAX_WATER_C,
    max_cooling_c: float | Column = MAX_COOLING_C,
) -> DataFrame:
    """Readings with their state and ``on_deck``: in the water by the latch, but taken after recovery.

    The latch never reverts, so readings on deck at the end of a deployment stay
    ``in_water``. Read backwards, the series starts on that deck: what the same rules
    then call ``pre_water`` was taken after the logger left the water.
    """
    states = deployment_states(readings, key_bound, max_water_c, max_cooling_c)
    stages = [{"_back_slope": lambda w: F.col("smoothed_c") - F.lead("smoothed_c", 1).over(w)}]
    both = bounded_window(states, SERIES_KEYS, SERIES_ORDER, reading_slice(), stages, reach=1)
    cooling = F.coalesce(F.col("_back_slope") < -max_cooling_c, F.lit(False))
    wet = F.when(~(F.col("too_warm") | cooling), F.col("row_no"))
    last = both.groupBy(*SERIES_KEYS).agg(F.max(wet).alias("_last_wet"))
    joined = join_per_key(both, last, SERIES_KEYS, "left", key_bound)
    dry = F.col("_last_wet").isNull() | (F.col("row_no") > F.col("_last_wet"))
    return joined.withColumn("on_deck", (F.col("deployment_state") == "in_water") & dry).drop("_back_slope", "_last_wet")
