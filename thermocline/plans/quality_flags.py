"""A quality flag for every reading, with the checks it failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.time import span_seconds
from thermocline.operators.joins import broadcast_if_small
from thermocline.operators.ordered import bounded_window
from thermocline.operators.position import interpolate_positions
from thermocline.operators.series import SERIES_KEYS, SERIES_ORDER, reading_slice
from thermocline.plans.fleet import Fleet
from thermocline.sources.readings import is_complete

# Temperatures that sea water cannot have.
LOWEST_C = -2.5
HIGHEST_C = 40.0
# How far a reading may stand out from the two beside it.
MAX_SPIKE_C = 6.0

GOOD, PROBABLY_GOOD, PROBABLY_BAD, BAD, MISSING = 1, 2, 3, 4, 9


def with_quality_flag(readings: DataFrame) -> DataFrame:
    """Flag readings that have a state, a position and the values of the row before and after.

    The flag is that of the worst failed check; ``failed_checks`` names them all.
    """
    value, before, after = F.col("temp_c_raw"), F.col("prev_c"), F.col("next_c")
    out_of_range = (value < LOWEST_C) | (value > HIGHEST_C)
    spike = F.abs(value - (before + after) / 2) - F.abs(after - before) / 2 > MAX_SPIKE_C
    gap = span_seconds("prev_utc", "datetime_utc") * 1000.0 > 2.0 * F.col("sampling_interval_ms")
    lost = (F.col("deployment_state") == "in_water") & (
        F.col("latitude_deg").isNull() | F.col("longitude_deg").isNull()
    )
    flag = (
        F.when(out_of_range, BAD).when(spike, PROBABLY_BAD).when(gap, PROBABLY_GOOD).when(lost, PROBABLY_GOOD)
    ).otherwise(GOOD)
    checks = {"range": out_of_range, "spike": spike, "gap": gap, "position": lost}
    failed = F.concat_ws(",", *[F.when(check, F.lit(name)) for name, check in checks.items()])
    return readings.withColumns({"qc_flag": flag.cast("int"), "failed_checks": failed})


def missing_rows(logger_readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Row numbers of known deployments for which the logger has no usable reading."""
    keys = ["deployment_id", "row_no"]
    complete = is_complete(F.col("local_time"), F.col("temp_c"))
    broken = logger_readings.filter(~complete).select(*keys).distinct()
    broken = broadcast_if_small(broken.join(deployments.select("deployment_id"), "deployment_id", "left_semi"))
    # A later export can hold the row in full.
    mended = logger_readings.filter(complete).select(*keys).join(broken, keys, "left_semi").distinct()
    return broken.join(mended, keys, "left_anti")


def deployment_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, spike, gap and position checks of every reading; missing rows have flag 9."""
    fleet = Fleet(spark, tables_dir)
    beside = bounded_window(
        fleet.readings,
        SERIES_KEYS,
        SERIES_ORDER,
        reading_slice(),
        [
            {
                "prev_c": lambda w: F.lag("temp_c_raw", 1).over(w),
                "next_c": lambda w: F.lead("temp_c_raw", 1).over(w),
                "prev_utc": lambda w: F.lag("datetime_utc", 1).over(w),
            }
        ],
        reach=1,
    )
    placed = interpolate_positions(fleet.with_state(beside), fleet.fixes)
    columns = ["deployment_id", "row_no", "datetime_utc", "qc_flag", "failed_checks"]
    missing = missing_rows(fleet.tables.logger_readings, fleet.tables.deployments).select(
        "deployment_id",
        "row_no",
        F.lit(None).cast("timestamp").alias("datetime_utc"),
        F.lit(MISSING).alias("qc_flag"),
        F.lit("missing").alias("failed_checks"),
    )
    return with_quality_flag(placed).select(*columns).unionByName(missing)
