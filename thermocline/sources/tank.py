"""Tank calibration logger rows: complete, collapsed repeats, in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.time import local_to_utc
from thermocline.sources.readings import collapse_repeats, is_complete


def clean_tank_readings(tank_readings: DataFrame, calibration_runs: DataFrame) -> DataFrame:
    """``cal_run_id, session_id, row_no, tank_reading_id, datetime_utc, logger_c``."""
    complete = tank_readings.filter(is_complete(F.col("local_time"), F.col("temp_c")))
    unique = collapse_repeats(
        complete, ["cal_run_id", "row_no"], "tank_reading_id", ["local_time", "temp_c"]
    )
    runs = calibration_runs.select("cal_run_id", "session_id", "utc_offset_hours")
    return unique.join(runs, "cal_run_id").select(
        "cal_run_id",
        "session_id",
        "row_no",
        "tank_reading_id",
        local_to_utc(F.col("local_time"), F.col("utc_offset_hours")).alias("datetime_utc"),
        F.col("temp_c").alias("logger_c"),
    )
