"""Deployment jobs: clean readings, state, positions, processed dataset and
the per-deployment summaries drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.numeric import round_half_even
from thermocline.functions.time import span_days, span_seconds
from thermocline.operators.ordered import bounded_window
from thermocline.operators.position import interpolate_positions
from thermocline.operators.series import SERIES_KEYS, SERIES_ORDER, reading_slice
from thermocline.plans.fleet import PROCESSED_COLUMNS, Fleet
from thermocline.sources.readings import READING_COLUMNS, SLICE_COLUMN
from thermocline.sources.readings import quarantined_readings as held_back


def ingest_logger_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete readings of known deployments, one per row number, in UTC."""
    return Fleet(spark, tables_dir).readings.select(*READING_COLUMNS)


def process_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated, positioned, state-labelled readings of every deployment."""
    return Fleet(spark, tables_dir).processed


def rolling_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred five-row mean of raw temperature along each deployment."""
    return Fleet(spark, tables_dir).states.select(
        "deployment_id", "row_no", "datetime_utc", "temp_c_raw", "smoothed_c"
    )


def smoothed_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-to-row change of the smoothed temperature."""
    return Fleet(spark, tables_dir).states.select(
        "deployment_id", "row_no", "smoothed_c", "slope_c"
    )


def immersion_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading: too warm, cooling fast, and still out of the water."""
    return Fleet(spark, tables_dir).states.select(
        "deployment_id", "row_no", "too_warm", "cooling_fast", "is_pre"
    )


def deployment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pre_water`` / ``in_water`` label of every reading."""
    return Fleet(spark, tables_dir).states.select(
        "deployment_id", "row_no", "datetime_utc", "deployment_state"
    )


def _state_summary(states: DataFrame) -> DataFrame:
    in_water = F.col("deployment_state") == "in_water"
    return states.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~in_water, 1)).cast("long").alias("pre_water_rows"),
        F.min(F.when(in_water, F.struct("row_no", "datetime_utc"))).alias("_first_in"),
    ).select(
        "deployment_id",
        "n_rows",
        "pre_water_rows",
        F.col("_first_in.datetime_utc").alias("in_water_start_utc"),
    )


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: readings before immersion and when it entered the water."""
    return _state_summary(Fleet(spark, tables_dir).states)


def _series_extent(rows: DataFrame) -> DataFrame:
    return rows.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min_by("datetime_utc", "row_no").alias("start_utc"),
        F.max_by("datetime_utc", "row_no").alias("end_utc"),
    ).withColumn("duration_days", span_days("start_utc", "end_utc"))


def series_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: reading count, first and last time, duration in days."""
    return _series_extent(Fleet(spark, tables_dir).readings)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps longer than twice the sampling interval between consecutive readings."""
    readings = Fleet(spark, tables_dir).readings.select(
        "deployment_id", "row_no", "datetime_utc", "sampling_interval_ms", SLICE_COLUMN
    )
    nxt = bounded_window(
        readings,
        SERIES_KEYS,
        SERIES_ORDER,
        reading_slice(),
        [
            {
                "_next_row": lambda w: F.lead("row_no", 1).over(w),
                "_next_time": lambda w: F.lead("datetime_utc", 1).over(w),
            }
        ],
        reach=1,
    )
    gap_s = span_seconds("datetime_utc", "_next_time")
    return nxt.filter(
        F.col("_next_time").isNotNull()
        & (gap_s * 1000.0 > 2.0 * F.col("sampling_interval_ms"))
    ).select(
        "deployment_id",
        "row_no",
        F.col("datetime_utc").alias("gap_start_utc"),
        F.col("_next_time").alias("gap_end_utc"),
        gap_s.alias("gap_s"),
        (F.col("_next_row") - F.col("row_no") - 1).alias("missing_rows"),
    )


def reexport_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: rows, distinct row numbers, repeats and conflicting repeats."""
    raw = Fleet(spark, tables_dir).tables.logger_readings
    value = F.struct("local_time", "temp_c")
    per_row = raw.groupBy("deployment_id", "row_no").agg(
        F.count(F.lit(1)).alias("_n"),
        (~F.min(value).eqNullSafe(F.max(value))).alias("_conflict"),
    )
    return per_row.groupBy("deployment_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
        F.count(F.when(F.col("_conflict"), 1)).cast("long").alias("n_conflicts"),
    )


def interpolated_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform position on every reading, before pre-water masking."""
    fleet = Fleet(spark, tables_dir)
    readings = fleet.readings.select("deployment_id", "row_no", "datetime_utc", "platform_id")
    return interpolate_positions(readings, fleet.fixes).select(
        "deployment_id", "row_no", "datetime_utc", "latitude_deg", "longitude_deg"
    )


def calibrated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the logger's calibration offset applied."""
    fleet = Fleet(spark, tables_dir)
    return fleet.calibrated(fleet.readings).select(
        "deployment_id",
        "row_no",
        "datetime_utc",
        "temp_c_raw",
        "applied_offset_c",
        "temp_c_calibrated",
    )


def _extremes(processed: DataFrame) -> DataFrame:
    return processed.groupBy("deployment_id").agg(
        round_half_even(F.min("temp_c_raw"), 4).alias("raw_min"),
        round_half_even(F.max("temp_c_raw"), 4).alias("raw_max"),
        round_half_even(F.min("temp_c_calibrated"), 4).alias("cal_min"),
        round_half_even(F.max("temp_c_calibrated"), 4).alias("cal_max"),
    )


def temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: raw and calibrated minimum and maximum, 4 places."""
    return _extremes(Fleet(spark, tables_dir).processed)


def first_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading of each deployment and of its in-water part."""
    processed = Fleet(spark, tables_dir).processed
    row = F.struct("row_no", "datetime_utc", "temp_c_raw")
    in_water = F.col("deployment_state") == "in_water"
    ends = processed.groupBy("deployment_id").agg(
        F.min(row).alias("first"),
        F.max(row).alias("last"),
        F.min(F.when(in_water, row)).alias("first_in_water"),
        F.max(F.when(in_water, row)).alias("last_in_water"),
    )
    stacked = ends.select(
        "deployment_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("which"), F.col(name).alias("r"))
                    for name in ("first", "last", "first_in_water", "last_in_water")
                ]
            )
        ).alias("_e"),
    )
    return stacked.filter(F.col("_e.r").isNotNull()).select(
        "deployment_id",
        F.col("_e.which").alias("which"),
        F.col("_e.r.row_no").alias("row_no"),
        F.col("_e.r.datetime_utc").alias("datetime_utc"),
        F.col("_e.r.temp_c_raw").alias("temp_c_raw"),
    )


def _coverage(processed: DataFrame) -> DataFrame:
    return processed.groupBy("deployment_id").agg(
        F.count("latitude_deg").alias("n_with_position"),
        (F.count(F.lit(1)) - F.count("latitude_deg")).alias("n_without_position"),
        (F.lit(100.0) * F.count("latitude_deg") / F.count(F.lit(1))).alias(
            "pct_with_position"
        ),
    )


def position_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment: processed readings with and without a position."""
    return _coverage(Fleet(spark, tables_dir).processed)


def _in_water_positioned(processed: DataFrame) -> DataFrame:
    return processed.filter(
        (F.col("deployment_state") == "in_water")
        & F.col("latitude_deg").isNotNull()
        & F.col("longitude_deg").isNotNull()
    )


def in_water_positioned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed readings in the water and with a position."""
    return _in_water_positioned(Fleet(spark, tables_dir).processed).select(
        "deployment_id",
        "row_no",
        "datetime_utc",
        "latitude_deg",
        "longitude_deg",
        "temp_c_calibrated",
    )


def logger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logger serial: its deployments in time order with their calibration."""
    fleet = Fleet(spark, tables_dir)
    extent = _series_extent(fleet.readings).select("deployment_id", "start_utc", "end_utc")
    applied = fleet.offsets.select("cal_run_id", "applied_offset_c")
    deps = fleet.tables.deployments.select(
        "deployment_id", "logger_serial", "platform_id", "cal_run_id"
    )
    joined = deps.join(extent, "deployment_id", "left").join(applied, "cal_run_id", "left")
    # One row per deployment of a serial: a per-serial window over a dimension.
    order = Window.partitionBy("logger_serial").orderBy(
        F.col("start_utc").asc_nulls_last(), F.col("deployment_id")
    )
    return joined.select(
        "logger_serial",
        F.row_number().over(order).cast("int").alias("deployment_no"),
        "deployment_id",
        "platform_id",
        "start_utc",
        "end_utc",
        "cal_run_id",
        "applied_offset_c",
    )


__all__ = [
    "PROCESSED_COLUMNS",
    "calibrated_readings",
    "deployment_state",
    "first_last_reading",
    "immersion_flags",
    "in_water_positioned_readings",
    "ingest_logger_readings",
    "interpolated_positions",
    "logger_history",
    "position_coverage",
    "process_deployments",
    "reading_gaps",
    "reexport_duplicates",
    "rolling_mean_temperature",
    "series_extent",
    "smoothed_slope",
    "state_summary",
    "temperature_extremes",
]


def quarantined_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger rows held back from the readings table, each with its reason."""
    tables = Fleet(spark, tables_dir).tables
    return held_back(tables.logger_readings, tables.deployments).select(
        "reading_id", "deployment_id", "row_no", "local_time", "temp_c", "reason"
    )
