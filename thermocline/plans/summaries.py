"""Summaries of the processed readings: time buckets, colour limits and the
per-deployment metadata record. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.numeric import round_half_even
from thermocline.functions.time import day_of, hour_of, span_days
from thermocline.operators.joins import join_per_key
from thermocline.operators.quantiles import exact_quantiles
from thermocline.plans.fleet import Fleet
from thermocline.session import write_once

# Temperature slice (°C) used to spread the ranking pass of exact quantiles.
TEMPERATURE_SLICE_C = 0.25
# Relative rank accuracy of the approximate quantile sketches (1 / accuracy).
SKETCH_ACCURACY = 10_000


def in_water() -> F.Column:
    """True on readings after the logger entered the water."""
    return F.col("deployment_state") == "in_water"


def _in_water_positioned(processed: DataFrame) -> DataFrame:
    return processed.filter(
        in_water() & F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()
    )


def track_points(fleet: Fleet) -> DataFrame:
    return _in_water_positioned(fleet.processed).filter(F.col("temp_c_calibrated").isNotNull())


def track_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-water positioned points with their deployment's 2 % / 98 % colour limits."""
    fleet = Fleet(spark, tables_dir)
    points = track_points(fleet).select(
        "deployment_id", "row_no", "latitude_deg", "longitude_deg", "temp_c_calibrated"
    )
    points = write_once(points, "track-points")
    limits = exact_quantiles(
        points,
        ["deployment_id"],
        "temp_c_calibrated",
        [0.02, 0.98],
        TEMPERATURE_SLICE_C,
        names=["q02", "q98"],
    )
    joined = join_per_key(points, limits, "deployment_id", "inner", fleet.deployment_bound)
    return joined.select(
        "deployment_id",
        "row_no",
        "latitude_deg",
        "longitude_deg",
        "temp_c_calibrated",
        "q02",
        "q98",
    )


def approx_track_temperature_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 2 % / 98 % colour limits per deployment from mergeable sketches."""
    points = track_points(Fleet(spark, tables_dir))
    q = F.percentile_approx("temp_c_calibrated", [0.02, 0.98], SKETCH_ACCURACY)
    return points.groupBy("deployment_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("deployment_id", "n", F.col("_q")[0].alias("q02"), F.col("_q")[1].alias("q98"))


def approx_fleet_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 10 / 50 / 90 % quantiles of in-water raw temperature, fleet-wide."""
    rows = Fleet(spark, tables_dir).processed.filter(in_water())
    q = F.percentile_approx("temp_c_raw", [0.1, 0.5, 0.9], SKETCH_ACCURACY)
    return rows.groupBy(day_of("datetime_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("_q")
    ).select(
        "day",
        "n_readings",
        F.col("_q")[0].alias("q10"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q90"),
    )


def hourly_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean raw and calibrated temperature of in-water readings."""
    rows = Fleet(spark, tables_dir).processed.filter(in_water())
    return rows.groupBy("deployment_id", hour_of("datetime_utc").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temp_c_raw").alias("mean_raw_c"),
        F.avg("temp_c_calibrated").alias("mean_cal_c"),
    )


def daily_sst_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily in-water temperature statistics and mean position per deployment."""
    rows = Fleet(spark, tables_dir).processed.filter(in_water())
    return rows.groupBy("deployment_id", day_of("datetime_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temp_c_raw").alias("min_raw_c"),
        F.avg("temp_c_raw").alias("mean_raw_c"),
        F.max("temp_c_raw").alias("max_raw_c"),
        F.avg("temp_c_calibrated").alias("mean_cal_c"),
        F.count("latitude_deg").alias("n_positioned"),
        F.avg("latitude_deg").alias("mean_lat"),
        F.avg("longitude_deg").alias("mean_lon"),
    )


METADATA_COLUMNS = [
    "deployment_id",
    "start_utc",
    "end_utc",
    "n_records",
    "duration_days",
    "pre_water_rows",
    "in_water_start_utc",
    "applied_offset_c",
    "offset_mean_c",
    "offset_std_c",
    "n_equilibrated",
    "uncertainty_c",
    "n_with_position",
    "n_without_position",
    "temp_raw_min",
    "temp_raw_max",
    "temp_cal_min",
    "temp_cal_max",
    "release_utc",
    "sampling_interval_ms",
]


def deployment_summary(fleet: Fleet) -> DataFrame:
    """One flat row per deployment with processed rows (one aggregation pass)."""
    processed = fleet.processed_full
    first_in = F.min(F.when(in_water(), F.struct("row_no", "datetime_utc")))
    stats = processed.groupBy("deployment_id").agg(
        F.min_by("datetime_utc", "row_no").alias("start_utc"),
        F.max_by("datetime_utc", "row_no").alias("end_utc"),
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(~in_water(), 1)).cast("long").alias("pre_water_rows"),
        first_in.alias("_first_in"),
        F.count("latitude_deg").alias("n_with_position"),
        F.min("temp_c_raw").alias("_raw_min"),
        F.max("temp_c_raw").alias("_raw_max"),
        F.min("temp_c_calibrated").alias("_cal_min"),
        F.max("temp_c_calibrated").alias("_cal_max"),
    )
    deps = fleet.tables.deployments.select(
        "deployment_id", "cal_run_id", "release_utc", "sampling_interval_ms"
    )
    cal = fleet.offsets.select(
        "cal_run_id",
        "applied_offset_c",
        "offset_mean_c",
        "offset_std_c",
        "n_equilibrated",
        "uncertainty_c",
    )
    joined = join_per_key(stats, deps, "deployment_id", "inner", fleet.deployment_bound)
    joined = join_per_key(joined, cal, "cal_run_id", "left", fleet.run_bound)
    return joined.select(
        "deployment_id",
        "start_utc",
        "end_utc",
        "n_records",
        span_days("start_utc", "end_utc").alias("duration_days"),
        "pre_water_rows",
        F.col("_first_in.datetime_utc").alias("in_water_start_utc"),
        "applied_offset_c",
        round_half_even("offset_mean_c", 5).alias("offset_mean_c"),
        round_half_even("offset_std_c", 5).alias("offset_std_c"),
        F.when(F.col("cal_run_id").isNotNull(), F.col("n_equilibrated"))
        .cast("long")
        .alias("n_equilibrated"),
        round_half_even("uncertainty_c", 4).alias("uncertainty_c"),
        "n_with_position",
        (F.col("n_records") - F.col("n_with_position")).alias("n_without_position"),
        round_half_even("_raw_min", 4).alias("temp_raw_min"),
        round_half_even("_raw_max", 4).alias("temp_raw_max"),
        round_half_even("_cal_min", 4).alias("temp_cal_min"),
        round_half_even("_cal_max", 4).alias("temp_cal_max"),
        "release_utc",
        "sampling_interval_ms",
    )
