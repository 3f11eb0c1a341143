"""Temperatures of the whole fleet put side by side: a map, and pairs of loggers that met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.geo import EARTH_RADIUS_KM, haversine_km
from thermocline.functions.time import MICROS_PER_DAY, day_of, hour_of
from thermocline.plans.fleet import Fleet
from thermocline.plans.summaries import track_points
from thermocline.session import scratch_folder, write_once
from thermocline.streaming.store import replace_partitions

CELLS_PER_DEGREE = 4
MEETING_KM = 2.0


def temperature_map(points: DataFrame) -> DataFrame:
    """Daily temperature by grid cell, in which every deployment weighs the same."""
    cell = {
        "day": day_of("datetime_utc"),
        "lat_cell": F.floor(F.col("latitude_deg") * CELLS_PER_DEGREE).cast("int"),
        "lon_cell": F.floor(F.col("longitude_deg") * CELLS_PER_DEGREE).cast("int"),
    }
    by_logger = points.groupBy(*[c.alias(name) for name, c in cell.items()], "deployment_id").agg(
        F.count("*").alias("n"), F.avg("temp_c_calibrated").alias("c")
    )
    return by_logger.groupBy(*cell.keys()).agg(
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_deployments"),
        F.avg("c").alias("mean_c"),
        F.min("c").alias("min_c"),
        F.max("c").alias("max_c"),
    )


def gridded_sea_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's daily temperature map, written by day and read back."""
    cells = temperature_map(track_points(Fleet(spark, tables_dir)))
    path = scratch_folder(spark, "temperature-map")
    replace_partitions(cells, path, ["day"])
    return spark.read.schema(cells.schema).parquet(path).select(*cells.columns)


def _with_cube(hours: DataFrame, edge_km: float) -> DataFrame:
    """Add the cube of space a place lies in; places within an edge are in touching cubes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return hours.withColumns({k: F.floor(v * (EARTH_RADIUS_KM / edge_km)) for k, v in axes.items()})


def meetings(points: DataFrame, within_km: float = MEETING_KM) -> DataFrame:
    """Hours in which two deployments were close, with the difference of their mean temperatures."""
    hours = points.groupBy("deployment_id", hour_of("datetime_utc").alias("hour")).agg(
        F.avg("temp_c_calibrated").alias("c"), F.avg("latitude_deg").alias("lat"), F.avg("longitude_deg").alias("lon")
    )
    # An edge a little longer than the reach leaves room for rounding.
    hours = write_once(_with_cube(hours, within_km * 1.001), "hourly-places")
    a = hours.select("hour", "x", "y", "z", *[F.col(c).alias(f"{c}_a") for c in ("deployment_id", "c", "lat", "lon")])
    b = hours.select("hour", "x", "y", "z", *[F.col(c).alias(f"{c}_b") for c in ("deployment_id", "c", "lat", "lon")])
    for axis in ("x", "y", "z"):
        b = b.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    close = haversine_km("lat_a", "lon_a", "lat_b", "lon_b") <= within_km
    pairs = a.join(b, ["hour", "x", "y", "z"]).filter((F.col("deployment_id_a") < F.col("deployment_id_b")) & close)
    return pairs.select(
        F.col("deployment_id_a").alias("deployment_a"),
        F.col("deployment_id_b").alias("deployment_b"),
        "hour",
        (F.col("c_b") - F.col("c_a")).alias("diff_c"),
    )


def logger_intercomparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difference and drift of every pair of loggers that met at sea.

    A pair's median is taken over the hours of its meetings, a few thousand a year.
    """
    day = F.unix_micros("hour") / F.lit(float(MICROS_PER_DAY))
    return (
        meetings(track_points(Fleet(spark, tables_dir)))
        .groupBy("deployment_a", "deployment_b")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("diff_c").alias("mean_diff_c"),
            F.median("diff_c").alias("median_diff_c"),
            F.stddev_samp("diff_c").alias("std_diff_c"),
            F.regr_slope("diff_c", day).alias("drift_c_per_day"),
        )
    )
