"""Deployment logger rows: completeness check, re-export collapse, UTC shift.

A logger export can repeat its last rows when it is exported again; repeats
share ``(deployment_id, row_no)`` and are collapsed to the smallest
``reading_id`` by a group-by that pre-aggregates on the map side, so even a
huge group of copies never travels to one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.time import local_to_utc
from thermocline.operators.joins import join_per_key

READING_COLUMNS = ["deployment_id", "row_no", "reading_id", "datetime_utc", "temp_c_raw"]
# Readings are sliced into ordered parts of this many row numbers.
ROWS_PER_SLICE = 1 << 20
SLICE_COLUMN = "row_slice"
# Limits that a deployment can have of its own.
OWN_LIMITS = ["max_water_c", "max_cooling_c"]


def row_slice() -> Column:
    """The ordered slice of a deployment a row number falls in."""
    return F.floor(F.col("row_no") / F.lit(ROWS_PER_SLICE)).cast("long")


def reading_problem(local_time: Column, temp_c: Column) -> Column:
    """Why a logger row is unusable (NULL when it is complete)."""
    return (
        F.when(local_time.isNull(), F.lit("missing_time"))
        .when(temp_c.isNull(), F.lit("missing_value"))
        .when(F.isnan(temp_c), F.lit("nan_value"))
    )


def is_complete(local_time: Column, temp_c: Column) -> Column:
    """A row with a time and a value that is neither NULL nor NaN.

    Written as plain NULL tests so the scan can push them down.
    """
    return local_time.isNotNull() & temp_c.isNotNull() & ~F.isnan(temp_c)


def collapse_repeats(rows: DataFrame, keys: list[str], id_col: str, values: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the smallest ``id_col``."""
    best = F.min(F.struct(F.col(id_col), *[F.col(v) for v in values])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_best.{id_col}").alias(id_col), *[F.col(f"_best.{v}").alias(v) for v in values]
    )


def clean_readings(
    logger_readings: DataFrame, deployments: DataFrame, key_bound: int | None = None
) -> DataFrame:
    """Complete readings of known deployments, one per row number, in UTC.

    Adds the deployment's ``platform_id``, ``cal_run_id`` and
    ``sampling_interval_ms`` (and its own limits, if the table has any) so later
    steps need no second lookup, and the
    row's ordered slice ``row_slice``. Rows are hash-partitioned once by
    ``(deployment_id, row_slice)``: repeats collapse inside that partitioning
    and the ordered passes over slices reuse it, so the readings are shuffled
    once for all of them.
    """
    complete = (
        logger_readings.filter(is_complete(F.col("local_time"), F.col("temp_c")))
        .withColumn(SLICE_COLUMN, row_slice())
        .repartition("deployment_id", SLICE_COLUMN)
    )
    unique = collapse_repeats(
        complete, ["deployment_id", SLICE_COLUMN, "row_no"], "reading_id", ["local_time", "temp_c"]
    )
    own = [name for name in OWN_LIMITS if name in deployments.columns]
    dep = deployments.select(
        "deployment_id", "utc_offset_hours", "platform_id", "cal_run_id", "sampling_interval_ms", *own
    )
    return join_per_key(unique, dep, "deployment_id", "inner", key_bound).select(
        "deployment_id",
        "row_no",
        SLICE_COLUMN,
        "reading_id",
        local_to_utc(F.col("local_time"), F.col("utc_offset_hours")).alias("datetime_utc"),
        F.col("temp_c").alias("temp_c_raw"),
        "platform_id",
        "cal_run_id",
        "sampling_interval_ms",
        *own,
    )


def quarantined_readings(logger_readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Rows held back from the readings table, each with its reason."""
    known = deployments.select("deployment_id", F.lit(True).alias("_known"))
    reason = F.coalesce(
        reading_problem(F.col("local_time"), F.col("temp_c")),
        F.when(F.col("_known").isNull(), F.lit("unknown_deployment")),
    )
    return (
        logger_readings.join(known, "deployment_id", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("_known")
    )
