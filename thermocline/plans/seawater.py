"""What the loggers measured in the sea itself, without their time on deck."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.time import hour_of
from thermocline.operators import calibration as cal
from thermocline.operators.series import recovery_states
from thermocline.operators.tides import FITTED, TIDE_HOURS, fit_cycles
from thermocline.plans.fleet import Fleet
from thermocline.session import write_once

# Hours with readings that a series needs before cycles are fitted.
LEAST_HOURS = 48
# Response lag in minutes of loggers without a measured one.
USUAL_LAG_MIN = 5


def _states(fleet: Fleet) -> DataFrame:
    limits = [fleet.setting(name, fleet.readings) for name in ("max_water_c", "max_cooling_c")]
    return recovery_states(fleet.readings, fleet.deployment_bound, *limits)


def logger_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each logger left the water again, and how far its deck readings shift the mean temperature."""
    states = _states(Fleet(spark, tables_dir))
    wet, deck = F.col("deployment_state") == "in_water", F.col("on_deck")
    per_logger = states.groupBy("deployment_id").agg(
        F.min(F.when(deck, F.struct("row_no", "datetime_utc"))).alias("first"),
        F.count(F.when(wet & ~deck, 1)).alias("n_sea"),
        F.count(F.when(deck, 1)).alias("n_deck"),
        F.avg(F.when(wet, F.col("temp_c_raw"))).alias("all_c"),
        F.avg(F.when(wet & ~deck, F.col("temp_c_raw"))).alias("sea_c"),
    )
    shift = F.when(F.col("n_deck") == 0, F.col("sea_c") * 0.0).otherwise(F.col("all_c") - F.col("sea_c"))
    return per_logger.select(
        "deployment_id", F.col("first.datetime_utc").alias("recovered_utc"), "n_sea", "n_deck", shift.alias("mean_shift_c")
    )


def tidal_temperature_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tide and daily cycle in each deployment's sea temperature, and how much of the tide slow loggers hide."""
    fleet = Fleet(spark, tables_dir)
    sea = _states(fleet).where((F.col("deployment_state") == "in_water") & ~F.col("on_deck"))
    sea = write_once(sea.select("deployment_id", "datetime_utc", "temp_c_raw"), "sea-readings")
    hours = sea.groupBy("deployment_id", hour_of("datetime_utc").alias("hour")).agg(F.count("*").alias("n"))
    covered = hours.groupBy("deployment_id").agg(F.sum("n").alias("n_readings"), F.count("*").alias("n_hours"))
    covered = covered.where(F.col("n_hours") >= LEAST_HOURS)
    fits = fit_cycles(sea.join(covered, "deployment_id", "left_semi"), "deployment_id", "datetime_utc", "temp_c_raw")
    lags = cal.thermal_lag(fleet.equilibrated).select("cal_run_id", "lag_min")
    lags = fleet.tables.deployments.select("deployment_id", "cal_run_id").join(lags, "cal_run_id", "left")
    lag = F.coalesce("lag_min", F.lit(USUAL_LAG_MIN)) * F.lit(2 * math.pi / (TIDE_HOURS * 60))
    return (
        covered.join(fits, "deployment_id")
        .join(lags, "deployment_id", "left")
        .select(
            "deployment_id",
            "n_readings",
            *FITTED,
            (F.col("tide_amplitude_c") * (1 - 1 / F.sqrt(1 + lag * lag))).alias("response_error_c"),
        )
    )
