"""How published positions move once late telemetry has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.functions.geo import haversine_km
from thermocline.operators.asof import asof_neighbours, interpolate_linear
from thermocline.operators.position import SLICE_SECONDS
from thermocline.plans.fleet import Fleet
from thermocline.session import write_once

PLACE = ["latitude_deg", "longitude_deg"]
FIX = ["datetime_utc", "message_id", *PLACE]
# Shortest distance that counts as a move.
MOVED_KM = 0.001


def known_by_day(fixes: DataFrame, days: DataFrame) -> DataFrame:
    """For each platform and day, the fixes known at its end that its readings can lie between.

    These are the known fixes of the day itself, the last known one before it and, for fixes
    that arrived ahead of their stated time, the first known one after it. ``days`` are the
    days with readings.
    """
    keys = ["platform_id", "day"]
    dated = fixes.select("platform_id", *FIX, F.to_date("datetime_utc").alias("of"), F.to_date("received_utc").alias("seen"))
    own = dated.where("seen <= of").withColumnRenamed("of", "day").drop("seen")
    # From this day on a fix is both known and past; the latest of them all carries on.
    past = dated.withColumn("day", F.greatest("seen", F.date_add("of", 1)))
    past = past.groupBy(*keys).agg(F.max(F.struct(*FIX)).alias("fix"))
    so_far = Window.partitionBy("platform_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = past.join(days, keys, "full").select(*keys, F.max("fix").over(so_far).alias("fix"))
    ahead = dated.where("seen < of").join(days, "platform_id").where("day >= seen and day < of")
    after = ahead.groupBy(*keys).agg(F.min(F.struct(*FIX)).alias("fix"))
    carried = before.join(days, keys, "left_semi").unionByName(after).where("fix is not null").select(*keys, "fix.*")
    return own.join(days, keys, "left_semi").unionByName(carried)


def _placed(readings: DataFrame, fixes: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add the interpolated, unrounded position from ``fixes`` under names with ``prefix``."""
    looked = asof_neighbours(
        readings, fixes.select(*keys, *FIX), keys, "datetime_utc", "datetime_utc", "message_id", PLACE, SLICE_SECONDS, "_b", "_a"
    )
    t = F.unix_micros("datetime_utc")
    return looked.withColumns({prefix + name: interpolate_linear(t, "_b", "_a", name) for name in PLACE}).drop("_b", "_a")


def late_fix_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployment and day: readings whose position came, went or moved after the end of the day."""
    fleet = Fleet(spark, tables_dir)
    wet = fleet.states.where("deployment_state = 'in_water'")
    wet = write_once(
        wet.select("deployment_id", "row_no", "platform_id", "datetime_utc", F.to_date("datetime_utc").alias("day")), "sea-readings"
    )
    days = wet.select("platform_id", "day").distinct()
    first = _placed(wet, known_by_day(fleet.fixes, days), ["platform_id", "day"], "first_")
    both = _placed(first, fleet.fixes, ["platform_id"], "final_")
    had, has = (F.col(f"{p}_latitude_deg").isNotNull() & F.col(f"{p}_longitude_deg").isNotNull() for p in ("first", "final"))
    shift = haversine_km(*[F.col(f"{p}_{name}") for p in ("first", "final") for name in PLACE])
    moved = F.when(had & has & (shift >= MOVED_KM), shift)
    return both.groupBy("deployment_id", "day").agg(
        F.count("*").alias("n_readings"),
        F.count(F.when(~had & has, 1)).alias("n_gained"),
        F.count(F.when(had & ~has, 1)).alias("n_lost"),
        F.count(moved).alias("n_moved"),
        F.coalesce(F.max(moved), F.lit(0.0)).alias("max_shift_km"),
    )
