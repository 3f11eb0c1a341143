"""When stations were left alone by the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.time import day_of, span_hours
from thermocline.operators.joins import count_bound, join_per_key
from thermocline.operators.ordered import prefix_max
from thermocline.operators.sites import site_hits
from thermocline.operators.visits import merge_runs, on_site_runs
from thermocline.plans.fleet import Fleet
from thermocline.session import materialize


def unattended(visits: DataFrame, periods: DataFrame, period_bound: int | None = None) -> DataFrame:
    """Stretches of each period that no visit covers.

    ``visits`` has (period_id, t_start, t_end), which may overlap; ``periods`` has
    (period_id, site_code, start, until).
    """
    visits = join_per_key(visits, periods.select("period_id", "until"), "period_id", "inner", period_bound)
    visits = visits.withColumn("t_end", F.least("t_end", "until"))
    day = F.unix_date(day_of("t_start")).cast("long")
    covered = prefix_max(visits, ["period_id"], ["t_start", "t_end"], day, F.col("t_end"), "covered")
    before = covered.select("period_id", F.col("covered").alias("gap_start_utc"), F.col("t_start").alias("gap_end_utc"))
    last = visits.groupBy("period_id").agg(F.max("t_end").alias("gap_start_utc"))
    after = periods.join(last, "period_id", "left").select("period_id", "gap_start_utc", F.col("until").alias("gap_end_utc"))
    gaps = join_per_key(before.unionByName(after), periods, "period_id", "inner", period_bound)
    start = F.coalesce("gap_start_utc", "start")
    return gaps.filter(F.col("gap_end_utc") > start).select(
        "period_id",
        "site_code",
        start.alias("gap_start_utc"),
        "gap_end_utc",
        span_hours(start, "gap_end_utc").alias("hours"),
    )


def station_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and period at one place, when no platform visited it."""
    fleet = Fleet(spark, tables_dir)
    stations = fleet.tables.read("site_periods")
    last_fix = fleet.fixes.agg(F.unix_micros(F.max("datetime_utc"))).first()[0]
    until = F.coalesce("valid_to_utc", F.timestamp_micros(F.lit(last_fix).cast("long")))
    periods = stations.select("period_id", "site_code", F.col("valid_from_utc").alias("start"), until.alias("until"))
    periods = periods.filter("until > start")
    bound = count_bound(stations)

    # A period is visited like a site of its own that exists only for that time.
    places = stations.select(F.col("period_id").alias("site_code"), "lat_deg", "lon_deg", "radius_km")
    valid = stations.select(F.col("period_id").alias("site_code"), "valid_from_utc", "valid_to_utc")
    hits = join_per_key(site_hits(fleet.fixes, places), valid, "site_code", "inner", bound)
    hits = hits.filter(
        (F.col("datetime_utc") >= F.col("valid_from_utc"))
        & (F.col("valid_to_utc").isNull() | (F.col("datetime_utc") < F.col("valid_to_utc")))
    )
    visits = merge_runs(on_site_runs(fleet.ordered_fixes, hits), fleet.settings.merge_gap_minutes)
    visits = materialize(visits.select(F.col("site_code").alias("period_id"), "t_start", "t_end"))
    return unattended(visits, periods, bound)
