"""Telemetry jobs: clean fixes, site visits and the platform reports drawn
from them. Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.geo import haversine_km
from thermocline.functions.time import day_of, midpoint, span_minutes, span_seconds
from thermocline.operators.joins import interval_left_join
from thermocline.operators.ordered import bounded_window, number_rows
from thermocline.operators.revisions import visit_versions
from thermocline.operators.sites import nearest_sites, with_first_flag
from thermocline.operators.visits import FIX_ORDER, PLATFORM_KEYS, fix_day
from thermocline.plans.fleet import Fleet
from thermocline.sources.telemetry import FIX_COLUMNS, with_fix_checks
from thermocline.sources.telemetry import rejected_fixes as dropped

LATE_AFTER_S = 3600.0
OUTAGE_MINUTES = 30.0


def ingest_position_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept message: parsed UTC time, non-zero coordinates."""
    return Fleet(spark, tables_dir).fixes.select(*FIX_COLUMNS)


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged visits of each platform to each site."""
    return Fleet(spark, tables_dir).visits


def visit_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every merged visit, with the time during which it was the known one."""
    fleet = Fleet(spark, tables_dir)
    return visit_versions(fleet.fixes, fleet.hits, fleet.settings.merge_gap_minutes)


def on_site_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmerged runs of consecutive on-site fixes per platform and site."""
    return Fleet(spark, tables_dir).runs.select(
        "platform_id", "site_code", "t_start", "t_end", "n_fixes"
    )


def geofence_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fix within a site's radius, with its distance to the centre."""
    return Fleet(spark, tables_dir).hits.select(
        "message_id", "platform_id", "site_code", "datetime_utc", "distance_km"
    )


def visit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged visits in start order with duration, midpoint and first-visit flag."""
    visits = with_first_flag(Fleet(spark, tables_dir).visits)
    numbered = number_rows(
        visits,
        PLATFORM_KEYS,
        ["t_start", "site_code"],
        F.unix_date(day_of("t_start")).cast("long"),
        pos="_pos",
    )
    return numbered.select(
        "platform_id",
        (F.col("_pos") + 1).cast("int").alias("visit_no"),
        "site_code",
        "t_start",
        "t_end",
        "hours",
        midpoint("t_start", "t_end").alias("midpoint_utc"),
        "first_at_site",
    )


def nearest_site_per_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located fix: nearest site, its distance and whether it is on it."""
    fleet = Fleet(spark, tables_dir)
    return nearest_sites(fleet.fixes, fleet.tables.sites).select(
        "message_id",
        "platform_id",
        F.col("_best.site_code").alias("nearest_site"),
        F.col("_best.d").alias("distance_km"),
        (F.col("_best.d") <= F.col("_best.radius_km")).alias("on_site"),
    )


def platform_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance travelled per platform and UTC day of the step's end."""
    fixes = Fleet(spark, tables_dir).fixes.filter(
        F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()
    )
    stepped = bounded_window(
        fixes.select("platform_id", "message_id", "datetime_utc", "latitude_deg", "longitude_deg"),
        PLATFORM_KEYS,
        FIX_ORDER,
        fix_day(),
        [
            {
                "_lat0": lambda w: F.lag("latitude_deg", 1).over(w),
                "_lon0": lambda w: F.lag("longitude_deg", 1).over(w),
            }
        ],
        reach=1,
    )
    step = haversine_km("_lat0", "_lon0", "latitude_deg", "longitude_deg")
    return (
        stepped.filter(F.col("_lat0").isNotNull())
        .groupBy("platform_id", day_of("datetime_utc").alias("day"))
        .agg(F.sum(step).alias("km"), F.count(F.lit(1)).alias("n_steps"))
    )


def fix_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and UTC day of fix time: fixes, worst latency, late fixes."""
    fixes = Fleet(spark, tables_dir).fixes
    latency = span_seconds("datetime_utc", "received_utc")
    return fixes.groupBy("platform_id", day_of("datetime_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.max(latency).alias("max_latency_s"),
        F.count(F.when(latency > LATE_AFTER_S, 1)).cast("long").alias("n_late"),
    )


def telemetry_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages longer than 30 minutes between consecutive fixes of a platform."""
    fixes = Fleet(spark, tables_dir).fixes.select("platform_id", "message_id", "datetime_utc")
    nxt = bounded_window(
        fixes,
        PLATFORM_KEYS,
        FIX_ORDER,
        fix_day(),
        [{"_next": lambda w: F.lead("datetime_utc", 1).over(w)}],
        reach=1,
    )
    gap = span_minutes("datetime_utc", "_next")
    return nxt.filter(F.col("_next").isNotNull() & (gap > OUTAGE_MINUTES)).select(
        "platform_id",
        F.col("datetime_utc").alias("gap_start_utc"),
        F.col("_next").alias("gap_end_utc"),
        gap.alias("gap_min"),
    )


def telemetry_qc_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform: rows, repeated deliveries and why distinct messages were dropped."""
    raw = Fleet(spark, tables_dir).tables.position_fixes
    per_message = raw.groupBy("platform_id", "message_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("timestamp_text").alias("timestamp_text"),
        F.first("lat_deg").alias("lat_deg"),
        F.first("lon_deg").alias("lon_deg"),
    )
    checked = with_fix_checks(per_message)
    ok_time = F.col("datetime_utc").isNotNull()
    null_pos = F.col("lat_deg").isNull() | F.col("lon_deg").isNull()

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1)).cast("long")

    return checked.groupBy("platform_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        n(~ok_time).alias("n_bad_time"),
        n(ok_time & (F.col("reason") == "zero_position")).alias("n_zero"),
        n(F.col("reason").isNull() & null_pos).alias("n_null_position"),
        n(F.col("reason").isNull()).alias("n_kept"),
    )


def _readings_with_visits(fleet: Fleet) -> DataFrame:
    # Visits are matched by time, so the readings need no positions.
    processed = fleet.calibrated(fleet.states).select(
        "deployment_id",
        "row_no",
        "datetime_utc",
        "temp_c_calibrated",
        "deployment_state",
        "platform_id",
    )
    visits = fleet.visits.select(
        "platform_id", "site_code", F.col("t_start").alias("visit_start_utc"), "t_end"
    )
    return interval_left_join(
        processed, visits, ["platform_id"], "datetime_utc", "visit_start_utc", "t_end"
    )


def readings_with_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each processed reading with the visit of its platform containing it."""
    return _readings_with_visits(Fleet(spark, tables_dir)).select(
        "deployment_id",
        "row_no",
        "datetime_utc",
        "temp_c_calibrated",
        "site_code",
        "visit_start_utc",
    )


def site_temperature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site visit and logger: in-water calibrated temperature statistics."""
    labelled = _readings_with_visits(Fleet(spark, tables_dir)).filter(
        F.col("site_code").isNotNull()
        & (F.col("deployment_state") == "in_water")
        & F.col("temp_c_calibrated").isNotNull()
    )
    return labelled.groupBy("site_code", "platform_id", "visit_start_utc", "deployment_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temp_c_calibrated").alias("mean_c"),
        F.min("temp_c_calibrated").alias("min_c"),
        F.max("temp_c_calibrated").alias("max_c"),
    )


def approx_site_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC month: exact hits and approximate distinct platforms.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per group, merged
    map-side, so the count never gathers a group's platform ids in one place.
    """
    hits = Fleet(spark, tables_dir).hits
    month = F.trunc(day_of("datetime_utc"), "month")
    return hits.groupBy("site_code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.approx_count_distinct("platform_id", 0.01).alias("n_platforms"),
    )


def rejected_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct telemetry messages dropped by cleaning, with the reason."""
    return dropped(Fleet(spark, tables_dir).tables.position_fixes).select(
        "message_id", "platform_id", "timestamp_text", "lat_deg", "lon_deg", "reason"
    )
