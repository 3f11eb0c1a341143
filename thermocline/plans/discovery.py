"""Exploratory jobs: candidate stations and unusual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.operators.anomaly import anomaly_scores
from thermocline.operators.discovery import loiter_clusters
from thermocline.plans.fleet import Fleet
from thermocline.session import write_once


def loiter_site_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of slow-moving fixes, with stays, returns and the nearest known site.

    Clusters far from every catalogue site (``known_site`` false) that
    platforms return to are candidates for the site list.
    """
    fleet = Fleet(spark, tables_dir)
    return loiter_clusters(fleet.fixes, fleet.ordered_fixes, fleet.tables.sites)


def reading_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-water readings scored against their deployment's robust temperature model."""
    full = Fleet(spark, tables_dir).processed_full
    in_water = full.filter(F.col("deployment_state") == "in_water").select(
        "deployment_id", "row_no", "datetime_utc", "temp_c_raw", "temp_c_calibrated", "smoothed_c"
    )
    return anomaly_scores(write_once(in_water, "in-water-readings")).select(
        "deployment_id",
        "row_no",
        "datetime_utc",
        "temp_c_raw",
        "temp_c_calibrated",
        "day_median",
        "day_mad",
        "level_score",
        "spike_c",
        "spike_score",
        "anomaly_score",
        "is_anomaly",
    )
