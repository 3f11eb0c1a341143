"""Round trips of the file exports, approximate jobs within their error bounds,
and incremental processing equal to a full rebuild."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from thermocline.plans import deployments, summaries, telemetry
from thermocline.plans.fleet import Fleet


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_approx_quantiles_within_rank_bounds(spark, small_tables_dir):
    approx = summaries.approx_track_temperature_limits(spark, small_tables_dir).collect()
    points = summaries.track_points(Fleet(spark, small_tables_dir)).toPandas()
    for r in approx:
        values = np.sort(points[points.deployment_id == r.deployment_id].temp_c_calibrated.to_numpy())
        assert r.n == len(values)
        for p, got in ((0.02, r.q02), (0.98, r.q98)):
            lo = np.quantile(values, max(0.0, p - 0.005))
            hi = np.quantile(values, min(1.0, p + 0.005))
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_approx_fleet_quantiles_within_rank_bounds(spark, small_tables_dir):
    approx = summaries.approx_fleet_temperature_quantiles(spark, small_tables_dir).collect()
    rows = deployments.process_deployments(spark, small_tables_dir).filter(
        F.col("deployment_state") == "in_water"
    )
    values = rows.select(F.to_date("datetime_utc").alias("day"), "temp_c_raw").toPandas()
    assert approx
    for r in approx:
        day = np.sort(values[values.day == r.day].temp_c_raw.to_numpy())
        assert r.n_readings == len(day)
        for p, got in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            lo = np.quantile(day, max(0.0, p - 0.01))
            hi = np.quantile(day, min(1.0, p + 0.01))
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_approx_site_platform_counts_close_to_exact(spark, small_tables_dir):
    approx = telemetry.approx_site_platform_counts(spark, small_tables_dir)
    hits = telemetry.geofence_hits(spark, small_tables_dir)
    exact = hits.groupBy("site_code", F.trunc(F.to_date("datetime_utc"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("exact_hits"), F.countDistinct("platform_id").alias("exact")
    )
    joined = approx.join(exact, ["site_code", "month"], "full").collect()
    assert joined
    for r in joined:
        assert r.n_hits is not None and r.n_hits == r.exact_hits
        assert abs(r.n_platforms - r.exact) <= 0.05 * r.exact
