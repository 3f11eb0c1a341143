"""Small cases worked out by hand, with literal expected values, and searches
over catalogues and clusters too large for the simple way."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from thermocline.operators import calibration
from thermocline.operators.discovery import CELLS_PER_TURN, cluster_cells
from thermocline.operators.position import interpolate_positions
from thermocline.operators.series import deployment_states
from thermocline.operators.sites import nearest_sites, site_hits
from thermocline.operators.visits import merge_runs, on_site_runs, ordered_fixes
from thermocline.sources.reference import accepted_samples
from thermocline.sources.telemetry import clean_fixes

T0 = datetime(2024, 3, 1)
SITE_SCHEMA = "site_code string, site_name string, lat_deg double, lon_deg double, radius_km double"


def at(minute: float) -> datetime:
    return T0 + timedelta(minutes=minute)


def test_calibration_of_seven_minutes(spark):
    logger = [14.0, 10.0, 10.5, 99.0, 11.0, 10.0, 9.0]
    tank = spark.createDataFrame(
        [(1, 5, i, at(i), v) for i, v in enumerate(logger)],
        "cal_run_id long, session_id long, row_no long, datetime_utc timestamp, logger_c double",
    )
    samples = [(0, 10.0, 1), (1, 10.0, 1), (1.5, 10.5, 2), (2, 11.0, 1), (2.5, 50.0, 4), (3, 11.0, 3),
               (4, 12.0, 1), (5, 10.25, 1), (6, 9.0, 1)]
    raw = spark.createDataFrame(
        [(i, 5, at(m).strftime("%Y-%m-%dT%H:%M:%S.000Z"), str(v), str(q)) for i, (m, v, q) in enumerate(samples)],
        "sample_id long, session_id long, time_text string, temp_text string, flag_text string",
    )
    pairs = calibration.calibration_pairs(tank, calibration.reference_minute_means(accepted_samples(raw)))
    got = [(r.diff_c, r.phase) for r in pairs.orderBy("pair_no").collect()]
    assert got == [(-4.0, "cooling"), (0.25, "heating"), (0.5, "cooling"), (1.0, "cooling"), (0.25, "heating"),
                   (0.0, "cooling")]
    runs = spark.createDataFrame([(1,)], "cal_run_id long")
    row = calibration.calibration_offsets(runs, pairs, skip=1).first()
    assert (row.n_pairs, row.n_equilibrated, row.offset_mean_c, row.offset_median_c) == (6, 4, 0.5, 0.375)
    assert row.offset_std_c == pytest.approx(0.353553, abs=1e-6)


def test_immersion_waits_for_cooling_and_never_reverts(spark):
    series = {
        1: [21, 19, 16, 12, 11, 11, 11, 11, 11, 11, 20, 11],  # a late spike does not revert it
        2: [16, 14, 12, 10],  # the first row has no slope
        3: [18, 18, 18],  # never immersed
        4: [18, 10, 12, 16, 20],  # warming does not count
    }
    rows = [(k, i, 0, float(v)) for k, values in series.items() for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "deployment_id long, row_no long, row_slice long, temp_c_raw double")
    states = deployment_states(readings).filter("deployment_state = 'pre_water'")
    got = {r[0]: r[1] for r in states.groupBy("deployment_id").count().collect()}
    assert got == {1: 7, 3: 3, 4: 1}


def test_positions_between_exact_missing_and_outside_fixes(spark):
    fixes = [(1, 48.0), (3, 0.0), (5, 48.4), (7, None), (9, 48.8)]
    raw = spark.createDataFrame(
        [(i, 1, at(m).strftime("%d/%m/%Y %H:%M:%S"), lat, -127.0, at(m)) for i, (m, lat) in enumerate(fixes)],
        "message_id long, platform_id long, timestamp_text string, lat_deg double, lon_deg double, received_utc timestamp",
    )
    readings = spark.createDataFrame(
        [(1, m, at(m)) for m in (0, 1, 2, 5, 6, 9, 10)], "platform_id long, row_no long, datetime_utc timestamp"
    )
    got = interpolate_positions(readings, clean_fixes(raw)).orderBy("row_no").collect()
    assert [r.latitude_deg for r in got] == [None, 48.0, 48.1, 48.4, None, 48.8, None]


def test_visits_merge_over_thirty_minutes_but_not_more(spark):
    track = [(0, 48.0), (5, 48.0), (10, 49.0), (40, 48.0), (45, 49.0), (76, 48.0), (80, 49.0), (200, 48.0)]
    fixes = spark.createDataFrame(
        [(i, 1, at(m), lat, -127.0) for i, (m, lat) in enumerate(track)],
        "message_id long, platform_id long, datetime_utc timestamp, latitude_deg double, longitude_deg double",
    )
    sites = spark.createDataFrame([("S", "Site", 48.0, -127.0, 6.0)], SITE_SCHEMA)
    runs = on_site_runs(ordered_fixes(fixes), site_hits(fixes, sites))
    assert sorted((r.t_start, r.t_end) for r in runs.collect()) == [(at(0), at(10)), (at(40), at(45)), (at(76), at(80))]
    visits = merge_runs(runs)
    assert sorted((r.t_start, r.t_end) for r in visits.collect()) == [(at(0), at(45)), (at(76), at(80))]


def test_nearest_of_six_thousand_sites(spark):
    rng = np.random.default_rng(2)
    lat, lon = rng.uniform(-60, 85, 6000), rng.uniform(-180, 180, 6000)
    places = np.column_stack([rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60)])
    places[:3] = [(90.0, 10.0), (-90.0, 0.0), (10.0, 180.0)]
    sites = spark.createDataFrame(
        [(f"S{i:04d}", "", float(a), float(b), 5.0) for i, (a, b) in enumerate(zip(lat, lon))], SITE_SCHEMA
    )
    fixes = spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(places)] + [(99, None, 1.0)],
        "message_id long, latitude_deg double, longitude_deg double",
    )
    got = {r.message_id: r._best for r in nearest_sites(fixes, sites).collect()}
    assert len(got) == len(places)
    a1, b1 = np.radians(lat), np.radians(lon)
    for i, (a, b) in enumerate(np.radians(places)):
        part = np.sin((a1 - a) / 2) ** 2 + np.cos(a) * np.cos(a1) * np.sin((b1 - b) / 2) ** 2
        km = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(part, 0, 1)))
        assert math.isclose(got[i].d, km.min(), rel_tol=1e-9, abs_tol=1e-6)
        assert got[i].site_code == f"S{km.argmin():04d}" or abs(a) == math.pi / 2


def test_a_chain_of_five_hundred_cells_is_one_cluster(spark):
    chain = [(100 + k, 200 + k) for k in range(500)] + [(3000, 3000)]
    cells = spark.createDataFrame(
        [(a * CELLS_PER_TURN + b, a, b) for a, b in chain], "cell_id long, lat_i long, lon_i long"
    )
    sizes = cluster_cells(cells, 0.05).groupBy("label").count().collect()
    assert sorted(r["count"] for r in sizes) == [1, 500]
