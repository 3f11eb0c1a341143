"""Operators against brute-force results on small inputs built here.

Slice widths are set tiny so every series spans many slices and the
slice-edge paths of the ordered operators are exercised.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from thermocline.functions.geo import haversine_km
from thermocline.operators.anomaly import anomaly_scores
from thermocline.operators.asof import asof_neighbours, interpolate_linear
from thermocline.operators.joins import interval_left_join
from thermocline.operators.ordered import bounded_window, number_rows, prefix_max, prefix_sum
from thermocline.operators.quantiles import exact_quantiles
from thermocline.operators.sites import nearest_sites, site_hits
from thermocline.operators.visits import merge_runs

T0 = datetime(2024, 3, 1)


def _series(spark, n_keys=3, n=40, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        # Key 0 holds most rows, as a hot series would; gaps in the order column.
        size = n * 4 if k == 0 else n
        pos = 0
        for _ in range(size):
            pos += rnd.choice([1, 1, 2, 5])
            value = None if rnd.random() < 0.05 else round(rnd.uniform(-5, 25), 3)
            rows.append((k, pos, value))
    return spark.createDataFrame(rows, "key long, pos long, v double")


def _pdf(df):
    return df.toPandas().sort_values(["key", "pos"]).reset_index(drop=True)


def test_number_rows_and_prefix_sum_match_pandas(spark):
    df = _series(spark)
    bucket = F.floor(F.col("pos") / F.lit(7))
    out = number_rows(df, ["key"], ["pos"], bucket, pos="rank", total="n")
    out = prefix_sum(out, ["key"], ["pos"], bucket, F.coalesce(F.col("v"), F.lit(0.0)).cast("long"), "run")
    got = _pdf(out)
    want = _pdf(df)
    want["rank"] = want.groupby("key").cumcount()
    want["n"] = want.groupby("key")["pos"].transform("size")
    want["run"] = want["v"].fillna(0).astype("int64").groupby(want["key"]).cumsum()
    assert got["rank"].tolist() == want["rank"].tolist()
    assert got["n"].tolist() == want["n"].tolist()
    assert got["run"].tolist() == want["run"].tolist()


def test_prefix_max_excludes_current_row(spark):
    df = _series(spark)
    out = _pdf(prefix_max(df, ["key"], ["pos"], F.floor(F.col("pos") / F.lit(5)), F.col("v"), "m"))
    want = _pdf(df)
    want["m"] = want.groupby("key")["v"].transform(lambda s: s.shift(1).expanding().max())
    for a, b in zip(out["m"], want["m"]):
        assert (pd.isna(a) and pd.isna(b)) or a == b


def test_bounded_window_matches_whole_series_window(spark):
    df = _series(spark)
    stages = [
        {"sm": lambda w: F.avg("v").over(w.rowsBetween(-2, 2))},
        {"sl": lambda w: F.col("sm") - F.lag("sm", 1).over(w)},
    ]
    got = _pdf(bounded_window(df, ["key"], ["pos"], F.floor(F.col("pos") / F.lit(6)), stages, reach=3))
    w = Window.partitionBy("key").orderBy("pos")
    want = _pdf(
        df.withColumn("sm", F.avg("v").over(w.rowsBetween(-2, 2))).withColumn(
            "sl", F.col("sm") - F.lag("sm", 1).over(w)
        )
    )
    assert len(got) == len(want)
    for c in ("sm", "sl"):
        for a, b in zip(got[c], want[c]):
            assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, abs_tol=1e-12)


@pytest.mark.parametrize("width", [0.5, 7.0])
def test_exact_quantiles_match_numpy(spark, width):
    df = _series(spark)
    got = exact_quantiles(df, ["key"], "v", [0.0, 0.02, 0.5, 0.98, 1.0], width, count="n")
    got = got.toPandas().set_index("key").sort_index()
    pdf = df.toPandas().dropna()
    for key, group in pdf.groupby("key"):
        values = group["v"].to_numpy()
        assert got.loc[key, "n"] == len(values)
        for p in (0.0, 0.02, 0.5, 0.98, 1.0):
            name = "q_" + str(p).replace(".", "_")
            assert math.isclose(got.loc[key, name], np.quantile(values, p), abs_tol=1e-9)


def test_asof_interpolation_matches_brute_force(spark):
    rnd = random.Random(3)
    fixes, reads = [], []
    for plat in (1, 2):
        t = T0
        for i in range(30):
            t += timedelta(minutes=rnd.choice([5, 5, 40, 130]))
            lat = None if rnd.random() < 0.1 else round(rnd.uniform(50, 53), 5)
            fixes.append((plat, 1000 * plat + i, t, lat))
        # Two fixes at one time: the larger message id is the later one.
        fixes.append((plat, 1000 * plat + 99, t, 51.0))
        for j in range(80):
            reads.append((plat, j, T0 + timedelta(minutes=rnd.randint(-30, 30 * 60))))
    fx = spark.createDataFrame(fixes, "platform_id long, message_id long, t timestamp, lat double")
    rd = spark.createDataFrame(reads, "platform_id long, r long, t timestamp")
    looked = asof_neighbours(rd, fx, ["platform_id"], "t", "t", "message_id", ["lat"], bucket_seconds=1800)
    got = looked.select(
        "platform_id", "r", interpolate_linear(F.unix_micros("t"), "before", "after", "lat").alias("lat")
    ).toPandas()
    got = {(a, b): c for a, b, c in got.itertuples(index=False)}
    fp = pd.DataFrame(fixes, columns=["platform_id", "message_id", "t", "lat"])
    for plat, r, t in reads:
        f = fp[fp.platform_id == plat].sort_values(["t", "message_id"])
        before = f[f.t <= t].tail(1)
        after = f[f.t >= t].head(1)
        if before.empty or after.empty:
            want = None
        elif before.t.iloc[0] == t:
            want = before.lat.iloc[0]
        else:
            t0, t1 = before.t.iloc[0], after.t.iloc[0]
            y0, y1 = before.lat.iloc[0], after.lat.iloc[0]
            want = y0 + (y1 - y0) * ((t - t0) / (t1 - t0))
        have = got[(plat, r)]
        if want is None or pd.isna(want):
            assert have is None or pd.isna(have)
        else:
            assert math.isclose(have, want, abs_tol=1e-9)


SITES = [
    ("A", "Alpha", 52.0, -138.0, 6.0),
    ("B", "Beta  two", 52.05, -138.05, 9.5),  # overlaps A
    ("C", "Øst", 51.5, -139.0, 3.0),
]


def _sites(spark):
    return spark.createDataFrame(
        SITES, "site_code string, site_name string, lat_deg double, lon_deg double, radius_km double"
    )


def _fixes(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        lat = rnd.uniform(51.3, 52.3)
        lon = rnd.uniform(-139.2, -137.8)
        if i % 50 == 0:
            lat = None
        rows.append((i, 1 + i % 3, T0 + timedelta(minutes=5 * i), lat, lon))
    return spark.createDataFrame(
        rows, "message_id long, platform_id long, datetime_utc timestamp, latitude_deg double, longitude_deg double"
    )


@pytest.mark.parametrize("n_sites", [5, 6_000])
def test_geofence_matches_brute_force(spark, n_sites):
    rng = np.random.default_rng(n_sites)
    # Both poles, the date line, and a circle around half the Earth.
    sites = [("P", 90.0, 0.0, 300.0), ("Q", -89.9, 10.0, 40.0), ("D", 10.0, 179.95, 60.0), ("E", 0.0, -180.0, 5.0), ("H", 40.0, 5.0, 9000.0)]
    for k in range(n_sites - len(sites)):
        sites.append((f"S{k}", *map(float, (rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(1, 80)))))
    near = [(sites[k % len(sites)][1], sites[k % len(sites)][2]) for k in range(400)]
    places = [(max(-90.0, min(90.0, a + rng.normal(0, 0.5))), (b + rng.normal(0, 0.8) + 180) % 360 - 180) for a, b in near]
    places += [(90.0, 77.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (10.0, 180.0)]
    fixes = [(k, float(a), float(b)) for k, (a, b) in enumerate(places)] + [(-1, None, 0.0), (-2, 0.0, None)]
    hits = site_hits(
        spark.createDataFrame(fixes, "message_id long, latitude_deg double, longitude_deg double"),
        spark.createDataFrame(sites, "site_code string, lat_deg double, lon_deg double, radius_km double"),
    )
    assert "NestedLoop" not in hits._jdf.queryExecution().executedPlan().toString()
    lat, lon = np.radians(np.array(places)).T[:, :, None]
    at, on, radius = np.array([s[1:] for s in sites]).T
    at, on = np.radians(at), np.radians(on)
    half = np.sin((at - lat) / 2) ** 2 + np.cos(lat) * np.cos(at) * np.sin((on - lon) / 2) ** 2
    distance = 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    want = sorted((int(m), sites[s][0]) for m, s in zip(*np.nonzero(distance <= radius), strict=True))
    assert sorted((r.message_id, r.site_code) for r in hits.collect()) == want


def test_nearest_site_ties_and_nulls(spark):
    got = nearest_sites(_fixes(spark), _sites(spark)).select(
        "message_id", F.col("_best.site_code").alias("s"), F.col("_best.d").alias("d")
    )
    assert got.count() == 400 - 8  # fixes without a latitude are skipped
    row = got.filter("message_id = 1").first()
    f = _fixes(spark).filter("message_id = 1").first()
    dists = sorted(
        (2 * 6371.0 * math.asin(math.sqrt(
            math.sin(math.radians(la - f.latitude_deg) / 2) ** 2
            + math.cos(math.radians(f.latitude_deg)) * math.cos(math.radians(la))
            * math.sin(math.radians(lo - f.longitude_deg) / 2) ** 2)), code)
        for code, _, la, lo, _ in SITES
    )
    assert row.s == dists[0][1]
    assert math.isclose(row.d, dists[0][0], rel_tol=1e-12)


def test_merge_runs_is_transitive_and_per_site(spark):
    def t(m):
        return T0 + timedelta(minutes=m)

    runs = spark.createDataFrame(
        [
            (1, "A", t(0), t(10)),
            (1, "A", t(35), t(50)),  # 25 min after: merged
            (1, "A", t(5), t(90)),  # overlaps: extends
            (1, "A", t(121), t(130)),  # 31 min after 90: new visit
            (1, "B", t(40), t(45)),  # other site in between does not matter
            (2, "A", t(0), t(10)),
        ],
        "platform_id long, site_code string, t_start timestamp, t_end timestamp",
    )
    got = sorted(
        (r.platform_id, r.site_code, r.t_start, r.t_end, r.hours) for r in merge_runs(runs).collect()
    )
    assert got == [
        (1, "A", t(0), t(90), 1.5),
        (1, "A", t(121), t(130), 0.15),
        (1, "B", t(40), t(45), 5 / 60),
        (2, "A", t(0), t(10), 10 / 60),
    ]


def test_interval_left_join_keeps_unmatched_and_duplicates_overlaps(spark):
    def t(h):
        return T0 + timedelta(hours=h)

    points = spark.createDataFrame(
        [(1, 0, t(1)), (1, 1, t(30)), (1, 2, t(50)), (2, 3, t(30))],
        "platform_id long, row_no long, datetime_utc timestamp",
    )
    visits = spark.createDataFrame(
        [(1, "A", t(0), t(48)), (1, "B", t(29), t(31)), (1, "C", t(60), t(61))],
        "platform_id long, site_code string, t_start timestamp, t_end timestamp",
    )
    got = sorted(
        (r.row_no, r.site_code)
        for r in interval_left_join(points, visits, ["platform_id"], "datetime_utc", "t_start", "t_end").collect()
    )
    assert got == [(0, "A"), (1, "A"), (1, "B"), (2, None), (3, None)]


def test_anomaly_scores_match_pandas(spark):
    rnd = random.Random(5)
    rows = []
    for dep in (1, 2):
        for i in range(300):
            ts = T0 + timedelta(minutes=10 * i)
            v = 12.0 + math.sin(i / 20.0) + rnd.gauss(0, 0.05)
            if i == 150:
                v += 4.0  # a spike
            rows.append((dep, i, ts, round(v, 4)))
    df = spark.createDataFrame(rows, "deployment_id long, row_no long, datetime_utc timestamp, temp_c_raw double")
    w = Window.partitionBy("deployment_id").orderBy("row_no")
    df = df.withColumn("smoothed_c", F.avg("temp_c_raw").over(w.rowsBetween(-2, 2)))
    got = anomaly_scores(df).toPandas().set_index(["deployment_id", "row_no"]).sort_index()
    pdf = df.toPandas()
    pdf["day"] = pdf.datetime_utc.dt.floor("D")
    med = pdf.groupby(["deployment_id", "day"]).temp_c_raw.transform("median")
    mad = (pdf.temp_c_raw - med).abs().groupby([pdf.deployment_id, pdf.day]).transform("median")
    level = 0.6745 * (pdf.temp_c_raw - med) / mad
    got_level = got.loc[list(zip(pdf.deployment_id, pdf.row_no)), "level_score"].to_numpy()
    assert np.allclose(got_level, level.to_numpy(), atol=1e-9)
    flagged = got[got.is_anomaly].index.tolist()
    assert (1, 150) in flagged and (2, 150) in flagged


def test_haversine_null_and_clamp(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], math.pi * 6371.0, rel_tol=1e-12)
    assert got[1] is None


def _track(platform, start, legs, first_id):
    """Fixes every 5 minutes along ``legs`` of (lat, lon, minutes, jitter_deg)."""
    rnd = random.Random(platform)
    rows, t, i = [], start, first_id
    for lat, lon, minutes, jitter in legs:
        for _ in range(minutes // 5):
            rows.append(
                (i, platform, t, lat + rnd.uniform(-jitter, jitter), lon + rnd.uniform(-jitter, jitter))
            )
            t += timedelta(minutes=5)
            i += 1
    return rows


def test_loiter_clusters_find_stays_and_returns(spark):
    from thermocline.operators.discovery import loiter_clusters
    from thermocline.operators.visits import ordered_fixes

    # Made-up tracks: platform 1 stays twice at the site, platform 2 once there and
    # once at a spot far from every site; transit legs move fast (several km per step).
    site, far = (52.0, -138.0), (51.5, -139.5)
    p1 = _track(1, T0, [(51.7, -138.3, 20, 0.05), (*site, 180, 0.0004), (52.3, -137.7, 120, 0.05),
                        (*site, 120, 0.0004), (51.6, -137.6, 30, 0.05)], 0)
    p2 = _track(2, T0, [(*site, 120, 0.0004), (51.8, -138.8, 60, 0.05), (*far, 120, 0.0004),
                        (51.2, -139.9, 30, 0.05)], 10_000)
    fixes = spark.createDataFrame(
        p1 + p2,
        "message_id long, platform_id long, datetime_utc timestamp, latitude_deg double, longitude_deg double",
    )
    sites = spark.createDataFrame(
        [("S1", "Site one", site[0], site[1], 6.0)],
        "site_code string, site_name string, lat_deg double, lon_deg double, radius_km double",
    )
    got = sorted(
        loiter_clusters(fixes, ordered_fixes(fixes), sites).collect(), key=lambda r: -r.lat_deg
    )
    assert len(got) == 2
    at_site, away = got
    assert abs(at_site.lat_deg - site[0]) < 0.01 and abs(at_site.lon_deg - site[1]) < 0.01
    assert (at_site.n_platforms, at_site.n_stays, at_site.n_returning_platforms) == (2, 3, 1)
    assert at_site.known_site and at_site.nearest_site == "S1"
    assert abs(away.lat_deg - far[0]) < 0.01
    assert (away.n_platforms, away.n_stays, away.n_returning_platforms) == (1, 1, 0)
    assert not away.known_site
