"""Quality flags, map, logger comparison, station gaps and surveys against plain versions."""

from __future__ import annotations

import io
import json
import math
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from thermocline.plans import comparison, deployments, quality_flags, stations, surveys, telemetry
from thermocline.plans.fleet import Fleet
from thermocline.settings import Settings
from thermocline.sources.workbooks import decode_workbook


def _km(lat1, lon1, lat2, lon2):
    p, q = np.radians(lat1), np.radians(lat2)
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(a))


@pytest.fixture(scope="module")
def processed(spark, odd_tables_dir):
    rows = deployments.process_deployments(spark, odd_tables_dir).toPandas()
    return rows.sort_values(["deployment_id", "row_no"], ignore_index=True)


def test_quality_flags(spark, odd_tables_dir, processed):
    got = quality_flags.deployment_quality_flags(spark, odd_tables_dir).toPandas()
    interval = pd.read_parquet(f"{odd_tables_dir}/deployments.parquet").set_index("deployment_id").sampling_interval_ms
    want = {}
    for deployment, rows in processed.groupby("deployment_id"):
        v, t = rows.temp_c_raw.to_numpy(), rows.datetime_utc.to_numpy()
        for i, row in enumerate(rows.itertuples()):
            failed = ["range"] if not -2.5 <= v[i] <= 40 else []
            if 0 < i < len(v) - 1 and abs(v[i] - (v[i - 1] + v[i + 1]) / 2) - abs(v[i + 1] - v[i - 1]) / 2 > 6:
                failed.append("spike")
            if i and (t[i] - t[i - 1]) / np.timedelta64(1, "ms") > 2 * interval[deployment]:
                failed.append("gap")
            if row.deployment_state == "in_water" and (math.isnan(row.latitude_deg) or math.isnan(row.longitude_deg)):
                failed.append("position")
            flag = 4 if "range" in failed else 3 if "spike" in failed else 2 if failed else 1
            want[deployment, row.row_no] = (flag, ",".join(failed))
    raw = pd.read_parquet(f"{odd_tables_dir}/logger_readings.parquet", columns=["deployment_id", "row_no"])
    for key in raw[raw.deployment_id.isin(interval.index)].drop_duplicates().itertuples(index=False):
        want.setdefault(tuple(key), (9, "missing"))
    assert len(got) == len(want)
    assert {(r.deployment_id, r.row_no): (r.qc_flag, r.failed_checks) for r in got.itertuples()} == want
    assert {flag for flag, _ in want.values()} >= {1, 2, 9}


def test_flag_of_each_check(spark):
    # Made-up readings: (value, before, after, hours since the one before, state, latitude).
    rows = [
        (50.0, 49.0, 51.0, 0.1, "in_water", 1.0, 4, "range"),
        (20.0, 10.0, 10.0, 0.1, "in_water", 1.0, 3, "spike"),
        (10.0, 10.0, 10.0, 9.0, "in_water", None, 2, "gap,position"),
        (10.0, None, 10.0, None, "pre_water", None, 1, ""),
        (-3.0, 10.0, 10.0, 9.0, "in_water", None, 4, "range,spike,gap,position"),
    ]
    frame = spark.createDataFrame(
        rows, "temp_c_raw double, prev_c double, next_c double, h double, deployment_state string, latitude_deg double, flag int, failed string"
    ).selectExpr(
        "*",
        "latitude_deg as longitude_deg",
        "timestamp'2024-01-02' as datetime_utc",
        "timestamp_micros(unix_micros(timestamp'2024-01-02') - cast(h * 3.6e9 as long)) as prev_utc",
        "600000 as sampling_interval_ms",
    )
    for row in quality_flags.with_quality_flag(frame).collect():
        assert (row.qc_flag, row.failed_checks) == (row.flag, row.failed)


def _track(processed):
    track = processed[processed.deployment_state == "in_water"]
    return track.dropna(subset=["latitude_deg", "longitude_deg", "temp_c_calibrated"])


def test_temperature_map(spark, odd_tables_dir, processed):
    track = _track(processed).assign(
        day=lambda d: d.datetime_utc.dt.date,
        lat_cell=lambda d: np.floor(4 * d.latitude_deg).astype(int),
        lon_cell=lambda d: np.floor(4 * d.longitude_deg).astype(int),
    )
    keys = ["day", "lat_cell", "lon_cell"]
    own = track.groupby([*keys, "deployment_id"]).temp_c_calibrated.agg(["size", "mean"]).reset_index()
    want = own.groupby(keys).agg(n=("size", "sum"), d=("size", "size"), c=("mean", "mean"), lo=("mean", "min"), hi=("mean", "max"))
    got = comparison.gridded_sea_temperature(spark, odd_tables_dir).toPandas().sort_values(keys)
    assert [tuple(k) for k in got[keys].to_numpy()] == list(want.index)
    assert np.allclose(got[["n_readings", "n_deployments", "mean_c", "min_c", "max_c"]].astype(float), want)


def test_logger_comparison(spark, odd_tables_dir, processed):
    track = _track(processed).assign(hour=lambda d: d.datetime_utc.dt.floor("h"))
    hours = track.groupby(["hour", "deployment_id"])[["temp_c_calibrated", "latitude_deg", "longitude_deg"]].mean().reset_index()
    pairs = hours.merge(hours, on="hour", suffixes=("", "_b")).query("deployment_id < deployment_id_b")
    pairs = pairs[_km(pairs.latitude_deg, pairs.longitude_deg, pairs.latitude_deg_b, pairs.longitude_deg_b) <= 2]
    want = {}
    for key, met in pairs.groupby(["deployment_id", "deployment_id_b"]):
        diff = (met.temp_c_calibrated_b - met.temp_c_calibrated).to_numpy()
        days = (met.hour - met.hour.min()).dt.total_seconds().to_numpy() / 86400
        drift = np.polyfit(days, diff, 1)[0] if len(diff) > 1 else np.nan
        want[key] = [len(diff), diff.mean(), np.median(diff), diff.std(ddof=1) if len(diff) > 1 else np.nan, drift]
    got = comparison.logger_intercomparison(spark, odd_tables_dir).toPandas().set_index(["deployment_a", "deployment_b"])
    assert want and set(got.index) == set(want)
    for key, row in got.iterrows():
        assert np.allclose(row.to_numpy(float), want[key], rtol=1e-6, atol=1e-7, equal_nan=True)


def test_station_gaps(spark, odd_tables_dir):
    fixes = telemetry.ingest_position_fixes(spark, odd_tables_dir).toPandas().sort_values(["platform_id", "datetime_utc", "message_id"])
    periods = pd.read_parquet(f"{odd_tables_dir}/site_periods.parquet")
    for name in ("valid_from_utc", "valid_to_utc"):
        periods[name] = periods[name].dt.tz_localize(None)
    want = set()
    for period in periods.itertuples():
        until = fixes.datetime_utc.max() if pd.isna(period.valid_to_utc) else period.valid_to_utc
        visits = []
        for _, track in fixes.groupby("platform_id"):
            t = list(track.datetime_utc)
            on = _km(track.latitude_deg, track.longitude_deg, period.lat_deg, period.lon_deg) <= period.radius_km
            on &= (track.datetime_utc >= period.valid_from_utc) & ((track.datetime_utc < until) | pd.isna(period.valid_to_utc))
            runs, start = [], None
            for i, here in enumerate([*on, False]):
                if here and start is None:
                    start = i
                elif not here and start is not None:
                    end = t[min(i, len(t) - 1)]
                    if end > t[start]:
                        if runs and t[start] <= runs[-1][1] + timedelta(minutes=30):
                            runs[-1][1] = max(end, runs[-1][1])
                        else:
                            runs.append([t[start], end])
                    start = None
            visits += runs
        reached = period.valid_from_utc
        for start, end in [*sorted(visits), [until, until]]:
            if min(start, until) > reached:
                want.add((period.period_id, period.site_code, reached, start))
            reached = max(reached, end)
    got = stations.station_coverage_gaps(spark, odd_tables_dir).toPandas()
    assert {tuple(r) for r in got.drop(columns="hours").itertuples(index=False)} == want
    assert np.allclose(got.hours, (got.gap_end_utc - got.gap_start_utc).dt.total_seconds() / 3600)


def _survey(settings, files):
    """One survey in plain pandas: its processed readings and its calibration offsets."""

    def own(name, default):
        return default if pd.isna(settings[name]) else settings[name]

    def logger(kind, hours):
        rows = []
        for file in files[files.kind == kind].sort_values("file_id").itertuples():
            try:
                rows.append(decode_workbook("", file.content, resolution_ms=1000).dropna(subset=["local_time", "temp_c"]))
            except Exception:  # one workbook broke off while it was copied
                continue
        if not rows:
            return pd.DataFrame({"t": pd.Series(dtype="datetime64[ns]"), "c": []})
        rows = pd.concat(rows)
        return pd.DataFrame({"t": rows.local_time + pd.Timedelta(hours=int(hours)), "c": rows.temp_c.astype(float)}).reset_index(drop=True)

    data = logger("deployment", own("deployment_offset_hours", 7))
    tank = logger("calibration", own("calibration_offset_hours", 8))
    samples = []
    for content in files[files.kind == "reference"].sort_values("file_id").content:
        lines = [x for x in content.decode("latin-1").splitlines() if x.strip() and not x.startswith("//")]
        samples += [x.split(";")[6:9] for x in lines[1:]]
    samples = pd.DataFrame(samples, columns=["t", "c", "flag"])
    samples = samples.assign(t=pd.to_datetime(samples.t, errors="coerce", utc=True).dt.tz_localize(None))
    samples = samples.assign(c=pd.to_numeric(samples.c, errors="coerce"), flag=pd.to_numeric(samples.flag, errors="coerce"))
    samples = samples[samples.flag.isin([1, 2])].dropna()
    minutes = samples.groupby(samples.t.dt.floor("min")).c.mean().rename("ref")
    pairs = tank.merge(minutes.reset_index(), on="t").sort_values("t", kind="stable")
    offsets = (pairs.ref - pairs.c).to_numpy()[int(own("warmup_rows", 60)) : -1]

    smooth = data.c.rolling(5, center=True, min_periods=1).mean()
    out_of_water = (data.c > own("max_water_c", 17.0)) | (smooth.diff() < -own("max_cooling_c", 0.05))
    data["in_water"] = (~out_of_water).cummax()
    data["cal"] = data.c + np.round(np.median(offsets), 3) if len(offsets) else np.nan
    fixes = [pd.read_csv(io.BytesIO(c)) for c in files[files.kind == "telemetry"].sort_values("file_id").content]
    data["lat"] = data["lon"] = np.nan
    if fixes:
        fixes = pd.concat(fixes).assign(t=lambda d: pd.to_datetime(d.TimeStamp, format="%d/%m/%Y %H:%M:%S", errors="coerce"))
        fixes = fixes[(fixes["Lat (deg)"] != 0) & (fixes["Lon (deg)"] != 0) & fixes.t.notna()].sort_values("t", kind="stable")
        for name, column in (("lat", "Lat (deg)"), ("lon", "Lon (deg)")):
            place = np.interp(data.t.astype("datetime64[ns]").astype("int64"), fixes.t.astype("datetime64[ns]").astype("int64"), fixes[column], np.nan, np.nan)
            data[name] = np.where(data.in_water, place, np.nan)
    return data, offsets


def test_surveys(spark, odd_tables_dir):
    table = pd.read_parquet(f"{odd_tables_dir}/surveys.parquet")
    files = pd.read_parquet(f"{odd_tables_dir}/survey_files.parquet")
    got = surveys.process_raw_surveys(spark, odd_tables_dir).toPandas().sort_values(["survey_id", "reading_no"])
    documents = {r.survey_id: json.loads(r.document) for r in surveys.survey_release_documents(spark, odd_tables_dir).collect()}
    assert set(documents) == set(got.survey_id) == set(table.survey_id)
    for _, survey in table.iterrows():
        want, offsets = _survey(survey, files[files.survey_id == survey.survey_id])
        rows = got[got.survey_id == survey.survey_id]
        assert list(rows.reading_no) == list(range(1, len(want) + 1))
        assert list(rows.datetime_utc) == list(want.t)
        assert list(rows.deployment_state == "in_water") == list(want.in_water)
        for name, column in (("temp_c_raw", "c"), ("temp_c_calibrated", "cal"), ("latitude_deg", "lat"), ("longitude_deg", "lon")):
            assert np.allclose(rows[name].astype(float), want[column], atol=2e-6, equal_nan=True), (survey.survey_id, name)
        document = documents[survey.survey_id]
        assert document["dataset_title"] == survey.dataset_title
        assert document["deployment"]["n_records"] == len(want)
        assert document["calibration"]["n_equilibrated_rows"] == len(offsets)
        if len(offsets):
            accuracy = 0.005 if pd.isna(survey.reference_accuracy_c) else survey.reference_accuracy_c
            combined = math.hypot(offsets.std(ddof=1), accuracy)
            assert math.isclose(document["calibration"]["combined_accuracy_1sigma_c"], combined, abs_tol=6e-5)
        else:
            assert document["calibration"]["applied_offset_c"] is None


def test_unreadable_files_are_listed(spark, odd_tables_dir):
    _, rows = surveys.survey_fleet(spark, odd_tables_dir)
    assert [r.kind for r in rows.unreadable.collect()] == ["calibration"]


def test_settings_of_a_fleet(spark):
    # Made-up readings of one logger that goes from a warm deck into water of 20 degrees.
    values = [26.0, 26.0, 26.0, 20.0, 20.0, 20.0, 20.0, 20.0]
    rows = [(k, 1, k, timedelta(minutes=k), v) for k, v in enumerate(values)]
    readings = spark.createDataFrame(
        rows, "reading_id long, deployment_id long, row_no long, passed interval day to second, temp_c double"
    ).selectExpr("*", "timestamp_ntz'2024-01-01' + passed as local_time")
    known = spark.sql(
        "select 1L as deployment_id, 1L as platform_id, 1L as cal_run_id, 0 as utc_offset_hours, 60000 as sampling_interval_ms"
    )

    def first_in_water(deployments, **settings):
        tables = SimpleNamespace(logger_readings=readings, deployments=deployments)
        states = Fleet(spark, "", tables, Settings(**settings)).states.filter("deployment_state = 'in_water'")
        return states.agg({"row_no": "min"}).first()[0]

    # The smoothed series still falls up to the sixth row.
    assert first_in_water(known) is None
    assert first_in_water(known, max_water_c=21.0) == 6
    assert first_in_water(known, max_water_c=21.0, max_cooling_c=5.0) == 3
    assert first_in_water(known.selectExpr("*", "21D as max_water_c", "null as max_cooling_c")) == 6
