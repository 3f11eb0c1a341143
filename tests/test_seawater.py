"""Recoveries, cycles, lag-corrected offsets and late corrections against plain versions on odd tables."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from thermocline.operators.tides import fit_cycles
from thermocline.plans import corrections, seawater
from thermocline.plans.fleet import Fleet


def plain_states(temps):
    """Whether each reading of a series is in the water, by the one-way latch."""
    smooth = pd.Series(temps).rolling(5, center=True, min_periods=1).mean()
    dry = (np.array(temps) > 17.0) | (smooth.diff() < -0.05).to_numpy()
    return np.arange(len(temps)) >= (int(np.argmin(dry)) if not dry.all() else len(temps))


@pytest.fixture(scope="module")
def sea(spark, odd_tables_dir):
    """Readings of the odd tables with plainly computed states."""
    columns = ["deployment_id", "platform_id", "cal_run_id", "row_no", "datetime_utc", "temp_c_raw"]
    readings = Fleet(spark, odd_tables_dir).readings.select(*columns).toPandas().sort_values(["deployment_id", "row_no"])
    parts = []
    for _, one in readings.groupby("deployment_id"):
        temps = one.temp_c_raw.to_list()
        wet = plain_states(temps)
        parts.append(one.assign(wet=wet, deck=wet & ~plain_states(temps[::-1])[::-1]))
    return pd.concat(parts)


def close(a, b, tolerance=1e-6):
    return (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def test_recoveries(spark, odd_tables_dir, sea):
    got = {r.deployment_id: r for r in seawater.logger_recoveries(spark, odd_tables_dir).collect()}
    assert set(got) == set(sea.deployment_id) and any(r.n_deck for r in got.values())
    for key, one in sea.groupby("deployment_id"):
        row, deck, dry = got[key], one[one.deck], one[one.wet & ~one.deck]
        assert (row.n_sea, row.n_deck) == (len(dry), len(deck))
        assert row.recovered_utc == (deck.datetime_utc.iloc[0].to_pydatetime() if len(deck) else None)
        shift = one[one.wet].temp_c_raw.mean() - dry.temp_c_raw.mean() if len(dry) else None
        assert close(row.mean_shift_c, shift)


def plain_fit(times, temps):
    hours = (times - pd.Timestamp(2024, 1, 1)).dt.total_seconds().to_numpy() / 3600
    since = (times - pd.Timestamp(1970, 1, 1)).dt.total_seconds().to_numpy() / 3600
    waves = [f(2 * np.pi * since / period) for period in (12.4, 24.0) for f in (np.cos, np.sin)]
    terms = np.column_stack([np.ones(len(hours)), hours / 24 - hours.mean() / 24, *waves])
    found, *_ = np.linalg.lstsq(terms, temps, rcond=None)
    peak = math.atan2(found[5], found[4]) * 24 / (2 * math.pi) % 24
    rest = temps - terms @ found
    return found[1], math.hypot(*found[2:4]), math.hypot(*found[4:6]), peak, math.sqrt(np.mean(rest**2))


def test_undetermined_cycles_are_null(spark):
    # One reading a day at noon tells nothing of the daily wave, but shows trend and tide.
    start = datetime(2024, 5, 1, 12)
    rows = [(1, start + timedelta(days=k), 10 + 0.5 * k + math.cos(2 * math.pi * 24 * k / 12.4)) for k in range(60)]
    fit = fit_cycles(spark.createDataFrame(rows, "id long, t timestamp, c double"), "id", "t", "c").first()
    assert close(fit.trend_c_per_day, 0.5) and close(fit.tide_amplitude_c, 1.0)
    assert fit.daily_amplitude_c is None and fit.daily_peak_hour is None and fit.residual_rms_c < 1e-6


def place(track, t):
    """Interpolated position at ``t`` on a track of (time, id, latitude, longitude) in order."""
    before = [f for f in track if f[0] <= t]
    after = [f for f in track if f[0] >= t]
    if not before or not after:
        return None
    a, b = before[-1], after[0]
    share = 0 if a[0] == t else (t - a[0]) / (b[0] - a[0])
    found = [x if a[0] == t else x + (y - x) * share for x, y in zip(a[2:], b[2:])]
    return None if any(pd.isna(v) for v in found) else found


def shift_km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_late_corrections(spark, odd_tables_dir, sea):
    fixes = Fleet(spark, odd_tables_dir).fixes.toPandas().sort_values(["datetime_utc", "message_id"])
    got = {(r.deployment_id, r.day): tuple(r)[2:] for r in corrections.late_fix_corrections(spark, odd_tables_dir).collect()}
    wet = sea[sea.wet].assign(day=lambda d: d.datetime_utc.dt.date)
    assert set(got) == {(k, d) for k, d in zip(wet.deployment_id, wet.day)}
    columns = ["datetime_utc", "message_id", "latitude_deg", "longitude_deg"]
    for (key, day), one in wet.groupby(["deployment_id", "day"]):
        track = fixes[fixes.platform_id == one.platform_id.iloc[0]]
        first = list(track[track.received_utc < pd.Timestamp(day) + pd.Timedelta(days=1)][columns].itertuples(index=False))
        final = list(track[columns].itertuples(index=False))
        pairs = [(place(near(first, t), t), place(near(final, t), t)) for t in one.datetime_utc]
        moves = [shift_km(a, b) for a, b in pairs if a and b]
        moves = [m for m in moves if m >= 0.001]
        want = (len(one), sum(a is None and b is not None for a, b in pairs), sum(a is not None and b is None for a, b in pairs))
        assert got[key, day][:4] == (*want, len(moves)), (key, day)
        assert close(got[key, day][4], max(moves, default=0.0))


def near(track, t):
    """The few fixes around ``t``."""
    return track[max(bisect_left(track, t, key=lambda f: f[0]) - 1, 0) : bisect_right(track, t, key=lambda f: f[0]) + 1]
