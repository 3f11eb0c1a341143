"""Versions of site visits against a full recomputation at every instant of arrival."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from thermocline.operators.revisions import following_pairs, visit_versions
from thermocline.plans import telemetry
from thermocline.plans.fleet import Fleet

GAP = timedelta(minutes=30)
START = datetime(2024, 3, 1, tzinfo=UTC)


def distance_km(lat1, lon1, lat2, lon2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    a += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(a))


def visits_of(track):
    """Merged visits of one platform; ``track`` holds (time, id, set of sites)."""
    track = sorted(track)
    out = set()
    for site in {s for _, _, sites in track for s in sites}:
        runs, k = [], 0
        while k < len(track):
            if site in track[k][2]:
                to = k
                while to + 1 < len(track) and site in track[to + 1][2]:
                    to += 1
                end = track[min(to + 1, len(track) - 1)][0]
                if end > track[k][0]:
                    runs.append([track[k][0], end])
                k = to
            k += 1
        merged = []
        for start, end in runs:
            if merged and start - merged[-1][1] <= GAP:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        out |= {(site, start, end) for start, end in merged}
    return out


def replayed(fixes):
    """Versions by computing all visits anew whenever fixes arrive; ``fixes`` by platform."""
    rows = []
    for platform, track in fixes.items():
        known, since = [], {}
        for now in sorted({f[3] for f in track}):
            known += [f[:3] for f in track if f[3] == now]
            current = visits_of(known)
            rows += [(platform, *v, since.pop(v), now) for v in set(since) - current]
            since.update((v, now) for v in current - set(since))
        rows += [(platform, *v, start, None) for v, start in since.items()]
    return sorted(rows, key=str)


def test_pairs_that_ever_followed_each_other():
    rng = random.Random(3)
    for _ in range(200):
        received = [rng.randint(0, 9) for _ in range(rng.randint(0, 9))]
        want = []
        for j in range(len(received)):
            for i in range(j):
                since, between = max(received[i], received[j]), received[i + 1 : j]
                if all(k > since for k in between):
                    want.append((i, j, since, min(between, default=None)))
        assert sorted(following_pairs(received), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_versions_match_a_full_recomputation(spark, seed):
    rng = random.Random(seed)
    fixes, rows, hits = {}, [], []
    for platform in range(4):
        at = START + timedelta(hours=20)
        for k in range(120):
            at += timedelta(minutes=rng.choice([0, 5, 5, 5, 20, 40, 300]))
            late = timedelta(minutes=rng.choice([1, 1, 1, 1, 30, 700, 4000]))
            sites = {s for s in ("A", "B") if rng.random() < 0.55}
            message = platform * 1000 + k
            # Receive times fall on whole half hours, so that several fixes arrive at once.
            received = START + timedelta(minutes=30 * math.ceil((at + late - START) / GAP))
            fixes.setdefault(platform, []).append((at, message, sites, received))
            rows.append((platform, message, at, received))
            hits += [(message, s) for s in sites]
    frame = spark.createDataFrame(rows, "platform_id long, message_id long, datetime_utc timestamp, received_utc timestamp")
    found = visit_versions(frame, spark.createDataFrame(hits, "message_id long, site_code string"))
    assert sorted((as_utc(r) for r in found.collect()), key=str) == replayed(fixes)


def as_utc(row):
    return tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)


def test_versions_of_odd_tables_match_a_full_recomputation(spark, odd_tables_dir):
    fleet = Fleet(spark, odd_tables_dir)
    sites = fleet.tables.sites.collect()
    fixes = {}
    for f in fleet.fixes.collect():
        known = f.latitude_deg is not None and f.longitude_deg is not None
        on = {
            s.site_code
            for s in sites
            if known and distance_km(f.latitude_deg, f.longitude_deg, s.lat_deg, s.lon_deg) <= s.radius_km
        }
        fix = (f.datetime_utc.astimezone(UTC), f.message_id, on, f.received_utc.astimezone(UTC))
        fixes.setdefault(f.platform_id, []).append(fix)
    # Recomputing everything at every arrival takes long, so two platforms stand for all.
    few = dict(sorted(fixes.items(), key=lambda kv: len(kv[1]))[:2])
    found = [as_utc(r) for r in telemetry.visit_revisions(spark, odd_tables_dir).collect()]
    assert sorted((r for r in found if r[0] in few), key=str) == replayed(few)
    standing = {r[:4] for r in found if r[5] is None}
    assert standing == {as_utc(r)[:4] for r in telemetry.site_visits(spark, odd_tables_dir).collect()}
