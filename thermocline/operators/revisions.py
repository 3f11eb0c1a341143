"""How merged site visits changed while fixes arrived.

At any instant only the fixes received so far are known. Two known fixes follow each
other while none between them has arrived, so every pair of fixes that ever followed
each other did so for one stretch of time; there are at most two such pairs per fix.
A pair whose first fix is on a site is a *stay* there until the second one. The visits
known at an instant are the stays known then, merged across short gaps.

Pairs are found within each UTC day of a track. Only fixes that can still meet one of
another day, mostly one or two a day, are compared across days. Stays that could ever
merge form groups, usually one per visit. Each group is replayed in order of arrival,
and a change only looks at the stays next to it. So the largest task holds the fixes of
the longest visit, never a platform's whole track.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocline.functions.time import MICROS_PER_MINUTE
from thermocline.operators.visits import MERGE_GAP_MINUTES, fix_day, number_merged
from thermocline.session import materialize

PAIRS = "platform_id long, message_id long, t_start long, t_end long, known_from long, known_until long"
EDGE = "day long, place int, t long, received long, reaches_on boolean, reaches_back boolean"
VERSIONS = (
    "platform_id long, site_code string, t_start timestamp, t_end timestamp, "
    "known_from_utc timestamp, known_until_utc timestamp"
)

Pair = tuple[int, int, int, int | None]


def following_pairs(received: list[int]) -> Iterator[Pair]:
    """Pairs of places that ever followed each other, since when and until when (None: still).

    ``received`` are the instants of arrival in the order of the track.
    """
    # Fixes that arrived before all later ones seen so far; the last one arrived last.
    waiting: list[int] = []
    for j, arrived in enumerate(received):
        until = None
        while waiting and received[waiting[-1]] > arrived:
            i = waiting.pop()
            yield i, j, received[i], until
            until = received[i]
        if waiting:
            yield waiting[-1], j, arrived, until
            if received[waiting[-1]] == arrived:
                waiting.pop()
        waiting.append(j)


def day_pairs(fixes: pa.Table) -> pa.Table:
    """Pairs within one day of a platform, and the fixes that can meet one of another day.

    ``later`` is the first arrival of any fix of a later day.
    """
    rows = sorted(fixes.to_pylist(), key=lambda r: (r["t"], r["message_id"]))
    received = [r["received"] for r in rows]
    out = [
        {
            "platform_id": rows[i]["platform_id"],
            "message_id": rows[i]["message_id"],
            "t_start": rows[i]["t"],
            "t_end": rows[j]["t"],
            "known_from": since,
            "known_until": until,
        }
        for i, j, since, until in following_pairs(received)
    ]
    edges = {}
    first = None
    for k, arrived in enumerate(received):
        if first is None or arrived < first:
            edges[k] = [False, True]
            first = arrived
    first = None
    for k in range(len(received) - 1, -1, -1):
        later = rows[k]["later"]
        if first is None or (received[k] < first and later is not None and first >= later):
            edges.setdefault(k, [False, False])[0] = True
        first = received[k] if first is None else min(first, received[k])
    for k, (on, back) in edges.items():
        row = rows[k]
        out.append(
            {
                "platform_id": row["platform_id"],
                "message_id": row["message_id"],
                "day": row["day"],
                "place": k,
                "t": row["t"],
                "received": row["received"],
                "reaches_on": on,
                "reaches_back": back,
            }
        )
    return pa.Table.from_pylist(out, schema=DAY_SCHEMA)


def across_days(edges: pa.Table) -> pa.Table:
    """Pairs of a platform's fixes of different days."""
    rows = sorted(edges.to_pylist(), key=lambda r: (r["day"], r["place"]))
    out = [
        {
            "platform_id": rows[i]["platform_id"],
            "message_id": rows[i]["message_id"],
            "t_start": rows[i]["t"],
            "t_end": rows[j]["t"],
            "known_from": since,
            "known_until": until,
        }
        for i, j, since, until in following_pairs([r["received"] for r in rows])
        if rows[i]["day"] != rows[j]["day"] and rows[i]["reaches_on"] and rows[j]["reaches_back"]
    ]
    return pa.Table.from_pylist(out, schema=PAIR_SCHEMA)


PAIR_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("platform_id", "message_id", "t_start", "t_end", "known_from", "known_until")]
)
DAY_SCHEMA = pa.schema(
    [
        *PAIR_SCHEMA,
        pa.field("day", pa.int64()),
        pa.field("place", pa.int32()),
        pa.field("t", pa.int64()),
        pa.field("received", pa.int64()),
        pa.field("reaches_on", pa.bool_()),
        pa.field("reaches_back", pa.bool_()),
    ]
)


def ever_following(fixes: DataFrame) -> DataFrame:
    """All pairs of a platform's fixes that ever followed each other, by the first one's id."""
    timed = fixes.select(
        "platform_id",
        "message_id",
        fix_day().alias("day"),
        F.unix_micros("datetime_utc").alias("t"),
        F.unix_micros("received_utc").alias("received"),
    )
    days = timed.groupBy("platform_id", "day").agg(F.min("received").alias("first"))
    beyond = Window.partitionBy("platform_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("platform_id", "day", F.min("first").over(beyond).alias("later"))
    by_day = timed.join(days, ["platform_id", "day"]).groupBy("platform_id", "day")
    within = materialize(by_day.applyInArrow(day_pairs, f"{PAIRS}, {EDGE}"))
    across = within.where("day is not null").groupBy("platform_id").applyInArrow(across_days, PAIRS)
    return within.where("day is null").select(*across.columns).unionByName(across)


class KnownVisits:
    """Merged visits of the stays known so far, kept up to date stay by stay."""

    def __init__(self, gap: int):
        self.gap = gap
        self.starts: list[int] = []
        self.end_of: dict[int, int] = {}
        # Starts and ends of the merged visits, in order.
        self.opened: list[int] = []
        self.closed: list[int] = []

    def _border(self, left: int | None, right: int | None, change) -> None:
        """Note or forget where a visit ends and the next one starts between two neighbouring stays."""
        if left is None or right is None or right - self.end_of[left] > self.gap:
            if right is not None:
                change(self.opened, right)
            if left is not None:
                change(self.closed, self.end_of[left])

    def _around(self, at: int) -> tuple[int | None, int | None]:
        return (self.starts[at - 1] if at else None), (self.starts[at] if at < len(self.starts) else None)

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        left, right = self._around(at)
        if left is not None or right is not None:
            self._border(left, right, remove_sorted)
        self.starts.insert(at, start)
        self.end_of[start] = end
        self._border(left, start, insort)
        self._border(start, right, insort)

    def remove(self, start: int) -> None:
        at = bisect_left(self.starts, start)
        left = self.starts[at - 1] if at else None
        right = self.starts[at + 1] if at + 1 < len(self.starts) else None
        self._border(left, start, remove_sorted)
        self._border(start, right, remove_sorted)
        del self.starts[at], self.end_of[start]
        if left is not None or right is not None:
            self._border(left, right, insort)

    def near(self, start: int, end: int) -> set[tuple[int, int]]:
        """Visits that reach into a stretch of time or lie within the merge gap of it."""
        first = bisect_left(self.closed, start - self.gap)
        last = bisect_right(self.opened, end + self.gap)
        return set(zip(self.opened[first:last], self.closed[first:last]))


def remove_sorted(values: list[int], value: int) -> None:
    del values[bisect_left(values, value)]


def replay(stays: pa.Table, gap: int) -> pa.Table:
    """Versions of the visits that one group of stays made up, in the order of arrival."""
    rows = stays.to_pylist()
    changes = [(r["known_from"], 1, r["t_start"], r["t_end"]) for r in rows]
    changes += [(r["known_until"], 0, r["t_start"], r["t_end"]) for r in rows if r["known_until"] is not None]
    changes.sort()
    known, since = KnownVisits(gap), {}
    versions: list[tuple[int, int, int, int | None]] = []
    at = 0
    while at < len(changes):
        now, to = changes[at][0], at
        while to < len(changes) and changes[to][0] == now:
            to += 1
        touched = min(c[2] for c in changes[at:to]), max(c[3] for c in changes[at:to])
        before = known.near(*touched)
        for _, arrives, start, end in changes[at:to]:
            known.add(start, end) if arrives else known.remove(start)
        after = known.near(*touched)
        versions += [(*visit, since.pop(visit), now) for visit in before - after]
        since.update((visit, now) for visit in after - before)
        at = to
    versions += [(*visit, start, None) for visit, start in since.items()]
    moments = [pa.array(c, pa.int64()).cast(pa.timestamp("us", "UTC")) for c in zip(*versions)]
    keys = [pa.array([rows[0][k]] * len(versions), kind) for k, kind in (("platform_id", pa.int64()), ("site_code", pa.string()))]
    names = ["platform_id", "site_code", "t_start", "t_end", "known_from_utc", "known_until_utc"]
    return pa.Table.from_arrays([*keys, *moments], names=names)


def visit_versions(fixes: DataFrame, hits: DataFrame, gap_minutes: int = MERGE_GAP_MINUTES) -> DataFrame:
    """Every version of every merged visit, from when it was known until it changed (NULL: it stands).

    ``fixes`` are clean fixes with ``received_utc``, ``hits`` the fixes on a site. Fixes
    received at one instant count together.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    pairs = ever_following(fixes).where("t_end > t_start")
    stays = pairs.join(hits.select("message_id", "site_code"), "message_id").select(
        "platform_id",
        "site_code",
        F.timestamp_micros("t_start").alias("t_start"),
        F.timestamp_micros("t_end").alias("t_end"),
        "known_from",
        "known_until",
    )
    grouped = number_merged(materialize(stays), gap_minutes, order=["t_start", "t_end", "known_from"]).withColumns(
        {"t_start": F.unix_micros("t_start"), "t_end": F.unix_micros("t_end")}
    )

    def run(group: pa.Table) -> pa.Table:
        return replay(group, gap)

    return grouped.groupBy("platform_id", "site_code", "_visit").applyInArrow(run, VERSIONS)
