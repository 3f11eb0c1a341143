"""Joining a one-row-per-key table onto a large table.

Per-key results (a deployment's calibration offset, its latch row) come out of
aggregations, so Spark's size estimate for them is inherited from the large
input and it would plan a sort-merge join that shuffles the large side. When
the number of keys is known to be small (counted on the key's own dimension
table) the per-key side is broadcast instead; beyond the bound the join stays
a shuffle join, where adaptive execution splits a skewed key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.session import materialize

# Largest number of keys whose per-key table is broadcast (a few tens of MB).
MAX_BROADCAST_KEYS = 1_000_000


def join_per_key(
    big: DataFrame,
    per_key: DataFrame,
    on: Sequence[str] | str,
    how: str = "left",
    key_bound: int | None = None,
) -> DataFrame:
    """Join ``per_key`` (at most ``key_bound`` rows) onto ``big``."""
    if key_bound is not None and key_bound <= MAX_BROADCAST_KEYS:
        per_key = F.broadcast(per_key)
    return big.join(per_key, on, how)


def broadcast_if_small(table: DataFrame, bound: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Write a table of narrow rows out and mark it for broadcast if it has at most ``bound``.

    A larger table is left as it is, for a shuffle join.
    """
    table = materialize(table)
    return F.broadcast(table) if table.count() <= bound else table


def count_bound(dimension: DataFrame) -> int:
    """Row count of a dimension table, the bound for per-key tables over it."""
    return dimension.count()


def interval_left_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    ts: str,
    start: str,
    end: str,
    slice_seconds: int = 86_400,
) -> DataFrame:
    """Left-join each point to every interval of its key containing it (ends inclusive).

    Intervals are copied into each time slice they overlap and joined on
    ``(key, slice)``, so a key with a huge share of the points is spread over
    many join partitions instead of one, and each point meets only the
    intervals of its own slice. A point outside every interval is kept once
    with NULL interval columns.
    """
    width = slice_seconds * 1_000_000
    first = F.floor(F.unix_micros(start) / F.lit(width)).cast("long")
    last = F.floor(F.unix_micros(end) / F.lit(width)).cast("long")
    sliced = intervals.withColumn("_slice", F.explode(F.sequence(first, last)))
    keyed = points.withColumn(
        "_slice", F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")
    )
    inside = (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))
    joined = keyed.alias("_p").join(
        sliced.alias("_i"),
        [F.col(f"_p.{k}") == F.col(f"_i.{k}") for k in keys]
        + [F.col("_p._slice") == F.col("_i._slice"), inside],
        "left",
    )
    interval_cols = [c for c in intervals.columns if c not in keys]
    return joined.select(
        *[F.col(f"_p.{c}") for c in points.columns],
        *[F.col(f"_i.{c}") for c in interval_cols],
    )
