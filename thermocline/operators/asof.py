"""Two-sided as-of lookup: the nearest right rows at or before / at or after.

For every left row this finds, within the same key, the last right row whose
time is at or before the left time and the first right row at or after it
(ties among right rows broken by a tiebreak column). It is the ordered lookup
behind position interpolation.

The plan never sorts a whole key in one task: rows are bucketed by time, the
lookup runs as one running window per (key, bucket) over the union of both
sides. It finds the right row before a left row, which already carries the right
row that follows it, so the left rows are sorted once. A left row at the edge of its
bucket takes the carry of its key: the last right row of any earlier bucket or the
first right row of any later one, found over a small per-bucket summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _time_bucket(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def asof_neighbours(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    payload: Sequence[str],
    bucket_seconds: int = 3600,
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Attach ``before`` and ``after`` structs ``(t, k, *payload)`` to ``left``.

    ``t`` is the right row's time in epoch microseconds and ``k`` its tiebreak.
    ``before`` is the last right row with time <= left time in ``(t, k)`` order,
    ``after`` the first with time >= left time; NULL when there is none.
    """
    fix = F.struct(
        F.unix_micros(F.col(right_time)).alias("t"),
        F.col(right_tiebreak).alias("k"),
        *[F.col(p) for p in payload],
    )
    rt = right.select(
        *keys,
        fix.alias("_fix"),
        _time_bucket(F.col(right_time), bucket_seconds).alias("_b"),
    )
    # What a right row tells the left rows after it: the next right row and the first one of its own time.
    in_order = Window.partitionBy(*keys, "_b").orderBy("_fix.t", "_fix.k")
    same_time = Window.partitionBy(*keys, "_b", "_fix.t").orderBy("_fix.k")
    found = F.struct(
        F.col("_fix"), F.lead("_fix").over(in_order).alias("next"), F.first("_fix").over(same_time).alias("same")
    )
    right_rows = rt.select(*keys, "_b", found.alias("_found"), F.col("_fix.t").alias("_t"), F.lit(0).alias("_side"))
    found_type = right_rows.schema["_found"].dataType

    # Per-bucket extremes, then the carry each bucket inherits from its key.
    extremes = rt.groupBy(*keys, "_b").agg(
        F.min("_fix").alias("_first"), F.max("_fix").alias("_last")
    )
    lt = left.withColumn("_b", _time_bucket(F.col(left_time), bucket_seconds))
    slots = lt.select(*keys, "_b").distinct()
    grid = slots.join(extremes, [*keys, "_b"], "full")
    up = Window.partitionBy(*keys).orderBy(F.col("_b").asc())
    down = Window.partitionBy(*keys).orderBy(F.col("_b").desc())
    carry = grid.select(
        *keys,
        "_b",
        F.col("_first"),
        F.last("_last", ignorenulls=True)
        .over(up.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_before"),
        F.last("_first", ignorenulls=True)
        .over(down.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_after"),
    )

    # Left rows and right rows of a bucket in one ordered pass.
    left_rows = lt.withColumns(
        {"_t": F.unix_micros(F.col(left_time)), "_side": F.lit(1), "_found": F.lit(None).cast(found_type)}
    )
    both = left_rows.unionByName(right_rows, allowMissingColumns=True)
    order = Window.partitionBy(*keys, "_b").orderBy("_t", "_side", "_found._fix.k")
    last = F.last("_found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    looked = both.withColumn("_last_found", last).filter(F.col("_side") == 1).join(carry, [*keys, "_b"], "left")
    follows = (
        F.when(F.col("_last_found").isNull(), F.col("_first"))
        .when(F.col("_last_found._fix.t") == F.col("_t"), F.col("_last_found.same"))
        .otherwise(F.col("_last_found.next"))
    )
    out = looked.withColumns(
        {
            before: F.coalesce("_last_found._fix", "_carry_before"),
            after: F.coalesce(follows, "_carry_after"),
        }
    )
    return out.select(*left.columns, before, after)


def interpolate_linear(
    t: Column, before: str, after: str, field: str
) -> Column:
    """Linear interpolation of ``field`` between the ``before``/``after`` structs.

    An exact time takes the ``before`` row's value; a missing neighbour or a
    NULL value at either end gives NULL.
    """
    t0 = F.col(f"{before}.t")
    t1 = F.col(f"{after}.t")
    y0 = F.col(f"{before}.{field}")
    y1 = F.col(f"{after}.{field}")
    slope = (y1 - y0) / (t1 - t0).cast("double")
    between = y0 + slope * (t - t0).cast("double")
    return (
        F.when(F.col(before).isNull() | F.col(after).isNull(), F.lit(None).cast("double"))
        .when(t0 == t, y0)
        .otherwise(between)
    )
