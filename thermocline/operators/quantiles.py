"""Exact quantiles per group without holding a group in one task.

Equal values are first collapsed to ``(value, count)`` with a partially
aggregated group-by, so repeated values never travel one by one. The distinct
values of each group are then ranked by a weighted running count, bucketed by
value (see :mod:`thermocline.operators.ordered`), and the order statistics at
the two ranks around each requested probability are picked with a grouped
``max(when(...))``. The result is the linear-interpolation quantile
``v[lo] + (h - lo) * (v[hi] - v[lo])`` with ``h = (n - 1) p``, as numpy,
pandas and DuckDB's ``quantile_cont`` define it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocline.operators.joins import broadcast_if_small
from thermocline.operators.ordered import prefix_sum


def _name(p: float) -> str:
    return f"q_{str(p).replace('.', '_')}"


def _near_ranks(values: DataFrame, keys: Sequence[str], slices: Column, probs: Sequence[float]) -> DataFrame:
    """Distinct values with their count ``_c`` and first rank ``_start``, of the slices that hold a wanted rank."""
    sliced = values.withColumn("_slice", slices)
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumns(
        {
            "_before": F.coalesce(F.sum("_size").over(earlier), F.lit(0)),
            "_n": F.sum("_size").over(Window.partitionBy(*keys)),
        }
    )
    ranks = [side((F.col("_n") - 1).cast("double") * F.lit(float(p))) for p in probs for side in (F.floor, F.ceil)]
    wanted = [(F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_size")) for rank in ranks]
    chosen = broadcast_if_small(placed.where(reduce(or_, wanted)).drop("_size"))
    near = sliced.join(chosen, [*keys, "_slice"])
    distinct = near.groupBy(*keys, "_slice", "_before", "_n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    lower = Window.partitionBy(*keys, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    return distinct.withColumn("_start", F.col("_before") + F.coalesce(F.sum("_c").over(lower), F.lit(0)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    probs: Sequence[float],
    bucket_width: float = 1.0,
    names: Sequence[str] | None = None,
    count: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """One row per key with the exact quantiles of ``value`` (NULLs ignored).

    ``bucket_width`` sets how the distinct values of a group are sliced for the
    ranking pass; it changes the parallelism, never the result. ``stored`` says that
    ``df`` is cheap to read twice, as from files: then its slices are counted first, and
    only values of the slices that hold a wanted rank are brought together.
    """
    names = list(names) if names else [_name(p) for p in probs]
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*keys, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    slices = F.floor(F.col("_v") / F.lit(bucket_width)).cast("long")
    if stored:
        ranked = _near_ranks(values, keys, slices, probs)
    else:
        distinct = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
        ranked = prefix_sum(distinct, keys, ["_v"], slices, F.col("_c"), "_start", inclusive=False, total="_n")
    picks = []
    for p in probs:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            covers = (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))
            picks.append(F.max(F.when(covers, F.col("_v"))).alias(f"_{side}_{_name(p)}"))
    agg = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    out = [F.col(k) for k in keys]
    if count:
        out.append(F.col("_n").alias(count))
    for p, name in zip(probs, names):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.col(f"_lo_{_name(p)}")
        hi = F.col(f"_hi_{_name(p)}")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return agg.select(*out)
