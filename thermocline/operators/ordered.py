"""Ordered-series operators that never put a whole series in one task.

A series (a deployment's readings, a run's calibration pairs, a platform's
fixes) can be a large share of all rows, so a window partitioned by the series
key alone would run it in a single task. These operators instead partition by
the key *and a bucket*, a column derived from the sort order (``row_no div
2^20``, the UTC day, ...) that cuts a long series into ordered slices:

* :func:`number_rows` gives each row its 0-based position in the whole series
  from a per-bucket ``row_number`` plus the running size of earlier buckets,
  summed over the small per-bucket count table.
* :func:`bounded_window` evaluates window expressions that look at most
  ``reach`` rows back or forward (rolling means, ``lag``/``lead``). Rows far
  from a bucket edge are exact in the bucketed pass; the few rows near an edge
  are recomputed over the small set of edge rows ordered across buckets.
* :func:`prefix_sum` is a running sum across the whole series computed the
  same way (bucket totals plus an in-bucket running sum).

The bucket expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Stage = Mapping[str, Callable[[WindowSpec], Column]]

_UNBOUNDED = Window.unboundedPreceding


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _bucket_offsets(
    df: DataFrame, keys: Sequence[str], weight: Column | None, bucket: str
) -> DataFrame:
    """Per (key, bucket): total weight of all earlier buckets and of the series."""
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = df.groupBy(*keys, bucket).agg(size.cast("long").alias("_bucket_size"))
    ordered = Window.partitionBy(*keys).orderBy(bucket)
    return sizes.select(
        *keys,
        bucket,
        F.coalesce(
            F.sum("_bucket_size").over(ordered.rowsBetween(_UNBOUNDED, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_bucket_size").over(Window.partitionBy(*keys)).alias("_series_total"),
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    pos: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in its series (and the series size).

    ``order`` must be a total order within a key for positions to be stable.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_names(order))
    ranked = b.withColumn("_local", F.row_number().over(w) - 1)
    offsets = _bucket_offsets(b, keys, None, "_bucket")
    out = ranked.join(offsets, [*keys, "_bucket"]).withColumn(
        pos, (F.col("_before") + F.col("_local")).cast("long")
    )
    if total:
        out = out.withColumn(total, F.col("_series_total"))
    return out.drop("_bucket", "_local", "_before", "_series_total")


def prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
    inclusive: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Running sum of ``value`` along each series, in ``order`` (and its total)."""
    b = df.withColumn("_bucket", bucket).withColumn("_w", value.cast("long"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_names(order))
    frame = w.rowsBetween(_UNBOUNDED, 0 if inclusive else -1)
    local = b.withColumn("_local", F.coalesce(F.sum("_w").over(frame), F.lit(0)))
    offsets = _bucket_offsets(b, keys, F.col("_w"), "_bucket")
    summed = local.join(offsets, [*keys, "_bucket"]).withColumn(
        out, (F.col("_before") + F.col("_local")).cast("long")
    )
    if total:
        summed = summed.withColumn(total, F.col("_series_total"))
    return summed.drop("_bucket", "_w", "_local", "_before", "_series_total")


def bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    stages: Sequence[Stage],
    reach: int,
) -> DataFrame:
    """Evaluate window columns whose frames reach at most ``reach`` rows away.

    ``stages`` is a list of ``{name: f(window) -> Column}``; later stages may use
    earlier names. Each function receives an ordered window spec and must only
    use row frames / offsets within ``reach`` rows in total across stages.
    """
    if reach < 1:
        raise ValueError("reach must be at least one row")
    base_cols = df.columns
    b = df.withColumn("_bucket", bucket)
    order_cols = _names(order)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    counted = b.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket"))
    )

    def apply(frame: DataFrame, spec: WindowSpec) -> DataFrame:
        for stage in stages:
            frame = frame.withColumns({name: fn(spec) for name, fn in stage.items()})
        return frame

    near_edge = (F.col("_rn") <= reach) | (F.col("_rn") > F.col("_cnt") - reach)
    interior = apply(counted, in_bucket).filter(~near_edge)
    # Rows within 2*reach of an edge hold every neighbour an edge row needs.
    halo = counted.filter(
        (F.col("_rn") <= 2 * reach) | (F.col("_rn") > F.col("_cnt") - 2 * reach)
    )
    across = Window.partitionBy(*keys).orderBy(F.col("_bucket"), *order_cols)
    edges = apply(halo, across).filter(near_edge)
    out_cols = base_cols + [n for stage in stages for n in stage if n not in base_cols]
    return interior.select(*out_cols).unionByName(edges.select(*out_cols))


def first_where(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    order: Sequence[str | Column],
    out: str,
) -> DataFrame:
    """Per key, the smallest ``order`` tuple among rows meeting ``condition``.

    A plain (partially aggregated) group-by: the result has one row per key and
    a struct column ``out`` (NULL when no row qualifies).
    """
    tup = F.struct(*_names(order))
    return df.groupBy(*keys).agg(F.min(F.when(condition, tup)).alias(out))


def prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Running maximum of ``value`` along each series (over earlier rows only
    unless ``inclusive``), NULL where nothing precedes.

    Like :func:`prefix_sum`, the carry from earlier buckets comes from a small
    per-bucket table, so no window spans a whole series.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_mv", value)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_names(order))
    frame = w.rowsBetween(_UNBOUNDED, 0 if inclusive else -1)
    local = b.withColumn("_local", F.max("_mv").over(frame))
    tops = b.groupBy(*keys, "_bucket").agg(F.max("_mv").alias("_top"))
    ordered = Window.partitionBy(*keys).orderBy("_bucket")
    carry = tops.select(
        *keys, "_bucket", F.max("_top").over(ordered.rowsBetween(_UNBOUNDED, -1)).alias("_carry")
    )
    joined = local.join(carry, [*keys, "_bucket"])
    both = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, both).drop("_bucket", "_mv", "_local", "_carry")
