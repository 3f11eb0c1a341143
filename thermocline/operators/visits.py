"""Site visits from a platform's ordered fixes.

A *run* is a maximal stretch of consecutive fixes (in the platform's
``(time, message_id)`` order) that are on one site. It starts at its first
fix and ends at the fix after its last one; a run that ends the track ends at
its own last fix, and a run of zero length is dropped. Telemetry outages do
not split a run. Runs of one platform at one site are then merged, transitively,
while the next run starts at most ``gap`` after the merged end; other sites
visited in between do not matter.

Every step is an aggregate or a window over ``(key, UTC day)`` slices (see
:mod:`thermocline.operators.ordered`), so a platform that loiters for months,
or a site holding most of the fleet's fixes, never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.time import MICROS_PER_MINUTE, day_of, span_hours
from thermocline.operators.ordered import bounded_window, number_rows, prefix_max, prefix_sum

MERGE_GAP_MINUTES = 30
PLATFORM_KEYS = ["platform_id"]
FIX_ORDER = ["datetime_utc", "message_id"]


def fix_day() -> F.Column:
    """Fixes are sliced by UTC day for the ordered passes."""
    return F.unix_date(day_of("datetime_utc")).cast("long")


def ordered_fixes(fixes: DataFrame) -> DataFrame:
    """Add ``pos`` (0-based place in the platform's track) and ``next_t``."""
    numbered = number_rows(fixes, PLATFORM_KEYS, FIX_ORDER, fix_day(), pos="pos")
    return bounded_window(
        numbered,
        PLATFORM_KEYS,
        FIX_ORDER,
        fix_day(),
        [{"next_t": lambda w: F.lead("datetime_utc", 1).over(w)}],
        reach=1,
    )


def on_site_runs(ordered: DataFrame, hits: DataFrame) -> DataFrame:
    """Runs per platform and site: ``t_start``, ``t_end``, ``n_fixes``.

    ``ordered`` are the platform's fixes from :func:`ordered_fixes`; ``hits``
    are ``(message_id, site_code)`` pairs of fixes on a site.
    """
    on_site = hits.select("message_id", "site_code").join(
        ordered.select("message_id", "platform_id", "datetime_utc", "pos", "next_t"),
        "message_id",
    )
    # Consecutive track positions on one site share pos - (rank among its hits).
    keys = ["platform_id", "site_code"]
    ranked = number_rows(on_site, keys, ["pos"], fix_day(), pos="_site_rank")
    island = F.col("pos") - F.col("_site_rank")
    end = F.coalesce(F.col("next_t"), F.col("datetime_utc"))
    runs = ranked.groupBy(*keys, island.alias("_island")).agg(
        F.min("datetime_utc").alias("t_start"),
        F.max_by(end, F.col("pos")).alias("t_end"),
        F.count(F.lit(1)).alias("n_fixes"),
    )
    return runs.filter(F.col("t_end") > F.col("t_start")).drop("_island")


def number_merged(
    runs: DataFrame, gap_minutes: int = MERGE_GAP_MINUTES, order: Sequence[str] = ("t_start", "t_end")
) -> DataFrame:
    """Add ``_visit``, a number that runs of one merged visit of a platform to a site share.

    ``order`` begins with ``t_start`` and tells all runs of a platform at a site apart.
    """
    keys = ["platform_id", "site_code"]
    bucket = F.unix_date(day_of("t_start")).cast("long")
    reach = prefix_max(runs, keys, order, bucket, F.unix_micros("t_end"), "_prev_end")
    starts_new = F.col("_prev_end").isNull() | (
        F.unix_micros("t_start") > F.col("_prev_end") + F.lit(gap_minutes * MICROS_PER_MINUTE)
    )
    flagged = reach.withColumn("_new", F.when(starts_new, 1).otherwise(0))
    return prefix_sum(flagged, keys, order, bucket, F.col("_new"), "_visit").drop("_new", "_prev_end")


def merge_runs(runs: DataFrame, gap_minutes: int = MERGE_GAP_MINUTES) -> DataFrame:
    """Merged visits ``platform_id, site_code, t_start, t_end, hours``."""
    keys = ["platform_id", "site_code"]
    visits = number_merged(runs, gap_minutes).groupBy(*keys, "_visit").agg(
        F.min("t_start").alias("t_start"), F.max("t_end").alias("t_end")
    )
    return visits.select(*keys, "t_start", "t_end", span_hours("t_start", "t_end").alias("hours"))
