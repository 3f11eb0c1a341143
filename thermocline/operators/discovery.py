"""Candidate stations from where platforms keep slowing down.

1. Each located fix gets the speed of the step from the platform's previous
   located fix (great-circle distance over elapsed time); fixes slower than
   ``slow_kmh`` are *loitering*.
2. Loitering fixes are counted on a regular lat/lon grid; a cell holding any
   of them is *dense* when it and its eight neighbours hold at least
   ``min_fixes`` together (so a station on a cell corner is not split away).
3. Dense cells that touch (8-neighbourhood) form one cluster, a connected
   component of the small cell graph, however long the chain of cells is.
4. A cluster's stays are found exactly like site visits: runs of consecutive
   fixes inside it, merged across short gaps. A platform *returns* when it
   has more than one stay.

Every step is an aggregate, an equi-join or an ordered pass sliced by day,
so a station holding a large share of all fixes is pre-aggregated, never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.geo import haversine_km
from thermocline.functions.time import span_hours
from thermocline.operators.components import connected_components
from thermocline.operators.ordered import bounded_window
from thermocline.operators.sites import nearest_sites
from thermocline.operators.visits import FIX_ORDER, PLATFORM_KEYS, fix_day, merge_runs, on_site_runs
from thermocline.session import materialize

SLOW_KMH = 1.5
CELL_DEG = 0.05
MIN_FIXES = 12
CELLS_PER_TURN = 1_000_000


def with_speed(fixes: DataFrame) -> DataFrame:
    """Located fixes with ``speed_kmh`` from the previous located fix (NULL on the first)."""
    located = fixes.filter(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
    stepped = bounded_window(
        located.select("message_id", "platform_id", "datetime_utc", "latitude_deg", "longitude_deg"),
        PLATFORM_KEYS,
        FIX_ORDER,
        fix_day(),
        [
            {
                "_lat0": lambda w: F.lag("latitude_deg", 1).over(w),
                "_lon0": lambda w: F.lag("longitude_deg", 1).over(w),
                "_t0": lambda w: F.lag("datetime_utc", 1).over(w),
            }
        ],
        reach=1,
    )
    hours = span_hours("_t0", "datetime_utc")
    km = haversine_km("_lat0", "_lon0", "latitude_deg", "longitude_deg")
    speed = F.when(hours > 0, km / hours)
    return stepped.withColumn("speed_kmh", speed).drop("_lat0", "_lon0", "_t0")


def _cell(lat: F.Column, lon: F.Column, cell_deg: float) -> tuple[F.Column, F.Column]:
    n_lon = int(round(360.0 / cell_deg))
    lat_i = F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    lon_i = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("long"), F.lit(n_lon))
    return lat_i, lon_i


def _cell_id(lat_i: F.Column, lon_i: F.Column) -> F.Column:
    return lat_i * F.lit(CELLS_PER_TURN) + lon_i


def _neighbours(cells: DataFrame, cell_deg: float, *carry: str) -> DataFrame:
    """Each cell paired with itself and its eight neighbours (``nb_id``)."""
    n_lon = int(round(360.0 / cell_deg))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        cells.withColumn("_dl", F.explode(offsets))
        .withColumn("_do", F.explode(offsets))
        .select(
            "cell_id",
            *carry,
            _cell_id(
                F.col("lat_i") + F.col("_dl"), F.pmod(F.col("lon_i") + F.col("_do"), F.lit(n_lon))
            ).alias("nb_id"),
        )
    )


def dense_cells(slow: DataFrame, cell_deg: float, min_fixes: int) -> DataFrame:
    """Cells with loitering fixes whose 3 x 3 neighbourhood holds ``min_fixes`` or more."""
    counts = slow.groupBy("cell_id", "lat_i", "lon_i").agg(F.count(F.lit(1)).alias("n"))
    spread = _neighbours(counts, cell_deg, "n").groupBy("nb_id").agg(F.sum("n").alias("around"))
    return counts.join(spread.withColumnRenamed("nb_id", "cell_id"), "cell_id").filter(
        F.col("around") >= min_fixes
    )


def cluster_cells(dense: DataFrame, cell_deg: float) -> DataFrame:
    """``cell_id -> label``: connected components of touching dense cells.

    The label is the smallest cell of the cluster.
    """
    dense = materialize(dense.select("cell_id", "lat_i", "lon_i"))
    touching = _neighbours(dense, cell_deg).join(dense.select(F.col("cell_id").alias("nb_id")), "nb_id")
    found = connected_components(touching, "cell_id", "nb_id")
    return found.select(F.col("node").alias("cell_id"), F.col("component").alias("label"))


def loiter_clusters(
    fixes: DataFrame,
    ordered_fixes: DataFrame,
    sites: DataFrame,
    slow_kmh: float = SLOW_KMH,
    cell_deg: float = CELL_DEG,
    min_fixes: int = MIN_FIXES,
) -> DataFrame:
    """One row per cluster of loitering fixes, with its stays and nearest known site."""
    slow = with_speed(fixes).filter(F.col("speed_kmh") < slow_kmh)
    lat_i, lon_i = _cell(F.col("latitude_deg"), F.col("longitude_deg"), cell_deg)
    # Loitering fixes are a fraction of all fixes and are read by every step below.
    slow = materialize(
        slow.withColumn("lat_i", lat_i)
        .withColumn("lon_i", lon_i)
        .withColumn("cell_id", _cell_id(F.col("lat_i"), F.col("lon_i")))
    )
    labels = cluster_cells(dense_cells(slow, cell_deg, min_fixes), cell_deg)
    members = slow.join(labels, "cell_id").withColumnRenamed("label", "cluster_id")

    stats = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.avg("latitude_deg").alias("lat_deg"),
        F.avg("longitude_deg").alias("lon_deg"),
        F.min("datetime_utc").alias("first_seen_utc"),
        F.max("datetime_utc").alias("last_seen_utc"),
    )
    platforms = (
        members.groupBy("cluster_id", "platform_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_platforms"))
    )
    spread = (
        members.select("cluster_id", "latitude_deg", "longitude_deg")
        .join(stats.select("cluster_id", F.col("lat_deg").alias("_clat"), F.col("lon_deg").alias("_clon")), "cluster_id")
        .groupBy("cluster_id")
        .agg(
            F.percentile_approx(
                haversine_km("latitude_deg", "longitude_deg", "_clat", "_clon"), 0.9, 10_000
            ).alias("radius_km")
        )
    )

    # Stays: runs of consecutive fixes inside the cluster, merged across short gaps.
    hits = members.select("message_id", F.col("cluster_id").cast("string").alias("site_code"))
    stays = merge_runs(on_site_runs(ordered_fixes, hits))
    per_platform = stays.groupBy("site_code", "platform_id").agg(F.count(F.lit(1)).alias("_stays"))
    returns = per_platform.groupBy(F.col("site_code").cast("long").alias("cluster_id")).agg(
        F.sum("_stays").cast("long").alias("n_stays"),
        F.count(F.when(F.col("_stays") > 1, 1)).cast("long").alias("n_returning_platforms"),
    )

    clusters = stats.join(platforms, "cluster_id").join(spread, "cluster_id").join(
        returns, "cluster_id", "left"
    )
    near = nearest_sites(clusters, sites, lat="lat_deg", lon="lon_deg")
    return near.select(
        "cluster_id",
        "lat_deg",
        "lon_deg",
        "radius_km",
        "n_fixes",
        "n_platforms",
        F.coalesce("n_stays", F.lit(0)).cast("long").alias("n_stays"),
        F.coalesce("n_returning_platforms", F.lit(0)).cast("long").alias("n_returning_platforms"),
        "first_seen_utc",
        "last_seen_utc",
        F.col("_best.site_code").alias("nearest_site"),
        F.col("_best.d").alias("nearest_site_km"),
        (F.col("_best.d") <= F.col("_best.radius_km")).alias("known_site"),
    )
