"""Fixes against the catalogue of named survey sites.

A fix is on a site when its great-circle distance to the site centre is at
most the site's radius. Every site is listed under the grid cells that its
circle touches and every fix looks up its own cell, so a fix is measured against
the sites nearby only, whatever the size of the catalogue. While the list of
cells is small it is broadcast and the fixes are not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.geo import EARTH_RADIUS_KM, haversine_km
from thermocline.operators.joins import MAX_BROADCAST_KEYS, count_bound
from thermocline.session import materialize

# Largest catalogue that travels to every fix when the nearest site is looked for.
MAX_BROADCAST_SITES = 5_000
# Grid cell edge in degrees.
GRID_CELL_DEG = 0.5
KM_PER_DEG = math.pi * EARTH_RADIUS_KM / 180.0

# Circles around each site in which the nearest one is looked for, in turn, each with
# the grid cell edge it is matched by; the last circle covers the Earth.
SEARCH_KM_AND_CELL_DEG = [(50.0, 0.5), (200.0, 2.0), (1_000.0, 10.0), (5_000.0, 45.0), (20_100.0, 90.0)]


def site_table(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_code",
        F.col("lat_deg").alias("site_lat"),
        F.col("lon_deg").alias("site_lon"),
        "radius_km",
    )


def _lat_cell(lat: F.Column, cell: float) -> F.Column:
    # The pole belongs to the last row of cells.
    return F.least(F.floor((lat + F.lit(90.0)) / F.lit(cell)), F.lit(math.ceil(180.0 / cell) - 1)).cast("long")


def _lon_cell(lon: F.Column, cell: float) -> F.Column:
    return F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / F.lit(cell)).cast("long")


def _site_cells(sites: DataFrame, cell: float) -> DataFrame:
    """Each site once per grid cell its bounding box touches."""
    n_lon = int(round(360.0 / cell))
    # A little more than the radius, for a fix that lies on the circle.
    reach = F.col("radius_km") * F.lit(1 + 1e-9) + F.lit(1e-6)
    dlat = reach / F.lit(KM_PER_DEG)
    coslat = F.greatest(F.cos(F.radians(F.abs(F.col("site_lat")) + dlat)), F.lit(1e-6))
    dlon = F.least(reach / (F.lit(KM_PER_DEG) * coslat), F.lit(180.0))
    lat0 = _lat_cell(F.greatest(F.col("site_lat") - dlat, F.lit(-90.0)), cell)
    lat1 = _lat_cell(F.least(F.col("site_lat") + dlat, F.lit(90.0)), cell)
    lon0 = F.floor((F.col("site_lon") - dlon + F.lit(180.0)) / F.lit(cell)).cast("long")
    lon1 = F.floor((F.col("site_lon") + dlon + F.lit(180.0)) / F.lit(cell)).cast("long")
    # A circle that reaches round the Earth meets a cell from both sides.
    around = F.array_distinct(F.transform(F.sequence(lon0, lon1), lambda c: F.pmod(c, F.lit(n_lon).cast("long"))))
    return sites.withColumn("_lat_c", F.explode(F.sequence(lat0, lat1))).withColumn("_lon_c", F.explode(around))


def _pairs_by_cell(fixes: DataFrame, sites: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    """Fixes with the sites whose circle holds them, and their ``distance_km``."""
    keyed = fixes.withColumn("_lat_c", _lat_cell(F.col(lat), cell_deg)).withColumn(
        "_lon_c", _lon_cell(F.col(lon), cell_deg)
    )
    dist = haversine_km(F.col(lat), F.col(lon), F.col("site_lat"), F.col("site_lon"))
    cells = _site_cells(sites, cell_deg)
    if cells.count() <= MAX_BROADCAST_KEYS:
        cells = F.broadcast(cells)
    pairs = keyed.join(cells, ["_lat_c", "_lon_c"]).drop("_lat_c", "_lon_c")
    return pairs.withColumn("distance_km", dist).filter(F.col("distance_km") <= F.col("radius_km"))


def site_hits(
    fixes: DataFrame,
    sites: DataFrame,
    lat: str = "latitude_deg",
    lon: str = "longitude_deg",
    cell_deg: float = GRID_CELL_DEG,
) -> DataFrame:
    """Every (fix, site) pair with the fix inside the site's circle.

    Adds ``site_code``, ``radius_km`` and ``distance_km``; fixes with a NULL
    coordinate are on no site.
    """
    located = fixes.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return _pairs_by_cell(located, site_table(sites), lat, lon, cell_deg).drop("site_lat", "site_lon")


def _nearest_in_circles(places: DataFrame, cat: DataFrame, lat: str, lon: str) -> DataFrame:
    """The nearest site of every place, looked for in ever wider circles.

    A site found within a circle is nearer than all sites outside it, so only
    places without any site in reach go on to the next circle.
    """
    found = None
    for reach, cell in SEARCH_KM_AND_CELL_DEG:
        circles = cat.withColumn("_own", F.col("radius_km")).withColumn("radius_km", F.lit(reach))
        best = F.min(F.struct(F.col("distance_km").alias("d"), "site_code", F.col("_own").alias("radius_km")))
        near = materialize(_pairs_by_cell(places, circles, lat, lon, cell).groupBy(lat, lon).agg(best.alias("_best")))
        found = near if found is None else found.unionByName(near)
        places = materialize(places.join(near, [lat, lon], "left_anti"))
        if places.isEmpty():
            break
    return found


def nearest_sites(
    fixes: DataFrame,
    sites: DataFrame,
    lat: str = "latitude_deg",
    lon: str = "longitude_deg",
) -> DataFrame:
    """Per located fix, the nearest site (ties to the smaller code) and distance.

    A catalogue within the bound travels to every fix; in a larger one the
    nearest site is looked for in ever wider circles.
    """
    cat = site_table(sites)
    n_sites = count_bound(cat)
    located = fixes.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    if n_sites > MAX_BROADCAST_SITES:
        places = materialize(located.select(lat, lon).distinct())
        return located.join(_nearest_in_circles(places, cat, lat, lon), [lat, lon], "left")
    # The checked, bounded catalogue travels with the plan as a literal array;
    # each fix measures every site inside its own task and keeps the minimum.
    rows = cat.orderBy("site_code").collect()
    catalogue = F.array(
        *[
            F.struct(
                F.lit(r["site_code"]).alias("site_code"),
                F.lit(r["site_lat"]).cast("double").alias("site_lat"),
                F.lit(r["site_lon"]).cast("double").alias("site_lon"),
                F.lit(r["radius_km"]).cast("double").alias("radius_km"),
            )
            for r in rows
        ]
    )
    candidates = F.transform(
        catalogue,
        lambda s: F.struct(
            haversine_km(F.col(lat), F.col(lon), s["site_lat"], s["site_lon"]).alias("d"),
            s["site_code"].alias("site_code"),
            s["radius_km"].alias("radius_km"),
        ),
    )
    return located.withColumn("_best", F.array_min(candidates))


def with_first_flag(visits: DataFrame) -> DataFrame:
    """Mark each platform's earliest visit to each site."""
    keys = ["platform_id", "site_code"]
    first = visits.groupBy(*keys).agg(F.min("t_start").alias("_first"))
    return (
        visits.join(first, keys)
        .withColumn("first_at_site", F.col("t_start") == F.col("_first"))
        .drop("_first")
    )
