"""Great-circle distance and a lat/lon grid for spatial equi-joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """``2 R asin(sqrt(a))`` with ``a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)``.

    ``a`` is clamped to 1 against rounding; a NULL coordinate gives NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def grid_cell(lat: Column | str, lon: Column | str, cell_deg: float) -> Column:
    """Cell id of a point on a regular lat/lon grid (longitude wrapped)."""
    n_lon = int(round(360.0 / cell_deg))
    lat_i = F.floor((_col(lat) + F.lit(90.0)) / F.lit(cell_deg)).cast("long")
    lon_i = F.floor(F.pmod(_col(lon) + F.lit(180.0), F.lit(360.0)) / F.lit(cell_deg)).cast("long")
    return lat_i * F.lit(n_lon) + F.pmod(lon_i, F.lit(n_lon))
