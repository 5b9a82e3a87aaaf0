"""Spherical geometry as Spark column expressions (no UDFs, stays in generated code)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelpath.params import EARTH_RADIUS_KM, KM_PER_DEGREE_BOX, Area


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(
    lat1: Column | str | float,
    lon1: Column | str | float,
    lat2: Column | str | float,
    lon2: Column | str | float,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two positions in degrees.

    The haversine term is clamped at 1 so that floating-point error near antipodal
    points cannot push ``asin`` out of its domain.  A NULL input gives NULL.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(clamped)


def box_bounds(area: Area, km_per_degree: float = KM_PER_DEGREE_BOX) -> tuple[float, float, float, float]:
    """(lat_min, lat_max, lon_min, lon_max) of the rectangle drawn around a study circle.

    The half-height is radius / km_per_degree and the half-width divides that by the
    cosine of the centre latitude, as a cheap first cut before the exact circle test.
    """
    dlat = area.radius_km / km_per_degree
    dlon = area.radius_km / (km_per_degree * math.cos(math.radians(area.center_lat)))
    return (
        area.center_lat - dlat,
        area.center_lat + dlat,
        area.center_lon - dlon,
        area.center_lon + dlon,
    )
