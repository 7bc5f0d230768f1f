"""Geographic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geostream.functions.timecols import col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def grid_cell(value: str | Column, cells_per_degree: int = 1) -> Column:
    """Integer grid index ``floor(value * cells_per_degree)``."""
    c = col(value).cast("double")
    if cells_per_degree != 1:
        c = c * F.lit(float(cells_per_degree))
    return F.floor(c).cast("int")
