"""Great-circle distance between coordinates, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = 6371000.0


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
              radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere of ``radius`` (same unit as the result)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def is_usable_position(lat: Column, lon: Column) -> Column:
    """A recorded position with both coordinates, and not the (0, 0) placeholder."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
