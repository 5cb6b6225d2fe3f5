"""Distances between photos and centres, as Column expressions and as plain Python.

The Python twins run on the driver over the k collected centres of a fit step
(convergence tests); they use the same formulas and operation order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Length of the season axis: 0 and 100 are the same instant of the year.
SEASON_PERIOD = 100.0

ColumnOrValue = Column | float


def _col(value: ColumnOrValue) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def geo_distance_m(lat1: ColumnOrValue, lon1: ColumnOrValue, lat2: ColumnOrValue, lon2: ColumnOrValue) -> Column:
    """Equirectangular distance in metres (not haversine); longitude does not wrap at 180.

    ``R * sqrt(x*x + y*y)`` with angles in radians, ``x = (lon2 - lon1) * cos((lat1 + lat2) / 2)``
    and ``y = lat2 - lat1``.
    """
    la1, lo1, la2, lo2 = (F.radians(_col(v)) for v in (lat1, lon1, lat2, lon2))
    x = (lo2 - lo1) * F.cos((la1 + la2) / 2)
    y = la2 - la1
    return F.sqrt(x * x + y * y) * EARTH_RADIUS_M


def geo_distance_m_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    la1, lo1, la2, lo2 = (math.radians(v) for v in (lat1, lon1, lat2, lon2))
    x = (lo2 - lo1) * math.cos((la1 + la2) / 2)
    y = la2 - la1
    return math.sqrt(x * x + y * y) * EARTH_RADIUS_M


def season_gap(t1: ColumnOrValue, t2: ColumnOrValue) -> Column:
    """Distance between two times of year on the 0-100 scale, wrapping at New Year."""
    gap = F.abs(_col(t2) - _col(t1))
    return F.least(gap, SEASON_PERIOD - gap)


def space_season_distance(
    lat_s1: ColumnOrValue,
    lon_s1: ColumnOrValue,
    t1: ColumnOrValue,
    lat_s2: ColumnOrValue,
    lon_s2: ColumnOrValue,
    t2: ColumnOrValue,
) -> Column:
    """Euclidean distance over the three scaled axes, with time wrapping at New Year."""
    dlat = _col(lat_s2) - _col(lat_s1)
    dlon = _col(lon_s2) - _col(lon_s1)
    dt = season_gap(t1, t2)
    return F.sqrt(dlat * dlat + dlon * dlon + dt * dt)


def space_season_distance_py(a: tuple[float, float, float], b: tuple[float, float, float]) -> float:
    dlat = b[0] - a[0]
    dlon = b[1] - a[1]
    gap = abs(b[2] - a[2])
    dt = min(gap, SEASON_PERIOD - gap)
    return math.sqrt(dlat * dlat + dlon * dlon + dt * dt)


def latitude_only_distance(lat_s1: ColumnOrValue, lat_s2: ColumnOrValue) -> Column:
    """The original 3-D distance: only the scaled latitudes are compared."""
    return F.abs(_col(lat_s2) - _col(lat_s1))


def latitude_only_distance_py(a: tuple[float, ...], b: tuple[float, ...]) -> float:
    return abs(b[0] - a[0])
