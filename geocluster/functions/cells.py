"""A grid over the globe whose cells are small enough that any two points of a cell lie within a given distance.

Cells form bands of latitude. In each band they are as wide as the distance
allows at the band's edge nearest to the equator, so they stay about square in
metres. A cell is one integer: its band, then its place in the band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocluster.functions.distance import EARTH_RADIUS_M


@dataclass(frozen=True)
class CellGrid:
    """Cells with a diagonal of at most ``reach_m`` metres."""

    reach_m: float

    @property
    def reach(self) -> float:
        """The distance in degrees of latitude, with room for rounding."""
        return math.degrees(self.reach_m / EARTH_RADIUS_M) * (1 + 1e-9)

    @property
    def height(self) -> float:
        return math.degrees(self.reach_m / EARTH_RADIUS_M) / math.sqrt(2) * (1 - 1e-9)

    def _band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.height)

    def _width(self, band: Column) -> Column:
        """Degrees of longitude per cell of a band."""
        low = band * self.height - 90
        high = low + self.height
        nearest = F.when((low <= 0) & (high >= 0), 0.0).otherwise(F.least(F.abs(low), F.abs(high)))
        return self.height / F.greatest(F.cos(F.radians(nearest)), F.lit(1e-6))

    def _id(self, band: Column, place: Column) -> Column:
        return F.shiftleft(band.cast("long"), 32) + place

    def cell(self, latitude: Column, longitude: Column) -> Column:
        band = self._band(latitude)
        return self._id(band, F.floor((longitude + 180) / self._width(band)))

    def cells_near(self, south: Column, north: Column, west: Column, east: Column) -> Column:
        """All cells that can hold a point within the distance of a box; give a point as a box without extent."""

        def in_band(band: Column) -> Column:
            farthest = F.greatest(F.abs(south), F.abs(north)) + self.reach
            reach = F.least(self.reach / F.greatest(F.cos(F.radians(F.least(farthest, F.lit(90.0)))), F.lit(1e-6)), F.lit(360.0))
            first = F.greatest((west - reach + 180) / self._width(band), F.lit(0.0))
            last = F.least(east + reach + 180, F.lit(360.0)) / self._width(band)
            return F.transform(F.sequence(F.floor(first), F.floor(last)), lambda place: self._id(band, place))

        bands = F.sequence(self._band(F.greatest(south - self.reach, F.lit(-90.0))), self._band(F.least(north + self.reach, F.lit(90.0))))
        return F.flatten(F.transform(bands, in_band))
