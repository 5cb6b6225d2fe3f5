"""An exact search for the nearest of very many centres: a k-d tree with lower bounds on the distance.

The tree halves the centres at the median of the wider axis until few are
left. All points of an Arrow batch go down together. Each first looks at the one
leaf it falls into, which gives it a near centre; then it visits only nodes whose
bounding box could hold a nearer one, or an equally near one with a lower id.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from geocluster.functions.distance import EARTH_RADIUS_M
from geocluster.functions.nearest import RESULT_TYPE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = 8
# Points far from all centres may have to look at many leaves each, so few go down together.
POINTS_AT_ONCE = 1 << 11


def _metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Equirectangular metres between pairs of points; same formula and order of operations as everywhere."""
    la1, lo1, la2, lo2 = np.radians(lat1), np.radians(lon1), np.radians(lat2), np.radians(lon2)
    x = (lo2 - lo1) * np.cos((la1 + la2) / 2)
    y = la2 - la1
    return np.sqrt(x * x + y * y) * EARTH_RADIUS_M


def box_distance(south, north, west, east, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Metres that every place in a box is away at least, less a little for rounding."""
    y = np.radians(np.maximum(np.maximum(south - lat, lat - north), 0))
    # The cosine of the mean latitude is least at one of the box's edges.
    least = np.minimum(np.cos(np.radians(lat + south) / 2), np.cos(np.radians(lat + north) / 2))
    x = np.radians(np.maximum(np.maximum(west - lon, lon - east), 0)) * np.maximum(least, 0)
    return np.sqrt(x * x + y * y) * EARTH_RADIUS_M * (1 - 1e-9) - 1e-6


class CentreIndex:
    """Centres in the order of a balanced k-d tree; level d has 2**d nodes of equal size, give or take one."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, ids: np.ndarray):
        usable = np.isfinite(lat) & np.isfinite(lon)
        lat, lon, ids = lat[usable], lon[usable], ids[usable]
        n = len(lat)
        self.depth = max(int(np.ceil(np.log2(max(n, 1) / LEAF))), 0)
        order = np.arange(n)
        for level in range(self.depth):
            borders = self._borders(n, level)
            node = np.repeat(np.arange(1 << level), np.diff(borders))
            height, width = (np.maximum.reduceat(v[order], borders[:-1]) - np.minimum.reduceat(v[order], borders[:-1]) for v in (lat, lon))
            tall = height > width * np.cos(np.radians(lat[order[borders[:-1]]]))
            order = order[np.lexsort((np.where(tall[node], lat[order], lon[order]), node))]
        self.lat, self.lon, self.ids = lat[order], lon[order], ids[order]
        self.boxes = []
        for level in range(self.depth + 1):
            starts = self._borders(n, level)[:-1]
            self.boxes.append([f.reduceat(v, starts) if n else v for v in (self.lat, self.lon) for f in (np.minimum, np.maximum)])

    @staticmethod
    def _borders(n: int, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * n >> level

    def _bound(self, level: int, node: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        return box_distance(*(b[node] for b in self.boxes[level]), lat, lon)

    def _look(self, point: np.ndarray, leaf: np.ndarray, lat, lon, best: np.ndarray, chosen: np.ndarray) -> None:
        """Compare points with all centres of a leaf each; a point may occur several times."""
        borders = self._borders(len(self.ids), self.depth)
        starts, sizes = borders[leaf], borders[leaf + 1] - borders[leaf]
        row = np.repeat(point, sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        distance, ids = _metres(lat[row], lon[row], self.lat[at], self.lon[at]), self.ids[at]
        order = np.lexsort((ids, distance, row))
        first = order[np.r_[True, np.diff(row[order]) > 0]] if len(order) else order
        row, distance, ids = row[first], distance[first], ids[first]
        better = (distance < best[row]) | ((distance == best[row]) & (ids < chosen[row]))
        best[row[better]], chosen[row[better]] = distance[better], ids[better]

    def nearest(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance to, and id of, the nearest centre of each point; ties go to the lowest id.

        Points without finite coordinates get distance NaN and the lowest id.
        """
        best = np.full(len(lat), np.inf)
        chosen = np.full(len(lat), self.ids.min() if len(self.ids) else 0, self.ids.dtype)
        finite = np.flatnonzero(np.isfinite(lat) & np.isfinite(lon))
        for k in range(0, len(finite), POINTS_AT_ONCE):
            point = finite[k : k + POINTS_AT_ONCE]
            node = np.zeros(len(point), np.int64)
            for level in range(1, self.depth + 1):
                left = self._bound(level, 2 * node, lat[point], lon[point])
                right = self._bound(level, 2 * node + 1, lat[point], lon[point])
                node = 2 * node + (right < left)
            self._look(point, node, lat, lon, best, chosen)
            node = np.zeros(len(point), np.int64)
            for level in range(1, self.depth + 1):
                point, node = np.repeat(point, 2), np.stack([2 * node, 2 * node + 1], 1).ravel()
                near = self._bound(level, node, lat[point], lon[point]) <= best[point]
                point, node = point[near], node[near]
            self._look(point, node, lat, lon, best, chosen)
        best[np.isinf(best)] = np.nan
        return best, chosen


def indexed_centre_udf(centres: Sequence[tuple[int, tuple[float, ...]]]):
    """A pandas UDF ``(is_null, latitude, longitude) -> struct(distance, cluster_id)`` that searches a tree of the centres.

    A task builds the tree once, when its first batch comes.
    """
    ids = np.array([c[0] for c in centres], np.int32)
    places = np.array([c[1][:2] for c in centres], np.float64).reshape(-1, 2)
    built = []

    @F.pandas_udf(RESULT_TYPE)
    def nearest(is_null: pd.Series, latitude: pd.Series, longitude: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(CentreIndex(places[:, 0], places[:, 1], ids))
        best, chosen = built[0].nearest(latitude.to_numpy(np.float64), longitude.to_numpy(np.float64))
        missing = is_null.to_numpy(dtype=bool)
        nan_distance, cluster = pd.array(np.isnan(best), dtype="boolean"), pd.array(chosen, dtype="Int32")
        nan_distance[missing], cluster[missing] = pd.NA, pd.NA
        return pd.DataFrame({"distance": best, "cluster_id": cluster, "nan_distance": nan_distance})

    return nearest
