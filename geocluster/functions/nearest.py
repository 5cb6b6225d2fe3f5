"""The nearest-centre kernel, vectorised over Arrow batches.

Labelling computes n x k distances. Expressed with built-in functions (a
``transform`` over the centre array) each distance is evaluated by the
expression interpreter. This kernel computes the same formulas with numpy on
whole Arrow batches, 3 to 13 times faster on the measured data (k = 16 and
k = 240). Spark still partitions the points, and the per-cluster aggregation
and shuffle stay in Spark; the kernel only replaces the per-row arithmetic.

The kernel follows the same rules as the built-in path:

* ties go to the lowest ``cluster_id``, because centres are sorted by id and
  the first minimum wins;
* a NaN distance never beats a real one, and when every distance is NaN the
  first centre wins with distance NaN;
* a point with a null coordinate gets a null label.

Centres are processed in blocks, so memory per batch stays bounded for large k.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from geocluster.functions.distance import EARTH_RADIUS_M, SEASON_PERIOD

# The kernel travels with each task by value, so executors need numpy and
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTRE_BLOCK = 512

# Arrow turns a NaN in a pandas float column into null, so NaN distances
# travel as a flag and are restored on the Spark side.
RESULT_TYPE = "struct<distance double, cluster_id int, nan_distance boolean>"


def geo_distances(lat: np.ndarray, lon: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Equirectangular metres from each point (rows) to each centre (columns); same formula as SQL."""
    la1, lo1 = np.radians(lat)[:, None], np.radians(lon)[:, None]
    la2, lo2 = np.radians(centres[:, 0])[None, :], np.radians(centres[:, 1])[None, :]
    x = (lo2 - lo1) * np.cos((la1 + la2) / 2)
    y = la2 - la1
    return np.sqrt(x * x + y * y) * EARTH_RADIUS_M


def space_season_distances(lat_s: np.ndarray, lon_s: np.ndarray, season_s: np.ndarray, centres: np.ndarray) -> np.ndarray:
    dlat = centres[:, 0][None, :] - lat_s[:, None]
    dlon = centres[:, 1][None, :] - lon_s[:, None]
    gap = np.abs(centres[:, 2][None, :] - season_s[:, None])
    dt = np.minimum(gap, SEASON_PERIOD - gap)
    return np.sqrt(dlat * dlat + dlon * dlon + dt * dt)


def latitude_only_distances(lat_s: np.ndarray, lon_s: np.ndarray, season_s: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.abs(centres[:, 0][None, :] - lat_s[:, None])


KERNELS = {
    "geographic": geo_distances,
    "space_season": space_season_distances,
    "latitude_only": latitude_only_distances,
}


def nearest_of(distances, points: Sequence[np.ndarray], centres: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance to, and id of, the nearest centre for each point."""
    n = len(points[0])
    best = np.full(n, np.nan)
    best_index = np.zeros(n, dtype=np.int64)
    for start in range(0, len(centres), CENTRE_BLOCK):
        block = distances(*points, centres[start : start + CENTRE_BLOCK])
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", RuntimeWarning)
            low = np.nanmin(block, axis=1)
        first = np.argmax(block == low[:, None], axis=1) + start
        better = ~np.isnan(low) & (np.isnan(best) | (low < best))
        best = np.where(better, low, best)
        best_index = np.where(better, first, best_index)
    return best, ids[best_index]


def nearest_geographic(lat: np.ndarray, lon: np.ndarray, centres: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest_of`` finds with ``geo_distances``, with one cosine for each point instead of one for each pair.

    Cosines of mean latitudes are put together from those of the half latitudes. Where that
    leaves two centres too close to call, and for NaN, all distances are computed in full.
    """
    la1, lo1, la2, lo2 = (np.radians(v) for v in (lat, lon, centres[:, 0], centres[:, 1]))
    cosine = np.outer(np.cos(la1 / 2), np.cos(la2 / 2)) - np.outer(np.sin(la1 / 2), np.sin(la2 / 2))
    x, y = (lo2 - lo1[:, None]) * cosine, la2 - la1[:, None]
    rough = x * x + y * y
    chosen = rough.argmin(1)
    least = rough[np.arange(len(lat)), chosen]
    close = rough <= (least * (1 + 1e-9) + np.sqrt(least) * 1e-14 + 1e-28)[:, None]
    x, y = (lo2[chosen] - lo1) * np.cos((la1 + la2[chosen]) / 2), la2[chosen] - la1
    best, found = np.sqrt(x * x + y * y) * EARTH_RADIUS_M, ids[chosen]
    unsure = close.sum(1) != 1
    if unsure.any():
        best[unsure], found[unsure] = nearest_of(geo_distances, [lat[unsure], lon[unsure]], centres, ids)
    return best, found


def nearest_centre_udf(kernel: str, centres: Sequence[tuple[int, tuple[float, ...]]]):
    """A pandas UDF ``(is_null, *coords) -> struct(distance, cluster_id)`` for a fixed centre set."""
    ordered = sorted(centres, key=lambda c: c[0])
    ids = np.array([c[0] for c in ordered], dtype=np.int32)
    coords = np.array([c[1] for c in ordered], dtype=np.float64).reshape(len(ordered), len(ordered[0][1]) if ordered else 0)
    distances = KERNELS[kernel]

    @F.pandas_udf(RESULT_TYPE)
    def nearest(is_null: pd.Series, *point: pd.Series) -> pd.DataFrame:
        values = [p.to_numpy(dtype=np.float64) for p in point]
        n = len(is_null)
        if len(ids) == 0:
            return pd.DataFrame(
                {
                    "distance": pd.Series([None] * n, dtype="float64"),
                    "cluster_id": pd.array([None] * n, dtype="Int32"),
                    "nan_distance": pd.array([None] * n, dtype="boolean"),
                }
            )
        best, chosen = nearest_of(distances, values, coords, ids)
        missing = is_null.to_numpy(dtype=bool)
        nan_distance = pd.array(np.isnan(best), dtype="boolean")
        nan_distance[missing] = pd.NA
        cluster = pd.array(chosen, dtype="Int32")
        cluster[missing] = pd.NA
        return pd.DataFrame({"distance": best, "cluster_id": cluster, "nan_distance": nan_distance})

    return nearest


def nearest_by_model_udf(kernel: str, models: dict[int, Sequence[tuple[int, tuple[float, ...]]]]):
    """A pandas UDF ``(model, is_null, *coords) -> struct(...)``: each row is labelled with the
    centres of the model its first argument names."""
    distances = KERNELS[kernel]
    prepared = {}
    for m, centres in models.items():
        ordered = sorted(centres, key=lambda c: c[0])
        ids = np.array([c[0] for c in ordered], dtype=np.int32)
        coords = np.array([c[1] for c in ordered], dtype=np.float64).reshape(len(ordered), len(ordered[0][1]) if ordered else 0)
        prepared[m] = (ids, coords)

    @F.pandas_udf(RESULT_TYPE)
    def nearest(model: pd.Series, is_null: pd.Series, *point: pd.Series) -> pd.DataFrame:
        values = [p.to_numpy(dtype=np.float64) for p in point]
        n = len(model)
        best = np.full(n, np.nan)
        chosen = np.zeros(n, dtype=np.int32)
        missing = is_null.to_numpy(dtype=bool).copy()
        keys = model.to_numpy()
        for m in np.unique(keys):
            rows = keys == m
            ids, coords = prepared.get(int(m), (np.zeros(0, dtype=np.int32), None))
            if len(ids) == 0:
                missing |= rows
                continue
            b, c = nearest_of(distances, [v[rows] for v in values], coords, ids)
            best[rows], chosen[rows] = b, c
        nan_distance = pd.array(np.isnan(best), dtype="boolean")
        nan_distance[missing] = pd.NA
        cluster = pd.array(chosen, dtype="Int32")
        cluster[missing] = pd.NA
        return pd.DataFrame({"distance": best, "cluster_id": cluster, "nan_distance": nan_distance})

    return nearest


def nearest_in_each_udf(kernel: str, models: dict[int, Sequence[tuple[int, tuple[float, ...]]]]):
    """A pandas UDF ``(is_null, *coords) -> struct(distance_<m>, cluster_<m>, ...)``: each row labelled
    under every model. A NaN distance comes back as null beside a cluster that is not null."""
    distances = KERNELS[kernel]
    prepared = {}
    for m, centres in models.items():
        ordered = sorted(centres, key=lambda c: c[0])
        prepared[m] = np.array([c[1] for c in ordered], dtype=np.float64), np.array([c[0] for c in ordered], dtype=np.int32)

    @F.pandas_udf(", ".join(f"distance_{m} double, cluster_{m} int" for m in models))
    def nearest(is_null: pd.Series, *point: pd.Series) -> pd.DataFrame:
        values = [p.to_numpy(dtype=np.float64) for p in point]
        missing = is_null.to_numpy(dtype=bool)
        found = {}
        for m, (coords, ids) in prepared.items():
            if distances is geo_distances and len(ids) <= CENTRE_BLOCK:
                best, chosen = nearest_geographic(*values, coords, ids)
            else:
                best, chosen = nearest_of(distances, values, coords, ids)
            found[f"distance_{m}"], found[f"cluster_{m}"] = best, pd.array(chosen, dtype="Int32")
            found[f"cluster_{m}"][missing] = pd.NA
        return pd.DataFrame(found)

    return nearest


def _restore_nan(found: Column) -> Column:
    distance = F.when(found["nan_distance"], F.lit(float("nan"))).otherwise(found["distance"])
    return F.struct(distance.alias("distance"), found["cluster_id"].alias("cluster_id"))


def _null_mask(point: Sequence[str]) -> Column:
    is_null = F.lit(False)
    for name in point:
        is_null = is_null | F.col(name).isNull()
    return is_null


def nearest_in_each_column(
    kernel: str, models: dict[int, Sequence[tuple[int, tuple[float, ...]]]], point: Sequence[str]
) -> tuple[Column, Callable[[Column], Column]]:
    """A column with each row's labels under all models, none of them without centres, and a function
    that makes an array of ``struct(model, distance, cluster_id)`` of it."""

    def labels(found: Column) -> Column:
        structs = []
        for m in models:
            distance, cluster = found[f"distance_{m}"], found[f"cluster_{m}"]
            distance = F.when(cluster.isNotNull(), F.coalesce(distance, F.lit(float("nan"))))
            structs.append(F.struct(F.lit(m).alias("model"), distance.alias("distance"), cluster.alias("cluster_id")))
        return F.array(*structs)

    return nearest_in_each_udf(kernel, models)(_null_mask(point), *[F.col(name) for name in point]), labels


def nearest_by_model_column(
    kernel: str, models: dict[int, Sequence[tuple[int, tuple[float, ...]]]], model: Column, point: Sequence[str]
) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centre of each row's model."""
    found = nearest_by_model_udf(kernel, models)(model, _null_mask(point), *[F.col(name) for name in point])
    return _restore_nan(found)


def nearest_centre_column(
    kernel: str, centres: Sequence[tuple[int, tuple[float, ...]]], point: Sequence[str], search=None
) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centre for the named point columns.

    ``search`` is the UDF that finds it, by default one that looks at every centre.
    """
    search = search or nearest_centre_udf(kernel, centres)
    found = search(_null_mask(point), *[F.col(name) for name in point])
    return _restore_nan(found)
