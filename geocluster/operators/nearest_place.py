"""The nearest of any number of places, when there are too many to send to every task.

Places are cut into tiles of about equal size, whose bounding boxes are few
enough to send around. A point is first looked up in the tile nearest to it. The distance
found rules out most other tiles; those that could hold a nearer place are
searched as well. Each tile is searched by a tree of its places, and a tile with
very many points is searched by several tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.functions.centre_index import CentreIndex, box_distance
from geocluster.operators.components import sent_if_small, store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACES_PER_TILE = 200_000
POINTS_PER_GROUP = 200_000
FOUND = "latitude double, longitude double, distance_m double, place_latitude double, place_longitude double"


def _tiled(places: DataFrame, per_tile: int) -> DataFrame:
    """``places`` with ``tile``: strips of latitude, each cut by longitude, of about ``per_tile`` places."""
    strips = math.ceil(math.sqrt(places.count() / per_tile))
    if strips <= 1:
        return places.withColumn("tile", F.lit(0))
    cuts = [i / strips for i in range(1, strips)]
    rows = places.agg(F.percentile_approx("latitude", cuts).alias("north")).first()
    strip = F.size(F.filter(F.lit(rows["north"]), lambda north: F.col("latitude") > north))
    places = places.withColumn("strip", strip)
    across = places.groupBy("strip").agg(F.percentile_approx("longitude", cuts).alias("east"))
    places = places.join(F.broadcast(across), "strip")
    column = F.size(F.filter("east", lambda east: F.col("longitude") > east))
    return places.select("latitude", "longitude", (F.col("strip") * strips + column).alias("tile"))


def _routes(tiles: np.ndarray):
    """Each point with the tiles to search: the nearest one, or all others that could hold a place within ``distance_m``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, boxes = tiles[0].astype(np.int64), tiles[1:]
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                lat, lon = (part.column(c).to_numpy()[:, None] for c in ("latitude", "longitude"))
                bound = box_distance(*boxes, lat, lon)
                home = bound.argmin(1)
                if "distance_m" in part.schema.names:
                    near = bound <= part.column("distance_m").to_numpy()[:, None]
                    near[np.arange(len(part)), home] = False
                    point, tile = np.nonzero(near)
                else:
                    point, tile = np.arange(len(part)), home
                found = part.select(["latitude", "longitude"]).take(pa.array(point))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(ids[tile], pa.int64())], ["latitude", "longitude", "tile"])

    return run


def _search(points: pa.Table, places: pa.Table) -> pa.Table:
    """The nearest place of one tile for each point."""
    lat, lon = (places.column(c).to_numpy() for c in ("latitude", "longitude"))
    distance, nearest = CentreIndex(lat, lon, np.arange(len(lat))).nearest(*(points.column(c).to_numpy() for c in ("latitude", "longitude")))
    columns = [points.column("latitude"), points.column("longitude"), pa.array(distance), pa.array(lat[nearest]), pa.array(lon[nearest])]
    return pa.Table.from_arrays(columns, ["latitude", "longitude", "distance_m", "place_latitude", "place_longitude"])


def _searched(routed: DataFrame, places: DataFrame) -> DataFrame:
    """Points (latitude, longitude, tile) with the nearest place of their tile, as stored table."""
    routed = store(routed, "routed")
    groups = routed.groupBy("tile").agg(F.ceil(F.count("*") / POINTS_PER_GROUP).cast("int").alias("parts"))
    groups = store(groups, "tiles")
    points = routed.join(F.broadcast(groups), "tile").withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), F.col("parts")).cast("int"))
    copies = places.join(F.broadcast(groups), "tile").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    points, copies = (df.select("tile", "part", "latitude", "longitude") for df in (points, copies))
    return store(points.groupBy("tile", "part").cogroup(copies.groupBy("tile", "part")).applyInArrow(_search, FOUND), "found")


def nearest_places(points: DataFrame, places: DataFrame, per_tile: int = PLACES_PER_TILE) -> DataFrame:
    """``points`` with ``place_latitude``, ``place_longitude`` and ``distance_m`` of the nearest of ``places``.

    Distances are in metres and don't wrap at 180 degrees. Of equally near
    places any may be given. Without places, the three columns are null. Both
    tables have ``latitude`` and ``longitude``, never null; repeated places and
    points cost little.
    """
    columns = [c for c in points.columns if c not in ("place_latitude", "place_longitude", "distance_m")]
    places = store(places.select("latitude", "longitude").distinct(), "places")
    places = store(_tiled(places, per_tile).select("latitude", "longitude", F.col("tile").cast("long").alias("tile")), "tiled")
    boxes = places.groupBy("tile").agg(*[f(c) for c in ("latitude", "longitude") for f in (F.min, F.max)]).collect()
    if not boxes:
        none = F.lit(None).cast("double")
        return points.select(*columns, *[none.alias(c) for c in ("place_latitude", "place_longitude", "distance_m")])
    tiles = np.array([tuple(r) for r in sorted(boxes)], np.float64).T
    asked = points.select("latitude", "longitude").distinct()
    routed = "latitude double, longitude double, tile long"
    found = _searched(asked.mapInArrow(_routes(tiles), routed), places)
    if len(boxes) > 1:
        found = found.union(_searched(found.select("latitude", "longitude", "distance_m").mapInArrow(_routes(tiles), routed), places))
        nearest = F.min(F.struct("distance_m", "place_latitude", "place_longitude")).alias("nearest")
        found = store(found.groupBy("latitude", "longitude").agg(nearest).select("latitude", "longitude", "nearest.*"), "nearest")
    return points.select(*columns).join(sent_if_small(found), ["latitude", "longitude"], "left").select(*columns, "place_latitude", "place_longitude", "distance_m")
