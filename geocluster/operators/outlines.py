"""Outlines of point groups: the corners of the smallest convex shape around each.

Coordinates are whole millionths of a degree, so corners are decided exactly.
Every task first reduces the points it reads to the corners of each group; only
those are brought together, and a group's corners are few however many points it has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICRO = 1_000_000


def corners(y: np.ndarray, x: np.ndarray) -> list[tuple[int, int]]:
    """Corners (y, x) of the convex hull, anticlockwise with x to the right, from the lowest y, then the lowest x.

    Points on a straight edge are no corners. One point gives one corner, a line its two ends.
    """
    # Of all points with one y only the outermost can be corners.
    order = np.lexsort((x, y))
    y, x = y[order], x[order]
    outer = np.ones(len(y), bool)
    outer[1:-1] = (y[1:-1] != y[:-2]) | (y[1:-1] != y[2:])
    points = list(dict.fromkeys(zip(y[outer].tolist(), x[outer].tolist())))
    if len(points) < 3:
        return points

    def side(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        """Every corner on the right-hand way from the first point to the last, without the last."""
        kept = []
        for p in points:
            while len(kept) > 1 and (kept[-1][1] - kept[-2][1]) * (p[0] - kept[-2][0]) <= (kept[-1][0] - kept[-2][0]) * (p[1] - kept[-2][1]):
                kept.pop()
            kept.append(p)
        return kept[:-1]

    return side(points) + side(reversed(points))


def _partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group, y, x = (batch.column(c).to_numpy() for c in ("hotspot_id", "y", "x"))
        rows = [(g, *c) for g in np.unique(group) for c in corners(y[group == g], x[group == g])]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))], ["hotspot_id", "y", "x"]) if rows else batch


def _merged(table: pa.Table) -> pa.Table:
    found = corners(table.column("y").to_numpy(), table.column("x").to_numpy())
    outline = [{"latitude": y / MICRO, "longitude": x / MICRO} for y, x in found]
    place = pa.struct([("latitude", pa.float64()), ("longitude", pa.float64())])
    return pa.table({"hotspot_id": table.column("hotspot_id")[:1], "outline": pa.array([outline], pa.list_(place))})


def hotspot_outlines(labelled: DataFrame) -> DataFrame:
    """``hotspot_id``, ``n_photos`` and ``outline`` of each hotspot of labelled photos; rows without one are left out.

    Longitude and latitude count as plane x and y, rounded to six decimals.
    """
    points = labelled.where("hotspot_id is not null")
    points = points.select("hotspot_id", *[F.round(F.col(c) * MICRO).cast("long").alias(n) for c, n in (("latitude", "y"), ("longitude", "x"))])
    outlines = points.mapInArrow(_partial, "hotspot_id int, y long, x long").groupBy("hotspot_id")
    outlines = outlines.applyInArrow(_merged, "hotspot_id int, outline array<struct<latitude double, longitude double>>")
    sizes = points.groupBy("hotspot_id").agg(F.count("*").alias("n_photos"))
    return sizes.join(outlines, "hotspot_id").select("hotspot_id", "n_photos", "outline")
