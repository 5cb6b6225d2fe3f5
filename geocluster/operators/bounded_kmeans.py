"""K-means steps that look only at photos which may have changed their cluster.

At some steps every photo is compared with all centres, and the distances to the
nearest and to the second nearest are kept with it. When centres have moved
since, the triangle inequality bounds the new distances: the nearest centre is
at most its own move farther away, any other at most the largest move of the
others closer. While the first bound stays below the second, the photo keeps its
cluster and no distance is computed; it never leaves the JVM.

Moves are measured from the kept step straight to the present one, so a step
reads the kept distances and writes nothing. Once the photos looked at again
since then add up to a share of ``refresh`` of all, the next step compares all
anew. The kept table always derives from the points in one step, so a lost
executor costs that step only.

This needs a distance that obeys the triangle inequality. The space-and-season
distance does; the approximate one in metres does not strictly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.functions.nearest import nearest_centre_column
from geocluster.functions.two_nearest import two_nearest
from geocluster.operators.assignment import SPACE_SEASON, Centre
from geocluster.operators.kmeans import Fit, StepRecord, centre_means

# Far above the rounding of a distance within the 0 to 100 scale, far below any move that matters.
ROUNDING = 1e-9


class StepWork(NamedTuple):
    """How many photos a step labelled, and how many of them it compared with all centres."""

    step: int
    photos: int
    compared: int


def _moves(kept: dict[int, Centre], now: dict[int, Centre]) -> list[tuple[int, float, float]]:
    """(centre, its move, the largest move of the others) for each kept centre that is still there."""
    moves = {i: SPACE_SEASON.distance_py(kept[i].coords, c.coords) for i, c in now.items()}
    first, second = (sorted(moves, key=moves.get, reverse=True) + [None, None])[:2]
    others = lambda i: moves.get(second if i == first else first, 0.0)
    return [(i, moves[i], others(i)) for i in moves]


def _marked(kept: DataFrame, moves: list[tuple[int, float, float]]) -> DataFrame:
    """``kept`` with ``same``: whether the photo is sure to stay with its centre."""
    table = kept.sparkSession.createDataFrame(moves, "near int, own_move double, other_move double")
    sure = F.col("upper") + F.col("own_move") + ROUNDING < F.col("lower") - F.col("other_move")
    return kept.join(F.broadcast(table), "near", "left").withColumn("same", F.coalesce(sure, F.lit(False)))


def fit_with_bounds(points: DataFrame, start: Sequence[Centre], max_iter: int = 20, tol: float = 0.1, refresh: float = 0.5) -> tuple[Fit, list[StepWork]]:
    """Refine space-and-season centres as ``kmeans.fit`` does, and report the work of each step.

    Centres, steps and the stop rule are the same: a centre without photos
    vanishes, and the fit ends when all others moved at most ``tol`` or after
    ``max_iter`` steps. ``points`` has ``lat_s``, ``lon_s`` and ``season_s``,
    the last from 0 to 100; cache it, as it is read whenever all photos are compared.
    """
    coords, means = SPACE_SEASON.coords, centre_means(SPACE_SEASON)
    centres = {c.cluster_id: c for c in start}
    history: list[StepRecord] = []
    work: list[StepWork] = []
    kept, kept_centres, looked_at, settled = None, {}, math.inf, False
    try:
        while centres and not settled and len(history) < max_iter:
            pairs = [(i, centres[i].coords) for i in sorted(centres)]
            if looked_at > refresh:
                if kept is not None:
                    kept.unpersist()
                found = two_nearest(SPACE_SEASON.name, pairs)(*[F.col(c) for c in coords])
                kept = points.select(*coords, found.alias("found")).select(*coords, "found.*").persist(StorageLevel.MEMORY_AND_DISK)
                kept_centres, looked_at = centres, 0.0
            marked = _marked(kept, _moves(kept_centres, centres))
            again = marked.where("not same").select(*coords, nearest_centre_column(SPACE_SEASON.name, pairs, coords)["cluster_id"].alias("cluster_id"), F.lit(1).alias("compared"))
            labelled = marked.where("same").select(*coords, F.col("near").alias("cluster_id"), F.lit(0).alias("compared")).union(again)
            rows = labelled.groupBy("cluster_id").agg(*means, F.count("*").alias("photos"), F.sum("compared").alias("compared")).collect()
            photos, compared = sum(r["photos"] for r in rows), sum(r["compared"] for r in rows)
            looked_at += compared / max(photos, 1)
            work.append(StepWork(len(history) + 1, photos, photos if kept_centres is centres else compared))
            new = {r["cluster_id"]: Centre(r["cluster_id"], tuple(r[c] for c in coords), r["photos"]) for r in rows}
            shifts = {i: SPACE_SEASON.distance_py(centres[i].coords, c.coords) for i, c in new.items()}
            history.append(StepRecord(len(history) + 1, sorted(new.values(), key=lambda c: c.cluster_id), shifts))
            settled = len(new) == len(centres) and all(s <= tol for s in shifts.values())
            centres = new
    finally:
        if kept is not None:
            kept.unpersist()
    return Fit(sorted(centres.values(), key=lambda c: c.cluster_id), len(history), settled, history), work
