"""Starting centres spread over all places where photos gather.

In each of a few rounds every location is drawn on its own, with a chance that
rises with its photos and the square of its distance to the candidates so far.
One pass over the locations gives many candidates at once. Each then gets
the photos nearest to it as weight, and k of these few are drawn one after the
other in the same manner. A location's draw depends on the seed, the round and the location
only, so the order of the photos doesn't matter.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.distance import geo_distance_m_py
from geocluster.operators.assignment import Centre, assign_nearest
from geocluster.operators.components import store
from geocluster.session import spread

ROUNDS = 5


def _draw(seed: int, turn: int) -> Column:
    """A number between 0 and 1 for each location."""
    key = F.xxhash64(F.lit(seed), F.lit(turn), "latitude", "longitude")
    return (F.pmod(key, F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _total(value: Column) -> Column:
    """A sum that does not depend on the order of the rows."""
    return F.sum(value.cast("decimal(38,6)")).cast("double")


def _weighted_choice(places: list[tuple[float, float, int]], k: int, seed: int) -> list[tuple[float, float]]:
    """k of the weighted places, each drawn by weight and squared distance to those drawn before."""
    draw, chosen = random.Random(seed), []
    squared = [1.0] * len(places)
    while len(chosen) < min(k, len(places)):
        chances = [n * d for (_, _, n), d in zip(places, squared)]
        # Places without photos of their own, or at the same spot up to rounding, come last.
        index = draw.choices(range(len(places)), chances)[0] if math.fsum(chances) > 0 else next(i for i, p in enumerate(places) if p[:2] not in chosen)
        chosen.append(places[index][:2])
        squared = [min(d if len(chosen) > 1 else math.inf, geo_distance_m_py(*p[:2], *chosen[-1]) ** 2) for p, d in zip(places, squared)]
    return chosen


def spread_seeds(photos: DataFrame, k: int = 16, seed: int = 42) -> DataFrame:
    """``min(k, distinct locations)`` locations as ``cluster_id, latitude, longitude``, and ``mean_sq_m2``.

    ``mean_sq_m2`` is the mean squared distance in metres of all photos,
    repeats included, to the nearest centre. No photos give no rows.
    """
    schema = "cluster_id int, latitude double, longitude double, mean_sq_m2 double"
    places = spread(store(photos.groupBy("latitude", "longitude").agg(F.count("*").alias("n")), "places"))
    first = places.orderBy(-F.log(_draw(seed, 0)) / F.col("n"), "latitude", "longitude").first()
    if first is None:
        return photos.sparkSession.createDataFrame([], schema)

    def labelled(chosen: list[tuple[float, float]]) -> tuple[DataFrame, Column]:
        near = assign_nearest(places, [Centre(i, place) for i, place in enumerate(chosen)])
        return near, F.col("n") * F.col("distance_m") * F.col("distance_m")

    candidates = [(first["latitude"], first["longitude"])]
    turn = 0
    while turn < ROUNDS or len(candidates) < k:
        turn += 1
        near, cost = labelled(candidates)
        total = near.agg(_total(cost)).first()[0]
        if not total:
            break
        drawn = near.where((F.col("distance_m") > 0) & (_draw(seed, turn) * total < 2 * k * cost))
        candidates += sorted((r["latitude"], r["longitude"]) for r in drawn.select("latitude", "longitude").collect())
    near, _ = labelled(candidates)
    weights = {r["cluster_id"]: r["n"] for r in near.groupBy("cluster_id").agg(F.sum("n").alias("n")).collect()}
    chosen = _weighted_choice([(*place, weights.get(i, 0)) for i, place in enumerate(candidates)], k, seed)
    near, cost = labelled(chosen)
    mean = near.agg(_total(cost) / F.sum("n")).first()[0]
    return photos.sparkSession.createDataFrame([(i, *place, mean) for i, place in enumerate(chosen)], schema)
