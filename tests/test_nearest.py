"""Exact nearest centres and places against a look at every one of them."""

import numpy as np
import pytest

from geocluster.functions.centre_index import CentreIndex
from geocluster.functions.nearest import geo_distances
from geocluster.operators import nearest_place
from geocluster.operators.assignment import INDEXED_PER_BLOCK, Centre, assign_nearest

PLACE = "latitude double, longitude double"


def grid_points(seed, n, span):
    """Random places on a coarse grid, so that many distances are equal."""
    rng = np.random.default_rng(seed)
    return np.round(np.stack([60 + rng.uniform(-span, span, n), 25 + rng.uniform(-span, span, n)], 1), 2)


def test_many_centres_in_one_pass(spark):
    places, points = grid_points(1, 300_000, 20), grid_points(2, 150, 30)
    centres = [Centre(int(i), tuple(map(float, p))) for i, p in zip(np.random.default_rng(3).permutation(len(places)), places)]
    rows = [tuple(map(float, p)) for p in points] + [(None, 1.0), (float("nan"), 1.0)]
    assert len(centres) <= INDEXED_PER_BLOCK
    labelled = assign_nearest(spark.createDataFrame(rows, PLACE), centres)
    got = {(r["latitude"], r["longitude"]): (r["cluster_id"], r["distance_m"]) for r in labelled.collect() if r["latitude"] == r["latitude"]}
    ids = np.array([c.cluster_id for c in centres])
    for lat, lon in points:
        distance = geo_distances(np.array([lat]), np.array([lon]), places)[0]
        assert got[lat, lon] == (ids[distance == distance.min()].min(), distance.min())
    assert got[None, 1.0] == (None, None)


@pytest.mark.parametrize("per_tile", [100, 100_000])
def test_nearest_places_equal_brute_force(spark, monkeypatch, per_tile):
    monkeypatch.setattr(nearest_place, "POINTS_PER_GROUP", 50)
    places, points = grid_points(4, 2500, 3), np.concatenate([grid_points(5, 200, 4), [[-89.0, -179.0], [60.0, 179.0]]])
    points = np.concatenate([points, points[:20], places[:5]])
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(points)], "distance_m int, " + PLACE)
    known = spark.createDataFrame([(float(a), float(b)) for a, b in [*places, *places[:9]]], PLACE)
    got = nearest_place.nearest_places(rows, known, per_tile).collect()
    assert len(got) == len(points)
    for r in got:
        distance = geo_distances(np.array([r["latitude"]]), np.array([r["longitude"]]), places)[0]
        at_place = distance[(places == [r["place_latitude"], r["place_longitude"]]).all(1)]
        assert len(at_place) and abs(r["distance_m"] - distance.min()) < 1e-3 and at_place[0] == r["distance_m"]


def test_without_places(spark):
    rows = spark.createDataFrame([(1.0, 2.0)], PLACE)
    assert nearest_place.nearest_places(rows, rows.where("false")).first()["place_latitude"] is None
    assert nearest_place.nearest_places(rows.where("false"), rows).count() == 0


def test_far_points_are_compared_in_small_parts(monkeypatch):
    """Points far from all places look at many leaves each, which must not all be held at once."""
    rng = np.random.default_rng(6)
    places = np.stack([62 + rng.uniform(0, 1, 50_000), 29 + rng.uniform(0, 1, 50_000)], 1)
    lat, lon = rng.uniform(-60, -40, 20_000), rng.uniform(-180, -100, 20_000)
    sizes, look = [], CentreIndex._look
    monkeypatch.setattr(CentreIndex, "_look", lambda self, point, *rest: (sizes.append(len(point)), look(self, point, *rest)))
    distance, _ = CentreIndex(places[:, 0], places[:, 1], np.arange(len(places))).nearest(lat, lon)
    assert max(sizes) < len(lat) / 2
    for i in range(0, len(lat), 2_000):
        assert distance[i] == geo_distances(lat[i : i + 1], lon[i : i + 1], places).min()
