"""Density hotspots and outlines against brute force, on made-up photos."""

import random

import numpy as np
import pytest

from geocluster.functions.nearest import geo_distances
from geocluster.operators.components import connected_components
from geocluster.operators.density import density_hotspots
from geocluster.operators.outlines import corners, hotspot_outlines

PHOTOS = "source_file string, line_no long, latitude double, longitude double"


def scattered(seed, latitude, n=2000):
    """Clusters of several shapes, one far longer than a grid cell, repeated places and stray photos."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 5
        if kind == 0:
            y, x = pick.uniform(0, 0.05), 0.2 + pick.gauss(0, 0.002)
        elif kind == 1:
            y, x = pick.choice([0.1, 0.1045]) + pick.gauss(0, 0.0012), pick.gauss(0, 0.003)
        elif kind == 2:
            y, x = (0.2, 0.3) if i % 3 else (0.2 + pick.gauss(0, 0.004), 0.3 + pick.gauss(0, 0.008))
        else:
            y, x = pick.uniform(-0.05, 0.25), pick.uniform(-0.1, 0.4)
        rows.append(("f", i, round(latitude + y, 6), round(25 + x, 6)))
    return rows


def by_brute_force(rows, radius, least):
    place = np.array([r[2:] for r in rows])
    distance = geo_distances(place[:, 0], place[:, 1], place)
    near = distance <= radius
    dense = near.sum(1) >= least
    label = np.where(dense, np.arange(len(rows)), len(rows))
    while True:
        lower = np.where(dense, np.where(near & dense, label, len(rows)).min(1), len(rows))
        if (lower == label).all():
            break
        label = lower
    groups = {g: np.flatnonzero(label == g) for g in set(label[dense].tolist())}
    order = sorted(groups, key=lambda g: (-len(groups[g]), min(map(tuple, place[groups[g]].tolist()))))
    ids = {g: i for i, g in enumerate(order)}
    found = {}
    for i, r in enumerate(rows):
        if dense[i]:
            found[r[1]] = True, ids[label[i]]
        else:
            nearest = min(((distance[i, j], ids[label[j]]) for j in np.flatnonzero(near[i] & dense)), default=(0, None))
            found[r[1]] = False, nearest[1]
    return found


@pytest.mark.parametrize("latitude, least", [(60.0, 20), (-0.1, 12)])
def test_density_hotspots_equal_brute_force(spark, latitude, least):
    rows = scattered(7, latitude)
    expected = by_brute_force(rows, 500.0, least)
    photos = spark.createDataFrame(rows, PHOTOS)
    got = {r["line_no"]: (r["dense"], r["hotspot_id"]) for r in density_hotspots(photos, 500.0, least).collect()}
    assert got == expected
    assert len({h for _, h in expected.values()}) > 3 and any(not d and h is not None for d, h in expected.values())


def test_no_photos_and_strays_only(spark):
    photos = spark.createDataFrame([("f", 1, 60.0, 25.0), ("f", 2, 90.0, 180.0), ("f", 3, -90.0, -180.0)], PHOTOS)
    assert density_hotspots(photos.where("false")).count() == 0
    assert all(not r["dense"] and r["hotspot_id"] is None for r in density_hotspots(photos).collect())


@pytest.mark.parametrize("at_once", [5, 1000])
def test_components_at_any_size(spark, at_once):
    pick = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)] + [(7, 7), (None, 3)]
    parent = list(range(200))
    for _ in range(200):
        for a, b in links:
            if a is not None:
                parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), at_once).collect()}
    nodes = {n for a, b in links if a is not None and a != b for n in (a, b)}
    assert got == {n: parent[n] for n in nodes}


def test_outlines_hold_every_photo(spark):
    pick = random.Random(4)
    groups = {0: [(pick.gauss(0, 1e4), pick.gauss(0, 1e4)) for _ in range(900)], 1: [(5, 5)] * 3, 2: [(i, 2 * i) for i in range(9)], 3: [(y, x) for y in range(5) for x in range(5)]}
    groups = {g: [(60_000_000 + round(y), 25_000_000 + round(x)) for y, x in p] for g, p in groups.items()}
    rows = [(g, y / 1e6, x / 1e6) for g, p in groups.items() for y, x in p] + [(None, 1.0, 1.0)]
    pick.shuffle(rows)
    labelled = spark.createDataFrame(rows, "hotspot_id int, latitude double, longitude double").repartition(5)
    got = {r["hotspot_id"]: (r["n_photos"], [(round(p["latitude"] * 1e6), round(p["longitude"] * 1e6)) for p in r["outline"]]) for r in hotspot_outlines(labelled).collect()}
    for g, points in groups.items():
        n, outline = got[g]
        assert n == len(points) and outline[0] == min(points) and set(outline) <= set(points)
        for (y1, x1), (y2, x2), (y3, x3) in zip(outline, outline[1:] + outline[:1], outline[2:] + outline[:2]):
            if len(outline) > 2:
                assert (x2 - x1) * (y3 - y1) > (y2 - y1) * (x3 - x1)
                assert all((x2 - x1) * (y - y1) >= (y2 - y1) * (x - x1) for y, x in points)
    assert [len(got[g][1]) for g in (1, 2, 3)] == [1, 2, 4] and len(got) == 4
    assert corners(np.array([0, 0]), np.array([1, 0])) == [(0, 0), (0, 1)]
