"""Spread seeds, exact quantiles, one-to-one matching and busy seasons against plain versions."""

import datetime as dt
import itertools
import os
import random
from fractions import Fraction

import numpy as np
import pytest

from geocluster.functions.nearest import geo_distances
from geocluster.operators.busy_seasons import busy_seasons, seasons_of
from geocluster.operators.matching import cheapest_pairs
from geocluster.operators.quantiles import exact_quantiles
from geocluster.operators.seeding import seed_centers_2d
from geocluster.operators.spread_seeding import spread_seeds
from geocluster.plans import features, fitting, inputs

PLACE = "latitude double, longitude double"


def cost(photos, centres):
    places = np.array([tuple(r) for r in photos.collect()])
    chosen = np.array([(r["latitude"], r["longitude"]) for r in centres])
    return float((geo_distances(places[:, 0], places[:, 1], chosen).min(1) ** 2).mean())


def test_spread_seeds_cost_less_than_even_ones(spark):
    """Made-up photos: one crowded place and many small ones far apart."""
    pick = random.Random(1)
    spots = [(60 + pick.uniform(0, 9), 21 + pick.uniform(0, 9)) for _ in range(14)]
    rows = [(60.17, 24.94)] * 300 + [(60.17 + pick.gauss(0, 0.01), 24.94 + pick.gauss(0, 0.02)) for _ in range(900)]
    rows += [(y + pick.gauss(0, 0.01), x + pick.gauss(0, 0.02)) for y, x in spots for _ in range(40)]
    photos = spark.createDataFrame(rows, PLACE).cache()
    spread, even = [], []
    for seed in range(5):
        centres = spread_seeds(photos, 16, seed).collect()
        places = {(r["latitude"], r["longitude"]) for r in centres}
        assert len(places) == 16 and places <= set(rows) and [r["cluster_id"] for r in centres] == list(range(16))
        assert centres[0]["mean_sq_m2"] == pytest.approx(cost(photos, centres))
        spread.append(centres[0]["mean_sq_m2"])
        even.append(cost(photos, seed_centers_2d(photos, 16, seed).collect()))
    assert sum(spread) < sum(even) / 2 and len(set(spread)) > 1
    assert spread_seeds(photos.repartition(7, "longitude"), 16, 4).collect() == centres


def test_spread_seeds_of_few_places(spark):
    photos = spark.createDataFrame([(60.0, 25.0)] * 3 + [(61.0, 25.0)], PLACE)
    found = spread_seeds(photos, 16).collect()
    assert len(found) == 2 and {r["mean_sq_m2"] for r in found} == {0.0}
    assert spread_seeds(photos.where("false")).count() == 0


def test_exact_quantiles_equal_a_full_sort(spark):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(60, 1e-5, 3000), rng.choice([60.0, 60.000001], 500), [-90.0, 1e-300, 0.0, 5e6]])
    shares = [Fraction(0), Fraction(1, 200), Fraction(1, 2), Fraction(199, 200), Fraction(1)]
    rows = spark.createDataFrame([(float(v), 7.0) for v in values], "a double, b double")
    ordered = np.sort(values)
    expected = [ordered[max(-(-len(values) * s.numerator // s.denominator), 1) - 1] for s in shares]
    assert exact_quantiles(rows, [*(("a", s) for s in shares), ("b", Fraction(1, 3))]) == [*expected, 7.0]
    assert exact_quantiles(rows.where("false"), [("a", Fraction(1, 2))]) is None


def test_robust_scaling_ignores_far_away_photos(spark, sf001):
    rows = features.scale_features_robust(spark, sf001).collect()
    latitude = sorted(r["latitude"] for r in rows)
    n = len(rows)
    low, high = latitude[-(-n // 200) - 1], latitude[-(-199 * n // 200) - 1]
    assert n == inputs.points(spark, sf001).count()
    assert all(r["lat_s"] == pytest.approx(min(max((high - r["latitude"]) / (high - low) * 100, 0), 100)) for r in rows)
    assert np.ptp(np.percentile([r["lat_s"] for r in rows], [10, 90])) > 10


@pytest.mark.parametrize("shape", [(7, 7), (4, 7), (7, 3), (1, 1), (0, 3)])
def test_pairs_are_the_cheapest_of_all(shape):
    rng = np.random.default_rng(5)
    for _ in range(12):
        costs = rng.integers(0, 9, shape).astype(float) * rng.choice([1.0, 0.1])
        pairs = cheapest_pairs(costs)
        small, large = sorted(shape)
        by_small = costs if shape[0] <= shape[1] else costs.T
        least = min(sum(by_small[i, c] for i, c in enumerate(p)) for p in itertools.permutations(range(large), small))
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs) == small
        assert sum(costs[p] for p in pairs) == pytest.approx(least)


def test_refitted_hotspots_keep_their_ids(spark, sf001, tmp_path):
    rows = fitting.stable_hotspot_ids(spark, sf001, set_id="region4", output=str(tmp_path / "saved")).collect()
    assert len({r["cluster_id"] for r in rows}) == len(rows) == 16 and sum(r["moved_m"] is not None for r in rows) == 4
    assert all((r["cluster_id"] < 4) == (r["moved_m"] is not None) for r in rows)
    assert sum(r["n_photos"] for r in rows) == inputs.photos_2d(spark, sf001).count()
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 16 and os.listdir(tmp_path)


def test_busy_seasons_on_a_circle(spark):
    """Made-up places: busy in June and December, busy around New Year, evenly busy."""
    day = dt.datetime(2023, 1, 1)
    peaks = {0: [(165, 300), (345, 200)], 1: [(-4, 150), (3, 150)], 2: []}
    rows = [(c, day + dt.timedelta(days=(d + k % 9 - 4) % 365)) for c, p in peaks.items() for d, n in p for k in range(n)]
    rows += [(c, dt.datetime(2024, 1, 1) + dt.timedelta(days=d)) for c in peaks for d in range(366)]
    got = [tuple(r) for r in busy_seasons(spark.createDataFrame(rows, "cluster_id int, taken_at timestamp_ntz")).collect()]
    found = {(c, no): (first, peak, last) for c, no, first, peak, last, _ in got}
    assert sorted(found) == [(0, 1), (0, 2), (1, 1)]
    assert "June" in found[0, 1][1] and "December" in found[0, 2][1]
    assert "December" in found[1, 1][0] and "January" in found[1, 1][2]
    counts = np.zeros(366, np.int64)
    counts[0] = 5
    assert seasons_of(counts) == [(351, 351, 15, 5)]
