"""Fits that skip comparisons give the centres and steps of the plain fit."""

import random

import pytest

from geocluster.operators import kmeans
from geocluster.operators.assignment import SPACE_SEASON, Centre
from geocluster.operators.bounded_kmeans import fit_with_bounds
from geocluster.plans import fitting


def summary(fit):
    return fit.steps, fit.converged, [(c.cluster_id, c.n, *(round(x, 7) for x in c.coords)) for c in fit.centres]


@pytest.fixture(scope="module")
def points(spark):
    """Made up for the test: clumps around New Year and elsewhere, repeated points, and points halfway between centres."""
    pick = random.Random(4)
    clumps = [tuple(pick.uniform(0, 100) for _ in range(3)) for _ in range(7)] + [(50, 50, 99.5), (20, 80, 0.2)]
    rows = [(pick.gauss(a, 4), pick.gauss(b, 4), pick.gauss(c, 4) % 100) for a, b, c in clumps for _ in range(300)]
    rows += rows[:200] + [(10.0, 10.0, 50.0)] * 50
    return spark.createDataFrame(rows, "lat_s double, lon_s double, season_s double").cache()


@pytest.mark.parametrize("refresh", [0.0, 0.5, 100.0])
def test_equals_the_plain_fit(points, refresh):
    pick = random.Random(5)
    start = [Centre(i, tuple(pick.uniform(0, 100) for _ in range(3))) for i in range(9)]
    # One centre has no points and vanishes; two are equal, and the lower id wins.
    start += [Centre(20, (1000.0, 1000.0, 50.0)), Centre(30, start[2].coords)]
    expected = kmeans.fit(points, start, SPACE_SEASON, 25, 0.01)
    got, work = fit_with_bounds(points, start, 25, 0.01, refresh)
    assert summary(got) == summary(expected) and expected.steps > 4
    assert [w.photos for w in work] == [points.count()] * got.steps
    if refresh == 0.5:
        assert sum(w.compared for w in work) < 0.7 * sum(w.photos for w in work)


def test_one_centre_no_centre_and_no_points(points):
    one = [Centre(3, (0.0, 0.0, 0.0))]
    for rows, start in ((points, one), (points, []), (points.where("false"), one)):
        assert summary(fit_with_bounds(rows, start, 5, 0.01)[0]) == summary(kmeans.fit(rows, start, SPACE_SEASON, 5, 0.01))


def test_query_equals_the_plain_one(spark, sf001):
    plain = [(r["cluster_id"], r["n_photos"], r["steps"]) for r in fitting.kmeans_3d(spark, sf001).collect()]
    rows = fitting.bounded_kmeans_3d(spark, sf001).collect()
    assert [(r["cluster_id"], r["n_photos"], r["steps"]) for r in rows] == plain
    assert 0.2 < rows[0]["skipped_share"] < 1
