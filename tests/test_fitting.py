"""Labelling, seeding and the k-means loop against brute-force Python versions."""

import random

import pytest

from geocluster.functions.distance import geo_distance_m_py
from geocluster.operators import kmeans
from geocluster.operators.assignment import GEOGRAPHIC, Centre, assign_nearest, centres_frame
from geocluster.operators.seeding import seed_centers_2d


def brute_nearest(point, centres):
    best = None
    for c in sorted(centres, key=lambda c: c.cluster_id):
        d = geo_distance_m_py(point[0], point[1], *c.coords)
        if best is None or d < best[0]:
            best = (d, c.cluster_id)
    return best


def brute_fit(points, start, max_iter=20, tol=20.0):
    centres = {c.cluster_id: c.coords for c in start}
    for step in range(1, max_iter + 1):
        groups = {}
        for p in points:
            d, cid = brute_nearest(p, [Centre(i, xy) for i, xy in centres.items()])
            groups.setdefault(cid, []).append(p)
        new = {i: (sum(p[0] for p in g) / len(g), sum(p[1] for p in g) / len(g)) for i, g in groups.items()}
        settled = all(i in new for i in centres) and all(geo_distance_m_py(*centres[i], *new[i]) <= tol for i in new)
        centres = new
        if settled:
            break
    return centres, step


@pytest.fixture(scope="module")
def points():
    rng = random.Random(7)
    hubs = [(60.2, 24.9), (61.5, 23.8), (65.0, 25.5), (62.9, 27.7)]
    pts = []
    for _ in range(400):
        lat, lon = rng.choice(hubs)
        pts.append((lat + rng.gauss(0, 0.05), lon + rng.gauss(0, 0.05)))
    pts += [pts[0]] * 5
    return pts


def frame(spark, pts):
    return spark.createDataFrame(pts, "latitude double, longitude double")


def test_labels_match_brute_force_with_ties(spark, points):
    centres = [Centre(0, (60.6, 24.8)), Centre(1, (62.8, 27.4)), Centre(2, (65.9, 25.6)), Centre(3, (60.6, 24.8))]
    got = assign_nearest(frame(spark, points), centres_frame(spark, centres, GEOGRAPHIC)).collect()
    for row in got:
        d, cid = brute_nearest((row["latitude"], row["longitude"]), centres)
        assert row["cluster_id"] == cid and cid != 3
        assert row["distance_m"] == pytest.approx(d, rel=1e-12)


def test_fit_matches_brute_force(spark, points):
    start = [Centre(i, points[i * 97]) for i in range(4)]
    result = kmeans.fit(frame(spark, points), start, GEOGRAPHIC)
    expected, steps = brute_fit(points, start)
    assert result.steps == steps
    assert {c.cluster_id for c in result.centres} == set(expected)
    for c in result.centres:
        assert c.coords == pytest.approx(expected[c.cluster_id], abs=1e-9)
    assert sum(c.n for c in result.centres) == len(points)


def test_centre_nearest_to_nothing_vanishes(spark, points):
    start = [Centre(0, (60.2, 24.9)), Centre(1, (61.5, 23.8)), Centre(2, (65.0, 25.5)), Centre(3, (62.9, 27.7)), Centre(9, (10.0, 10.0))]
    result = kmeans.fit(frame(spark, points), start, GEOGRAPHIC, max_iter=1)
    assert 9 not in {c.cluster_id for c in result.centres}


def test_seeds_are_distinct_reproducible_and_capped(spark):
    # 11 rows at 10 locations.
    rows = [(60.0 + i / 10, 25.0) for i in range(10)] + [(60.0, 25.0)]
    df = frame(spark, rows)
    a = seed_centers_2d(df, 16, 42).orderBy("cluster_id").collect()
    b = seed_centers_2d(df, 16, 42).orderBy("cluster_id").collect()
    assert a == b and len(a) == 10
    assert len({(r["latitude"], r["longitude"]) for r in a}) == 10
    assert [r["cluster_id"] for r in a] == list(range(10))
    assert seed_centers_2d(df.limit(0), 16, 42).count() == 0


def test_resumed_fit_ends_like_an_uninterrupted_one(spark, points, tmp_path):
    start = [Centre(i, points[i * 97]) for i in range(4)]
    whole = kmeans.fit(frame(spark, points), start, GEOGRAPHIC, tol=0.0, max_iter=6)
    first = kmeans.fit(frame(spark, points), start, GEOGRAPHIC, tol=0.0, max_iter=2)
    state = str(tmp_path / "state")
    resumed = kmeans.fit_resumable(frame(spark, points), state, GEOGRAPHIC, 6, 0.0, initial=first.centres, initial_step=2)
    assert resumed.steps == whole.steps
    for a, b in zip(resumed.centres, whole.centres):
        assert a.cluster_id == b.cluster_id and a.coords == pytest.approx(b.coords, abs=1e-9)
    again = kmeans.fit_resumable(frame(spark, points), state, GEOGRAPHIC, 6, 0.0)
    assert again.steps == whole.steps


def test_models_fitted_together_match_separate_fits(spark, points):
    starts = {2: [Centre(i, points[i * 53]) for i in range(2)], 4: [Centre(i, points[i * 97]) for i in range(4)]}
    together = kmeans.fit_models(frame(spark, points), starts, GEOGRAPHIC)
    for k, start in starts.items():
        alone = kmeans.fit(frame(spark, points), start, GEOGRAPHIC)
        assert together[k].steps == alone.steps
        for a, b in zip(together[k].centres, alone.centres):
            assert a.coords == pytest.approx(b.coords, abs=1e-9)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_expression_labelling_has_no_python_and_no_shuffle(spark, points):
    centres = [Centre(0, (60.6, 24.8)), Centre(1, (62.8, 27.4))]
    plan = plan_of(assign_nearest(frame(spark, points), centres, kernel="expressions"))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_vectorised_labelling_is_batched_and_has_no_shuffle(spark, points):
    centres = [Centre(0, (60.6, 24.8)), Centre(1, (62.8, 27.4))]
    plan = plan_of(assign_nearest(frame(spark, points), centres))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan


def test_kernels_agree_including_nan_and_null(spark):
    # Made-up points: one with NaN latitude (kept by the literal rules) and one with a null.
    rows = [(60.0, 25.0), (float("nan"), 25.0), (None, 25.0), (60.6, 24.8), (62.0, 26.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    centres = [Centre(0, (60.6, 24.8)), Centre(1, (62.8, 27.4)), Centre(3, (60.6, 24.8))]
    a = assign_nearest(df, centres).collect()
    b = assign_nearest(df, centres, kernel="expressions").collect()
    for x, y in zip(a, b):
        assert x["cluster_id"] == y["cluster_id"]
        assert (x["distance_m"] is None and y["distance_m"] is None) or x["distance_m"] == pytest.approx(
            y["distance_m"], rel=1e-12, nan_ok=True
        )
    assert a[1]["cluster_id"] == 0 and a[2]["cluster_id"] is None


def test_grouped_seeds_equal_separate_draws(spark, points):
    from geocluster.operators.seeding import seed_locations_by_group

    rows = [(i % 3, lat, lon) for i, (lat, lon) in enumerate(points)]
    df = spark.createDataFrame(rows, "g int, latitude double, longitude double")
    grouped = seed_locations_by_group(df, "g", 8, 42)
    for g in range(3):
        alone = seed_centers_2d(df.filter(f"g = {g}"), 8, 42).orderBy("cluster_id").collect()
        assert grouped[g] == [(r["latitude"], r["longitude"]) for r in alone]


def test_larger_draw_extends_smaller_one(spark, points):
    small = seed_centers_2d(frame(spark, points), 4, 42).orderBy("cluster_id").collect()
    large = seed_centers_2d(frame(spark, points), 12, 42).orderBy("cluster_id").collect()
    assert large[:4] == small
