"""Large centre sets, several starts, capture years and saved clusters, against plain recomputation."""

import math
from collections import Counter, defaultdict

import numpy as np

from geocluster.functions.nearest import geo_distances
from geocluster.operators.assignment import GEOGRAPHIC, assign_nearest, centre_blocks
from geocluster.plans import cleaning, fitting, inputs, labelling
from geocluster.sinks.text import saved_centres, write_centers


def test_more_centres_than_one_block_holds(spark):
    centres = spark.range(100_500).selectExpr(
        "cast(id as int) as cluster_id", "60 + (id * 7919 % 100003) / 20000 as latitude", "21 + (id * 104729 % 99991) / 12000 as longitude"
    )
    points = spark.range(40).selectExpr("id", "60 + id / 9 as latitude", "21 + id / 5 as longitude")
    rows = centres.collect()
    assert [len(b) for b in centre_blocks(centres, GEOGRAPHIC)] == [100_000, 500]
    places = np.array([(r["latitude"], r["longitude"]) for r in rows])
    for size in (100_000, 60_000):
        for r in assign_nearest(points, centres, block_size=size).collect():
            distances = geo_distances(np.array([r["latitude"]]), np.array([r["longitude"]]), places)[0]
            assert r["cluster_id"] == rows[int(distances.argmin())]["cluster_id"]
            assert math.isclose(r["distance_m"], distances.min())


def test_centre_file_with_and_without_header(spark, tmp_path):
    centres = spark.createDataFrame([(7, 61.5, 24.25), (3, 60.125, 25.5)], "cluster_id int, latitude double, longitude double")
    for header in (True, False):
        write_centers(centres, str(tmp_path / "centres"), header=header)
        assert sorted(map(tuple, saved_centres(spark, str(tmp_path / "centres")).collect())) == [(0, 60.125, 25.5), (1, 61.5, 24.25)]


def test_best_start_costs_least_and_counts_all_photos(spark, sf001):
    rows = fitting.best_of_starts_3d(spark, sf001, starts=3).collect()
    n = cleaning.clean_photos_3d(spark, sf001).count()
    counts, costs = Counter(), {}
    for r in rows:
        counts[r["start"]] += r["n_photos"]
        costs[r["start"]] = r["cost"]
    assert counts == {1: n, 2: n, 3: n}
    assert {r["start"] for r in rows if r["best"]} == {min(costs, key=lambda s: (costs[s], s))}
    single = {r["cluster_id"]: r["latitude"] for r in fitting.hotspots_3d(spark, sf001).collect()}
    first = {r["cluster_id"]: r["latitude"] for r in rows if r["start"] == 1}
    assert first.keys() == single.keys() and all(math.isclose(first[i], single[i]) for i in first)


def test_years_are_fitted_on_their_own(spark, sf001):
    rows = fitting.hotspot_season_labels_by_year(spark, sf001).collect()
    photos = inputs.photos_3d(spark, sf001).collect()
    per_year = Counter(p["taken_at"].year for p in photos)
    found = defaultdict(int)
    for r in rows:
        found[r["capture_year"]] += r["n_photos"]
    assert found == per_year
    year = min(per_year)
    old = [(r["latitude"], r["longitude"]) for r in inputs.centres(spark, sf001, "city16").orderBy("cluster_id").collect()]
    centres = dict(enumerate(old))
    places = np.array([(p["latitude"], p["longitude"]) for p in photos if p["taken_at"].year == year])
    for step in range(1, 21):
        ids = sorted(centres)
        nearest = geo_distances(places[:, 0], places[:, 1], np.array([centres[i] for i in ids])).argmin(axis=1)
        new = {i: tuple(places[nearest == at].mean(axis=0)) for at, i in enumerate(ids) if (nearest == at).any()}
        moved = [GEOGRAPHIC.distance_py(centres[i], new[i]) for i in new]
        settled = len(new) == len(centres) and max(moved) <= 20
        centres = new
        if settled:
            break
    got = {r["cluster_id"]: r for r in rows if r["capture_year"] == year}
    assert got.keys() == centres.keys() and {r["steps"] for r in got.values()} == {step}
    assert all(math.isclose(got[i]["latitude"], centres[i][0], rel_tol=1e-9) for i in centres)


def test_saved_clusters_match_their_largest_share(spark, sf001):
    rows = labelling.match_saved_clusters(spark, sf001).collect()
    by_cluster = defaultdict(list)
    for r in rows:
        by_cluster[r["saved_cluster"]].append(r)
    total = spark.read.parquet(f"{sf001}/point_labels.parquet").count()
    assert sum(r["n_points"] for r in rows) == total
    for shared in by_cluster.values():
        best = min(shared, key=lambda r: (-r["n_points"], r["hotspot_id"]))
        assert [r["hotspot_id"] for r in shared if r["best_match"]] == [best["hotspot_id"]]
        assert math.isclose(sum(r["share_of_cluster"] for r in shared), 1.0)
