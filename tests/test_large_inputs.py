"""Plans that must stay small in memory and work on large tables, with their results on small ones."""

import datetime as dt

import numpy as np

from geocluster.functions.nearest import geo_distances, nearest_geographic, nearest_of
from geocluster.operators.aggregates import repeated_photo_ids
from geocluster.operators.assignment import GEOGRAPHIC, Centre
from geocluster.operators.kmeans import label_models


def test_repeated_ids_are_found_before_places_are_counted(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [("a", 1.0, 2.0, day), ("a", 1.0, 2.0, day), ("a", 1.0, 3.0, day), ("b", 1.0, 2.0, day), ("A", 1.0, 2.0, day), ("", 1.0, 2.0, day), ("", 1.0, 2.0, day.replace(year=2023))]
    got = repeated_photo_ids(spark.createDataFrame(rows, "photo_id string, latitude double, longitude double, taken_at timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [("", 2, 1, 2), ("a", 3, 2, 1)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Expand") < plan.find("Window")


def test_a_photo_is_labelled_under_all_models_at_once(spark):
    models = {0: [Centre(0, (60.0, 25.0)), Centre(1, (61.0, 25.0))], 1: [Centre(4, (60.9, 25.0))]}
    nan = float("nan")
    points = spark.createDataFrame([(60.1, 25.0), (60.9, 25.0), (None, 25.0), (nan, 25.0)], "latitude double, longitude double")
    labelled = label_models(points, models, GEOGRAPHIC)
    rows = labelled.collect()
    got = {(str(r["latitude"]), r["_model"]): r["cluster_id"] for r in rows}
    assert len(rows) == 8 and got == {
        ("60.1", 0): 0, ("60.1", 1): 4, ("60.9", 0): 1, ("60.9", 1): 4, ("None", 0): None, ("None", 1): None, ("nan", 0): 0, ("nan", 1): 4,
    }
    assert all(str(r["_distance"]) == "nan" for r in rows if str(r["latitude"]) == "nan")
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.find("Generate") < plan.find("ArrowEvalPython")


def test_fewer_cosines_find_the_same_centres():
    """Coarse coordinates make many distances equal; some points lie at poles, on centres or nowhere."""
    rng = np.random.default_rng(1)
    for span, digits in [(1, 1), (5, 6), (90, 0), (90, 6)]:
        lat, lon = (np.round(rng.uniform(-span, span, 20_000), digits) for _ in range(2))
        centres, ids = np.stack([lat[:32], 2 * lon[:32]], 1), np.arange(32, dtype=np.int32) * 3
        lat[-2:], lon[-3:-1] = 90.0, np.nan
        got, expected = nearest_geographic(lat, lon, centres, ids), nearest_of(geo_distances, [lat, lon], centres, ids)
        assert (got[1] == expected[1]).all()
        np.testing.assert_allclose(got[0], expected[0], rtol=1e-14)
