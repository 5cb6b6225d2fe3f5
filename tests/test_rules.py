"""Cleaning rules, distances, calendar and centre updates on small hand-made rows."""

import datetime as dt
import math

import pytest

from geocluster.functions.distance import geo_distance_m_py, space_season_distance_py
from geocluster.operators import aggregates, features
from geocluster.operators.cleaning import check_lines, clean_photos_2d, clean_photos_3d, quarantine_photo_lines

# Made-up delivered lines, deliberately damaged for the test.
LINES = [
    ("f.csv", 2, "1, 60.5, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 3, "2, 0, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 4, "3, -0.0, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 5, "4, , 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 6, '5, "60.5", 25.0, 2017:06:05 00:10:00'),
    ("f.csv", 7, "6, NaN, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 8, "7, Infinity, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 9, "8, 999, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 10, "9, nan, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 11, "10, inf, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 12, "11, 6e1, 25.0, 2017:06:05 00:10:00"),
    ("f.csv", 13, "12, 60.5, 25.0, 2017:06:05 24:10:00"),
    ("f.csv", 14, "13, 60.5, 25.0, 2017:02:30 10:00:00"),
    ("f.csv", 15, "14, 60.5, 25.0, 2017:13:01 10:00:00"),
    ("f.csv", 16, "15, 60.5, 25.0, 2017:6:5 1:2:3"),
    ("f.csv", 17, "16, 60.5, 25.0, 2017:06:05 22:19:09junk"),
    ("f.csv", 18, "17, 60.5, 25.0, 2017-06-05 22:19:09"),
    ("f.csv", 19, "18, 60.5, 25.0, 2017:06:05"),
    ("f.csv", 20, "19, 60.5, 25.0,,"),
    ("f.csv", 21, ""),
    ("f.csv", 22, "   "),
    ("f.csv", 23, "20, 60.5, 25.0, 2017:06:05 00:10:00, extra"),
    ("f.csv", 24, "21,\t60.5\t,25.0,2017:06:05 00:10:00"),
    ("f.csv", 25, "22, 60.5, 25.0, 2017:06:05 00:10:00"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, value string")


def ids(df):
    return sorted(int(r["photo_id"]) for r in df.select("photo_id").collect())


def test_intended_2d_numbers(lines):
    assert ids(clean_photos_2d(lines)) == [1, 11, 12, 13, 14, 15, 16, 17, 18, 19, 21]


def test_as_written_2d_numbers(lines):
    # NaN, Infinity and 999 pass; zero, empty, quoted, lower-case nan/inf and a no-break space do not.
    assert ids(clean_photos_2d(lines, "as_written")) == [1, 6, 7, 8, 11, 12, 13, 14, 15, 16, 17, 18, 19, 21]


def test_strict_times(lines):
    assert ids(clean_photos_3d(lines)) == [1, 11, 21]


def test_lenient_times(lines):
    rows = {int(r["photo_id"]): r["taken_at"] for r in clean_photos_3d(lines, "as_written").collect()}
    assert rows[12] == dt.datetime(2017, 6, 5, 0, 10)
    assert rows[13] == dt.datetime(2017, 3, 2, 10, 0)
    assert rows[14] == dt.datetime(2018, 1, 1, 10, 0)
    assert rows[15] == dt.datetime(2017, 6, 5, 1, 2, 3)
    assert rows[16] == dt.datetime(2017, 6, 5, 22, 19, 9)
    assert 17 not in rows and 18 not in rows


def test_quarantine_reasons_and_partition(lines):
    reasons = {r["line_no"]: r["reason"] for r in quarantine_photo_lines(lines).collect()}
    assert reasons[21] == "empty" and reasons[22] == "empty"
    assert reasons[20] == "field_count" and reasons[23] == "field_count"
    assert reasons[3] == "latitude" and reasons[7] == "latitude"
    assert reasons[13] == "timestamp" and reasons[18] == "timestamp"
    kept = {r["line_no"] for r in clean_photos_3d(lines).collect()}
    assert kept.isdisjoint(reasons) and kept | set(reasons) == {r[1] for r in LINES}


def test_check_lines_keeps_photo_id_as_written(spark):
    # Made-up line whose id carries a zero-width space.
    df = spark.createDataFrame([("f", 2, "1​, 60.5, 25.0, 2017:06:05 00:10:00")], "source_file string, line_no bigint, value string")
    assert check_lines(df).first()["photo_id"] == "1​"


def test_distances():
    assert geo_distance_m_py(60, 25, 61, 25) == pytest.approx(111_194.927, abs=1e-3)
    assert geo_distance_m_py(0, 179.5, 0, -179.5) == pytest.approx(39_918_978.665, abs=1e-3)
    assert space_season_distance_py((0, 0, 99), (3, 4, 1)) == pytest.approx(math.sqrt(29))


def test_circular_and_arithmetic_season_means(spark):
    rows = spark.createDataFrame([(0, 0.0, 0.0, 98.0), (0, 0.0, 0.0, 4.0)], "cluster_id int, lat_s double, lon_s double, season_s double")
    assert aggregates.update_centers_3d(rows).first()["season_s"] == pytest.approx(1.0)
    assert aggregates.update_centers_3d(rows, "as_written").first()["season_s"] == pytest.approx(51.0)


def test_season_labels(spark):
    rows = spark.createDataFrame([(100.0,), (42.603817,)], "season_s double")
    labels = [r["label"] for r in features.label_seasons(rows).collect()]
    assert labels[0] == "1 January 23:59:59"
    truncated = [r["label"] for r in features.label_seasons(rows, "as_written").collect()]
    assert truncated[1] == "5 June 22:19:09"


def test_constant_axis_scales_to_zero(spark):
    photos = spark.createDataFrame(
        [("a", 60.0, 25.0, dt.datetime(2017, 1, 1)), ("b", 60.0, 26.0, dt.datetime(2017, 7, 1))],
        "photo_id string, latitude double, longitude double, taken_at timestamp_ntz",
    )
    scaled = features.scale_features(photos).orderBy("photo_id").collect()
    assert [r["lat_s"] for r in scaled] == [0.0, 0.0]
    assert [r["lon_s"] for r in scaled] == [100.0, 0.0]


def test_no_rows_give_no_bounds(spark):
    empty = spark.createDataFrame([], "photo_id string, latitude double, longitude double, taken_at timestamp_ntz")
    assert features.coordinate_bounds(empty).count() == 0


def test_member_lists_keep_repeats_in_order(spark):
    labels = spark.createDataFrame([(1, 2.0, 1.0), (1, 1.0, 5.0), (1, 2.0, 1.0), (2, 0.0, 0.0)], "cluster_id int, latitude double, longitude double")
    rows = {r["cluster_id"]: r for r in aggregates.cluster_member_lists(labels).collect()}
    assert rows[1]["n_points"] == 3
    assert [(m["latitude"], m["longitude"]) for m in rows[1]["members"]] == [(1.0, 5.0), (2.0, 1.0), (2.0, 1.0)]
