"""Repaired lines against a plain reading field by field; tiles at the edges of the map and between zoom levels."""

import re
from collections import Counter
from datetime import datetime
from itertools import product

from geocluster.operators.repair import read_faulty_lines
from geocluster.operators.tiles import heatmap_tiles
from geocluster.plans import cleaning, density

TIME = re.compile(r"(\d{4})([:-])(\d\d)\2(\d\d) (\d\d):(\d\d):(\d\d)(?=\t*(?:$|[ ,]))", re.ASCII)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def coordinate(fields, limit):
    text = ",".join(fields).strip(" \t")
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1].strip(" \t")
    if len(fields) == 2:
        whole, part = text.split(",")
        if not re.fullmatch(r"[+-]?[0-9]+", whole) or not re.fullmatch(r"[0-9]+", part):
            return None
        text = f"{whole}.{part}"
    value = float(text) if NUMBER.fullmatch(text) else 0.0
    return value if value and abs(value) <= limit else None


def only_reading(line):
    """The one valid reading of a line, trying each coordinate as one field and as two."""
    fields, found = line.replace("\u00a0", " ").split(","), []
    for lat, lon in product((1, 2), repeat=2):
        if len(fields) < 2 + lat + lon:
            continue
        place = coordinate(fields[1 : 1 + lat], 90), coordinate(fields[1 + lat : 1 + lat + lon], 180)
        time = TIME.match(",".join(fields[1 + lat + lon :]).lstrip(" \t"))
        if None in place or not time:
            continue
        try:
            found.append((line.split(",")[0], *place, datetime(*(int(time[i]) for i in (1, 3, 4, 5, 6, 7)))))
        except ValueError:
            pass
    return found[0] if len(found) == 1 else None


def test_repairs_equal_a_plain_reading(spark):
    """The lines are made up: every mix of a few spellings per field."""
    latitudes = ["60", " 60,5", '"60,5"', '" 61.25"', " 62.5 ", "0", '"60', "60, 5", "6.05e1", "91"]
    longitudes = ["25", "25,75", '"25.5" ', "NaN", "12,50", " -0,5", "1,2,3"]
    times = ["2021:04:03 16:43:25", " 2021-04-03 16:43:25", "2021:04:03 16:43:25 x", "2021:04:03 16:43:25,,a", "2021:04:03 16:43:25x", "2021:04:03 24:00:00", "2021:02:30 10:00:00", "2021-04:03 16:43:25", "None", "\u00a02021:04:03\u00a016:43:25", "2021:04:03 16:43:25\t"]
    lines = [",".join(("7 ", *parts)) for parts in product(latitudes, longitudes, times)] + ["", ",,,", "7,60,25,12,2021:04:03 16:43:25"]
    read = read_faulty_lines(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, value string"))
    got = {r["line_no"]: (r["photo_id"], r["latitude"], r["longitude"], r["taken_at"]) for r in read.where("repaired").collect()}
    expected = {i: only_reading(line) for i, line in enumerate(lines)}
    assert got == {i: row for i, row in expected.items() if row}
    assert len(got) > 100 and len(lines) - 1 not in got
    assert read.count() == len(lines)


def test_repaired_and_remaining_lines_are_the_quarantine(spark, sf001, tmp_path):
    rest = str(tmp_path / "rest")
    repaired = {(r["source_file"], r["line_no"]): tuple(r)[2:] for r in cleaning.repair_photo_lines(spark, sf001, quarantine_path=rest).collect()}
    rejected = {(r["source_file"], r["line_no"]): r["value"] for r in cleaning.quarantine_photo_lines(spark, sf001).collect()}
    remaining = {(r["source_file"], r["line_no"]): r["value"] for r in spark.read.parquet(rest).collect()}
    readings = {key: only_reading(value) for key, value in rejected.items()}
    assert repaired == {key: row for key, row in readings.items() if row}
    assert remaining == {key: value for key, value in rejected.items() if not readings[key]}
    assert repaired and remaining


def test_tiles_at_the_edges_of_the_map(spark):
    places = [(90.0, 180.0), (-90.0, -180.0), (85.06, 0.0001), (60.0, 25.0), (60.0, 25.0), (60.0, 25.00001)]
    photos = spark.createDataFrame(places, "latitude double, longitude double")
    rows = {(r["zoom"], r["x"], r["y"]): (r["n_photos"], r["n_locations"]) for r in heatmap_tiles(photos, 3).collect()}
    assert rows[0, 0, 0] == (6, 5)
    assert {key[1:]: n for key, n in rows.items() if key[0] == 3} == {(7, 0): (1, 1), (0, 7): (1, 1), (4, 0): (1, 1), (4, 2): (3, 2)}
    assert heatmap_tiles(photos.where("false")).count() == 0


def test_tiles_add_up_and_replace_an_earlier_run(spark, sf001, tmp_path):
    out = str(tmp_path / "tiles")
    density.heatmap_tiles(spark, sf001, 12, out)
    tiles = density.heatmap_tiles(spark, sf001, 9, out).collect()
    assert {r["zoom"] for r in tiles} == set(range(10))
    photos, below = Counter(), Counter()
    for r in tiles:
        photos[r["zoom"], r["x"], r["y"]] += r["n_photos"]
        if r["zoom"]:
            below[r["zoom"] - 1, r["x"] // 2, r["y"] // 2] += r["n_photos"]
    assert below == {key: n for key, n in photos.items() if key[0] < 9}
    assert photos[0, 0, 0] == cleaning.clean_photos_2d(spark, sf001).count()
