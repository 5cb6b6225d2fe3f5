"""Text and table outputs read back equal; the label upsert does not depend on merge order."""

import datetime as dt
import random

from geocluster.operators.upsert import merge_photo_labels, read_label_table
from geocluster.sinks.text import read_assignments, read_centers, write_assignments, write_centers
from geocluster.sources.text_lines import read_text_lines


def test_centre_file_round_trip(spark, tmp_path):
    centres = spark.createDataFrame(
        [(2, 61.0000001, 24.5, "1 March 00:00:00"), (0, 60.123456789, 25.987654321, "25 August 18:20:21"), (1, -1e-05, 179.9, "x")],
        "cluster_id int, latitude double, longitude double, label string",
    )
    out = str(tmp_path / "centres")
    write_centers(centres, out, with_label=True)
    back = [tuple(r) for r in read_centers(spark, out, with_label=True).orderBy("line_no").collect()]
    assert back == [(1, 60.123456789, 25.987654321, "25 August 18:20:21"), (2, -1e-05, 179.9, "x"), (3, 61.0000001, 24.5, "1 March 00:00:00")]
    write_centers(centres.filter("cluster_id = 0"), out)
    assert read_centers(spark, out).count() == 1


def test_assignment_file_round_trip(spark, tmp_path):
    rows = [(i % 5, 60 + i / 7.0, 25 - i / 3.0) for i in range(200)]
    df = spark.createDataFrame(rows, "cluster_id int, latitude double, longitude double").repartition(4)
    out = str(tmp_path / "assigned")
    write_assignments(df, out)
    assert sorted(tuple(r) for r in read_assignments(spark, out).collect()) == sorted(rows)
    first_lines = [p.read_text().splitlines()[0] for p in (tmp_path / "assigned").glob("part-*.csv")]
    assert first_lines and all(line == "id,lat,lon" for line in first_lines)


def test_text_lines_are_numbered_per_file(spark, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    (folder / "a.csv").write_text("PHOTOID, LATITUDE\n1, 2\n\n3, 4\n")
    (folder / "b.csv").write_text("\n".join(f"{i}, x" for i in range(1, 2001)) + "\n")
    rows = read_text_lines(spark, str(folder)).collect()
    a = sorted((r["line_no"], r["value"]) for r in rows if r["source_file"] == "a.csv")
    assert a == [(1, "PHOTOID, LATITUDE"), (2, "1, 2"), (3, ""), (4, "3, 4")]
    b = sorted((r["line_no"], r["value"]) for r in rows if r["source_file"] == "b.csv")
    assert b == [(i, f"{i}, x") for i in range(1, 2001)]


def test_merge_order_does_not_matter(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (f"p{i % 7}", 60.0 + i, 25.0, i % 3, t0 + dt.timedelta(hours=i % 4), f"f{i % 3}.csv", i)
        for i in range(40)
    ]
    schema = "photo_id string, latitude double, longitude double, cluster_id int, ingested_at timestamp, source_file string, line_no bigint"
    once = str(tmp_path / "once")
    merge_photo_labels(spark, once, spark.createDataFrame(rows, schema))
    expected = sorted(tuple(r) for r in read_label_table(spark, once).collect())
    files = sorted({r[5] for r in rows})
    random.Random(3).shuffle(files)
    stepwise = str(tmp_path / "stepwise")
    for f in files:
        merge_photo_labels(spark, stepwise, spark.createDataFrame([r for r in rows if r[5] == f], schema))
    assert sorted(tuple(r) for r in read_label_table(spark, stepwise).collect()) == expected
    assert len(expected) == 7


def test_text_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "split"
    folder.mkdir()
    (folder / "big.csv").write_text("".join(f"{i:06d}, payload\n" for i in range(1, 5001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 10
        rows = sorted((r["line_no"], r["value"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i, f"{i:06d}, payload") for i in range(1, 5001)]


def test_text_files_clean_like_the_table(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    from geocluster.operators.cleaning import clean_photos_3d
    from geocluster.plans import cleaning
    from geocluster.sources.photo_lines import read_photo_lines

    table = pq.read_table(f"{sf001}/photo_lines.parquet", columns=["source_file", "line_no", "value"]).to_pandas()
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, group in table.sort_values("line_no").groupby("source_file"):
        (folder / name).write_text("".join(v + "\n" for v in group["value"]), encoding="utf-8")
    from_text = clean_photos_3d(read_photo_lines(read_text_lines(spark, str(folder))))
    expected = cleaning.clean_photos_3d(spark, sf001)
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, expected.collect()))
