"""Explicit schemas of the photo tables. Nothing is ever inferred."""

from pyspark.sql import types as T

PHOTO_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PHOTO_POINTS = T.StructType(
    [
        T.StructField("photo_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("taken_at", T.TimestampNTZType()),
    ]
)

POINT_LABELS = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

HOTSPOT_CENTRES = T.StructType(
    [
        T.StructField("set_id", T.StringType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("season_s", T.DoubleType()),
    ]
)

TABLES = {
    "photo_lines": PHOTO_LINES,
    "photo_points": PHOTO_POINTS,
    "point_labels": POINT_LABELS,
    "hotspot_centres": HOTSPOT_CENTRES,
}

# Cleaned photos, as produced by the line cleaners.
PHOTOS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("photo_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("taken_at", T.TimestampNTZType()),
    ]
)
