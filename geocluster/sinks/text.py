"""Writing centres and labelled points as text, and reading them back.

* Centre files hold one line per centre in ``cluster_id`` order, ``lat,lon``
  (2-D) or ``lat,lon,label`` (3-D), below a header line if asked for. A centre set has k rows, so it
  is written by one task as a single part file in the output folder.
* Labelled points are ``id,lat,lon`` with ``id`` the cluster, written by every
  task in parallel; each part file carries the header line.

Doubles are written in their shortest round-trip decimal form, so reading a
file back yields the same doubles. Every write replaces earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.sources.text_lines import read_text_lines

ASSIGNMENT_HEADER = ("id", "lat", "lon")

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def centre_lines(centres: DataFrame, with_label: bool = False) -> DataFrame:
    """``cluster_id`` and the text line for each centre."""
    parts = [F.col("latitude").cast("string"), F.col("longitude").cast("string")]
    if with_label:
        parts.append(F.col("label"))
    return centres.select("cluster_id", F.concat_ws(",", *parts).alias("value"))


def write_centers(centres: DataFrame, path: str, with_label: bool = False, header: bool = False) -> None:
    """Write the centres as one text file in ``path``, replacing earlier output."""
    lines = centre_lines(centres, with_label)
    if header:
        names = "lat,lon,label" if with_label else "lat,lon"
        first = centres.sparkSession.createDataFrame([(-1, names)], "cluster_id int, value string")
        lines = first.unionByName(lines)
    lines = lines.coalesce(1).sortWithinPartitions("cluster_id")
    lines.select("value").write.mode("overwrite").text(path)


def read_centers(spark: SparkSession, path: str, with_label: bool = False) -> DataFrame:
    """A written centre file, headed or not: ``latitude``, ``longitude`` (and ``label``) of each
    centre, with ``line_no`` from 1 for the first centre."""
    lines = read_text_lines(spark, path)
    is_header = (F.col("line_no") == 1) & F.lower(F.ltrim("value")).startswith("lat")
    headers = lines.where(is_header).agg(F.count(F.lit(1))).scalar()
    lines = lines.where(~is_header).withColumn("line_no", F.col("line_no") - headers)
    fields = F.split("value", ",", 3 if with_label else 2)
    columns = [
        F.col("line_no").cast("int").alias("line_no"),
        F.get(fields, 0).cast("double").alias("latitude"),
        F.get(fields, 1).cast("double").alias("longitude"),
    ]
    if with_label:
        columns.append(F.get(fields, 2).alias("label"))
    return lines.select(*columns)


def saved_centres(spark: SparkSession, path: str) -> DataFrame:
    """The centres of a written file for labelling; ``cluster_id`` is a centre's position from 0."""
    return read_centers(spark, path).select((F.col("line_no") - 1).alias("cluster_id"), "latitude", "longitude")


def write_assignments(assigned: DataFrame, path: str) -> None:
    """Write ``cluster_id, latitude, longitude`` as headed ``id,lat,lon`` CSV files, replacing earlier output."""
    rows = assigned.select(
        F.col("cluster_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    rows.write.mode("overwrite").option("header", True).csv(path)


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Labelled points written by ``write_assignments``, as ``cluster_id, latitude, longitude``."""
    rows = spark.read.schema(ASSIGNMENT_SCHEMA).option("header", True).csv(path)
    return rows.select(
        F.col("id").alias("cluster_id"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    )
