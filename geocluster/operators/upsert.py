"""Keeping one current label per photo id.

The label table holds, for each photo id (compared exactly as written), the
row of its latest delivered line: greatest ``ingested_at``, then greatest
``source_file``, then greatest ``line_no``. "Latest wins" is a maximum over a
total order, so merging deliveries one at a time in any order, or all at
once, gives the same table.

The table is stored copy-on-write: each merge writes a complete new version
``<table>/version=<n>`` next to the old ones, and readers take the highest
committed version (one whose write finished), so a failed merge leaves the
previous version current. The winner per id is ``max(struct(order..., values...))``, an
aggregate Spark computes partially in each task, so a photo id holding many
rows never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.sinks.tables import numbered_children

LABEL_TABLE = T.StructType(
    [
        T.StructField("photo_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

ORDER = ["ingested_at", "source_file", "line_no"]
VALUES = ["latitude", "longitude", "cluster_id"]


def latest_per_photo(rows: DataFrame) -> DataFrame:
    """One row per ``photo_id``: the row of its latest delivered line."""
    winner = F.max(F.struct(*ORDER, *VALUES)).alias("_w")
    latest = rows.groupBy("photo_id").agg(winner)
    return latest.select("photo_id", *[F.col(f"_w.{c}").alias(c) for c in VALUES + ORDER]).select(
        *LABEL_TABLE.fieldNames()
    )


def current_version(spark: SparkSession, table_path: str) -> int:
    """Highest committed version (0 for a table that does not exist yet)."""
    versions = numbered_children(spark, table_path, "version=")
    return versions[-1] if versions else 0


def read_label_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current label table (empty if nothing was merged yet)."""
    version = current_version(spark, table_path)
    if version == 0:
        return spark.createDataFrame([], LABEL_TABLE)
    return spark.read.schema(LABEL_TABLE).parquet(f"{table_path.rstrip('/')}/version={version}")


def merge_photo_labels(spark: SparkSession, table_path: str, updates: DataFrame) -> int:
    """Upsert ``updates`` into the label table: matched ids take the later line, new ids are
    inserted. Writes a new version and returns its number."""
    current = read_label_table(spark, table_path)
    incoming = updates.select(*LABEL_TABLE.fieldNames())
    merged = latest_per_photo(current.unionByName(incoming))
    version = current_version(spark, table_path) + 1
    merged.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/version={version}")
    return version
