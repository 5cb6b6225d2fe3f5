"""Reading the photo tables from a folder of Parquet files, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geocluster import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def photo_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_lines")


def photo_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_points")


def point_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_labels")


def hotspot_centres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotspot_centres")
