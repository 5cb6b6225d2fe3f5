"""Writing result tables as Parquet, and listing what a folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing an earlier run's table."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as read back from ``path``, so that every later use reads finished rows."""
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers ``n`` of committed sub-folders named ``<prefix><n>`` under ``path``, ascending."""
    numbers = []
    for name in list_children(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if "_SUCCESS" in list_children(spark, f"{path.rstrip('/')}/{name}"):
                numbers.append(int(name[len(prefix):]))
    return sorted(numbers)
