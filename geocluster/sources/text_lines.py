"""Reading delivered CSV text files as numbered lines.

``read_text_lines`` turns a folder (or glob) of text files into
``(source_file, line_no, ingested_at, value)`` rows, the layout of the
``photo_lines`` table, without inferring anything and without sending any file
whole through one task.

Line numbers are computed in a distributed way. The text source splits big
files into blocks; within a task the rows of one block arrive contiguously and
in file order, so ``monotonically_increasing_id`` gives each row's offset in
its block. A small per-block table (one row per block) then supplies how many
lines precede each block in its file, and Spark chooses how to join it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Numbered lines of text files; ``source_file`` is the file name.

    ``ingested_at`` is the file's modification time, the moment it was
    delivered. With ``with_path`` the full file path is kept as ``source_path``.
    """
    raw = spark.read.format("text").load(path)
    rows = raw.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value"),
    )
    blocks = rows.groupBy("source_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_rows")
    )
    earlier = Window.partitionBy("source_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)))
    numbered = rows.join(blocks, ["source_path", "block_start"]).withColumn(
        "line_no", F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1
    )
    columns = ["source_file", "line_no", "ingested_at", "value"]
    if with_path:
        columns.insert(0, "source_path")
    return numbered.select(*columns)
