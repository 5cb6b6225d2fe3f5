"""Jobs that read, validate and deduplicate the delivered photo data.

Each function takes a session and the folder holding the photo tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.operators import aggregates, cleaning, repair
from geocluster.plans import inputs
from geocluster.schemas import PHOTOS
from geocluster.session import work_path
from geocluster.sinks.tables import replace_table
from geocluster.sources import tables


def read_photo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with an explicit schema, each file's line 1 skipped, otherwise unchanged."""
    return inputs.lines(spark, folder)


def clean_photos_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Valid photo locations for geographic clustering (time field ignored)."""
    return inputs.photos_2d(spark, folder)


def clean_photos_3d(spark: SparkSession, folder: str) -> DataFrame:
    """Valid photos with location and strict capture time for space-and-season clustering."""
    return inputs.photos_3d(spark, folder)


def clean_photos_2d_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original 2-D line filter: zero means unparseable; NaN, Infinity and any finite value pass."""
    return inputs.photos_2d(spark, folder, "as_written")


def clean_photos_3d_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original 3-D line filter, with its lenient, rolling reading of capture times.

    A time that rolls out of the years 1 to 9999 is returned as null; its row stays.
    """
    in_range = F.year("taken_at").between(1, 9999)
    return inputs.photos_3d(spark, folder, "as_written").withColumn("taken_at", F.when(in_range, F.col("taken_at")))


def quarantine_photo_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every line the 3-D cleaning rejects to a quarantine table, with the first rule it
    fails, and return what reads back."""
    output = output or work_path(spark, "quarantine")
    rejected = cleaning.quarantine_photo_lines(inputs.lines(spark, folder))
    rejected.write.mode("overwrite").parquet(output)
    return spark.read.schema(rejected.schema).parquet(output)


def cleaning_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: its lines, how many survive 2-D and 3-D cleaning, and its delivery span."""
    return cleaning.cleaning_summary_by_file(tables.photo_lines(spark, folder))


def repeated_photo_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Photo ids on more than one clean timed line, with how many places and times they carry."""
    return aggregates.repeated_photo_ids(inputs.photos_3d(spark, folder))


def clean_photo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Typed photo records with a usable location and capture time."""
    return inputs.points(spark, folder)


def distinct_photo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed photo records with exact repeats collapsed and counted."""
    return aggregates.distinct_photo_points(inputs.points(spark, folder))


def ingest_photo_lines(
    spark: SparkSession, folder: str, valid_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Batch ingest: store the valid photos and quarantine every other line after the headers.

    The lines are checked once; the checked rows are persisted and written
    to both tables, each replacing an earlier run's table. Returns the valid
    photos read back from their table.
    """
    valid_path = valid_path or work_path(spark, "ingest-valid")
    quarantine_path = quarantine_path or work_path(spark, "ingest-quarantine")
    checked = cleaning.check_lines(inputs.lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(checked.filter(F.col("kept_3d")).select(*cleaning.PHOTO_COLUMNS), valid_path)
        quarantined = checked.filter(~F.col("kept_3d")).select("source_file", "line_no", "value", "reason")
        replace_table(quarantined, quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.schema(PHOTOS).parquet(valid_path)


def repair_photo_lines(
    spark: SparkSession, folder: str, repaired_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Recover photos from rejected lines whose faults can be undone without guessing.

    Writes the recovered photos to one table and the lines that stay rejected,
    unchanged, to another, each replacing an earlier run's table. Returns the
    recovered photos read back.
    """
    repaired_path = repaired_path or work_path(spark, "repaired")
    quarantine_path = quarantine_path or work_path(spark, "still-rejected")
    rejected = cleaning.quarantine_photo_lines(inputs.lines(spark, folder))
    read = repair.read_faulty_lines(rejected).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(repair.repaired_photos(read), repaired_path)
        replace_table(read.where("not repaired").select(*rejected.columns), quarantine_path)
    finally:
        read.unpersist()
    return spark.read.schema(PHOTOS).parquet(repaired_path)
