"""The inputs every job starts from, read from a folder of photo tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocluster.operators.assignment import SPACE_SEASON, Centre, collect_centres, GEOGRAPHIC
from geocluster.operators.centres import centre_set
from geocluster.operators.cleaning import clean_photo_points, clean_photos_2d, clean_photos_3d
from geocluster.operators.features import coordinate_bounds, scale_centres, scale_features
from geocluster.session import spread
from geocluster.sources import tables
from geocluster.sources.photo_lines import read_photo_lines


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines after each file's header line."""
    return spread(read_photo_lines(tables.photo_lines(spark, folder)))


def photos_2d(spark: SparkSession, folder: str, semantics: str = "intended") -> DataFrame:
    return clean_photos_2d(lines(spark, folder), semantics)


def photos_3d(spark: SparkSession, folder: str, semantics: str = "intended") -> DataFrame:
    return clean_photos_3d(lines(spark, folder), semantics)


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed photo records."""
    return clean_photo_points(spread(tables.photo_points(spark, folder)))


def centres(spark: SparkSession, folder: str, set_id: str) -> DataFrame:
    return centre_set(tables.hotspot_centres(spark, folder), set_id)


def geo_centres(spark: SparkSession, folder: str, set_id: str) -> list[Centre]:
    return collect_centres(centres(spark, folder, set_id), GEOGRAPHIC)


def bounds_row(photos: DataFrame) -> DataFrame:
    """The one-row bounds of ``photos``, computed once and kept as a local relation."""
    bounds = coordinate_bounds(photos)
    return photos.sparkSession.createDataFrame(bounds.collect(), bounds.schema)


def scaled_photos_3d(spark: SparkSession, folder: str, semantics: str = "intended") -> tuple[DataFrame, DataFrame]:
    """Clean timed photos scaled by their own bounds, and that one-row bounds frame."""
    photos = photos_3d(spark, folder, semantics)
    bounds = bounds_row(photos)
    return scale_features(photos, bounds), bounds


def scaled_centres(spark: SparkSession, folder: str, set_id: str, bounds: DataFrame) -> DataFrame:
    return scale_centres(centres(spark, folder, set_id), bounds)


def space_season_centres(spark: SparkSession, folder: str, set_id: str, bounds: DataFrame) -> list[Centre]:
    return collect_centres(scaled_centres(spark, folder, set_id, bounds), SPACE_SEASON)
