"""Jobs that describe the valid photo records and prepare their features."""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.operators import aggregates, features
from geocluster.operators.quantiles import exact_quantiles
from geocluster.plans import inputs
from geocluster.sources import tables


def coordinate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of the valid photo records (no row when there are none)."""
    return features.coordinate_bounds(inputs.points(spark, folder))


def time_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record's time since the start of its own year, in ms and on the 0-100 scale."""
    timed = features.time_of_year(inputs.points(spark, folder))
    return timed.select("photo_id", "taken_at", "year_ms", "season_s")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record's latitude, longitude and time of year scaled to 0-100."""
    points = inputs.points(spark, folder)
    scaled = features.scale_features(points, features.coordinate_bounds(points))
    return scaled.select("photo_id", "latitude", "longitude", "taken_at", "lat_s", "lon_s", "season_s")


def scale_features_robust(spark: SparkSession, folder: str, beyond: Fraction = Fraction(1, 200)) -> DataFrame:
    """Like ``scale_features``, but with bounds that leave the share ``beyond`` of the records outside at
    either end, so that a few far-away photos don't squeeze the whole region into a sliver."""
    points = inputs.points(spark, folder)
    places = points.select("latitude", "longitude").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = exact_quantiles(places, [(c, share) for c in ("latitude", "longitude") for share in (beyond, 1 - beyond)])
    finally:
        places.unpersist()
    south, north, west, east = bounds or [0.0] * 4
    scaled = features.scale_features_within(points, (south, north), (west, east))
    return scaled.select("photo_id", "latitude", "longitude", "taken_at", "lat_s", "lon_s", "season_s")


def unscale_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled coordinates turned back into degrees next to the originals (a round-trip check)."""
    points = inputs.points(spark, folder)
    bounds = features.coordinate_bounds(points)
    back = features.unscale_coordinates(features.scale_features(points, bounds), bounds)
    return back.select("photo_id", "latitude", "longitude", "latitude_back", "longitude_back")


def _labelled_seasons(spark: SparkSession, folder: str, semantics: str) -> DataFrame:
    centres = tables.hotspot_centres(spark, folder).filter(F.col("season_s").isNotNull())
    return features.label_seasons(centres, semantics).select("set_id", "cluster_id", "season_s", "label")


def label_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored space-and-season centre's time of year as a readable date, to the nearest second."""
    return _labelled_seasons(spark, folder, "intended")


def label_seasons_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The same labels truncated to the whole second, as originally printed."""
    return _labelled_seasons(spark, folder, "as_written")


def busy_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 exact locations holding the most valid photo records."""
    return aggregates.busy_locations(inputs.points(spark, folder), 20)


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct photo locations, which caps how many distinct seeds exist."""
    return aggregates.approx_distinct_locations(inputs.points(spark, folder))


def photos_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid photo records per calendar month of capture, and how many were taken on 29 February."""
    return aggregates.photos_by_month(inputs.points(spark, folder))
