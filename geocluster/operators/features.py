"""Feature preparation for space-and-season clustering.

Coordinates are min-max scaled by the data's own bounding box to 0-100, with
north and east at 0 (``(max - v) / (max - min) * 100``); time of year is
scaled by the fixed year length, not flipped. The bounding box is one row
found by a single aggregate (partial per task, so one row per task crosses the
shuffle) and applied to every row as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.functions.calendar import season_label, season_scale, year_ms

BOUNDS_COLUMNS = ["lat_min", "lat_max", "lon_min", "lon_max"]


def coordinate_bounds(photos: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row: least and greatest latitude and longitude, and the row count.

    Over no rows the result has no row.
    """
    bounds = photos.agg(
        F.min(lat).alias("lat_min"),
        F.max(lat).alias("lat_max"),
        F.min(lon).alias("lon_min"),
        F.max(lon).alias("lon_max"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return bounds.filter(F.col("n_rows") > 0)


def scale_to_100(value: Column, low: Column, high: Column) -> Column:
    """``(high - value) / (high - low) * 100``; 0 on a constant axis."""
    return F.when(high == low, F.lit(0.0)).otherwise((high - value) / (high - low) * 100.0)


def unscale_from_100(scaled: Column, low: Column, high: Column) -> Column:
    """Inverse of ``scale_to_100``: ``high - scaled * (high - low) / 100``."""
    return high - scaled * (high - low) / 100.0


def time_of_year(photos: DataFrame, taken_at: str = "taken_at") -> DataFrame:
    """Adds ``year_ms`` (since 1 January of the photo's own year) and ``season_s`` (0-100)."""
    ms = year_ms(F.col(taken_at))
    return photos.withColumn("year_ms", ms).withColumn("season_s", season_scale(F.col("year_ms")))


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """``df`` with the bounds as columns.

    The one bounds row is a scalar subquery: Spark computes it once, before
    the main plan, and uses the value in every row; there is no join.
    """
    box = bounds.select(F.struct(*BOUNDS_COLUMNS).alias("_box")).scalar()
    framed = df.withColumn("_box", box)
    return framed.select("*", *[F.col(f"_box.{c}").alias(c) for c in BOUNDS_COLUMNS]).drop("_box")


def scale_features(photos: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Adds ``lat_s``, ``lon_s`` and ``season_s`` on the 0-100 scale.

    ``bounds`` defaults to the bounding box of ``photos`` themselves.
    """
    if bounds is None:
        bounds = coordinate_bounds(photos)
    framed = with_bounds(time_of_year(photos), bounds)
    return framed.withColumn("lat_s", scale_to_100(F.col("latitude"), F.col("lat_min"), F.col("lat_max"))).withColumn(
        "lon_s", scale_to_100(F.col("longitude"), F.col("lon_min"), F.col("lon_max"))
    ).drop(*BOUNDS_COLUMNS, "year_ms")


def scale_features_within(photos: DataFrame, latitudes: tuple[float, float], longitudes: tuple[float, float]) -> DataFrame:
    """Adds ``lat_s``, ``lon_s`` and ``season_s``, scaled by given bounds (low, high); values beyond them become 0 or 100."""
    scaled = time_of_year(photos).drop("year_ms")
    for name, column, (low, high) in (("lat_s", "latitude", latitudes), ("lon_s", "longitude", longitudes)):
        value = scale_to_100(F.col(column), F.lit(low), F.lit(high))
        scaled = scaled.withColumn(name, F.greatest(F.least(value, F.lit(100.0)), F.lit(0.0)))
    return scaled


def scale_centres(centres: DataFrame, bounds: DataFrame) -> DataFrame:
    """Centres in degrees scaled by the photos' bounds; ``season_s`` is kept as stored."""
    framed = with_bounds(centres, bounds)
    return framed.select(
        "cluster_id",
        scale_to_100(F.col("latitude"), F.col("lat_min"), F.col("lat_max")).alias("lat_s"),
        scale_to_100(F.col("longitude"), F.col("lon_min"), F.col("lon_max")).alias("lon_s"),
        "season_s",
    )


def unscale_coordinates(scaled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Adds ``latitude_back`` and ``longitude_back``, the scaled values turned back into degrees."""
    framed = with_bounds(scaled, bounds)
    return framed.withColumn(
        "latitude_back", unscale_from_100(F.col("lat_s"), F.col("lat_min"), F.col("lat_max"))
    ).withColumn(
        "longitude_back", unscale_from_100(F.col("lon_s"), F.col("lon_min"), F.col("lon_max"))
    ).drop(*BOUNDS_COLUMNS)


def label_seasons(centres: DataFrame, semantics: str = "intended") -> DataFrame:
    """Adds ``label``, the centre's time of year as a year-less date such as ``25 August 18:20:21``."""
    return centres.withColumn("label", season_label(F.col("season_s"), semantics))
