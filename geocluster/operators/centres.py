"""Stored centre sets: selecting one set and moving centres between degrees and scaled space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.operators.features import BOUNDS_COLUMNS, unscale_from_100, with_bounds


def centre_set(hotspot_centres: DataFrame, set_id: str) -> DataFrame:
    """``cluster_id, latitude, longitude, season_s`` of one stored set."""
    return hotspot_centres.filter(F.col("set_id") == set_id).select("cluster_id", "latitude", "longitude", "season_s")


def centres_to_degrees(scaled_centres: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scaled centres with ``latitude`` and ``longitude`` back in degrees (scaled columns dropped)."""
    framed = with_bounds(scaled_centres, bounds)
    return framed.withColumn(
        "latitude", unscale_from_100(F.col("lat_s"), F.col("lat_min"), F.col("lat_max"))
    ).withColumn(
        "longitude", unscale_from_100(F.col("lon_s"), F.col("lon_min"), F.col("lon_max"))
    ).drop(*BOUNDS_COLUMNS, "lat_s", "lon_s")
