"""Counting photos per web-map tile.

At zoom level z the world is a square of 2^z by 2^z tiles in the Web Mercator
projection, numbered from its north-west corner.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The square map ends at about 85.05 degrees. Latitudes beyond this one are moved to it, still off the map.
OFF_THE_MAP = 86.0


def tile_numbers(latitude: Column, longitude: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of the tile that holds a place; places off the map count in its outermost tiles."""
    angle = F.radians(F.greatest(F.lit(-OFF_THE_MAP), F.least(F.lit(OFF_THE_MAP), latitude)))
    across = (longitude + 180) / 360
    down = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    last = (1 << zoom) - 1
    x, y = (F.greatest(F.lit(0), F.least(F.lit(last), F.floor(part * (1 << zoom)))).cast("int") for part in (across, down))
    return x, y


def heatmap_tiles(photos: DataFrame, deepest: int = 14) -> DataFrame:
    """Photos and distinct locations per tile (zoom, x, y), for zoom levels 0 to ``deepest``.

    Photos are counted per location and then per tile of the deepest level.
    The other levels add up those tiles, as each tile covers four of the next
    level, so a busy place costs one row however many photos it has.
    """
    x, y = tile_numbers(F.col("latitude"), F.col("longitude"), deepest)
    places = photos.groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    tiles = places.groupBy(x.alias("x"), y.alias("y")).agg(F.sum("n").alias("n"), F.count("*").alias("places"))
    levels = tiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom"))
    up = F.lit(deepest) - F.col("zoom")
    x, y = (F.call_function("shiftright", F.col(c), up).alias(c) for c in ("x", "y"))
    return levels.groupBy("zoom", x, y).agg(F.sum("n").alias("n_photos"), F.sum("places").alias("n_locations"))
