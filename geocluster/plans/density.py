"""Jobs that show where photos gather, without a given number of hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.operators import density, outlines, tiles
from geocluster.plans import inputs
from geocluster.session import work_path
from geocluster.sinks.tables import stored
from geocluster.sinks.text import write_centers


def density_hotspots(
    spark: SparkSession, folder: str, radius_m: float = 500.0, least: int = 50, output: str | None = None
) -> DataFrame:
    """Whole job: clean the delivered lines and find as many hotspots as the photos form. Stray photos
    get none. Each hotspot's mean location is written as a headerless ``lat,lon`` text line."""
    photos = inputs.photos_2d(spark, folder).select("source_file", "line_no", "latitude", "longitude")
    labelled = stored(density.density_hotspots(photos, radius_m, least), work_path(spark, "density-hotspots"))
    means = labelled.where("hotspot_id is not null").groupBy(F.col("hotspot_id").alias("cluster_id"))
    means = means.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    write_centers(means, output or work_path(spark, "density-centres"))
    return labelled


def hotspot_outlines(spark: SparkSession, folder: str, radius_m: float = 500.0, least: int = 50) -> DataFrame:
    """How far each hotspot found by density reaches: the corners of the smallest convex shape around its photos."""
    return outlines.hotspot_outlines(density_hotspots(spark, folder, radius_m, least))


def heatmap_tiles(spark: SparkSession, folder: str, deepest: int = 14, output: str | None = None) -> DataFrame:
    """Count the clean photos per web-map tile at every zoom level.

    The table holds one folder per zoom level, so a map reads only the level it
    shows. It replaces an earlier run's table.
    """
    output = output or work_path(spark, "heatmap")
    counted = tiles.heatmap_tiles(inputs.photos_2d(spark, folder), deepest)
    # Blocks of a thousand tile columns: few files for the upper levels, many tasks for the deep ones.
    blocks = counted.repartition("zoom", F.floor(F.col("x") / 1024))
    blocks.write.partitionBy("zoom").mode("overwrite").parquet(output)
    return spark.read.schema(counted.schema).parquet(output).select(*counted.columns)
