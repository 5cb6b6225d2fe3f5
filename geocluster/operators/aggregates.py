"""Grouped aggregations over labelled or cleaned photos.

Every aggregate here is algebraic or a mergeable sketch, so Spark computes it
partially in each task before the shuffle: a cluster or location holding a
third of all rows still sends one partial row per task. Exact distinct counts
run as Spark's two-level distinct aggregation, which is partial at both levels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Below this resultant length the times of a cluster cancel out around the
# calendar circle and the arithmetic mean is used instead.
MIN_RESULTANT = 1e-9


def circular_season_mean(season_s: Column) -> Column:
    """Aggregate: mean time of year around the calendar circle, in [0, 100).

    With ``a = season_s * pi / 50``: ``(atan2(mean sin a, mean cos a) * 50 / pi + 100) mod 100``,
    or the arithmetic mean when the mean vector is shorter than ``MIN_RESULTANT``.
    """
    angle = season_s * F.lit(math.pi) / 50.0
    mean_sin = F.avg(F.sin(angle))
    mean_cos = F.avg(F.cos(angle))
    resultant = F.sqrt(mean_sin * mean_sin + mean_cos * mean_cos)
    circular = (F.atan2(mean_sin, mean_cos) * 50.0 / F.lit(math.pi) + 100.0) % 100.0
    return F.when(resultant < MIN_RESULTANT, F.avg(season_s)).otherwise(circular)


def update_centers_2d(assigned: DataFrame, count_name: str = "n_photos") -> DataFrame:
    """Mean latitude and longitude of each cluster's rows; repeated rows all count."""
    return assigned.groupBy("cluster_id").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias(count_name),
    )


def update_centers_3d(assigned: DataFrame, semantics: str = "intended") -> DataFrame:
    """Mean scaled location of each cluster, and its mean time of year.

    ``intended`` averages time around the calendar circle (98 and 4 give 1);
    ``as_written`` averages it arithmetically (98 and 4 give 51).
    """
    if semantics == "intended":
        season = circular_season_mean(F.col("season_s"))
    elif semantics == "as_written":
        season = F.avg("season_s")
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    return assigned.groupBy("cluster_id").agg(
        F.avg("lat_s").alias("lat_s"),
        F.avg("lon_s").alias("lon_s"),
        season.alias("season_s"),
        F.count(F.lit(1)).alias("n_photos"),
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Rows per cluster of a labelling."""
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))


def cluster_member_lists(labels: DataFrame) -> DataFrame:
    """Per cluster, every member ``(latitude, longitude)`` sorted by latitude then longitude.

    The list is the result itself, so each cluster's list is built by one
    task. To keep that task's input small, repeated locations are first
    collapsed to ``(location, copies)`` with a partial aggregate (a busy spot
    becomes one row per task), the distinct locations are sorted, and copies
    are expanded only in the final projection.
    """
    copies = labels.groupBy("cluster_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("copies"))
    per_cluster = copies.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list(F.struct("latitude", "longitude", "copies"))).alias("_locations"),
        F.sum("copies").alias("n_points"),
    )
    def member(loc: Column) -> Column:
        location = F.struct(loc["latitude"].alias("latitude"), loc["longitude"].alias("longitude"))
        return F.array_repeat(location, loc["copies"].cast("int"))

    return per_cluster.select(
        "cluster_id",
        "n_points",
        F.flatten(F.transform("_locations", member)).alias("members"),
    )


def match_clusters(labelled: DataFrame) -> DataFrame:
    """How many points each ``saved_cluster`` shares with each ``hotspot_id``, as a share of either,
    and which hotspot holds most of a saved cluster (ties to the lowest id)."""
    shared = labelled.groupBy("saved_cluster", "hotspot_id").agg(F.count(F.lit(1)).alias("n_points"))
    cluster, hotspot = Window.partitionBy("saved_cluster"), Window.partitionBy("hotspot_id")
    rank = F.row_number().over(cluster.orderBy(F.desc("n_points"), "hotspot_id"))
    return shared.select(
        "saved_cluster",
        "hotspot_id",
        "n_points",
        (F.col("n_points") / F.sum("n_points").over(cluster)).alias("share_of_cluster"),
        (F.col("n_points") / F.sum("n_points").over(hotspot)).alias("share_of_hotspot"),
        (rank == 1).alias("best_match"),
    )


def clustering_cost(assigned: DataFrame, distance: str = "distance_m") -> DataFrame:
    """Per cluster, then in total (``cluster_id`` null): count, squared error, mean and greatest distance."""
    d = F.col(distance)
    cost = assigned.rollup("cluster_id").agg(
        F.count(F.lit(1)).alias("n_photos"),
        F.sum(d * d).alias("sse_m2"),
        F.avg(d).alias("mean_m"),
        F.max(d).alias("max_m"),
    )
    return cost.orderBy(F.asc_nulls_last("cluster_id"))


def cluster_distance_quantiles(assigned: DataFrame, accuracy: int = 10_000, distance: str = "distance_m") -> DataFrame:
    """Per cluster: exact size and approximate median and 90th-percentile distance.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the cluster size.
    """
    q = F.percentile_approx(distance, [0.5, 0.9], accuracy)
    out = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_photos"), q.alias("_q"))
    return out.select("cluster_id", "n_photos", F.col("_q")[0].alias("p50_m"), F.col("_q")[1].alias("p90_m"))


def hotspot_profile(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, distinct ids, mean distance, circular mean season, busiest month, time span.

    ``assigned`` holds ``photo_id, taken_at, season_s, cluster_id, distance_m``.
    The busiest month comes from twelve conditional counts in the same
    aggregate, so the rows are read once; ties go to the lower month.
    """
    month = F.month("taken_at")
    monthly = [F.count_if(month == m) for m in range(1, 13)]
    profile = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_photos"),
        F.countDistinct("photo_id").alias("n_ids"),
        F.avg("distance_m").alias("mean_m"),
        circular_season_mean(F.col("season_s")).alias("season_s"),
        F.array(*monthly).alias("_monthly"),
        F.min("taken_at").alias("first_taken_at"),
        F.max("taken_at").alias("last_taken_at"),
    )
    peak = F.array_position("_monthly", F.array_max("_monthly")).cast("int")
    return profile.select(
        "cluster_id",
        "n_photos",
        "n_ids",
        "mean_m",
        "season_s",
        peak.alias("peak_month"),
        "first_taken_at",
        "last_taken_at",
    )


def seasonal_profile(assigned: DataFrame) -> DataFrame:
    """Photos per (cluster, calendar month) and the month's share of the cluster."""
    counts = assigned.groupBy("cluster_id", F.month("taken_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_photos")
    )
    cluster_total = F.sum("n_photos").over(Window.partitionBy("cluster_id"))
    return counts.select("cluster_id", "month", "n_photos", (F.col("n_photos") / cluster_total).alias("share"))


def busy_locations(photos: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` exact locations by photo rows; ties by lower latitude, then longitude.

    Only ``top`` rows reach the final ranking: the sort is a per-task top-k
    followed by a merge of k rows per task.
    """
    groups = photos.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_photos"), F.countDistinct("photo_id").alias("n_ids")
    )
    order = [F.col("n_photos").desc(), F.col("latitude").asc(), F.col("longitude").asc()]
    best = groups.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "latitude", "longitude", "n_photos", "n_ids")


def photos_by_month(photos: DataFrame) -> DataFrame:
    """Photos per calendar month of capture over all years, and how many fell on 29 February."""
    leap_day = (F.month("taken_at") == 2) & (F.dayofmonth("taken_at") == 29)
    return photos.groupBy(F.month("taken_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_photos"), F.count_if(leap_day).alias("n_leap_day")
    )


def distinct_photo_points(photos: DataFrame) -> DataFrame:
    """One row per distinct whole record, with how many copies of it there were."""
    return photos.groupBy("photo_id", "latitude", "longitude", "taken_at").agg(
        F.count(F.lit(1)).alias("n_copies")
    )


def repeated_photo_ids(photos: DataFrame) -> DataFrame:
    """Photo ids (compared exactly as written) on more than one row, with their places and times.

    Nearly all ids occur once, so a partial aggregate would only fill memory. Rows are
    sorted by id instead, and places and times are counted for repeated ids alone.
    """
    rows = photos.select("photo_id", "latitude", "longitude", "taken_at")
    repeated = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("photo_id"))).where("n > 1")
    return repeated.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("latitude", "longitude").alias("n_locations"),
        F.countDistinct("taken_at").alias("n_times"),
    )


def approx_distinct_locations(photos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact locations, and the exact row count."""
    return photos.agg(
        F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).cast("bigint").alias("n_locations_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )
