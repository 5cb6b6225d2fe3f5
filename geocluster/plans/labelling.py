"""Jobs that label photos with stored hotspot centres and summarise the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.functions.calendar import utc_date
from geocluster.operators import aggregates
from geocluster.operators.cleaning import clean_photos_2d
from geocluster.operators.features import scale_features, time_of_year
from geocluster.operators.assignment import GEOGRAPHIC, LATITUDE_ONLY, SPACE_SEASON, assign_nearest, center_distances
from geocluster.operators.busy_seasons import busy_seasons
from geocluster.operators.label_store import LabelStore
from geocluster.operators.nearest_place import nearest_places
from geocluster.operators.upsert import merge_photo_labels as merge_labels
from geocluster.operators.upsert import read_label_table
from geocluster.plans import inputs
from geocluster.session import spread, work_path
from geocluster.sinks.tables import stored
from geocluster.sinks.text import read_assignments, saved_centres, write_assignments
from geocluster.sources import tables
from geocluster.sources.photo_lines import read_photo_lines, skip_header_lines
from geocluster.sources.text_lines import read_text_lines

LINE_KEY = ["source_file", "line_no"]


def labelled_lines_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Clean 2-D lines with their nearest centre of a stored set and the distance in metres."""
    return assign_nearest(inputs.photos_2d(spark, folder), inputs.centres(spark, folder, set_id), GEOGRAPHIC)


def labelled_lines_3d(spark: SparkSession, folder: str, set_id: str = "season12", semantics: str = "intended") -> DataFrame:
    """Clean timed lines, scaled by their bounds, with their nearest space-and-season centre."""
    scaled, bounds = inputs.scaled_photos_3d(spark, folder)
    geometry = SPACE_SEASON if semantics == "intended" else LATITUDE_ONLY
    return assign_nearest(scaled, inputs.scaled_centres(spark, folder, set_id, bounds), geometry)


def center_distances_2d(spark: SparkSession, folder: str, set_id: str = "region4") -> DataFrame:
    """Distance in metres from every clean photo to every centre of a stored set."""
    return center_distances(inputs.photos_2d(spark, folder), inputs.centres(spark, folder, set_id), GEOGRAPHIC, LINE_KEY)


def _center_distances_3d(spark: SparkSession, folder: str, set_id: str, geometry) -> DataFrame:
    scaled, bounds = inputs.scaled_photos_3d(spark, folder)
    return center_distances(scaled, inputs.scaled_centres(spark, folder, set_id, bounds), geometry, LINE_KEY)


def center_distances_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Scaled space-and-season distance from every clean timed photo to every stored centre."""
    return _center_distances_3d(spark, folder, set_id, SPACE_SEASON)


def center_distances_3d_as_written(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """The original 3-D distance, which compares scaled latitude only."""
    return _center_distances_3d(spark, folder, set_id, LATITUDE_ONLY)


def assign_clusters_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Every clean photo labelled with its nearest stored centre by geographic distance."""
    labelled = labelled_lines_2d(spark, folder, set_id)
    return labelled.select(*LINE_KEY, "photo_id", "latitude", "longitude", "cluster_id", "distance_m")


def assign_large_k(spark: SparkSession, folder: str, set_id: str = "grid240") -> DataFrame:
    """Geographic labelling against a large stored set (hundreds of centres)."""
    return labelled_lines_2d(spark, folder, set_id).select(*LINE_KEY, "cluster_id", "distance_m")


def assign_clusters_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Every clean timed photo labelled with its nearest space-and-season centre (time wraps)."""
    labelled = labelled_lines_3d(spark, folder, set_id)
    return labelled.select(*LINE_KEY, "photo_id", "lat_s", "lon_s", "season_s", "cluster_id", "distance")


def assign_clusters_3d_as_written(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """The original 3-D labelling: the centre nearest in scaled latitude only."""
    return labelled_lines_3d(spark, folder, set_id, "as_written").select(*LINE_KEY, "cluster_id", "distance")


def assign_photo_points_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Every valid typed photo record labelled with its nearest stored hotspot."""
    labelled = assign_nearest(inputs.points(spark, folder), inputs.centres(spark, folder, set_id), GEOGRAPHIC)
    return labelled.select("photo_id", "latitude", "longitude", "taken_at", "cluster_id", "distance_m")


def assign_photo_points_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Every valid typed photo record labelled with its nearest space-and-season centre, both
    scaled by the bounds of these records."""
    photos = inputs.points(spark, folder)
    bounds = inputs.bounds_row(photos)
    centres = inputs.scaled_centres(spark, folder, set_id, bounds)
    labelled = assign_nearest(scale_features(photos, bounds), centres, SPACE_SEASON)
    return labelled.select("photo_id", "latitude", "longitude", "taken_at", "cluster_id", "distance")


def nearest_delivered_place(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered photo location nearest to each valid typed photo record, however many locations there are."""
    found = nearest_places(inputs.points(spark, folder), inputs.photos_2d(spark, folder))
    return found.select("photo_id", "latitude", "longitude", "taken_at", "place_latitude", "place_longitude", "distance_m")


def outlier_photos(spark: SparkSession, folder: str, set_id: str = "city16", limit_m: float = 25_000.0) -> DataFrame:
    """Clean photos farther than ``limit_m`` from every centre of a stored set."""
    labelled = labelled_lines_2d(spark, folder, set_id).filter(F.col("distance_m") > limit_m)
    return labelled.select(*LINE_KEY, "photo_id", "cluster_id", "distance_m")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per cluster of a saved labelling."""
    return aggregates.cluster_sizes(tables.point_labels(spark, folder))


def cluster_member_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster of a saved labelling, every member location in latitude, longitude order."""
    return aggregates.cluster_member_lists(tables.point_labels(spark, folder))


def clustering_cost_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """How tight each cluster is under a stored set, plus a total row with a null cluster_id."""
    return aggregates.clustering_cost(labelled_lines_2d(spark, folder, set_id))


def cluster_distance_quantiles_approx(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Per stored hotspot: photo count and approximate median and 90th-percentile distance."""
    return aggregates.cluster_distance_quantiles(labelled_lines_2d(spark, folder, set_id))


def _timed_labelled(spark: SparkSession, folder: str, set_id: str) -> DataFrame:
    """Clean timed photos with their time of year, labelled by geographic distance."""
    photos = time_of_year(inputs.photos_3d(spark, folder))
    return assign_nearest(photos, inputs.centres(spark, folder, set_id), GEOGRAPHIC)


def hotspot_profile(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Each stored hotspot's size, spread, typical time of year, busiest month and time span."""
    return aggregates.hotspot_profile(_timed_labelled(spark, folder, set_id))


def seasonal_profile_by_cluster(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Photos per stored hotspot per calendar month, with the month's share of the hotspot."""
    return aggregates.seasonal_profile(_timed_labelled(spark, folder, set_id))


def hotspot_busy_seasons(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Every busy season of each stored hotspot; one average date misleads where a place is busy twice a year."""
    return busy_seasons(assign_nearest(inputs.photos_3d(spark, folder), inputs.centres(spark, folder, set_id), GEOGRAPHIC))


def label_photos_with_centres(
    spark: SparkSession, folder: str, set_id: str = "city16", output: str | None = None
) -> DataFrame:
    """Whole labelling job: clean the delivered lines, label each photo with its nearest
    known hotspot and write the labelled points as ``id,lat,lon`` text."""
    labelled = stored(assign_clusters_2d(spark, folder, set_id), work_path(spark, "labels"))
    write_assignments(labelled, output or work_path(spark, "labelled-points"))
    return labelled


def label_with_centre_file(spark: SparkSession, photo_files: str, centre_file: str, label_files: str) -> DataFrame:
    """Label exported photo lines with the hotspots of a saved centre file, and write them as headed
    ``id,lat,lon`` text. ``cluster_id`` is the centre's position in its file, from 0."""
    photos = clean_photos_2d(read_photo_lines(read_text_lines(spark, photo_files)))
    labelled = assign_nearest(photos, saved_centres(spark, centre_file), GEOGRAPHIC)
    labelled = labelled.select("photo_id", "latitude", "longitude", "cluster_id", "distance_m")
    labelled = stored(labelled, work_path(spark, "labels"))
    write_assignments(labelled, label_files)
    return labelled


def match_saved_clusters(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Which stored hotspot each cluster of a saved labelling corresponds to, by shared points."""
    points = spread(tables.point_labels(spark, folder)).withColumnRenamed("cluster_id", "saved_cluster")
    labelled = assign_nearest(points, inputs.centres(spark, folder, set_id), GEOGRAPHIC)
    return aggregates.match_clusters(labelled.withColumnRenamed("cluster_id", "hotspot_id"))


def write_assignments_job(spark: SparkSession, folder: str, set_id: str = "city16", output: str | None = None) -> DataFrame:
    """Write labelled points as headed ``id,lat,lon`` text and return what reads back."""
    output = output or work_path(spark, "assignments")
    write_assignments(labelled_lines_2d(spark, folder, set_id), output)
    return read_assignments(spark, output)


def merge_photo_labels(spark: SparkSession, folder: str, set_id: str = "city16", table: str | None = None) -> DataFrame:
    """Upsert every labelled delivered line into a label table keyed by photo id, one year of
    deliveries after the other; the latest delivered line wins. Returns the table after the merges."""
    table = table or work_path(spark, "photo-labels")
    delivered = spread(skip_header_lines(tables.photo_lines(spark, folder)))
    year = F.year(utc_date(F.col("ingested_at")))
    centres = inputs.geo_centres(spark, folder, set_id)
    for (delivery,) in delivered.select(year).distinct().sort(year).collect():
        photos = clean_photos_2d(delivered.where(year == delivery), keep=["ingested_at"])
        merge_labels(spark, table, assign_nearest(photos, centres, GEOGRAPHIC))
    return read_label_table(spark, table)


def append_photo_labels(spark: SparkSession, folder: str, set_id: str = "city16", table: str | None = None) -> DataFrame:
    """Keep the label table of ``merge_photo_labels`` by appending each year's deliveries, at a cost
    that follows the delivery and not the table. Every delivery is followed by the compaction of one
    bucket. Returns the table as a reader merges it."""
    delivered = spread(skip_header_lines(tables.photo_lines(spark, folder)))
    photos = clean_photos_2d(delivered, keep=["ingested_at"])
    year = F.year(utc_date(F.col("ingested_at")))
    labelled = assign_nearest(photos, inputs.centres(spark, folder, set_id), GEOGRAPHIC).withColumn("year", year)
    labelled = stored(labelled, work_path(spark, "labelled-lines"))
    store = LabelStore(spark, table or work_path(spark, "photo-label-store"))
    for number, (delivery,) in enumerate(labelled.select("year").distinct().sort("year").collect()):
        store.append(labelled.where(F.col("year") == delivery))
        store.compact(number % store.buckets)
    return store.read()
