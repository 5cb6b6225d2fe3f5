"""Session zones, empty tables and restarts of finished fits."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from geocluster.functions.calendar import season_label, year_ms
from geocluster.operators.assignment import GEOGRAPHIC
from geocluster.operators.kmeans import fit_resumable
from geocluster.plans import cleaning, features, fitting, inputs, labelling


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "America/New_York"])
def test_time_of_year_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        taken = F.lit("2021-03-28 03:30:00").cast("timestamp_ntz")
        label = season_label(F.lit((115 * 86_400 + 9_000) * 1000 / 31_622_399_000 * 100))
        row = spark.range(1).select(year_ms(taken).alias("ms"), label.alias("label")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["ms"], row["label"]) == ((86 * 86_400 + 12_600) * 1000, "26 April 02:30:00")


def test_no_photos_give_no_rows(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("photo_lines", "photo_points", "point_labels"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    centres = os.path.join(small, "hotspot_centres.parquet")
    (shutil.copytree if os.path.isdir(centres) else shutil.copy)(centres, tmp_path / "hotspot_centres.parquet")
    jobs = [labelling.assign_clusters_2d, labelling.assign_clusters_3d, labelling.assign_clusters_3d_as_written, labelling.assign_photo_points_3d]
    jobs += [fitting.update_centers_3d, fitting.update_centers_3d_as_written, fitting.kmeans_2d, fitting.kmeans_3d, fitting.kmeans_3d_as_written]
    jobs += [fitting.hotspots_2d, fitting.hotspots_3d, fitting.write_hotspot_assignments, fitting.sampled_kmeans_2d]
    jobs += [cleaning.quarantine_photo_lines, features.scale_features]
    assert {job.__name__: job(spark, str(tmp_path)).count() for job in jobs} == {job.__name__: 0 for job in jobs}
    assert [r["converged"] for r in fitting.convergence_3d(spark, str(tmp_path)).collect()] == [False]


def test_finished_fit_takes_no_further_step(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    points, start = inputs.photos_2d(spark, folder), inputs.geo_centres(spark, folder, "city16")
    first = fit_resumable(points, str(tmp_path / "fit"), GEOGRAPHIC, tol=200.0, initial=start)
    again = fit_resumable(points, str(tmp_path / "fit"), GEOGRAPHIC, tol=200.0)
    assert first.converged and again.converged and (again.steps, again.centres) == (first.steps, first.centres)
