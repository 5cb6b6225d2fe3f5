"""Jobs that seed, refine and compare hotspot centres, and the whole hotspot jobs.

A fit persists only the point coordinates it needs, runs one Spark job per
step (see ``operators.kmeans``) and releases the cache when it ends. Results
that are k rows are returned as small local DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.operators import aggregates, kmeans
from geocluster.operators.assignment import (
    GEOGRAPHIC,
    LATITUDE_ONLY,
    SPACE_SEASON,
    Centre,
    assign_nearest,
    centres_from_rows,
)
from geocluster.operators.bounded_kmeans import fit_with_bounds
from geocluster.operators.centres import centres_to_degrees
from geocluster.operators.convergence import centre_drift as drift
from geocluster.operators.convergence import convergence, convergence_by_position
from geocluster.operators.cleaning import clean_photos_2d
from geocluster.operators.matching import cheapest_pairs
from geocluster.operators.features import label_seasons, scale_features, time_of_year
from geocluster.operators.seeding import seed_centers_2d as seed_2d
from geocluster.operators.seeding import seed_centers_3d as seed_3d
from geocluster.operators.seeding import seed_locations_by_group
from geocluster.operators.spread_seeding import spread_seeds
from geocluster.plans import inputs
from geocluster.session import work_path
from geocluster.plans.labelling import labelled_lines_3d
from geocluster.sinks.tables import replace_table, stored
from geocluster.sinks.text import read_assignments, read_centers, saved_centres, write_assignments, write_centers
from geocluster.sources.text_lines import read_text_lines
from geocluster.sources import tables
from geocluster.sources.photo_lines import read_photo_lines

GEO_TOL_M = 20.0
SPACE_SEASON_TOL = 1.0
MAX_STEPS = 20
K = 16
SEED = 42


# --- centre updates and convergence --------------------------------------------------------------


def update_centers_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Each cluster's mean location over a saved labelling."""
    return aggregates.update_centers_2d(tables.point_labels(spark, folder), count_name="n_points")


def update_centers_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Space-and-season centres recomputed from labelled photos, time averaged around the calendar."""
    return aggregates.update_centers_3d(labelled_lines_3d(spark, folder, set_id), "intended")


def update_centers_3d_as_written(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """The original 3-D update over the latitude-only labelling: time averaged arithmetically."""
    return aggregates.update_centers_3d(labelled_lines_3d(spark, folder, set_id, "as_written"), "as_written")


CONVERGENCE_PAIRS = (("city16", "city16_next"), ("city16", "city16_still"))


def _convergence_pairs(spark: SparkSession, folder: str, pairs, test) -> DataFrame:
    results = [
        test(inputs.centres(spark, folder, old), inputs.centres(spark, folder, new), GEOGRAPHIC, GEO_TOL_M).select(
            F.lit(old).alias("old_set"), F.lit(new).alias("new_set"), "*"
        )
        for old, new in pairs
    ]
    return reduce(DataFrame.unionByName, results)


def convergence_2d(spark: SparkSession, folder: str, pairs: Sequence[tuple[str, str]] = CONVERGENCE_PAIRS) -> DataFrame:
    """Whether each (old, new) pair of stored sets has settled: every id kept, every shift <= 20 m."""
    return _convergence_pairs(spark, folder, pairs, convergence)


def convergence_2d_as_written(
    spark: SparkSession, folder: str, pairs: Sequence[tuple[str, str]] = CONVERGENCE_PAIRS
) -> DataFrame:
    """The original test: centres pair by sorted position, surplus centres ignored."""
    return _convergence_pairs(spark, folder, pairs, convergence_by_position)


def convergence_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Whether one space-and-season update step from a stored set moved every centre at most 1.0."""
    scaled, bounds = inputs.scaled_photos_3d(spark, folder)
    old = inputs.scaled_centres(spark, folder, set_id, bounds)
    new = aggregates.update_centers_3d(assign_nearest(scaled, old, SPACE_SEASON))
    return convergence(old, new, SPACE_SEASON, SPACE_SEASON_TOL, shift_name="max_shift")


def centre_drift(spark: SparkSession, folder: str, old_set: str = "city16", new_set: str = "city16_next") -> DataFrame:
    """How far each centre moved between two stored sets, and which appeared or vanished."""
    return drift(inputs.centres(spark, folder, old_set), inputs.centres(spark, folder, new_set), GEO_TOL_M)


# --- seeding ---------------------------------------------------------------------------------------


def seed_centers_2d(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k distinct clean photo locations drawn at random, reproducibly for a seed."""
    return seed_2d(inputs.photos_2d(spark, folder), k, seed)


def seed_centers_3d(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k distinct scaled locations paired with k independently drawn times of year."""
    scaled, _ = inputs.scaled_photos_3d(spark, folder)
    return seed_3d(scaled, k, seed)


# --- fits from stored centres ----------------------------------------------------------------------


def _geo_fit_frame(spark: SparkSession, result: kmeans.Fit) -> DataFrame:
    return kmeans.fit_frame(spark, result, GEOGRAPHIC).select("cluster_id", "latitude", "longitude", "n_photos", "steps")


def kmeans_2d_fit(spark: SparkSession, folder: str, set_id: str = "city16") -> kmeans.Fit:
    start = inputs.geo_centres(spark, folder, set_id)
    return kmeans.fit(inputs.photos_2d(spark, folder), start, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M)


def kmeans_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Refine a stored 2-D centre set over all clean photos until it settles or 20 steps pass."""
    return _geo_fit_frame(spark, kmeans_2d_fit(spark, folder, set_id))


def kmeans_history_2d(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Every step of that refinement: each centre's position, size and movement."""
    return kmeans.history_frame(spark, kmeans_2d_fit(spark, folder, set_id), GEOGRAPHIC)


def resume_kmeans_2d(
    spark: SparkSession,
    folder: str,
    set_id: str = "city16_next",
    steps_done: int = 1,
    state_dir: str | None = None,
) -> DataFrame:
    """Finish a stopped 2-D fit from its last saved centres and step count.

    The fit saves its centres and step number after every step in
    ``state_dir``; when that folder already holds saved steps the fit resumes
    from the last one, otherwise it starts from the stored set ``set_id``
    recorded as step ``steps_done``.
    """
    state_dir = state_dir or work_path(spark, "kmeans-state")
    start = inputs.geo_centres(spark, folder, set_id)
    result = kmeans.fit_resumable(
        inputs.photos_2d(spark, folder), state_dir, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M, initial=start, initial_step=steps_done
    )
    return _geo_fit_frame(spark, result)


def _space_season_output(
    spark: SparkSession, result: kmeans.Fit, bounds: DataFrame, label_semantics: str, with_steps: bool
) -> DataFrame:
    scaled = kmeans.fit_frame(spark, result, SPACE_SEASON)
    degrees = label_seasons(centres_to_degrees(scaled, bounds), label_semantics)
    columns = ["cluster_id", "latitude", "longitude", "season_s", "label", "n_photos"]
    return degrees.select(*columns, *(["steps"] if with_steps else [])).orderBy("cluster_id")


def _fit_inputs_3d(spark: SparkSession, folder: str, semantics: str = "intended") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean timed photos persisted once, their bounds as a local row, and their scaled features.

    The lines are parsed once for the whole fit: the bounds, the seeds and
    every step read the persisted columns. The caller unpersists them.
    """
    photos = inputs.photos_3d(spark, folder, semantics).select("source_file", "line_no", "latitude", "longitude", "taken_at")
    photos = photos.persist(StorageLevel.MEMORY_AND_DISK)
    bounds = inputs.bounds_row(photos)
    return photos, scale_features(photos, bounds), bounds


def kmeans_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """Refine stored space-and-season centres over all clean timed photos until they settle or 20 steps pass."""
    photos, scaled, bounds = _fit_inputs_3d(spark, folder)
    try:
        start = inputs.space_season_centres(spark, folder, set_id, bounds)
        result = kmeans.fit(scaled, start, SPACE_SEASON, MAX_STEPS, SPACE_SEASON_TOL, "circular", persist=False)
    finally:
        photos.unpersist()
    return _space_season_output(spark, result, bounds, "intended", with_steps=True)


def bounded_kmeans_3d(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """The fit of ``kmeans_3d`` without comparing photos that can't have changed their cluster.

    Each centre comes with ``skipped_share``: how much of the comparisons of
    photos with centres the whole fit saved.
    """
    photos, scaled, bounds = _fit_inputs_3d(spark, folder)
    try:
        start = inputs.space_season_centres(spark, folder, set_id, bounds)
        result, work = fit_with_bounds(scaled, start, MAX_STEPS, SPACE_SEASON_TOL)
    finally:
        photos.unpersist()
    skipped = 1 - sum(w.compared for w in work) / max(sum(w.photos for w in work), 1)
    centres = _space_season_output(spark, result, bounds, "intended", with_steps=True)
    return centres.withColumn("skipped_share", F.lit(skipped))


def kmeans_3d_as_written(spark: SparkSession, folder: str, set_id: str = "season12") -> DataFrame:
    """The original 3-D fit: one latitude-only step from the stored centres, time averaged arithmetically."""
    photos, scaled, bounds = _fit_inputs_3d(spark, folder)
    try:
        start = inputs.space_season_centres(spark, folder, set_id, bounds)
        result = kmeans.fit(scaled, start, LATITUDE_ONLY, 1, SPACE_SEASON_TOL, "arithmetic", persist=False)
    finally:
        photos.unpersist()
    return _space_season_output(spark, result, bounds, "as_written", with_steps=False)


# --- whole hotspot jobs ----------------------------------------------------------------------------


def fit_hotspots_2d(photos: DataFrame, k: int = K, seed: int = SEED) -> kmeans.Fit:
    """Seed and refine k geographic hotspots over clean photos, which are read once."""
    coords = photos.select("latitude", "longitude").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = centres_from_rows(seed_2d(coords, k, seed).collect(), GEOGRAPHIC)
        return kmeans.fit(coords, start, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M)
    finally:
        coords.unpersist()


def hotspots_2d(spark: SparkSession, folder: str, k: int = K, seed: int = SEED, output: str | None = None) -> DataFrame:
    """Whole 2-D job: clean the delivered lines, seed and refine k geographic hotspots and
    write them as headerless ``lat,lon`` text."""
    centres = _geo_fit_frame(spark, fit_hotspots_2d(inputs.photos_2d(spark, folder), k, seed))
    write_centers(centres, output or work_path(spark, "hotspots-2d"))
    return centres


def write_hotspot_assignments(
    spark: SparkSession, folder: str, k: int = K, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Fit 2-D hotspots, then write every clean photo with its nearest final hotspot as
    headed ``id,lat,lon`` text. Returns the labelled lines."""
    photos = inputs.photos_2d(spark, folder)
    labelled = assign_nearest(photos, fit_hotspots_2d(photos, k, seed).centres, GEOGRAPHIC).select(
        "source_file", "line_no", "cluster_id", "latitude", "longitude"
    )
    labelled = stored(labelled, work_path(spark, "hotspot-labels"))
    write_assignments(labelled, output or work_path(spark, "hotspot-assignments"))
    return labelled


def photos_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Clean photo locations of exported text files."""
    return clean_photos_2d(read_photo_lines(read_text_lines(spark, path)))


def hotspots_from_text(
    spark: SparkSession, photo_files: str, centre_file: str, label_files: str, k: int = K, seed: int = SEED
) -> DataFrame:
    """The whole 2-D job on text files: fit k hotspots to exported photo lines, write the centres
    below the header ``lat,lon`` and every clean photo with its centre's position from 0 as headed
    ``id,lat,lon``. Returns both as read back, one row per clean photo."""
    photos = photos_from_text(spark, photo_files)
    write_centers(_geo_fit_frame(spark, fit_hotspots_2d(photos, k, seed)), centre_file, header=True)
    centres = saved_centres(spark, centre_file)
    write_assignments(assign_nearest(photos, centres, GEOGRAPHIC), label_files)
    located = centres.toDF("cluster_id", "centre_latitude", "centre_longitude")
    columns = ["cluster_id", "latitude", "longitude", "centre_latitude", "centre_longitude"]
    return read_assignments(spark, label_files).join(located, "cluster_id").select(*columns)


def _hotspots_3d(
    spark: SparkSession, folder: str, k: int, seed: int, semantics: str, output: str | None
) -> DataFrame:
    photos, scaled, bounds = _fit_inputs_3d(spark, folder, semantics)
    try:
        start = centres_from_rows(seed_3d(scaled, k, seed).collect(), SPACE_SEASON)
        if semantics == "intended":
            result = kmeans.fit(scaled, start, SPACE_SEASON, MAX_STEPS, SPACE_SEASON_TOL, "circular", persist=False)
        else:
            result = kmeans.fit(scaled, start, LATITUDE_ONLY, 1, SPACE_SEASON_TOL, "arithmetic", persist=False)
    finally:
        photos.unpersist()
    out = _space_season_output(spark, result, bounds, semantics, with_steps=semantics == "intended")
    write_centers(out, output or work_path(spark, f"hotspots-3d-{semantics}"), with_label=True)
    return out


def hotspots_3d(spark: SparkSession, folder: str, k: int = K, seed: int = SEED, output: str | None = None) -> DataFrame:
    """Whole default job: clean timed lines, seed and refine k space-and-season hotspots and
    write them as headerless ``lat,lon,label`` text with readable dates."""
    return _hotspots_3d(spark, folder, k, seed, "intended", output)


def hotspots_3d_as_written(
    spark: SparkSession, folder: str, k: int = K, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """The whole default job with the original's literal behaviour: lenient cleaning,
    latitude-only distance and a single step."""
    return _hotspots_3d(spark, folder, k, seed, "as_written", output)


def write_centers_2d(spark: SparkSession, folder: str, set_id: str = "city16", output: str | None = None) -> DataFrame:
    """Write a stored 2-D set as headerless ``lat,lon`` lines in cluster order and read it back."""
    output = output or work_path(spark, "centres-2d")
    write_centers(inputs.centres(spark, folder, set_id), output)
    return read_centers(spark, output)


def write_centers_3d(spark: SparkSession, folder: str, set_id: str = "season12", output: str | None = None) -> DataFrame:
    """Write stored space-and-season centres as ``lat,lon,label`` lines and read them back."""
    output = output or work_path(spark, "centres-3d")
    write_centers(label_seasons(inputs.centres(spark, folder, set_id)), output, with_label=True)
    return read_centers(spark, output, with_label=True)


def spread_seeds_2d(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Starting centres spread over all places where photos gather, with the cost they start from."""
    return spread_seeds(inputs.photos_2d(spark, folder), k, seed)


def stable_hotspot_ids(
    spark: SparkSession, folder: str, set_id: str = "city16", k: int = K, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Whole job: refit the hotspots and give each the id of the known hotspot it continues, so that
    maps and reports stay comparable. Pairs have the least possible sum of distances; hotspots left
    over get new ids. The result is saved as a centre set."""
    fitted = fit_hotspots_2d(inputs.photos_2d(spark, folder), k, seed).centres
    known = inputs.geo_centres(spark, folder, set_id)
    moved = np.array([[GEOGRAPHIC.distance_py(f.coords, c.coords) for c in known] for f in fitted]).reshape(len(fitted), len(known))
    partner = dict(cheapest_pairs(moved)) if moved.size else {}
    new = iter(range(max((c.cluster_id for c in known), default=-1) + 1, 1 << 31))
    rows = []
    for i, centre in enumerate(fitted):
        old = known[partner[i]] if i in partner else None
        seen = (old.cluster_id, *old.coords, float(moved[i, partner[i]])) if old else (next(new), None, None, None)
        rows.append((seen[0], *centre.coords, centre.n, *seen[1:]))
    schema = (
        "cluster_id int, latitude double, longitude double, n_photos bigint, "
        "known_latitude double, known_longitude double, moved_m double"
    )
    centres = spark.createDataFrame(rows, schema)
    saved = centres.select(F.lit(f"{set_id}_refit").alias("set_id"), "cluster_id", "latitude", "longitude", F.lit(None).cast("double").alias("season_s"))
    replace_table(saved, output or work_path(spark, "hotspot-centres"))
    return centres


# --- sweeps and partial fits -----------------------------------------------------------------------


ELBOW_KS = (2, 4, 8, 12, 16, 24, 32)


def elbow_sweep_2d(spark: SparkSession, folder: str, ks: Sequence[int] = ELBOW_KS, seed: int = SEED) -> DataFrame:
    """Fit 2-D hotspots for several k at once and report each fit's clustering cost, to help choose k.

    All k are refined in the same pass over the photos: each step labels every
    photo under every still-moving model.
    """
    photos = inputs.photos_2d(spark, folder).select("latitude", "longitude").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        drawn = centres_from_rows(seed_2d(photos, max(ks), seed).collect(), GEOGRAPHIC)
        starts = {k: drawn[:k] for k in ks}
        fits = kmeans.fit_models(photos, starts, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M)
        costs = kmeans.model_costs(photos, fits, GEOGRAPHIC)
    finally:
        photos.unpersist()
    rows = []
    for k in ks:
        c = costs.get(k)
        fit = fits[k]
        rows.append(
            (k, len(fit.centres), fit.steps, fit.converged, c["n_photos"] if c else 0, c["sse_m2"] if c else None,
             c["mean_m"] if c else None)
        )
    schema = "k int, n_centres int, steps int, converged boolean, n_photos bigint, sse_m2 double, mean_m double"
    return spark.createDataFrame(rows, schema)


def hotspots_by_capture_year(spark: SparkSession, folder: str, k: int = K, seed: int = SEED) -> DataFrame:
    """Fit 2-D hotspots separately for each capture year of the clean timed photos.

    Seeds are drawn per year; then every year's model is refined in the same
    pass, each photo labelled only under its own year's centres.
    """
    photos = inputs.photos_3d(spark, folder).select("latitude", "longitude", F.year("taken_at").alias("year"))
    photos = photos.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        draws = seed_locations_by_group(photos, "year", k, seed)
        years = sorted(draws)
        starts = {y: [Centre(i, (float(a), float(b))) for i, (a, b) in enumerate(draws[y])] for y in years}
        fits = kmeans.fit_models(photos, starts, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M, membership="year")
    finally:
        photos.unpersist()
    rows = [
        (y, c.cluster_id, c.coords[0], c.coords[1], c.n, fits[y].steps, fits[y].converged)
        for y in years
        for c in fits[y].centres
    ]
    schema = "year int, cluster_id int, latitude double, longitude double, n_photos bigint, steps int, converged boolean"
    return spark.createDataFrame(rows, schema)


def hotspot_season_labels_by_year(spark: SparkSession, folder: str, set_id: str = "city16") -> DataFrame:
    """Fit each capture year's photos from the same stored centres, and give each centre its typical
    time of year, to compare seasons across years.

    Place, season and size of a centre come from the photos labelled with it in its year's last step.
    """
    photos = time_of_year(inputs.photos_3d(spark, folder)).withColumn("year", F.year("taken_at"))
    photos = photos.select("latitude", "longitude", "season_s", "year").persist(StorageLevel.MEMORY_AND_DISK)
    start = inputs.geo_centres(spark, folder, set_id)
    rows = []
    try:
        years = sorted(r["year"] for r in photos.select("year").distinct().collect())
        if years:
            fits = kmeans.fit_models(photos, {y: start for y in years}, GEOGRAPHIC, MAX_STEPS, GEO_TOL_M, membership="year")
            before = {i: fits[y].history[-2].centres if fits[y].steps > 1 else start for i, y in enumerate(years)}
            labelled = kmeans.label_models(photos, before, GEOGRAPHIC, "year", dict(enumerate(years)))
            season = aggregates.circular_season_mean(F.col("season_s"))
            found = labelled.groupBy("year", "cluster_id").agg(
                F.avg("latitude"), F.avg("longitude"), season, F.count(F.lit(1))
            )
            rows = [(*r, fits[r["year"]].steps) for r in found.collect()]
    finally:
        photos.unpersist()
    schema = "capture_year int, cluster_id int, latitude double, longitude double, season_s double, n_photos bigint, steps int"
    labels = label_seasons(spark.createDataFrame(rows, schema))
    return labels.select("capture_year", "cluster_id", "latitude", "longitude", "season_s", "label", "n_photos", "steps")


def best_of_starts_3d(
    spark: SparkSession, folder: str, starts: int = 10, k: int = K, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Fit space-and-season hotspots from several random starts and mark the tightest result, since
    one start can end badly. The best start's centres are written as headerless ``lat,lon,label`` text.

    All starts are refined in the same passes over the photos. ``cost`` is a
    start's sum of squared distances; ties go to the lowest start.
    """
    photos, scaled, bounds = _fit_inputs_3d(spark, folder)
    try:
        drawn = {
            n: centres_from_rows(seed_3d(scaled, k, seed + n - 1).collect(), SPACE_SEASON) for n in range(1, starts + 1)
        }
        fits = kmeans.fit_models(scaled, drawn, SPACE_SEASON, MAX_STEPS, SPACE_SEASON_TOL, persist=False)
        final = {n: fits[n].centres for n in fits}
        labelled = kmeans.label_models(scaled.select(*SPACE_SEASON.coords), final, SPACE_SEASON)
        squared = F.col("_distance") * F.col("_distance")
        rows = labelled.groupBy("_model", "cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum(squared).alias("cost")).collect()
    finally:
        photos.unpersist()
    size = {(r["_model"], r["cluster_id"]): r["n"] for r in rows}
    cost = {n: math.fsum(r["cost"] for r in rows if r["_model"] == n) for n in fits if final[n]}
    best = min(cost, key=lambda n: (cost[n], n), default=None)
    found = [
        (n, c.cluster_id, *c.coords, size.get((n, c.cluster_id), 0), fits[n].steps, cost[n], n == best)
        for n in cost
        for c in final[n]
    ]
    schema = (
        "start int, cluster_id int, lat_s double, lon_s double, season_s double, "
        "n_photos bigint, steps int, cost double, best boolean"
    )
    centres = label_seasons(centres_to_degrees(spark.createDataFrame(found, schema), bounds))
    write_centers(centres.where("best"), output or work_path(spark, "best-hotspots-3d"), with_label=True)
    columns = ["start", "cluster_id", "latitude", "longitude", "season_s", "label", "n_photos", "steps", "cost", "best"]
    return centres.select(*columns)


def sampled_kmeans_2d(
    spark: SparkSession, folder: str, fraction: float = 0.1, k: int = K, seed: int = SEED
) -> DataFrame:
    """Fit 2-D hotspots on a seeded random sample of the clean photos, then label every clean
    photo with its nearest fitted centre."""
    photos = inputs.photos_2d(spark, folder)
    drawn = F.pmod(F.xxhash64("source_file", "line_no", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    labelled = assign_nearest(photos, fit_hotspots_2d(photos.where(drawn), k, seed).centres, GEOGRAPHIC)
    return labelled.select("source_file", "line_no", "photo_id", "latitude", "longitude", "cluster_id", "distance_m")
