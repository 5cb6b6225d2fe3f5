"""Lloyd's algorithm over a DataFrame of points.

Each step is one Spark job over the persisted point columns: label every
point with its nearest current centre (a projection, see ``assignment``),
aggregate per cluster (partial in every task, so at most k rows per task cross
the shuffle), and collect the k new centres. The stop test runs on those k
rows on the driver, so the plan never grows with the number of steps.

Rules of a step: a centre with no points vanishes and ids never change. After
step s the fit stops if every previous id survives and moved at most ``tol``,
or if s reached ``max_iter``.

Several models can be fitted in the same pass: ``fit_models`` takes one start
set per model and either labels every point under every model (for a sweep
over k) or labels each point only under the model its ``membership`` column
names (for one model per year). Each step still reads the points once.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.functions.nearest import nearest_by_model_column, nearest_centre_column, nearest_in_each_column
from geocluster.operators.aggregates import circular_season_mean
from geocluster.sinks.tables import numbered_children
from geocluster.operators.assignment import (
    GEOGRAPHIC,
    LATITUDE_ONLY,
    SPACE_SEASON,
    Centre,
    Geometry,
)


def centre_means(geometry: Geometry, season: str = "circular") -> list[Column]:
    """Aggregates giving a cluster's new centre coordinates, named like ``geometry.coords``."""
    if geometry.coords == GEOGRAPHIC.coords:
        return [F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")]
    if season == "circular":
        mean_season = circular_season_mean(F.col("season_s"))
    elif season == "arithmetic":
        mean_season = F.avg("season_s")
    else:
        raise ValueError(f"unknown season mean {season!r}")
    return [F.avg("lat_s").alias("lat_s"), F.avg("lon_s").alias("lon_s"), mean_season.alias("season_s")]


@dataclass
class StepRecord:
    step: int
    centres: list[Centre]
    shifts: dict[int, float]


@dataclass
class Fit:
    centres: list[Centre]
    steps: int
    converged: bool
    history: list[StepRecord] = field(default_factory=list)


StepCallback = Callable[[int, dict[Hashable, list[Centre]]], None]


def label_models(
    points: DataFrame,
    models: dict[int, Sequence[Centre]],
    geometry: Geometry,
    membership: str | None = None,
    model_keys: dict[int, Hashable] | None = None,
) -> DataFrame:
    """Points labelled under each model: ``<coords>, _model, cluster_id, _distance``.

    With ``membership`` a point is labelled only under the model whose key
    equals that column (the key is mapped to a model index by a literal map);
    without it, every point is labelled under every model: it is sent to the
    kernel once and its labels are exploded afterwards. Labels come from the vectorised kernel
    of ``functions.nearest``, which holds every model's centres.
    """
    pairs = {m: [(c.cluster_id, c.coords) for c in cs] for m, cs in models.items()}
    if membership is None and len(models) == 1:
        framed = points.withColumn("_model", F.lit(next(iter(models))))
    elif membership is None:
        found, labels = nearest_in_each_column(geometry.name, pairs, geometry.coords)
        exploded = points.withColumn("_found", found).select(*points.columns, F.explode(labels(F.col("_found"))).alias("_nearest"))
        return exploded.select(
            *points.columns,
            F.col("_nearest.model").alias("_model"),
            F.col("_nearest.cluster_id").alias("cluster_id"),
            F.col("_nearest.distance").alias("_distance"),
        )
    else:
        keys = model_keys or {m: m for m in models}
        index_of = F.create_map(*[x for m in models for x in (F.lit(str(keys[m])), F.lit(m))])
        framed = points.withColumn("_model", index_of[F.col(membership).cast("string")]).filter(
            F.col("_model").isNotNull()
        )
    if len(models) == 1:
        ((model, centres),) = pairs.items()
        nearest = nearest_centre_column(geometry.name, centres, geometry.coords)
    else:
        nearest = nearest_by_model_column(geometry.name, pairs, F.col("_model"), geometry.coords)
    labelled = framed.withColumn("_nearest", nearest)
    return labelled.select(
        *[F.col(c) for c in points.columns],
        "_model",
        F.col("_nearest.cluster_id").alias("cluster_id"),
        F.col("_nearest.distance").alias("_distance"),
    )


def model_costs(
    points: DataFrame,
    fits: dict[Hashable, "Fit"],
    geometry: Geometry,
    membership: str | None = None,
) -> dict[Hashable, Row]:
    """Per model: points labelled, squared-distance sum and mean distance under its final
    centres, for every model in one pass over the points."""
    keys = [k for k in fits if fits[k].centres]
    models = {i: fits[k].centres for i, k in enumerate(keys)}
    if not models:
        return {}
    labelled = label_models(points, models, geometry, membership, dict(enumerate(keys)))
    d = F.col("_distance")
    rows = labelled.groupBy("_model").agg(
        F.count(F.lit(1)).alias("n_photos"), F.sum(d * d).alias("sse_m2"), F.avg(d).alias("mean_m")
    ).collect()
    return {keys[r["_model"]]: r for r in rows}


def fit_models(
    points: DataFrame,
    starts: dict[Hashable, Sequence[Centre]],
    geometry: Geometry = GEOGRAPHIC,
    max_iter: int = 20,
    tol: float = 20.0,
    season: str = "circular",
    membership: str | None = None,
    first_step: int = 1,
    on_step: StepCallback | None = None,
    persist: bool = True,
) -> dict[Hashable, Fit]:
    """Fit one model per entry of ``starts`` from the given start centres.

    The needed point columns are persisted for the fit and released after it,
    unless ``points`` is already persisted by the caller, whose cache is then
    read directly. ``persist=False`` says that ``points`` is a plain projection
    of such a cache.
    """
    keys = list(starts)
    model_keys = dict(enumerate(keys))
    centres = {m: {c.cluster_id: c for c in starts[k]} for m, k in model_keys.items()}
    history: dict[int, list[StepRecord]] = {m: [] for m in model_keys}
    steps = {m: first_step - 1 for m in model_keys}
    settled = {m: False for m in model_keys}
    active = {m for m in model_keys if centres[m]}
    needed = list(geometry.coords) + ([membership] if membership else [])
    level = points.storageLevel
    owned = persist and not (level.useMemory or level.useDisk)
    if owned:
        cached = points.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    else:
        cached = points.select(*needed)
    means = centre_means(geometry, season)
    try:
        for step in range(first_step, max_iter + 1):
            if not active:
                break
            current = {m: sorted(centres[m].values(), key=lambda c: c.cluster_id) for m in sorted(active)}
            labelled = label_models(cached, current, geometry, membership, model_keys)
            rows = labelled.groupBy("_model", "cluster_id").agg(*means, F.count(F.lit(1)).alias("_n")).collect()
            updated: dict[int, dict[int, Centre]] = {m: {} for m in active}
            for r in rows:
                coords = tuple(float(r[c]) for c in geometry.coords)
                updated[r["_model"]][int(r["cluster_id"])] = Centre(int(r["cluster_id"]), coords, int(r["_n"]))
            for m in sorted(active):
                old, new = centres[m], updated[m]
                shifts = {i: geometry.distance_py(old[i].coords, c.coords) for i, c in new.items()}
                history[m].append(StepRecord(step, sorted(new.values(), key=lambda c: c.cluster_id), shifts))
                settled[m] = all(i in new for i in old) and all(s <= tol for s in shifts.values())
                centres[m] = new
                steps[m] = step
            active = {m for m in active if not settled[m] and centres[m]}
            if on_step is not None:
                on_step(step, {model_keys[m]: sorted(centres[m].values(), key=lambda c: c.cluster_id) for m in current})
    finally:
        if owned:
            cached.unpersist()
    return {
        model_keys[m]: Fit(sorted(centres[m].values(), key=lambda c: c.cluster_id), steps[m], settled[m], history[m])
        for m in model_keys
    }


def fit(
    points: DataFrame,
    start: Sequence[Centre],
    geometry: Geometry = GEOGRAPHIC,
    max_iter: int = 20,
    tol: float = 20.0,
    season: str = "circular",
    first_step: int = 1,
    on_step: Callable[[int, list[Centre]], None] | None = None,
    persist: bool = True,
) -> Fit:
    """Fit one model from ``start``; see the module notes for the step and stop rules."""
    callback = None
    if on_step is not None:

        def callback(step: int, models: dict[Hashable, list[Centre]]) -> None:
            on_step(step, models[0])

    return fit_models(points, {0: start}, geometry, max_iter, tol, season, None, first_step, callback, persist)[0]


def fit_frame(spark: SparkSession, result: Fit, geometry: Geometry) -> DataFrame:
    """The final centres as ``cluster_id, <coords>, n_photos, steps``."""
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in geometry.coords]
        + [T.StructField("n_photos", T.LongType()), T.StructField("steps", T.IntegerType())]
    )
    rows = [(c.cluster_id, *c.coords, c.n, result.steps) for c in result.centres]
    return spark.createDataFrame(rows, schema)


def history_frame(spark: SparkSession, result: Fit, geometry: Geometry, shift_name: str = "shift_m") -> DataFrame:
    """Every step's centres: ``step, cluster_id, <coords>, n_photos, <shift_name>``."""
    schema = T.StructType(
        [T.StructField("step", T.IntegerType()), T.StructField("cluster_id", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in geometry.coords]
        + [T.StructField("n_photos", T.LongType()), T.StructField(shift_name, T.DoubleType())]
    )
    rows = [
        (rec.step, c.cluster_id, *c.coords, c.n, rec.shifts.get(c.cluster_id))
        for rec in result.history
        for c in rec.centres
    ]
    return spark.createDataFrame(rows, schema)


# --- checkpointed fits -------------------------------------------------------------------------


def _state_schema(geometry: Geometry) -> T.StructType:
    return T.StructType(
        [T.StructField("cluster_id", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in geometry.coords]
        + [T.StructField("n_photos", T.LongType())]
    )


def save_fit_state(spark: SparkSession, state_dir: str, step: int, centres: Sequence[Centre], geometry: Geometry, settled: bool = False) -> None:
    """Write the centres reached after ``step`` as ``<state_dir>/step=<step>``, replacing that step."""
    rows = [(c.cluster_id, *c.coords, c.n) for c in centres]
    frame = spark.createDataFrame(rows, _state_schema(geometry)).withColumn("settled", F.lit(settled)).coalesce(1)
    frame.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/step={step}")


def load_fit_state(spark: SparkSession, state_dir: str, geometry: Geometry) -> tuple[int, list[Centre]] | None:
    """The last committed step number and its centres, or None if nothing was saved."""
    steps = numbered_children(spark, state_dir, "step=")
    if not steps:
        return None
    last = steps[-1]
    rows = spark.read.schema(_state_schema(geometry)).parquet(f"{state_dir.rstrip('/')}/step={last}").collect()
    centres = [Centre(int(r["cluster_id"]), tuple(float(r[c]) for c in geometry.coords), r["n_photos"]) for r in rows]
    return last, sorted(centres, key=lambda c: c.cluster_id)


def fit_resumable(
    points: DataFrame,
    state_dir: str,
    geometry: Geometry = GEOGRAPHIC,
    max_iter: int = 20,
    tol: float = 20.0,
    season: str = "circular",
    initial: Sequence[Centre] | None = None,
    initial_step: int = 0,
) -> Fit:
    """A fit that saves its centres and step number after every step and, when
    ``state_dir`` already holds saved steps, resumes from the last one.

    With no saved state the fit starts from ``initial``, recorded as step
    ``initial_step`` (0 for fresh start centres). The stop rule counts steps in
    total, so a resumed fit ends exactly where an uninterrupted one would.
    """
    spark = points.sparkSession
    state = load_fit_state(spark, state_dir, geometry)
    if state is None:
        if initial is None:
            raise ValueError("no saved fit state and no initial centres")
        save_fit_state(spark, state_dir, initial_step, initial, geometry)
        state = (initial_step, list(initial))
    done, centres = state
    saved = spark.read.parquet(f"{state_dir.rstrip('/')}/step={done}")
    if "settled" in saved.columns and saved.where("settled").take(1):
        return Fit(centres, done, True, [])

    def save(step: int, reached: list[Centre]) -> None:
        save_fit_state(spark, state_dir, step, reached, geometry)

    result = fit(points, centres, geometry, max_iter, tol, season, first_step=done + 1, on_step=save)
    if result.steps < done + 1:
        return Fit(centres, done, False, [])
    if result.converged:
        save_fit_state(spark, state_dir, result.steps, result.centres, geometry, settled=True)
    return result
