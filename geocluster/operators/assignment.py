"""Point-to-centre distances and nearest-centre labelling.

Any number of centres can be given. They are shipped to the tasks at most
``CENTRES_PER_BLOCK`` at a time, so what a task holds does not grow with the
set. Nearly every set fits one block, and labelling is then a projection with
no shuffle; a larger one takes a pass per block, which keeps the nearest
centre so far. Sets of ``INDEXED_FROM`` geographic centres or more are searched
by a tree instead of one by one, so blocks of them are larger. No code is generated per centre: an iterative fit compiles its
step once and reuses it, whatever the centre values and whatever k.

Ties go to the lowest ``cluster_id``: the structs compare by distance first,
then by id. Distances are never NaN for cleaned rows; where they are (rows
kept by the literal rules), every centre ties and the lowest id wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocluster.functions.centre_index import indexed_centre_udf
from geocluster.functions.nearest import nearest_centre_column
from geocluster.functions.distance import (
    geo_distance_m,
    geo_distance_m_py,
    latitude_only_distance,
    latitude_only_distance_py,
    space_season_distance,
    space_season_distance_py,
)
from geocluster.session import checkpoint_root

CENTRES_PER_BLOCK = 100_000
INDEXED_PER_BLOCK = 1_000_000
INDEXED_FROM = 2_000


@dataclass(frozen=True)
class Geometry:
    """How photos and centres are compared in one clustering space."""

    name: str
    coords: tuple[str, ...]
    distance_name: str
    distance: Callable[[Sequence[Column], Sequence[Column | float]], Column]
    distance_py: Callable[[Sequence[float], Sequence[float]], float]


GEOGRAPHIC = Geometry(
    "geographic",
    ("latitude", "longitude"),
    "distance_m",
    lambda p, c: geo_distance_m(p[0], p[1], c[0], c[1]),
    lambda a, b: geo_distance_m_py(a[0], a[1], b[0], b[1]),
)

SPACE_SEASON = Geometry(
    "space_season",
    ("lat_s", "lon_s", "season_s"),
    "distance",
    lambda p, c: space_season_distance(p[0], p[1], p[2], c[0], c[1], c[2]),
    space_season_distance_py,
)

LATITUDE_ONLY = Geometry(
    "latitude_only",
    ("lat_s", "lon_s", "season_s"),
    "distance",
    lambda p, c: latitude_only_distance(p[0], c[0]),
    latitude_only_distance_py,
)


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    coords: tuple[float, ...]
    n: int | None = None


def centres_from_rows(rows: Sequence[Row], geometry: Geometry) -> list[Centre]:
    """Centres by ascending id. Rows without coordinates, as scaled by the bounds of no photos, are left out."""
    rows = [r for r in rows if all(r[c] is not None for c in geometry.coords)]
    out = [Centre(int(r["cluster_id"]), tuple(float(r[c]) for c in geometry.coords)) for r in rows]
    return sorted(out, key=lambda c: c.cluster_id)


def collect_centres(centres: DataFrame, geometry: Geometry) -> list[Centre]:
    """The start centres of a fit, which keeps its k centres on the driver."""
    return centres_from_rows(centres.select("cluster_id", *geometry.coords).collect(), geometry)


def centre_blocks(
    centres: DataFrame | Sequence[Centre], geometry: Geometry, size: int = CENTRES_PER_BLOCK
) -> Iterator[list[Centre]]:
    """The centres by ascending id, at most ``size`` at a time. No centres give one empty block."""
    if not isinstance(centres, DataFrame):
        ordered = sorted(centres, key=lambda c: c.cluster_id)
        for start in range(0, max(len(ordered), 1), size):
            yield ordered[start : start + size]
        return
    rest = centres.select("cluster_id", *geometry.coords)
    for name in geometry.coords:
        rest = rest.where(F.col(name).isNotNull())
    rows = rest.orderBy("cluster_id").limit(size).collect()
    yield centres_from_rows(rows, geometry)
    while len(rows) == size:
        rows = rest.where(F.col("cluster_id") > rows[-1]["cluster_id"]).orderBy("cluster_id").limit(size).collect()
        if rows:
            yield centres_from_rows(rows, geometry)


def centres_frame(spark: SparkSession, centres: Sequence[Centre], geometry: Geometry) -> DataFrame:
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in geometry.coords]
    )
    return spark.createDataFrame([(c.cluster_id, *c.coords) for c in centres], schema)


def centre_struct_type(geometry: Geometry) -> T.StructType:
    return T.StructType(
        [T.StructField("cluster_id", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in geometry.coords]
    )


def with_nearest(framed: DataFrame, geometry: Geometry, centres: str = "_centres") -> DataFrame:
    """``framed`` (points next to an array column of centres) with ``_nearest``, a
    ``struct(distance, cluster_id)`` of the nearest centre (null if the array is empty).

    The distances to all centres form an array of doubles; its minimum and the
    first position holding it give the nearest centre. Centres are sorted by
    id, so the first position is the lowest id among equal distances, and a
    NaN distance (which sorts above every number) never beats a real one.
    """
    point = [F.col(c) for c in geometry.coords]

    def distance(c: Column) -> Column:
        return geometry.distance(point, [c[name] for name in geometry.coords])

    with_d = framed.withColumn("_d", F.transform(centres, distance))
    with_min = with_d.withColumn("_dmin", F.array_min("_d"))
    chosen = F.col(centres)[F.array_position("_d", F.col("_dmin")).cast("int") - 1]["cluster_id"]
    nearest = F.struct(F.col("_dmin").alias("distance"), chosen.alias("cluster_id"))
    return with_min.withColumn("_nearest", nearest).drop("_d", "_dmin")


def centre_table(spark: SparkSession, models: dict[int, Sequence[Centre]], geometry: Geometry) -> DataFrame:
    """One row per model: ``_model`` and its centres as ``_centres``."""
    schema = T.StructType(
        [T.StructField("_model", T.IntegerType()), T.StructField("_centres", T.ArrayType(centre_struct_type(geometry)))]
    )
    rows = [(m, [(c.cluster_id, *c.coords) for c in sorted(cs, key=lambda c: c.cluster_id)]) for m, cs in models.items()]
    return spark.createDataFrame(rows, schema)


def _nearest_in_block(points: DataFrame, block: Sequence[Centre], geometry: Geometry, kernel: str) -> DataFrame:
    """``points`` with ``_nearest``, a ``struct(distance, cluster_id)`` of the nearest centre of one block."""
    if kernel == "vectorised":
        pairs = [(c.cluster_id, c.coords) for c in block]
        if geometry is GEOGRAPHIC and len(block) >= INDEXED_FROM:
            return points.withColumn("_nearest", nearest_centre_column(geometry.name, pairs, geometry.coords, indexed_centre_udf(pairs)))
        return points.withColumn("_nearest", nearest_centre_column(geometry.name, pairs, geometry.coords))
    if kernel == "expressions":
        row = centre_table(points.sparkSession, {0: block}, geometry).select("_centres")
        return with_nearest(points.withColumn("_centres", row.scalar()), geometry).drop("_centres")
    raise ValueError(f"unknown kernel {kernel!r}")


def assign_nearest(
    points: DataFrame,
    centres: DataFrame | Sequence[Centre],
    geometry: Geometry = GEOGRAPHIC,
    kernel: str = "vectorised",
    block_size: int | None = None,
) -> DataFrame:
    """``points`` with ``cluster_id`` and the distance to that centre (``geometry.distance_name``).

    ``kernel="vectorised"`` (the default) computes distances with the
    Arrow-batched numpy kernel of ``functions.nearest``; ``"expressions"``
    uses built-in expressions only. Both follow the same tie and NaN rules.
    With more than ``block_size`` centres, the points and their nearest centre
    so far are checkpointed after each block.
    """
    if block_size is None:
        block_size = INDEXED_PER_BLOCK if geometry is GEOGRAPHIC and kernel == "vectorised" else CENTRES_PER_BLOCK
    labelled = None
    for block in centre_blocks(centres, geometry, block_size):
        if labelled is None:
            labelled = _nearest_in_block(points, block, geometry, kernel)
            continue
        checkpoint_root(points.sparkSession)
        so_far = labelled.withColumnRenamed("_nearest", "_so_far").checkpoint()
        labelled = _nearest_in_block(so_far, block, geometry, kernel)
        labelled = labelled.withColumn("_nearest", F.least("_so_far", "_nearest")).drop("_so_far")
    return labelled.withColumn("cluster_id", F.col("_nearest.cluster_id")).withColumn(
        geometry.distance_name, F.col("_nearest.distance")
    ).drop("_nearest")


def center_distances(
    points: DataFrame,
    centres: DataFrame,
    geometry: Geometry = GEOGRAPHIC,
    keep: Sequence[str] = ("source_file", "line_no"),
) -> DataFrame:
    """One row per (point, centre): the point's ``keep`` columns, ``cluster_id`` and the distance.

    The output is n x k rows by definition. Each block of centres is shipped
    as one array value and exploded next to each point.
    """
    point = [F.col(c) for c in geometry.coords]
    coords = [F.col("_c")[c] for c in geometry.coords]

    def distances(block: Sequence[Centre]) -> DataFrame:
        row = centre_table(points.sparkSession, {0: block}, geometry).select("_centres")
        pairs = points.withColumn("_centres", row.scalar()).select(*keep, *point, F.explode("_centres").alias("_c"))
        return pairs.select(
            *keep,
            F.col("_c.cluster_id").alias("cluster_id"),
            geometry.distance(point, coords).alias(geometry.distance_name),
        )

    return reduce(DataFrame.unionAll, [distances(block) for block in centre_blocks(centres, geometry)])
