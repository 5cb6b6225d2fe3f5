"""Has a fit settled? Comparing two centre sets.

Centre sets hold k rows, so these joins are between two tiny tables.

* ``convergence``: pairs centres by ``cluster_id``. Settled when every old
  id survives and every paired shift is at most the tolerance.
* ``convergence_by_position``: the original test. Each set is sorted by its
  coordinates and centres pair by position up to the shorter set, so a lost
  cluster does not prevent convergence.
* ``centre_drift``: per id, whether it is in both sets or one, and how far it moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.operators.assignment import GEOGRAPHIC, Geometry


def _side(centres: DataFrame, geometry: Geometry, prefix: str) -> DataFrame:
    return centres.select(
        "cluster_id", *[F.col(c).alias(f"{prefix}{c}") for c in geometry.coords], F.lit(True).alias(f"{prefix}present")
    )


def _shift(geometry: Geometry) -> Column:
    return geometry.distance([F.col(f"o_{c}") for c in geometry.coords], [F.col(f"n_{c}") for c in geometry.coords])


def _summarise(pairs: DataFrame, shift_name: str, tol: float, require_all_old: bool) -> DataFrame:
    both = F.col("o_present") & F.col("n_present")
    out = pairs.agg(
        F.count_if(F.col("o_present")).cast("int").alias("n_old"),
        F.count_if(F.col("n_present")).cast("int").alias("n_new"),
        F.count_if(both).cast("int").alias("n_paired"),
        F.max(F.when(both, F.col("_shift"))).alias(shift_name),
        F.coalesce(F.bool_and(F.when(both, F.col("_shift") <= tol)), F.lit(True)).alias("_within"),
    )
    settled = F.col("_within")
    if require_all_old:
        settled = settled & (F.col("n_paired") == F.col("n_old"))
    return out.withColumn("converged", settled).drop("_within")


def convergence(
    old: DataFrame, new: DataFrame, geometry: Geometry = GEOGRAPHIC, tol: float = 20.0, shift_name: str = "max_shift_m"
) -> DataFrame:
    """One row: ``n_old, n_new, n_paired, <shift_name>, converged``, pairing by ``cluster_id``."""
    pairs = _side(old, geometry, "o_").join(_side(new, geometry, "n_"), "cluster_id", "full_outer")
    pairs = pairs.fillna(False, subset=["o_present", "n_present"]).withColumn("_shift", _shift(geometry))
    return _summarise(pairs, shift_name, tol, require_all_old=True)


def convergence_by_position(
    old: DataFrame, new: DataFrame, geometry: Geometry = GEOGRAPHIC, tol: float = 20.0, shift_name: str = "max_shift_m"
) -> DataFrame:
    """One row like ``convergence``, but centres pair by position after sorting by coordinates."""

    def ranked(centres: DataFrame, prefix: str) -> DataFrame:
        order = Window.orderBy(*[F.col(f"{prefix}{c}") for c in geometry.coords])
        side = _side(centres, geometry, prefix).drop("cluster_id")
        return side.withColumn("_pos", F.row_number().over(order))

    pairs = ranked(old, "o_").join(ranked(new, "n_"), "_pos", "full_outer")
    pairs = pairs.fillna(False, subset=["o_present", "n_present"]).withColumn("_shift", _shift(geometry))
    return _summarise(pairs, shift_name, tol, require_all_old=False)


def centre_drift(old: DataFrame, new: DataFrame, tol: float = 20.0) -> DataFrame:
    """Per ``cluster_id`` in either set: ``status`` ('both', 'old_only', 'new_only'),
    ``shift_m`` and ``within_tol`` (null unless in both)."""
    geometry = GEOGRAPHIC
    pairs = _side(old, geometry, "o_").join(_side(new, geometry, "n_"), "cluster_id", "full_outer")
    pairs = pairs.fillna(False, subset=["o_present", "n_present"])
    both = F.col("o_present") & F.col("n_present")
    status = F.when(both, "both").when(F.col("o_present"), "old_only").otherwise("new_only")
    shift = F.when(both, _shift(geometry))
    return pairs.select(
        "cluster_id",
        status.alias("status"),
        shift.alias("shift_m"),
        F.when(both, shift <= tol).alias("within_tol"),
    )
