"""Reproducible random starting centres.

A seed draw orders the distinct locations by ``md5('<seed>:<lat_e6>:<lon_e6>')``
(coordinates rounded to micro-units) and takes the first k. That is a
pseudo-random permutation fixed by the seed, so every distinct location has
the same chance however many photos it holds, the same seed gives the same
centres, and no redraw loop is needed: fewer than k locations simply give
fewer centres.

Only the first k keys matter, so the draw filters rows to keys below a
threshold before the distinct aggregate (see ``seed_locations``): a busy
location collapses to one row per task, only a few locations are shuffled,
and the top k are taken per task and merged; nothing is globally sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micro_units(value: Column) -> Column:
    """The value rounded to a millionth, as an integer string ('NaN' or 'Infinity' if not finite)."""
    rounded = F.round(value * 1e6).try_cast("bigint").cast("string")
    return F.coalesce(rounded, value.cast("string"))


def location_hash(seed: int, lat: Column, lon: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), _micro_units(lat), _micro_units(lon)))


def row_hash(seed: int, key: Sequence[str]) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("t"), *[F.col(c).cast("string") for c in key]))


# The first 15 hex digits of the md5 key, read as an integer, order keys the
# same way the full key does (ties aside), so a threshold on it keeps a prefix
# of the draw order.
PREFIX_DIGITS = 15
PREFIX_RANGE = 16**PREFIX_DIGITS


def _prefix(h: Column) -> Column:
    return F.conv(F.substring(h, 1, PREFIX_DIGITS), 16, 10).cast("decimal(20,0)")


def seed_locations(
    photos: DataFrame,
    k: int = 16,
    seed: int = 42,
    lat: str = "latitude",
    lon: str = "longitude",
    oversample: float = 4.0,
) -> DataFrame:
    """``min(k, distinct locations)`` distinct ``(lat, lon)`` pairs with ``cluster_id`` 0 upward.

    Only the start of the draw order is ever needed, so rows are first
    filtered to keys below a threshold sized to let about ``oversample * k``
    distinct locations through (from an approximate distinct count). If fewer
    than k survive, the threshold is widened and the draw repeated, up to
    keeping every row, so the result is exactly the first k of the full order
    while only a few rows are shuffled. Returns a small local DataFrame.
    """
    spark = photos.sparkSession
    points = photos.select(lat, lon)
    n_est = points.agg(F.approx_count_distinct(F.struct(lat, lon), 0.05)).first()[0] or 0
    fraction = 1.0 if n_est == 0 else min(1.0, (oversample * k + 64) / n_est)
    order = [F.col("_h"), F.col(lat), F.col(lon)]
    while True:
        keyed = points.withColumn("_h", location_hash(seed, F.col(lat), F.col(lon)))
        if fraction < 1.0:
            keyed = keyed.filter(_prefix(F.col("_h")) < F.lit(int(fraction * PREFIX_RANGE)))
        drawn = keyed.distinct().orderBy(*order).limit(k).collect()
        if len(drawn) >= k or fraction >= 1.0:
            break
        fraction = min(1.0, fraction * 4)
    rows = [(i, r[lat], r[lon]) for i, r in enumerate(drawn)]
    return spark.createDataFrame(rows, f"cluster_id int, {lat} double, {lon} double")


def seed_locations_by_group(
    photos: DataFrame,
    group: str,
    k: int = 16,
    seed: int = 42,
    lat: str = "latitude",
    lon: str = "longitude",
    oversample: float = 4.0,
) -> dict:
    """``seed_locations`` for every value of ``group`` at once: group -> list of ``(lat, lon)``
    in draw order (``min(k, distinct locations of the group)`` of them).

    One pass estimates each group's distinct locations; one pass then keeps
    rows below each group's own threshold, and the few survivors are ranked
    per group. Groups left short are widened and drawn again, alone.
    """
    points = photos.select(group, lat, lon)
    estimates = {
        r[0]: r[1] or 0
        for r in points.groupBy(group).agg(F.approx_count_distinct(F.struct(lat, lon), 0.05)).collect()
    }
    fractions = {g: (1.0 if n == 0 else min(1.0, (oversample * k + 64) / n)) for g, n in estimates.items()}
    draws: dict = {}
    pending = set(fractions)
    order = [F.col("_h"), F.col(lat), F.col(lon)]
    while pending:
        limits = F.create_map(*[x for g in pending for x in (F.lit(g), F.lit(int(fractions[g] * PREFIX_RANGE)))])
        keyed = points.filter(F.col(group).isin(list(pending))).withColumn(
            "_h", location_hash(seed, F.col(lat), F.col(lon))
        )
        below = keyed.filter((_prefix(F.col("_h")) < limits[F.col(group)]) | (limits[F.col(group)] >= PREFIX_RANGE))
        ranked = below.distinct().withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        rows = ranked.filter(F.col("_rank") <= k).collect()
        found: dict = {}
        for r in sorted(rows, key=lambda r: r["_rank"]):
            found.setdefault(r[group], []).append((r[lat], r[lon]))
        for g in list(pending):
            got = found.get(g, [])
            if len(got) >= k or fractions[g] >= 1.0:
                draws[g] = got
                pending.discard(g)
            else:
                fractions[g] = min(1.0, fractions[g] * 4)
    return draws


def seed_centers_2d(photos: DataFrame, k: int = 16, seed: int = 42) -> DataFrame:
    """Starting centres for geographic k-means: k distinct photo locations drawn at random."""
    return seed_locations(photos, k, seed, "latitude", "longitude")


def seed_centers_3d(
    scaled: DataFrame, k: int = 16, seed: int = 42, row_key: Sequence[str] = ("source_file", "line_no")
) -> DataFrame:
    """Starting centres in scaled space: k distinct scaled locations, each paired with the
    time of year of an independently drawn row (rows drawn without replacement).

    ``row_key`` names columns that identify a row; the time draw orders rows by
    ``md5('<seed>:t:<key>')``.
    """
    places = seed_locations(scaled, k, seed, "lat_s", "lon_s")
    order = [row_hash(seed, row_key), F.col("season_s")]
    times = scaled.select(*row_key, "season_s").orderBy(*order).limit(k)
    times = times.withColumn("cluster_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return places.join(times.select("cluster_id", "season_s"), "cluster_id").select(
        "cluster_id", "lat_s", "lon_s", "season_s"
    )
