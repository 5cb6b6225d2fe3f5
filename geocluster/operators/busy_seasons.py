"""Every busy season of a place, on a calendar circle on which 1 January follows 31 December."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS = 366
SEASONS = "cluster_id int, season_no int, first int, peak int, last int, n_photos long"


def seasons_of(counts: np.ndarray, reach: int = 15) -> list[tuple[int, int, int, int]]:
    """(first day, peak day, last day, photos) of each season of one place, the busiest first.

    A day's level is the number of photos within ``reach`` days of it. A season is
    a run of days above the mean level, at least one of them above 1.5 times it.
    """
    width, total = 2 * reach + 1, int(counts.sum())
    around = np.concatenate([counts[-reach:], counts, counts[:reach]])
    level = np.convolve(around, np.ones(width, np.int64), "valid")
    busy = level * DAYS > width * total
    starts = np.flatnonzero(busy & ~np.roll(busy, 1))
    found = []
    for start in starts:
        days = (start + np.arange(DAYS)) % DAYS
        days = days[: int(busy[days].argmin())]
        peak = days[level[days].argmax()]
        if 2 * level[peak] * DAYS > 3 * width * total:
            found.append((-int(level[peak]), int(peak), int(days[0]), int(days[-1]), int(counts[days].sum())))
    return [(first, peak, last, n) for _, peak, first, last, n in sorted(found)]


def _seasons(table: pa.Table) -> pa.Table:
    counts = np.zeros(DAYS, np.int64)
    counts[table.column("day").to_numpy()] = table.column("n").to_numpy()
    found = seasons_of(counts)
    cluster = table.column("cluster_id")[0].as_py()
    rows = [(cluster, i + 1, *season) for i, season in enumerate(found)]
    names = [f.split()[0] for f in SEASONS.split(", ")]
    types = [pa.int32()] * 5 + [pa.int64()]
    return pa.table({name: pa.array([r[i] for r in rows], t) for i, (name, t) in enumerate(zip(names, types))})


def _day_of_circle(taken_at: Column) -> Column:
    """Day of the year from 0, as in a leap year."""
    leap = F.make_date(F.lit(2000), F.month(taken_at), F.dayofmonth(taken_at))
    return F.dayofyear(leap) - 1


def busy_seasons(labelled: DataFrame) -> DataFrame:
    """Seasons of each ``cluster_id`` of photos with ``taken_at``; a place that is evenly busy has none.

    Only the photos per day leave the tasks, at most 366 rows a place.
    """
    days = labelled.groupBy("cluster_id", _day_of_circle(F.col("taken_at")).alias("day")).agg(F.count("*").alias("n"))
    seasons = days.groupBy("cluster_id").applyInArrow(_seasons, SEASONS)
    named = [F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.col(c)), "d MMMM").alias(f"{c}_day") for c in ("first", "peak", "last")]
    return seasons.select("cluster_id", "season_no", *named, "n_photos")
