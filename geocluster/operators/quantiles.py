"""Exact quantiles of any number of rows, by histograms that narrow down on them.

Each pass counts the values in equal steps of the range that still holds the
quantile, then goes on with one step. A few passes single out one value, and
never more than the steps' counts leave the tasks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 4096


def exact_quantiles(rows: DataFrame, wanted: list[tuple[str, Fraction]]) -> list[float] | None:
    """For each (column, share) the least value that at least this share of the rows do not exceed.

    The columns must not hold null or NaN. No rows give None. Persist ``rows``
    if they are costly, since they are read several times.
    """
    columns = sorted({c for c, _ in wanted})
    ranges = rows.agg(F.count("*").alias("n"), *[f(c) for c in columns for f in (F.min, F.max)]).first()
    if not ranges[0]:
        return None
    ends = {c: (ranges[1 + 2 * i], ranges[2 + 2 * i]) for i, c in enumerate(columns)}
    found = [ends[c] for c, _ in wanted]
    below = [0] * len(wanted)
    while any(low < high for low, high in found):
        windows = [(i, wanted[i][0], low, high) for i, (low, high) in enumerate(found) if low < high]
        values = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("value"), F.lit(low).alias("low"), F.lit(high).alias("high")) for i, c, low, high in windows])
        inside = rows.select(F.inline(values)).where("value between low and high")
        step = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * STEPS)
        counts = inside.groupBy("i", step.alias("step")).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        settled = set()
        for r in sorted(counts.collect()):
            if r["i"] in settled:
                continue
            if below[r["i"]] + r["n"] >= wanted[r["i"]][1] * ranges[0]:
                found[r["i"]] = r["low"], r["high"]
                settled.add(r["i"])
            else:
                below[r["i"]] += r["n"]
    return [low for low, _ in found]
