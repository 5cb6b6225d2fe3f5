"""Mixing sources to target weights, preferring documents of higher quality.

Every source gets a target in words. It contributes whole passes over its
documents while they fit, and the rest of its target from a weighted sample
without replacement (Efraimidis and Spirakis): each document draws an
exponential key scaled by its quality weight, and documents are taken in
ascending order of their keys until the rest is filled.

The running total is found in two steps, so that a source of any size is
spread over many tasks: first over the totals of key ranges, then over the
documents of the one range in which the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.operators.components import store

RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def symbol_free_share(text: Column) -> Column:
    """A quality weight from 0.05 to 1: the share of characters that are not symbols of markup or code."""
    plain = F.length(F.translate(text, "#*$%&|<>{}[]\\^~", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """Targets of sources from their ``source_size``: shares by weight of the total size, none above ``most`` times its own.

    Sources in order of their code points, null last, take the weights in turn,
    starting again at the end. What a full source can't take goes to the others
    by weight. The table has one row per source; its order needs one task.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    rows = rows.withColumn("ratio", F.col("most") / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    fits = F.col("ratio") >= F.col("level")
    first = F.struct("ratio", F.col("source").isNull(), "source")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, first)).over(everything)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], id_column: str = "doc_id", source_column: str = "source", size: Column | None = None, quality: Column | None = None, most: float = 3.0, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``taken`` (words taken, repeats counted) and ``copies``. Within a
    source, all documents are taken equally often, or once more if drawn. The
    last one drawn is in if at least half of it fits. ``size`` defaults to the
    words of ``text``, ``quality`` to the symbol-free share of it; both are
    columns of ``docs``. A null or empty text has size 0. Null sources form one
    source. Draws depend on id and seed only, so reruns agree; repeated rows
    count each.
    """
    size = word_count(F.col("text")) if size is None else size
    quality = symbol_free_share(F.col("text")) if quality is None else quality
    uniform = (F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), quality.alias("quality"), uniform.alias("uniform"))
    rows = rows.withColumn("key", -F.log("uniform") / F.col("quality"))
    rows = store(rows.select("id", "source", "size", "key", F.floor(RANGES * (1 - F.exp(-F.col("key")))).alias("range")), "sizes")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long"))
    targets = targets.withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    ranges = ranges.withColumn("before", before).withColumnRenamed("source", "of")
    last = ranges.join(targets, F.col("of").eqNullSafe(F.col("source"))).where("before <= rest")
    last = last.groupBy("source").agg(F.max(F.struct("range", "before")).alias("last"), *[F.first(c).alias(c) for c in ("source_size", "target", "passes", "rest")])
    last = store(last.select(F.col("source").alias("of"), "source_size", "target", "passes", "rest", F.col("last.range").alias("last_range"), F.col("last.before").alias("before")), "targets")

    rows = rows.join(last, F.col("source").eqNullSafe(F.col("of")))
    settled = rows.where("range <> last_range").withColumn("drawn", F.col("range") < F.col("last_range"))
    total = F.sum("size").over(Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0))
    edge = rows.where("range = last_range").withColumn("drawn", F.col("before") + total - F.col("size") / 2 <= F.col("rest"))
    copies = F.col("passes") + F.col("drawn").cast("long")
    result = settled.unionByName(edge).withColumn("copies", copies)
    return result.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
