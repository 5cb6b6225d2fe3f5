"""Connected components of a link table, with state in shared storage.

Every task first joins up the links it reads, a bounded number at a time. One
such task settles a table of no more links than that. For larger ones, each step links every node to the smallest neighbour seen so far: first the
larger neighbours of each node, then the smaller ones. Both are minimum
aggregates and equi-joins, so a node with very many links is pre-aggregated
and its join can be split. Steps needed grow with the logarithm of the
longest chain.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.session import work_path

# Functions of this module travel with each task by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_AT_ONCE = 1_000_000
EDGES = "node long, other long"

# Shuffle files go when a step ends, not when the driver next collects garbage. Rows reach Python
# in batches of few bytes, as long texts by the thousand would not fit into memory side by side.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


@contextmanager
def _step_conf(spark: SparkSession) -> Iterator[None]:
    """The session's settings for a stored step, put back afterwards."""
    before = {key: spark.conf.get(key) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back: its lineage ends there."""
    path = work_path(df.sparkSession, name)
    with _step_conf(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows.

    That is some 50 MB in memory. Beyond it Spark joins by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) with each node's neighbours attached to its smallest neighbour or itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node")


def united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking the indexes ``a`` with ``b``; a component's label is its smallest index."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        parents = np.arange(len(labels))
        np.minimum.at(parents, high, low)
        while (parents[parents] != parents).any():
            parents = parents[parents]
        labels = parents[labels]


def _joined_up(at_once: int):
    """Each node linked to the smallest one it is connected with, as far as ``at_once`` links of one task tell."""

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.stack([np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("node", "other")])
        nodes, index = np.unique(ends, return_inverse=True)
        least = nodes[united(np.arange(len(nodes)), *index.reshape(ends.shape))]
        return pa.RecordBatch.from_arrays([pa.array(x[least < nodes]) for x in (nodes, least)], ["node", "other"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > at_once:
                yield stars(held)
                held = []
        if held:
            yield stars(held)

    return run


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node that links reach.

    Null ends and links of a node to itself are ignored; an empty table gives
    an empty result. ``at_once`` is the most links that a task holds.
    """
    edges = links.select(F.greatest("a", "b").cast("long").alias("node"), F.least("a", "b").cast("long").alias("other"))
    edges = store(edges.where("node > other").mapInArrow(_joined_up(at_once), EDGES).distinct(), "links")
    state, before = _state(edges), None
    while state != before:
        if state[0] <= at_once:
            edges = store(edges.coalesce(1).mapInArrow(_joined_up(at_once), EDGES), "links")
            break
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.where("node > other").distinct()
        small = _towards_smallest(large)
        small = small.select(F.explode(F.array(F.struct(F.col("other").alias("node"), F.col("least").alias("other")), F.struct("node", F.col("least").alias("other")))).alias("e")).select("e.*")
        edges = store(small.where("node > other").distinct(), "links")
        state, before = _state(edges), state
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
