"""A Merkle tree over a dataset: one digest that vouches for every row, and a short proof for each.

Every group of rows (such as a source) has its own tree, and a last tree joins
the groups' roots. Each node is the SHA-256 of up to ``ARITY`` children. Only
every third level is stored. To extract proofs, a task takes the stored nodes
below one node of the next stored level, at most 4,096, hashes the levels
between them again, hands out siblings and forgets them.

Rows are numbered by a range sort and the row counts of its partitions, so
a group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocluster.operators.components import sent_if_small, store

ARITY = 16
STORED_EVERY = 3
PROOF = "array<struct<before string, after string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its number of UTF-8 bytes, a colon and its value, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Manifest(NamedTuple):
    """The stored levels of the groups' trees and of the tree over the groups, lowest first."""

    rows: list[DataFrame]
    groups: list[DataFrame]


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, counted from 0 in each ``grp`` by ``order``, and ``total``, the nodes of the group."""
    placed = nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    placed = store(placed.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "placed")
    runs = placed.groupBy("grp", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    before = F.sum("n").over(group.orderBy("task")) - F.col("n")
    runs = store(runs.select("grp", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total")), "runs")
    numbered = placed.join(sent_if_small(runs), ["grp", "task"])
    return numbered.withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _steps(total: int) -> int:
    """Levels from ``total`` nodes up to the next stored level, or to the root if that comes first."""
    steps = 0
    while total > 1 and steps < STORED_EVERY:
        total, steps = -(-total // ARITY), steps + 1
    return steps


def _levels(nodes: list[str], steps: int) -> list[list[str]]:
    """The nodes and the levels above them."""
    levels = [nodes]
    for _ in range(steps):
        nodes = [hashlib.sha256("".join(nodes[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]
        levels.append(nodes)
    return levels


def _climb(table: pa.Table) -> pa.Table:
    """One subtree's top node."""
    table = table.sort_by("place")
    grp, tree, total = (table.column(c)[0].as_py() for c in ("grp", "tree", "total"))
    top = _levels(table.column("digest").to_pylist(), _steps(total))[-1][0]
    return pa.table({"grp": [grp], "place": pa.array([tree], pa.int64()), "total": pa.array([-(-total // ARITY**STORED_EVERY)], pa.int64()), "digest": [top]})


def _tree() -> Column:
    """Number of the subtree that a node belongs to, and place of that subtree's top."""
    return F.floor(F.col("place") / ARITY**STORED_EVERY).alias("tree")


def _stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every third level above them, up to one root a group."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        subtrees = levels[-1].select("grp", _tree(), "place", "total", "digest").groupBy("grp", "tree")
        levels.append(store(subtrees.applyInArrow(_climb, "grp string, place long, total long, digest string"), "level"))
    return levels


def build_manifest(leaves: DataFrame, group_column: str = "source", id_column: str = "doc_id", leaf_column: str = "leaf") -> Manifest:
    """Trees over ``leaves``: one per group, with leaves in ascending order of the id, and one over the groups' roots.

    Groups are ordered by the bytes of their names, a null group first. Leaves
    with one id are ordered by digest; null ids come first. Other columns are
    kept for the proofs. No leaves give no trees.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    kept = [F.col(c).alias(f"kept_{c}") for c in leaves.columns if c not in (group_column, id_column, leaf_column)]
    nodes = leaves.select(group.alias("grp"), F.col(id_column).alias("id"), F.col(leaf_column).alias("digest"), *kept)
    rows = _stored_levels(store(_numbered(store(nodes, "leaves"), ["id", "digest"]), "level"))
    roots = rows[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest")
    return Manifest(rows, _stored_levels(store(_numbered(roots, ["name"]), "level")))


def _extend(table: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one subtree, each with its siblings on every level up to the subtree's top, and those above that."""
    table = table.sort_by("place")
    nodes, total = table.column("digest").to_pylist(), table.column("total")[0].as_py()
    levels = _levels(nodes, _steps(total))[:-1]
    upper = above.column("proof")[0].as_py()
    proofs = []
    for at in range(len(nodes)):
        proof = []
        for level in levels:
            run = at - at % ARITY
            proof.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1 : run + ARITY])})
            at //= ARITY
        proofs.append(proof + upper)
    proof_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    kept = table.drop_columns(["tree", "total"]).append_column("proof", pa.array(proofs, proof_type))
    for name in ("subroot", "root"):
        kept = kept.append_column(name, pa.array([above.column(name)[0].as_py()] * len(nodes), pa.string()))
    return kept


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Lowest nodes with their proofs; ``above`` has the proof, ``subroot`` and ``root`` of each group's root."""
    for level in reversed(levels[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema if f.name != "total")
        tops = above.select("grp", F.col("place").alias("tree"), "proof", "subroot", "root")
        pairs = level.select("*", _tree()).groupBy("grp", "tree").cogroup(tops.groupBy("grp", "tree"))
        above = pairs.applyInArrow(_extend, f"{fields}, proof {PROOF}, subroot string, root string")
    return above


def extract_proofs(manifest: Manifest, group_column: str = "source", id_column: str = "doc_id", leaf_column: str = "leaf") -> DataFrame:
    """Every leaf with its ``subroot`` (the root of its group), the ``root`` of all groups, and its ``proof``.

    A proof lists, from the leaf up to the root, the digests of the siblings
    before and after the node on the way. The columns that ``build_manifest``
    was given are returned as well.
    """
    top = manifest.groups[-1].select("grp", "place", F.col("digest").alias("root"), F.lit("").alias("subroot"))
    groups = _proofs(manifest.groups, top.withColumn("proof", F.array().cast(PROOF)))
    groups = store(groups.select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"), "groups")
    rows = _proofs(manifest.rows, groups)
    kept = [F.col(c).alias(c.removeprefix("kept_")) for c in rows.columns if c.startswith("kept_")]
    group = F.when(F.col("grp") != "", F.substring("grp", 2, 1 << 30)).alias(group_column)
    return rows.select(group, F.col("id").alias(id_column), F.col("digest").alias(leaf_column), *kept, "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of its proof add up to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
