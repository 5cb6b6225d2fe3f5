"""Near copies by SimHash: fingerprints of 64 bits that differ in few bits belong to similar texts.

Equal fingerprints are taken together first. The distinct ones form a binary
trie, which is joined with itself: pairs of nodes go down together, count the
bits in which they differ, and stop beyond the allowed number.

If four bits differ, at least one of five blocks of bits does not. So there are
five tries, each with another block first, and up to the end of that block only
equal nodes stay together. For larger tables there are more blocks, of which
two or more come first. Subtrees of a bounded number of fingerprints are the
groups of one Spark job. A subtree of near copies that holds more is cut further
down, and its parts are compared in pairs as far as the allowed bits reach.

Nodes whose fingerprints all share a component already are not opened again, so
near copies give one link per fingerprint instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.llm.sharing import shared
from geocluster.operators.components import connected_components, sent_if_small, store, united

CHUNK = 1 << 16
SMALL = 64


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of a text: each bit as in over half of the hashes of its runs of ``size`` words, repeats included."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1] if len(words) else ends
    runs = max(len(words) - size + 1, min(len(words), 1))
    ends = ends[-runs:] if runs else ends
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, CHUNK):
        spans = zip(starts[at : min(at + CHUNK, runs)].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > runs).tobytes(), "big", signed=True)


def _fingerprints(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", size) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "print"])

    return run


def near_components(codes: np.ndarray, border: int, most: int, exact: int) -> np.ndarray:
    """Component labels of fingerprints that links of ``most`` bits or fewer join, the first ``exact`` bits being equal.

    ``codes`` are ascending. With a ``border``, those before and those from it
    on are two subtrees, ascending each, and only links between them count.
    """
    n = len(codes)
    labels = np.arange(n)
    ones = np.zeros((64, n + 1), np.int32)
    for depth in range(64):
        np.cumsum((codes >> np.uint64(63 - depth)) & np.uint64(1), out=ones[depth, 1:])
    start = [0, border, border, n] if border else [0, n, 0, n]
    open_pairs = [(0, np.array([[x] for x in [*start, 0]]))]
    while open_pairs:
        depth, pairs = open_pairs.pop()
        changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        run_ends = np.repeat(np.r_[changes, n], np.diff(np.r_[0, changes, n]))
        a, a_end, b, b_end, _ = pairs
        pairs = pairs[:, (run_ends[a] < a_end) | (run_ends[b] < b_end) | (labels[a] != labels[b])]

        # Small nodes are compared member by member.
        a, a_end, b, b_end, _ = pairs
        sizes = (a_end - a) * (b_end - b)
        small = (sizes <= SMALL) & (depth >= exact)
        owner = np.repeat(np.flatnonzero(small), sizes[small])
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
        width = (b_end - b)[owner]
        i, j = a[owner] + at // width, b[owner] + at % width
        near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= most)
        if near.any():
            labels = united(labels, i[near], j[near])

        a, a_end, b, b_end, differing = pairs[:, ~small]
        if not len(a):
            continue
        a_mid, b_mid = a_end - (ones[depth, a_end] - ones[depth, a]), b_end - (ones[depth, b_end] - ones[depth, b])
        below = np.concatenate([
            [a, a_mid, b, b_mid, differing],
            [a_mid, a_end, b_mid, b_end, differing],
            [a, a_mid, b_mid, b_end, differing + 1],
            np.array([a_mid, a_end, b, b_mid, differing + 1])[:, a != b],
        ], axis=1)
        allowed = 0 if depth < exact else most
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)]
        open_pairs += [(depth + 1, below[:, k : k + CHUNK]) for k in range(0, below.shape[1], CHUNK)]
    return labels


def _block_orders(total: int, most: int) -> tuple[list[list[tuple[int, int]]], int]:
    """Orders of blocks (first bit, end), one for each choice of blocks without differing bits, and the least bits in those.

    More blocks give longer equal beginnings but more orders, so their number
    follows that of the fingerprints.
    """
    blocks = most + 1
    while blocks < 2 * most and 64 * (blocks - most) // blocks < math.log2(max(total, 1)) - 6:
        blocks += 1
    parts = [(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]
    orders = [[*first, *(p for p in parts if p not in first)] for first in combinations(parts, blocks - most)]
    return orders, min(sum(end - start for start, end in order[: blocks - most]) for order in orders)


def _reordered(bits: Column, order: list[tuple[int, int]]) -> Column:
    """A 64-bit integer with its blocks of bits in another order."""
    code, free = F.lit(0).cast("long"), 64
    for start, end in order:
        free -= end - start
        block = F.shiftrightunsigned(bits, 64 - end).bitwiseAND(F.lit((1 << (end - start)) - 1))
        code = code.bitwiseOR(F.shiftleft(block, free))
    return code


def _large_subtrees(codes: DataFrame, depth: int, largest: int) -> list[tuple[int, int, int]]:
    """(order, first code, depth) of the parts, of at most ``largest`` codes each, of subtrees at ``depth`` that hold more."""
    parts, above = [], None
    while True:
        sizes = codes.groupBy("turn", F.shiftrightunsigned("code", 64 - depth).alias("node")).agg(F.count("*").alias("n"))
        sizes = (sizes if above else sizes.where(F.col("n") > largest)).collect()
        parts += [(r["turn"], r["node"] << (64 - depth), depth) for r in sizes if r["n"] <= largest]
        above = [(r["turn"], r["node"]) for r in sizes if r["n"] > largest]
        if not above:
            return sorted(parts)
        above = F.broadcast(codes.sparkSession.createDataFrame(above, "of int, top long"))
        codes = codes.join(above, (F.col("turn") == F.col("of")) & (F.shiftrightunsigned("code", 64 - depth) == F.col("top")), "left_semi")
        depth = min(depth + 4, 63)


def _near_parts(parts: list[tuple[int, int, int]], exact: int, most: int) -> dict[int, tuple[np.ndarray, np.ndarray, list]]:
    """For each order the first codes and depths of its parts, and for each part the pairs (a, b) with it that differ in ``most`` bits or fewer so far."""
    found = {}
    for turn in sorted({p[0] for p in parts}):
        starts = np.array([p[1] for p in parts if p[0] == turn], np.uint64)
        depths = np.array([p[2] for p in parts if p[0] == turn])
        pairs = set()
        for depth in np.unique(depths):
            flips = [c for k in range(most + 1) for c in combinations(range(exact, depth), k)]
            for own in np.flatnonzero(depths == depth):
                codes = starts[own] ^ np.array([sum(1 << (63 - bit) for bit in c) for c in flips], np.uint64)
                other = np.searchsorted(starts, codes, "right") - 1
                inside = (other >= 0) & (depths[other] <= depth)
                inside &= (codes ^ starts[other]) >> (64 - depths[other]).astype(np.uint64) == 0
                pairs |= {(min(own, o), max(own, o)) for o in np.unique(other[inside])}
        of = [[] for _ in starts]
        for a, b in sorted(pairs):
            of[a].append((a, b))
            if a != b:
                of[b].append((a, b))
        found[turn] = starts, depths, of
    return found


def _in_groups(depth: int, large):
    """Each code with the group (turn, a, b) of its subtree, or the groups of all pairs with its part of a large one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = large()
        for batch in batches:
            turns, codes = batch.column("turn").to_numpy(), batch.column("code").to_numpy().view(np.uint64)
            node = (codes >> np.uint64(64 - depth)).astype(np.int64)
            rows, a, b = [np.arange(len(codes))], [node], [node]
            whole = np.ones(len(codes), bool)
            for turn, (starts, depths, pairs) in cut.items():
                own = np.searchsorted(starts, codes, "right") - 1
                inside = (turns == turn) & (own >= 0)
                inside &= (codes ^ starts[own]) >> (64 - depths[own]).astype(np.uint64) == 0
                whole &= ~inside
                node = np.where(inside, -1 - own, node)
                for part in np.unique(own[inside]):
                    members = np.flatnonzero(inside & (own == part))
                    for x, y in pairs[part]:
                        rows.append(members)
                        a.append(np.full(len(members), -1 - x))
                        b.append(np.full(len(members), -1 - y))
            rows[0], a[0], b[0] = rows[0][whole], a[0][whole], b[0][whole]
            rows = np.concatenate(rows)
            found = batch.take(pa.array(rows))
            columns = [*found.columns, pa.array(node[rows]), pa.array(np.concatenate(a)), pa.array(np.concatenate(b))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "node", "a", "b"])

    return run


def _links_of_group(most: int, exact: int):
    def run(table: pa.Table) -> pa.Table:
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        codes, node, first = (table.column(c).to_numpy() for c in ("code", "node", "first"))
        order = np.lexsort((codes.view(np.uint64), node))
        codes, first = codes.view(np.uint64)[order], first[order]
        border = int((node == min(a, b)).sum()) if a != b else 0
        labels = near_components(codes, border, most, exact) if a == b or border < len(codes) else np.arange(len(codes))
        linked = np.flatnonzero(labels != np.arange(len(codes)))
        return pa.table({"a": pa.array(first[linked], pa.int64()), "b": pa.array(first[labels[linked]], pa.int64())})

    return run


def near_fingerprints(prints: DataFrame, most: int = 4, largest: int = CHUNK) -> DataFrame:
    """Links (a, b) between the ``first`` ids of distinct fingerprints (print, first).

    Not every near pair is returned, but the links connect all fingerprints
    that near pairs connect. No group holds more than twice ``largest``.
    """
    total = prints.count()
    orders, exact = _block_orders(total, most)
    depth = min(max(math.ceil(math.log2(max(total, 1) / largest)) + 1, 1), exact)
    codes = prints.select("first", F.posexplode(F.array(*[_reordered(F.col("print"), order) for order in orders])).alias("turn", "code"))
    large = shared(prints.sparkSession, _near_parts(_large_subtrees(codes, depth, largest), exact, most))
    groups = codes.mapInArrow(_in_groups(depth, large), "first long, turn int, code long, node long, a long, b long").groupBy("turn", "a", "b")
    return groups.applyInArrow(_links_of_group(most, exact), "a long, b long")


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 4, most: int = 4, largest: int = CHUNK) -> DataFrame:
    """Link documents whose fingerprints differ in ``most`` bits or fewer.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links reach, itself included; one row per row of ``docs``.
    Words are split at ASCII white space and compared with A-Z in lower case. A
    text of fewer than ``size`` words is hashed as a whole. Texts without words
    have the fingerprint zero, which is linked like any other. Ids must be
    integers; other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    docs = store(docs.mapInArrow(_fingerprints(size), "id long, print long"), "fingerprints")
    prints = store(docs.groupBy("print").agg(F.min("id").alias("first")), "distinct")
    components = connected_components(near_fingerprints(prints, most, largest))
    named = prints.join(sent_if_small(store(components, "components")), F.col("first") == F.col("node"), "left")
    named = store(named.select("print", F.coalesce("component", "first").alias("component_id")), "named")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return docs.join(sent_if_small(named), "print").select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")
