"""Exact Jaccard similarity join of documents over word shingles.

A document is the set of its distinct shingles (runs of five words). The join
finds all documents connected by pairs whose sets overlap by at least the
threshold. It follows the token-group method:

1. Documents with equal sets become one entry.
2. Counts of all shingles and words, in a fixed number of counters, order the
   shingles from rare to common. Two similar sets must share several of their
   rarest shingles, so only those (about a quarter of a set) are looked up. The
   smaller of the two must even have them among its first ones (about a sixth), so
   a shingle that is no set's early one is left out. Pages of one template share
   only such shingles and never meet.
3. Documents are partitioned into groups around pivots: each rare shingle proposes
   one, the document whose own early shingles are in most others, and every document
   goes to the one with which it has most in common. It need not be similar to it.
4. Within a group a document is kept as its differences from the pivot. If two are
   similar, then either both are similar to the pivot, or they have some of their
   differences in common. What a copy adds to the text is rare, while the text itself
   is no difference, so members of a large group seldom meet.
5. A token-group matrix keeps which shingles occur in which group. For each
   document the matrix bounds its overlap with any member of another group, and
   only groups that reach the bound are opened.

Pairs found in steps 4 and 5 are compared by 512-bit signatures first, whose
difference is never above that of the sets, so that only pairs that may be
similar fetch their sets. Documents already connected are not compared again,
so a group of thousands of copies costs about as much as its texts.

Sets are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.llm.words import Words, by_block, find_words, mix, rolling_hashes, window_hashes, window_starts
from geocluster.operators.components import connected_components, sent_if_small, store

SHINGLE_BITS, WORD_BITS, SLICE = 22, 18, 1 << 13
SIGNATURE = 8
COUNTERS = (1 << SHINGLE_BITS) + (1 << WORD_BITS)
SHARED = ["token", "late", "key", "n"]


def _sets(batches, column: str, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], Words]]:
    for rows, data, offsets in by_block(batches, column):
        words = find_words(data, offsets)
        hashes, ends = window_hashes(words, size, short=True)
        yield rows, [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])], words


def _key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal numbers."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _extra(n: int) -> int:
    """How many rare shingles two similar sets are asked to share, by the size of the smaller."""
    return n // 20 + 1


def _extra_column(n: Column) -> Column:
    return F.floor(n / 20) + 1


def _to_bytes(counts: np.ndarray) -> bytes:
    """Counts with their lowest bytes first, then the next ones: the higher bytes are mostly 0 and compress well."""
    return counts.view(np.uint8).reshape(-1, counts.itemsize).T.tobytes()


def _from_bytes(data, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _describe(id_column: str, text_column: str, size: int):
    """Per document its id, set size and key; then this partition's counts of shingles and words in slices."""

    def run(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("key", pa.int64()), ("slice", pa.int32()), ("counts", pa.binary())])
        for rows, sets, words in _sets(batches, text_column, size):
            np.add.at(counts, (1 << SHINGLE_BITS) + _slot(words.hashes, WORD_BITS), np.uint32(1))
            for s in sets:
                np.add.at(counts, _slot(s, SHINGLE_BITS), np.uint32(1))
            k = len(sets)
            yield pa.record_batch([rows.column(id_column).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.int64()), pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary())], schema=schema)
        for i, part in enumerate(np.split(counts, COUNTERS // SLICE)):
            if part.any():
                yield pa.record_batch([pa.nulls(1, pa.int64())] * 3 + [pa.array([i], pa.int32()), pa.array([_to_bytes(part)], pa.binary())], schema=schema)

    return run


def _add_counts(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column("counts"):
            part = _from_bytes(value.as_buffer(), np.uint32).astype(np.uint64)
            total = part if total is None else total + part
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([_to_bytes(total)], pa.binary())], names=["slice", "counts"])


def _commonness(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each counter of shingles and of words how common they are, in steps of the logarithm.

    Shingles up to a few times the usual load of a counter are at step 0.
    """
    rows = described.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary").collect()
    counts = np.zeros((COUNTERS // SLICE, SLICE), np.uint64)
    for row in rows:
        counts[row["slice"]] = _from_bytes(row["counts"], np.uint64)
    shingles, words = np.split(counts.ravel(), [1 << SHINGLE_BITS])
    shingles = np.log2(np.maximum(1.0, shingles / (4 * shingles.mean() + 8)))
    return shingles.astype(np.uint8), (8 * np.log2(words + 1.0)).astype(np.uint16)


def _rare_shingles(text_column: str, size: int, percent: int, commonness):
    """The rarest shingles of each set, once for equal sets of a partition.

    A shingle is given as one number that sorts from rare to common: first by
    its own count, then by those of its words, then by its hash. ``late`` is 1
    for those that only a smaller partner can have among its early ones.
    """

    def run(batches):
        (of_shingles, of_words), seen = commonness.value, set()
        for batch in batches:
            for _, data, offsets in by_block([batch], text_column):
                words = find_words(data, offsets)
                starts, ends = window_starts(words, size, short=True)
                hashes = rolling_hashes(words, size)[starts]
                last = np.minimum(starts + size, np.repeat(words.firsts[1:], np.diff(ends)))
                sums = np.r_[0, np.cumsum(of_words[_slot(words.hashes, WORD_BITS)], dtype=np.int64)]
                common = np.minimum(sums[last] - sums[starts], 2047).astype(np.uint64)
                rank = np.minimum(of_shingles[_slot(hashes, SHINGLE_BITS)], 31).astype(np.uint64)
                ordered = rank << np.uint64(58) | common << np.uint64(47) | hashes >> np.uint64(17)
                tokens, late, keys, sizes = [], [], [], []
                for a, b in zip(ends[:-1], ends[1:]):
                    key = _key(np.unique(hashes[a:b]))
                    if a == b or key in seen:
                        continue
                    if len(seen) < 1_000_000:
                        seen.add(key)
                    own = np.unique(ordered[a:b])
                    tokens.append(own[: len(own) + (-percent * len(own)) // 100 + _extra(len(own))].view(np.int64))
                    # A partner of at least this size shares 2p / (100 + p) of the set, not just p / 100.
                    early = len(own) + (-2 * percent * len(own)) // (100 + percent) + _extra(len(own))
                    late.append((np.arange(len(tokens[-1])) >= early).astype(np.int64))
                    keys.append(key)
                    sizes.append(len(own))
                if keys:
                    counts = [len(t) for t in tokens]
                    yield pa.record_batch([np.concatenate(tokens), np.concatenate(late), np.repeat(np.array(keys), counts), np.repeat(np.array(sizes), counts)], names=SHARED)

    return run


def _shared(batches):
    """Of distinct rows sorted by token, ``late`` and key, those whose token has several keys and is an early one of some."""
    held, continued, useful = None, False, False  # the last row waits, as the next one tells whether it is alone
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        if not rows.shape[1]:
            continue
        repeated = np.r_[False, (rows[:3, 1:] == rows[:3, :-1]).all(axis=0)]
        rows = rows[:, ~repeated]
        same = rows[0, 1:] == rows[0, :-1]
        heads = np.flatnonzero(np.r_[True, ~same])
        early = rows[1, heads] == 0
        if held is not None:
            early[0] = useful
        early = np.repeat(early, np.diff(np.r_[heads, rows.shape[1]]))
        keep = (np.r_[continued, same] | np.r_[same, False]) & early
        keep[-1] = False
        yield pa.record_batch([*rows[:, keep]], names=SHARED)
        held, continued, useful = rows[:, -1:], bool(np.r_[continued, same][-1]), bool(early[-1])
    if continued and useful:
        yield pa.record_batch([*held], names=SHARED)


def _with_sets(text_column: str, size: int):
    """The whole set of each text as 8-byte numbers in ascending order, and its signature.

    Every shingle flips one bit of the signature, so two signatures differ in
    at most as many bits as the sets have shingles that are in one of them only.
    Where rows with different texts share an id, each text stays with its own key.
    """

    def run(batches):
        for rows, sets, _ in _sets(batches, text_column, size):
            own = np.array([_key(s) for s in sets]) == rows.column("key").to_numpy()
            rows, sets = rows.filter(pa.array(own)), [s for s, is_own in zip(sets, own) if is_own]
            if not sets:
                continue
            flips = np.stack([np.bincount((s & np.uint64(64 * SIGNATURE - 1)).astype(np.int64), minlength=64 * SIGNATURE) & 1 for s in sets])
            signature = np.packbits(flips.astype(np.uint8), axis=1).view(np.int64)
            columns = [rows.column("key"), pa.array([s.tobytes() for s in sets], pa.binary()), *np.ascontiguousarray(signature.T)]
            yield pa.record_batch(columns, names=["key", "shingles", *_signature()])

    return run


def _signature(prefix: str = "s") -> list[str]:
    return [f"{prefix}{i}" for i in range(SIGNATURE)]


def _may_be_similar(percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with signatures ``s`` and ``t`` can reach the threshold."""
    apart = sum(F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(_signature("s"), _signature("t")))
    near_in_size = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return near_in_size & (apart * (100 + percent) <= (100 - percent) * (F.col("n") + F.col("m")))


def _overlap(percent: int):
    """Of pairs of sets, those whose overlap reaches the threshold."""

    def run(batches):
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (a, b) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _differences(percent: int):
    """How each set ``a`` of a group differs from that of its pivot: the first such shingles, in an order common to the group.

    Those that the pivot lacks come first, as they are the rarer ones. Similar
    sets that are not both similar to the pivot share one of the shingles given,
    which is an ``early`` one of the set with fewer differences.
    """

    def run(batches):
        for batch in batches:
            tokens, early, counts, sizes = [], [], [], []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                apart = np.concatenate([np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)])
                n, m, d = len(a), len(b), len(apart)
                first = n * (100 - percent) // (2 * percent) + 1
                if d * (100 + percent) <= (100 - percent) * (n + m):
                    # The other set is not similar to the pivot, so more of these differences are shared.
                    common = -((n - m) * (100 - percent) - d * (100 + percent)) // (2 * (100 + percent))
                    first = min(first, d - max(common, 1) + 1)
                tokens.append(apart[: n * (100 - percent) // percent + 1].view(np.int64))
                early.append(np.arange(len(tokens[-1])) < first)
                counts.append(len(tokens[-1]))
                sizes.append(d)
            if sum(counts):
                own = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("b", "a", "component")]
                yield pa.record_batch([own[0], np.concatenate(tokens), np.concatenate(early), own[1], own[2], np.repeat(np.array(sizes), counts)], names=["grp", "token", "early", "key", "component", "apart"])

    return run


def _with_both_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys with the sets of both."""
    pairs = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    return pairs.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("shingles_b")), "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of keys that are similar, stored."""
    pairs = store(pairs, "pairs")
    used = store(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "used")
    sets = sets.select("key", "shingles").join(sent_if_small(used), "key", "left_semi")
    return store(_with_both_sets(pairs, sets).mapInArrow(_overlap(percent), "a long, b long"), "similar")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document: the id, ``n_shingles`` (its set's size) and
    ``component_id``, the smallest id that links reach from it, itself
    included. Words are split at ASCII white space and compared with A-Z in
    lower case. A text shorter than ``size`` words is one shingle; a null,
    empty or blank text has none and links to nothing. Documents with equal
    sets always share a component. Ids must be non-null integers; other
    columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = store(docs.mapInArrow(_describe("id", "text", size), "id long, n long, key long, slice int, counts binary"), "sets")
    commonness = docs.sparkSession.sparkContext.broadcast(_commonness(described))
    described = described.where("slice is null").select("id", "n", "key")

    rare = docs.mapInArrow(_rare_shingles("text", size, percent, commonness), "token long, late long, key long, n long")
    shared = rare.repartition("token").sortWithinPartitions("token", "late", "key")
    shared = store(shared.mapInArrow(_shared, "token long, late long, key long, n long"), "shared")

    # Only a set with enough shared rare shingles can have a partner; the others need no further look.
    least = _extra_column(F.ceil(F.col("n") * percent / 100))
    popular = shared.groupBy("token").agg(F.log2(F.count("*")).alias("shared_by"))
    able = shared.join(popular, "token").groupBy("key").agg(F.count("*").alias("hits"), F.first("n").alias("n"), F.sum(F.when(F.col("late") == 0, F.col("shared_by")).otherwise(0.0)).alias("shared_by"))
    able = able.where(F.col("hits") >= least)
    early = F.col("n") + F.floor(-2 * percent * F.col("n") / (100 + percent)) + _extra_column(F.col("n"))
    first = described.groupBy("key").agg(F.min("id").alias("id"))
    able = store(able.join(first, "key").select("key", "id", "n", F.round(F.col("shared_by") / early, 6).alias("centrality")), "able")
    sets = store(docs.join(sent_if_small(able.select("id", "key")), "id").select("key", "text").mapInArrow(_with_sets("text", size), "key long, shingles binary, " + ", ".join(f"{c} long" for c in _signature())), "shingles")
    shared = store(shared.join(sent_if_small(able.select("key", "centrality")), "key"), "shared")

    # Groups: each document goes to the pivot with which it shares most rare shingles; a chosen pivot stays in its own.
    pivots = shared.groupBy("token").agg(F.max(F.struct("centrality", "key")).alias("pivot"))
    met = shared.join(pivots, "token").where("key <> pivot.key").groupBy(F.col("key").alias("a"), "pivot").agg(F.count("*").alias("hits"))
    chosen = store(met.groupBy("a").agg(F.max(F.struct("hits", "pivot")).alias("best")).select("a", F.col("best.pivot.key").alias("b")), "chosen")
    chosen = store(chosen.join(sent_if_small(store(chosen.select(F.col("b").alias("a")).distinct(), "pivots")), "a", "left_anti"), "chosen")
    links = _verified(chosen, sets, percent)
    linked = connected_components(links).withColumnRenamed("node", "key")
    groups = able.join(chosen.toDF("key", "grp"), "key", "left").join(linked, "key", "left")
    groups = store(groups.select("key", "n", F.coalesce("grp", "key").alias("grp"), F.coalesce("component", "key").alias("component")), "groups")
    signatures = sets.select("key", *_signature())

    # Pairs within a group that the pivot does not connect.
    split = groups.groupBy("grp").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = split.where("members > 2 and low < high").select("grp")
    apart = groups.where("key <> grp").join(split, "grp").select(F.col("key").alias("a"), F.col("grp").alias("b"), "component")
    apart = _with_both_sets(apart, sets).mapInArrow(_differences(percent), "grp long, token long, early boolean, key long, component long, apart long")
    apart = store(apart, "differences")
    fewer = apart.where("early").select("grp", "token", F.col("key").alias("b"), F.col("component").alias("other"), F.col("apart").alias("fewer"))
    inside = apart.join(fewer, ["grp", "token"]).where("component <> other and struct(apart, key) > struct(fewer, b)")
    inside = inside.select(F.col("key").alias("a"), "b").distinct()
    inside = inside.join(groups.select(F.col("key").alias("a"), "n").join(signatures.withColumnRenamed("key", "a"), "a"), "a")
    inside = inside.join(groups.select(F.col("key").alias("b"), F.col("n").alias("m")).join(signatures.toDF("b", *_signature("t")), "b"), "b")
    inside = inside.where(_may_be_similar(percent)).select("a", "b")

    # The matrix, and the bound on the overlap of each document with each other group.
    sizes = groups.groupBy("grp").agg(F.count("*").alias("members"))
    sized = store(groups.join(sizes, "grp"), "sized")
    rows = shared.select("token", "late", "key").join(sent_if_small(sized), "key")
    cells = rows.groupBy("token", F.col("grp").alias("other"), F.col("members").alias("other_members"))
    cells = cells.agg(F.max("n").alias("largest"), F.min(F.when(F.col("late") == 0, F.col("n"))).alias("least_early"))
    mixed = cells.groupBy("token").agg(F.count("*").alias("groups"), F.min("least_early").alias("early")).where("groups > 1 and early is not null").select("token")
    rows, cells = rows.join(mixed, "token"), cells.join(mixed, "token")
    # Of two sets, the smaller one has the shared shingle among its early ones; of equal sizes, both have.
    larger = rows.where("late = 0").join(cells, "token").where("largest > n or least_early <= n")
    smaller = rows.where("late = 1").join(cells.where("least_early is not null"), "token").where("least_early < n")
    bounds = larger.unionByName(smaller).where("struct(other_members, other) > struct(members, grp)")
    bounds = bounds.groupBy("key", "other").agg(F.count("*").alias("hits"), F.first("n").alias("n")).where(F.col("hits") >= least)
    bounds = store(bounds, "bounds")
    queries = bounds.select("key", "other", "n").join(groups.select("key", "component"), "key").join(signatures, "key")
    members = groups.join(signatures.toDF("key", *_signature("t")), "key")
    members = members.select(F.col("grp").alias("of"), F.col("key").alias("b"), F.col("n").alias("m"), F.col("component").alias("connected"), *_signature("t"))
    opened = queries.join(members, (F.col("other") == F.col("of")) & (F.col("component") != F.col("connected")) & _may_be_similar(percent)).select(F.col("key").alias("a"), "b")
    links = links.union(_verified(opened.union(inside), sets, percent))

    named = connected_components(links)
    named = first.join(named.withColumnRenamed("node", "key"), "key", "left").select("key", "id", F.coalesce("component", "key").alias("component"))
    named = store(named, "named")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    result = described.join(named, "key").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    return result
