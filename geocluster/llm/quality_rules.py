"""Quality rules: simple counts of a text, and how far its make-up lies from that of its language.

A language's reference is the share of each kind of character and of each of
its most common words over all texts of that language. A text is compared with
the references by Jensen-Shannon distance, and is rejected when it is far from
every one of them. Short texts have uneven shares by chance, so the distance
allowed grows for them, and very short ones are rejected by length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.llm.sharing import shared
from geocluster.llm.words import Words, by_block, find_words, mix, window_hashes

SYMBOLS = b"#*$%&|<>"
# Kinds of characters: white space, lower case, upper case, digit, symbol, other ASCII, beyond ASCII; -1 continues one.
KINDS = 7
_KIND = np.full(256, 5, np.int8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[list(SYMBOLS)] = 1, 2, 3, 4
_KIND[128:192], _KIND[192:] = -1, 6
WORD_BITS = 16
# Counts are added up in slices of this many, so that one common language is spread over many tasks.
SLICE = 1 << 10


def _kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many characters of each kind every text has."""
    kinds, counts = _KIND[data], np.empty((len(offsets) - 1, KINDS), np.int64)
    for k in range(KINDS):
        at = np.flatnonzero(kinds == k)
        counts[:, k] = np.diff(np.searchsorted(at, offsets))
    return counts


def _word_slots(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _shares(batches) -> Iterator[pa.RecordBatch]:
    """This partition's counts for each language, in slices: kinds of characters first, then words by slot."""
    totals: dict = defaultdict(lambda: np.zeros(SLICE + (1 << WORD_BITS), np.int64))
    for rows, data, offsets in by_block(batches, "text"):
        words, kinds = find_words(data, offsets), _kinds(data, offsets)
        slots = _word_slots(words)
        for i, language in enumerate(rows.column("lang").to_pylist()):
            own = totals[language]
            own[:KINDS] += kinds[i]
            np.add.at(own, SLICE + slots[words.firsts[i] : words.firsts[i + 1]], 1)
    for language, own in totals.items():
        parts = [(i, part.tobytes()) for i, part in enumerate(own.reshape(-1, SLICE)) if part.any()]
        if parts:
            slices, counts = zip(*parts)
            yield pa.record_batch([pa.array([language] * len(parts)), pa.array(slices, pa.int32()), pa.array(counts, pa.binary())], names=["lang", "slice", "counts"])


def _add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLICE, np.int64)
    for batch in batches:
        for value in batch.column("counts"):
            total += np.frombuffer(value.as_buffer(), np.int64)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.string()), pa.array([key[1].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["lang", "slice", "counts"])


def language_references(docs: DataFrame, text_column: str = "text", language_column: str = "lang", common_words: int = 60) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language over all its texts: shares of character kinds, the slots of its common words, and their shares.

    The last share is that of all other words. Rows without a language or
    without words make no reference. Size is fixed per language.
    """
    docs = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    schema = "lang string, slice int, counts binary"
    totals: dict = defaultdict(lambda: np.zeros((1 + (1 << WORD_BITS) // SLICE, SLICE), np.int64))
    for row in docs.mapInArrow(_shares, schema).groupBy("lang", "slice").applyInArrow(_add, schema).collect():
        totals[row["lang"]][row["slice"]] = np.frombuffer(row["counts"], np.int64)
    references = []
    for language in sorted(totals):
        kinds, slots = totals[language][0, :KINDS], totals[language][1:].ravel()
        if not slots.sum():
            continue
        top = np.sort(np.argsort(-slots, kind="stable")[:common_words])
        references.append((kinds / kinds.sum(), top, np.r_[slots[top], slots.sum() - slots[top].sum()] / slots.sum()))
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance between each row of ``p`` and ``q``: 0 for equal shares, 1 for shares without overlap."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _divergence(references, kinds: np.ndarray, words: Words) -> np.ndarray:
    """Each text's distance to the nearest language: the larger of its character and its common-word distance."""
    texts, slots = len(kinds), _word_slots(words)
    owner = np.repeat(np.arange(texts), np.diff(words.firsts))
    counts = np.diff(words.firsts)[:, None]
    best = np.full(texts, 1.0 if references else 0.0)
    for shares, top, word_shares in references:
        column = np.full(1 << WORD_BITS, len(top))
        column[top] = np.arange(len(top))
        table = np.bincount(owner * (len(top) + 1) + column[slots], minlength=texts * (len(top) + 1)).reshape(texts, -1)
        far = np.maximum(jensen_shannon(kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1), shares), jensen_shannon(table / np.maximum(counts, 1), word_shares))
        best = np.minimum(best, far)
    return best


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, how many words lie in a run of three that the text has twice or more."""
    hashes, ends = window_hashes(words, 3)
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    own = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(texts, np.int64)
    at = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
    found = np.flatnonzero(twice[at] == own)
    first = found - ends[owner[found]] + words.firsts[owner[found]]
    covered = np.zeros(len(words.hashes) + 1, bool)
    for k in range(3):
        covered[first + k] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.firsts))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b"\x20\x09\x0b\x0c\x0d")]
    return len(lines) - len(set(lines))


def _judge(references, distance: float, short_text: float, shortest: int):
    def run(batches):
        known = references()
        names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "divergence", "base_failed", "kept"]
        for rows, data, offsets in by_block(batches, "text"):
            words, kinds = find_words(data, offsets, lower=False), _kinds(data, offsets)
            n, repeated = np.diff(words.firsts), _repeated_words(words)
            far = _divergence(known, kinds, find_words(data, offsets))
            lines = np.array([_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.int64)
            failed = (n < shortest) | (100 * repeated > 50 * n)
            kept = ~failed & (far <= distance + short_text / np.sqrt(np.maximum(n, 1)))
            yield pa.record_batch([rows.column("id"), n, kinds[:, 1:].sum(axis=1), kinds[:, 4], lines, repeated, far, pa.array(failed), pa.array(kept)], names=names)

    return run


def judge_quality(docs: DataFrame, references, id_column: str = "doc_id", text_column: str = "text", distance: float = 0.15, short_text: float = 2.1, shortest: int = 50) -> DataFrame:
    """Counts and a verdict for each text.

    Returns the id, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in runs of three that occur twice or more),
    ``divergence`` (0 to 1), ``base_failed`` (fewer than ``shortest`` words, or
    over half of them repeated) and ``kept``. A text is kept if it passed the
    base rules and its divergence is at most ``distance`` plus ``short_text``
    over the root of its number of words. A null or empty text has no words and
    fails. Without references only the base rules decide.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    references = shared(docs.sparkSession, references)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, divergence double, base_failed boolean, kept boolean"
    return docs.mapInArrow(_judge(references, distance, short_text, shortest), schema).withColumnRenamed("id", id_column)
