"""Words of many texts at once: numpy over the bytes of an Arrow string column.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Those are single bytes in UTF-8,
so words are found on bytes. Every word gets a 64-bit hash, taken from a
running polynomial sum, so the cost is a few passes over the bytes however
many words there are.

Work goes through the texts in blocks of about ``BLOCK_BYTES``. Memory follows
the block, or the longest single text when that is larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


class Words(NamedTuple):
    """Words of a block of texts: their hashes and byte ranges, and the first word of each text (plus the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of the block; the hash of a word's own range is the word's."""
        return mix((self.sums[ends] - self.sums[starts]) * _tables(len(self.sums))[1][starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers: a one-to-one map in which every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept between blocks; a longer text gets its own."""
    if n > BLOCK_BYTES + 1:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    if not _cache:
        _cache["up"] = _powers(_BASE, BLOCK_BYTES + 1)
        _cache["down"] = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)
    return _cache["up"][:n], _cache["down"][:n]


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes of their texts and each text's offset in them; null counts as empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        own = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[own[0] : own[-1]], own - own[0]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """The words of a block; with ``lower``, A-Z hash as a-z."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.view(np.uint64), none, none, np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    inside = ~_IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _tables(len(data))[0], out=sums[1:])
    words = Words(sums, starts, ends, np.searchsorted(starts, offsets), sums)
    return words._replace(hashes=words.span_hashes(starts, ends))


def rolling_hashes(words: Words, size: int) -> np.ndarray:
    """For each word the hash of the ``size`` words from there on, or of those left in its text."""
    n = len(words.hashes)
    up, down = _tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:n], out=sums[1:])
    ends = np.minimum(np.arange(n) + size, np.repeat(words.firsts[1:], np.diff(words.firsts)))
    return mix((sums[ends] - sums[:-1]) * down[:n])


def window_starts(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words of one text, and the first such run of each text (plus the end).

    With ``short``, a text of fewer words has one run holding all of them.
    """
    counts = np.diff(words.firsts)
    whole = np.maximum(counts - size + 1, np.minimum(counts, 1) if short else 0)
    ends = np.concatenate([[0], np.cumsum(whole)])
    return np.arange(ends[-1]) + np.repeat(words.firsts[:-1] - ends[:-1], whole), ends


def window_hashes(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs that ``window_starts`` gives, and the first one of each text (plus the end)."""
    starts, ends = window_starts(words, size, short)
    return rolling_hashes(words, size)[starts], ends


def character_starts(data: np.ndarray) -> np.ndarray:
    """Byte offset of every character of UTF-8 text, and of the end."""
    return np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]


def character_runs(characters: np.ndarray, words: Words, chosen: np.ndarray, length: int):
    """Byte ranges of all runs of ``length`` characters inside the chosen words, and the word of each."""
    first, last = np.searchsorted(characters, words.starts[chosen]), np.searchsorted(characters, words.ends[chosen])
    counts = np.maximum(last - first - length + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return characters[at], characters[at + length], owner


def by_block(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``text_blocks`` of every batch in turn.

    Python workers stay for later tasks, so the memory that Arrow holds back is returned at the end.
    """
    for batch in batches:
        yield from text_blocks(batch, column)
    pa.default_memory_pool().release_unused()
