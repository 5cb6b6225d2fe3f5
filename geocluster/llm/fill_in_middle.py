"""Fill-in-the-middle texts: the middle of a document moves to its end, so that a model learns to fill gaps.

A document is a piece table: descriptors (buffer, start, stop) over two
buffers that never change, its own text and the sentinels. Cutting splits a
descriptor, an arrangement permutes them, and the inverse permutation puts
them back. Hashes read the described bytes piece by piece; text is copied once,
when a result is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.llm.words import by_block, character_starts

SENTINELS = b"<P><S><M>"
TEXT, MARK = 0, 1


class Piece(NamedTuple):
    """Bytes ``start`` to ``stop`` of one buffer: the document's text or the sentinels."""

    buffer: int
    start: int
    stop: int


PREFIX, SUFFIX, MIDDLE = (Piece(MARK, at, at + 3) for at in (0, 3, 6))

# Where each piece of (prefix mark, prefix, middle mark, middle, suffix mark, suffix) comes from.
ARRANGEMENTS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """The table with one descriptor split in two, ``at`` bytes after the table's start."""
    for i, piece in enumerate(pieces):
        length = piece.stop - piece.start
        if at <= length:
            border = piece.start + at
            return [*pieces[:i], piece._replace(stop=border), piece._replace(start=border), *pieces[i + 1 :]]
        at -= length
    raise ValueError("cut behind the end of the table")


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    """The three pieces of a cut document, each behind its sentinel, in the order of ``form``."""
    prefix, middle, suffix = pieces
    marked = [PREFIX, prefix, MIDDLE, middle, SUFFIX, suffix]
    return [marked[i] for i in ARRANGEMENTS[form]]


def put_back(pieces: list[Piece], form: str) -> list[Piece]:
    """The inverse of ``arrange``: prefix, middle and suffix."""
    marked = dict(zip(ARRANGEMENTS[form], pieces))
    return [marked[1], marked[3], marked[5]]


def arranged_pieces(output: bytes, form: str) -> list[Piece]:
    """Descriptors of an arranged text, found by its sentinels, each of which it holds once."""
    marks = [PREFIX, MIDDLE, SUFFIX]
    pieces = [Piece(TEXT, 0, len(output))]
    for i in ARRANGEMENTS[form][::2]:
        mark = marks[i // 2]
        at = output.index(SENTINELS[mark.start : mark.stop])
        pieces = cut(cut(pieces, at), at + 3)
    return pieces[1:]


def _views(text: bytes, pieces: list[Piece]) -> Iterator[memoryview]:
    buffers = memoryview(text), memoryview(SENTINELS)
    return (buffers[p.buffer][p.start : p.stop] for p in pieces)


def digest(text: bytes, pieces: list[Piece]) -> str:
    """Hex SHA-256 of what the pieces describe."""
    sha = hashlib.sha256()
    for view in _views(text, pieces):
        sha.update(view)
    return sha.hexdigest()


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all tokens: runs of the letters A-Z and a-z, and every other character."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    follows = np.zeros(len(data), bool)
    follows[1:] = letter[1:] & letter[:-1]
    follows[offsets[offsets < len(data)]] = False
    return np.flatnonzero(~follows & ((data & 0xC0) != 0x80))


def _draws(seed: str, key: str | None) -> list[int]:
    """Four integers of 32 bits that depend on the seed and the id only."""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(drawn[i : i + 4], "big") for i in range(0, 16, 4)]


def _transform(seed: str, percent: int, suffix_first: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in by_block(batches, "text"):
            tokens, characters = token_starts(data, offsets), character_starts(data)
            firsts = np.searchsorted(tokens, offsets)
            rows = []
            for i, key in enumerate(batch.column("key").to_pylist()):
                start, stop = int(offsets[i]), int(offsets[i + 1])
                text, n = data[start:stop].tobytes(), int(firsts[i + 1] - firsts[i])
                one, two, kept, order = _draws(seed, key)
                pieces, form, lengths = [Piece(TEXT, 0, len(text))], "plain", (None, None)
                if text and kept % 100 < percent and not any(m in text for m in (b"<P>", b"<S>", b"<M>")):
                    form = "spm" if order % 100 < suffix_first else "psm"
                    borders = [int(tokens[firsts[i] + at]) if at < n else stop for at in sorted((one % (n + 1), two % (n + 1)))]
                    at = np.searchsorted(characters, [start, *borders])
                    lengths = int(at[1] - at[0]), int(at[2] - at[1])
                    for border in borders:
                        pieces = cut(pieces, border - start)
                    pieces = arrange(pieces, form)
                rows.append((n, form, *lengths, b"".join(_views(text, pieces)), digest(text, pieces)))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            names = ["id", "n_tokens", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.binary()).cast(t) if i == 4 else pa.array(c, t) for i, (c, t) in enumerate(zip(columns, types))]], names)

    return run


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 90, suffix_first: int = 20, seed: str = "1") -> DataFrame:
    """Texts with their middle moved to the end, behind the sentinels ``<P>``, ``<S>`` and ``<M>``.

    About ``percent`` of the documents are rearranged, ``suffix_first`` percent
    of those with the suffix before the prefix (``spm``, else ``psm``). Both
    borders lie between tokens: runs of the letters A-Z and a-z, or single other
    characters. Draws depend on the seed and the id only, so equal ids are cut
    alike where their texts are equal, and reruns agree.

    Returns the id, ``n_tokens``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if ``plain``), ``output`` and ``output_sha256``, one
    row per row of ``docs``; its other columns are ignored. A null text counts
    as empty. Empty texts, and those that hold a sentinel, stay plain.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("key"), F.col(text_column).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return docs.mapInArrow(_transform(seed, percent, suffix_first), schema).withColumnRenamed("id", id_column)


def _restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in by_block(batches, "output"):
        texts, digests = [], []
        for i, form in enumerate(batch.column("form").to_pylist()):
            output = data[offsets[i] : offsets[i + 1]].tobytes()
            pieces = [Piece(TEXT, 0, len(output))] if form == "plain" else put_back(arranged_pieces(output, form), form)
            texts.append(b"".join(_views(output, pieces)))
            digests.append(digest(output, pieces))
        restored = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *restored], [*batch.schema.names, "restored", "restored_sha256"])


def restore_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``restored``, the original text rebuilt from ``output`` and ``form``, and its ``restored_sha256``."""
    names = [f.name for f in rows.schema if f.name not in ("restored", "restored_sha256")]
    rows = rows.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_restore, schema + ", restored string, restored_sha256 string")
