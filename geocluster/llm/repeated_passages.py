"""Long passages that several documents share, found with sparse suffixes.

A suffix array over all words would be several times the size of the corpus.
Here only suffixes at minimiser positions are compared first: in every run of
sixteen positions the one whose next words hash lowest. The choice depends on
content alone, so two copies of a passage keep the same positions. Where the
words that follow recur in another document, every window of full length around
them is compared as a whole. Windows are grouped by their hashes, never paired,
so the result is exact however many documents share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocluster.llm.words import Words, by_block, find_words, rolling_hashes
from geocluster.operators.components import store

RUN = 16
MINIMISER_WORDS = 8
PLACED = "window long, id long, start_word long, more array<long>"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each value and the ``width`` - 1 after it; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values, np.r_[values[step:], np.repeat(values[-1:], step)][: len(values)])
        step *= 2
    return values


def _minimisers(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and the lowest one in the run that begins at each word; 0 where no passage of ``least`` words does."""
    order = rolling_hashes(words, MINIMISER_WORDS) | np.uint64(1)
    left = np.repeat(words.firsts[1:], np.diff(words.firsts)) - np.arange(len(order))
    return order, np.where(left >= least, _slide(order, RUN, np.minimum), np.uint64(0))


def _suffixes(least: int):
    """The words that follow each minimiser of a text, once per text."""

    def run(batches):
        for rows, data, offsets in by_block(batches, "text"):
            words = find_words(data, offsets)
            if not len(words.hashes):
                continue
            order, lowest = _minimisers(words, least)
            at = np.flatnonzero(_slide(lowest[::-1], RUN, np.maximum)[::-1] == order)
            text = np.searchsorted(words.firsts, at, "right") - 1
            following = rolling_hashes(words, least - RUN + 1)[at]
            by_text = np.lexsort((following, text))
            text, following = text[by_text], following[by_text]
            new = np.r_[True, (text[1:] != text[:-1]) | (following[1:] != following[:-1])][: len(at)]
            yield pa.record_batch([following[new].view(np.int64), rows.column("id").take(pa.array(text[new]))], names=["following", "id"])

    return run


def _shared(batches):
    """Of rows sorted by their first column and ``id``, those whose value several ids have.

    Rows are held back only while their value has one id, so at most those of one document.
    """
    held, several = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        value, ids = table.column(0).to_numpy(), table.column("id").to_numpy()
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        ends = np.r_[starts[1:], len(value)]
        found = ids[starts] != ids[ends - 1]
        found[0] |= several is not None and value[0] == several
        yield from table.filter(pa.array(np.repeat(found, ends - starts))).to_batches()
        held, several = ([], value[-1]) if found[-1] else (table.slice(starts[-1]).to_batches(), None)


def _windows(least: int):
    """Hashes and places of all windows of ``least`` words whose minimiser is followed by words that recur.

    A window that a text holds several times is one row with ``more`` places, so a
    text that repeats itself does not crowd its window.
    """

    def run(batches):
        for rows, data, offsets in by_block(batches, "text"):
            words = find_words(data, offsets)
            if not len(words.hashes):
                continue
            order, lowest = _minimisers(words, least)
            recurring = np.isin(rolling_hashes(words, least - RUN + 1).view(np.int64), rows.column("suffixes").flatten().to_numpy())
            reached = _slide(np.where(recurring, order, np.uint64(2**64 - 1)), RUN, np.minimum)
            at = np.flatnonzero((reached == lowest) & (lowest > 0))
            text = np.searchsorted(words.firsts, at, "right") - 1
            window = rolling_hashes(words, least)[at].view(np.int64)
            order = np.lexsort((at, window, text))
            window, text, start = window[order], text[order], (at - words.firsts[text])[order]
            new = np.r_[True, (text[1:] != text[:-1]) | (window[1:] != window[:-1])][: len(at)]
            others = np.r_[0, np.cumsum(~new)][np.r_[np.flatnonzero(new), len(new)]]
            more = pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(start[~new]), mask=pa.array(np.diff(others) == 0))
            yield pa.record_batch([window[new], rows.column("id").take(pa.array(text[new])), start[new], more], names=["window", "id", "start_word", "more"])

    return run


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 50) -> DataFrame:
    """Passages of ``least`` words or more that a document shares with another one.

    Returns the id, ``start_word`` and ``end_word`` (from 0, end excluded) of
    each passage; overlapping ones are merged. Words are split at ASCII white
    space and compared with A-Z in lower case. A shared passage that recurs within
    a document is given at each place. Null, empty and shorter texts have none.
    Ids must be integers; rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    suffixes = docs.mapInArrow(_suffixes(least), "following long, id long")
    suffixes = suffixes.repartition("following").sortWithinPartitions("following", "id").mapInArrow(_shared, "following long, id long")
    suffixes = store(suffixes.groupBy("id").agg(F.collect_set("following").alias("suffixes")), "suffixes")
    windows = docs.join(suffixes, "id").mapInArrow(_windows(least), PLACED)
    windows = windows.repartition("window").sortWithinPartitions("window", "id").mapInArrow(_shared, PLACED)
    places = F.concat(F.array("start_word"), F.coalesce("more", F.array().cast("array<long>")))
    found = windows.select("id", F.explode(places).alias("start_word")).select("id", "start_word", (F.col("start_word") + least).alias("end_word")).distinct()
    in_order = Window.partitionBy("id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.coalesce((F.col("start_word") > reached).cast("int"), F.lit(1)))
    found = found.withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = found.groupBy("id", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
    return merged.select(F.col("id").alias(id_column), "start_word", "end_word")
