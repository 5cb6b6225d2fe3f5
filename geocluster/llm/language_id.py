"""Language identification that looks at words first and at characters where a word is new.

The model holds, per language, the log frequency of the most common words and
of character sequences of one to four characters. A known word counts by its
own frequencies. An unknown word counts by the mean of its four-character
sequences; if none of those is known, by its three-character sequences, and so
on. A text's language is the one with the highest total.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from geocluster.llm.sampling import bounded_sample
from geocluster.llm.sharing import shared
from geocluster.llm.words import Words, by_block, character_runs, character_starts, find_words, text_blocks
from geocluster.operators.components import store

LONGEST = 4
UNKNOWN = "und"


class Lookup(NamedTuple):
    """A table from hashes to rows of log frequencies. Of two entries with one slot, the more frequent one stays."""

    slots: np.ndarray
    rows: np.ndarray
    logs: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        at = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return np.where(self.slots[at] == hashes, self.rows[at], -1)


class LanguageModel(NamedTuple):
    languages: list[str]
    words: Lookup
    grams: dict[int, Lookup]


LOWERED = "text in lower case"


def _lower(batches):
    """Each batch, in blocks, with its last column, the text, also in lower case."""
    for batch in batches:
        for rows, _, _ in text_blocks(batch, batch.schema.names[-1]):
            yield rows.append_column(LOWERED, pc.utf8_lower(rows.column(rows.num_columns - 1)))


def _count(batches):
    """Counts of words (length 0) and character runs by language, for each block of texts."""
    for rows, data, offsets in by_block(_lower(batches), LOWERED):
        words = find_words(data, offsets)
        languages = rows.column("language").to_numpy(zero_copy_only=False)
        of_word = np.repeat(languages, np.diff(words.firsts))
        characters = character_starts(data)
        for length in range(LONGEST + 1):
            hashes, owner = words.hashes, of_word
            if length:
                starts, ends, at = character_runs(characters, words, np.arange(len(words.hashes)), length)
                hashes, owner = words.span_hashes(starts, ends), of_word[at]
            for language in np.unique(owner):
                unique, counts = np.unique(hashes[owner == language], return_counts=True)
                yield pa.record_batch([np.full(len(unique), length, np.int32), unique.view(np.int64), np.full(len(unique), language, np.int32), counts], names=["length", "hash", "language", "n"])


def _lookup(counts: np.ndarray, hashes: np.ndarray) -> Lookup:
    order = np.argsort(counts.sum(axis=1), kind="stable")
    slots = np.zeros(1 << int(np.ceil(np.log2(8 * len(hashes) + 8))), np.uint64)
    rows = np.full(len(slots), -1, np.int32)
    at = (hashes & np.uint64(len(slots) - 1)).astype(np.int64)
    slots[at[order]], rows[at[order]] = hashes[order], order
    logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(hashes) + 1))
    return Lookup(slots, rows, logs.astype(np.float32))


def train_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id", sample: int = 20_000, entries: int = 50_000) -> LanguageModel:
    """Learn from about ``sample`` rows with a text and a language, chosen by a hash of the id.

    Of the words, and of the character runs of each length, the ``entries`` most
    frequent are kept, so the model's size is fixed. Without any labelled row the
    model knows no language and calls every text undetermined.
    """
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    labelled = bounded_sample(labelled.where("text is not null and lang is not null"), "id", sample)
    languages = [row["lang"] for row in labelled.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], _lookup(np.zeros((0, 1)), np.zeros(0, np.uint64)), {})
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    counts = labelled.select(number.alias("language"), "text").mapInArrow(_count, "length int, hash long, language int, n long")
    by_language = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    counts = counts.groupBy("length", "hash").agg(F.sum("n").alias("n"), *by_language).where("n > 1")
    counts = store(counts, "language_counts")
    parts = []
    for length in range(LONGEST + 1):
        table = counts.where(F.col("length") == length).orderBy(F.desc("n"), "hash").limit(entries).toArrow()
        parts.append(_lookup(np.stack([table.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1), table.column("hash").to_numpy().view(np.uint64)))
    return LanguageModel(languages, parts[0], dict(enumerate(parts[1:], 1)))


def _word_scores(model: LanguageModel, data: np.ndarray, words: Words) -> np.ndarray:
    """Log frequency of every word in every language."""
    rows = model.words.find(words.hashes)
    scores = model.words.logs[rows]
    missing = np.flatnonzero(rows < 0)
    scores[missing] = 0
    characters = character_starts(data)
    for length in range(LONGEST, 0, -1):
        if not len(missing):
            break
        grams = model.grams[length]
        starts, ends, owner = character_runs(characters, words, missing, length)
        rows = grams.find(words.span_hashes(starts, ends))
        known = rows >= 0
        rows, owner = rows[known], owner[known]
        hits = np.bincount(owner, minlength=len(missing))
        for i in range(scores.shape[1]):
            total = np.bincount(owner, grams.logs[:, i][rows], minlength=len(missing))
            scores[missing, i] = total / np.maximum(hits, 1)
        missing = missing[hits == 0]
    return scores


def _predict(model, kept: int):
    """The first ``kept`` columns with the language and score of the last one."""

    def run(batches):
        known = model()
        names = np.array([*known.languages, UNKNOWN], object)
        for rows, data, offsets in by_block(_lower(batches), LOWERED):
            texts = len(rows)
            best, score = np.full(texts, len(known.languages)), np.zeros(texts)
            letters = pc.fill_null(pc.match_substring_regex(rows.column(LOWERED), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if known.languages and letters.any():
                words = find_words(data, offsets)
                scores = np.concatenate([np.zeros((1, len(known.languages))), np.cumsum(_word_scores(known, data, words), axis=0, dtype=np.float64)])
                totals = scores[words.firsts[1:]] - scores[words.firsts[:-1]]
                totals = np.exp(totals - totals.max(axis=1, keepdims=True))
                best = np.where(letters, totals.argmax(axis=1), best)
                score = np.where(letters, totals.max(axis=1) / totals.sum(axis=1), 0.0)
            columns = [*rows.columns[:kept], pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.record_batch(columns, names=[*rows.schema.names[:kept], "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred`` and ``score``, the language's share of the likelihood (0 to 1).

    A null text, or one without any letter, gets ``und`` and 0. Ties go to the
    first language in alphabetical order. Only the text decides; other columns
    are ignored, and repeated rows stay. ``keep`` may hold the text, but no
    columns named like the two results.
    """
    kept = [c for c in keep if c != text_column]
    rows = docs.select(*kept, text_column)
    returned = len(kept) + (text_column in keep)
    schema = StructType([*rows.schema.fields[:returned], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    found = rows.mapInArrow(_predict(shared(docs.sparkSession, model), returned), schema)
    return found.select(*keep, "lang_pred", "score")
