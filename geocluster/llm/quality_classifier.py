"""A quality classifier: a linear support vector machine over n-grams weighted by naive Bayes.

A text is the set of its words, of the three-character runs inside them, and of
marks for a word followed by itself (once, twice, four times and so on in the text).
Each n-gram present counts by its log-count ratio: how much likelier it is in
good texts than in bad ones. On these values a linear model with hinge loss is
fitted by dual coordinate descent. Shards of the sample are fitted side by side
and their weights averaged. A logistic curve turns the margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.llm.sampling import bounded_sample
from geocluster.llm.sharing import shared
from geocluster.llm.words import by_block, character_runs, character_starts, find_words
from geocluster.operators.components import sent_if_small, store

FEATURE_BITS = 18
DOUBLED_MARKS = 8


class QualityModel(NamedTuple):
    """Log-count ratio and weight of each n-gram slot, then slope and offset of the logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram slots of each text, and the text each belongs to, in order."""
    words = find_words(data, offsets)
    starts, ends, owner = character_runs(character_starts(data), words, np.arange(len(words.hashes)), 3)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.firsts))
    runs = words.span_hashes(starts, ends) * np.uint64(0x9E3779B97F4A7C15)
    slots = (np.concatenate([words.hashes, runs]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    doubled = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    doubled = np.bincount(text[1:][doubled], minlength=len(offsets) - 1)
    marks = [(np.flatnonzero(doubled >= 1 << k) << FEATURE_BITS) | k for k in range(DOUBLED_MARKS)]
    both = np.unique(np.concatenate([np.concatenate([text, text[owner]]) << FEATURE_BITS | slots, *marks]))
    return both & ((1 << FEATURE_BITS) - 1), both >> FEATURE_BITS


def _sample_features(batches) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in by_block(batches, "text"):
        slots, text = _features(data, offsets)
        lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32), slots.astype(np.int32))
        yield pa.record_batch([rows.column("good"), rows.column("shard"), lists], names=["good", "shard", "slots"])


def _margins(ratios: np.ndarray, weights: np.ndarray, slots: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    values = ratios[slots]
    length = np.sqrt(np.bincount(text, values * values, minlength=texts))
    return np.bincount(text, values * weights[slots], minlength=texts) / np.maximum(length, 1e-9)


def _fit_shard(ratios, cost: float, passes: int):
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = ratios()
        rows = pa.Table.from_batches(batches)
        slots = [np.asarray(x.values) for x in rows.column("slots")]
        signs = np.where(rows.column("good").to_numpy() == 1, 1.0, -1.0)
        values = [scale[x] / max(np.linalg.norm(scale[x]), 1e-9) for x in slots]
        caps = cost * len(signs) / (2 * np.where(signs > 0, max((signs > 0).sum(), 1), max((signs < 0).sum(), 1)))
        weights, dual = np.zeros(len(scale)), np.zeros(len(signs))
        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(signs)):
                own = slots[i]
                moved = np.clip(dual[i] + 1 - signs[i] * (weights[own] @ values[i]), 0, caps[i]) - dual[i]
                if moved:
                    dual[i] += moved
                    weights[own] += moved * signs[i] * values[i]
        yield pa.record_batch([pa.array([len(signs)], pa.int64()), pa.array([weights.tobytes()], pa.binary())], names=["n", "weights"])

    return run


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins and labels, by Newton steps with a light penalty."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (good - p) - 0.01 * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", sample: int = 16_000, shards: int = 8, cost: float = 1.0, passes: int = 10) -> QualityModel | None:
    """Learn from about ``sample`` rows of ``labels`` (1 good, 0 bad) that have a text, chosen by a hash of the id.

    Labels other than 0 and 1 are ignored. Returns None when no labelled text
    exists; scores are then 0.5.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good")).where("good in (0, 1)")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    labelled = store(bounded_sample(labels, "id", sample), "labelled")
    rows = rows.join(sent_if_small(labelled), "id").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    rows = store(rows.mapInArrow(_sample_features, "good int, shard int, slots array<int>"), "features")
    counts = rows.select("good", F.explode("slots").alias("slot")).groupBy("slot").agg(F.sum("good").alias("good"), F.count("*").alias("n")).toArrow()
    if not counts.num_rows:
        return None
    good, bad = np.ones(1 << FEATURE_BITS), np.ones(1 << FEATURE_BITS)
    slot = counts.column("slot").to_numpy()
    good[slot] += counts.column("good").to_numpy()
    bad[slot] += counts.column("n").to_numpy() - counts.column("good").to_numpy()
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    fitted = rows.groupBy("shard").applyInArrow(_fit_shard(shared(docs.sparkSession, ratios), cost, passes), "n long, weights binary").collect()
    weights = np.average([np.frombuffer(x["weights"]) for x in fitted], axis=0, weights=[x["n"] for x in fitted])
    model = QualityModel(ratios.astype(np.float32), weights.astype(np.float32), 1.0, 0.0)
    known = shared(docs.sparkSession, model)

    def margins(batches):
        own = known()
        for batch in batches:
            lists = batch.column("slots")
            text = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            yield pa.record_batch([batch.column("good"), _margins(own.ratios, own.weights, lists.flatten().to_numpy(), text, len(batch))], names=["good", "margin"])

    seen = rows.mapInArrow(margins, "good int, margin double").toArrow()
    slope, offset = _logistic(seen.column("margin").to_numpy(), seen.column("good").to_numpy())
    return model._replace(slope=slope, offset=offset)


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """The id, ``score`` (0 to 1, higher for better) and ``predicted`` (1 from ``threshold`` on) of each text.

    Only the text decides. A null or empty text has no n-grams and gets the
    score of a zero margin. Repeated rows stay, other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = shared(docs.sparkSession, model)

    def run(batches):
        own = known()
        for rows, data, offsets in by_block(batches, "text"):
            score = np.full(len(rows), 0.5)
            if own is not None:
                margin = _margins(own.ratios, own.weights, *_features(data, offsets), len(rows))
                score = 1 / (1 + np.exp(-np.clip(own.slope * margin + own.offset, -30, 30)))
            yield pa.record_batch([rows.column("id"), score], names=["id", "score"])

    scored = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
