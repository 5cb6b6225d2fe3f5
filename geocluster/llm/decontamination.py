"""Finding benchmark passages in training documents, also where words were replaced.

Spaced seeds are fixed masks over a few consecutive words. A mask may leave a
position out, so its hash stays the same when a word there was replaced. Of ten
words or more of which 70% agree, however the others are placed, at least one
mask lies on agreeing words only: this holds for 10 to 19 words, and any longer
item can be cut into such parts, one of which agrees as much as the whole.
Seeds of documents and benchmark items are joined. Around each hit the item is
laid over the document, and the words that agree are counted. Words that agree
in runs of three or more at a nearby place count too, so inserted or missing
words don't split an item.

Only built-in functions are used. The benchmark is stored first, so Spark knows
its size and broadcasts it when it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.operators.components import store

MASKS = ("111", "1101")
SPAN = 3
LEAST_WORDS = 10
LONG = 30


def _word_numbers(text: Column) -> Column:
    """Hashes of the words of a text in lower case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " ")), " ")
    return F.transform(words, lambda word: F.xxhash64(word))


def _masked(words: str, number: int, mask: str, span: int) -> Column:
    """Hashes of the words that one mask uses, at every position of column ``words``."""
    used = [k for k, mark in enumerate(mask) if mark == "1"]
    places = F.sequence(F.lit(1), F.size(words) - span + 1)
    return F.transform(places, lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + (k - 1)) for k in used]))


def _with_seeds(rows: DataFrame, masks: tuple[str, ...], span: int, *columns: str) -> DataFrame:
    """One row per seed, with the position of its first word; none for fewer than ``span`` words."""
    seeds = F.when(F.size("words") >= span, F.concat(*[_masked("words", n, mask, span) for n, mask in enumerate(masks)]))
    seeds = rows.select(*columns, (F.size("words") - span + 1).alias("places"), F.posexplode(seeds).alias("at", "seed"))
    return seeds.select(*columns, (F.col("at") % F.col("places")).alias("at"), "seed")


def _hits(docs: DataFrame, items: DataFrame, masks: tuple[str, ...], span: int) -> DataFrame:
    """Where in documents items may start, by their common seeds."""
    seeds = _with_seeds(items.withColumn("item_words", F.size("words")), masks, span, "item", "item_words")
    seeds = store(seeds.select("item", "item_words", F.col("at").alias("item_at"), "seed").distinct(), "seeds")
    hits = _with_seeds(docs.select("id", _word_numbers(F.col("text")).alias("words")), masks, span, "id").join(seeds, "seed")
    return hits.select("id", "item", "item_words", (F.col("at") - F.col("item_at")).alias("start_word")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", least_share: float = 0.7) -> DataFrame:
    """Benchmark items contained in documents, up to replaced, inserted or missing words.

    Returns the id, the item's id, ``start_word`` (position of the item's first
    word in the document, from 0), ``matched`` (words that agree) and ``share``
    (of the item's words). A row needs a share of ``least_share`` or more, of the
    item or of any thirty words in a row of it. Items of fewer than ten words
    must agree in every word, so leave out items that are common words. Of
    several places of one item in a document the best stays. Null and empty
    texts match nothing. Repeated items or documents with one id count once.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), _word_numbers(F.col(item_text_column)).alias("words"))
    items = store(items.where(~F.array_contains("words", F.xxhash64(F.lit("")))), "items")
    hits = _hits(docs, items.where(F.size("words") >= SPAN), MASKS, SPAN)
    for row in items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct().collect():
        hits = hits.union(_hits(docs, items.where(F.size("words") == row["n"]), ("1" * row["n"],), row["n"]))
    hits = store(hits, "hits")

    wanted = store(hits.groupBy("id").agg(F.collect_set(F.struct("item", "item_words", "start_word")).alias("hits")), "wanted")
    found = docs.join(wanted, "id").select("id", _word_numbers(F.col("text")).alias("own"), F.explode("hits").alias("hit"))
    found = found.select("id", "hit.*", F.slice("own", F.greatest(F.col("hit.start_word") + 1, F.lit(1)), F.col("hit.item_words")).alias("own"))
    found = found.join(items, "item")
    beside = F.slice("words", F.greatest(1 - F.col("start_word"), F.lit(1)), F.size("words"))
    found = found.select("id", "item", "start_word", F.size("words").alias("n"), F.zip_with("own", beside, lambda a, b: F.coalesce(a == b, F.lit(False))).alias("same"))
    same = lambda i: F.coalesce(F.get("same", i), F.lit(False))
    in_run = lambda i: (same(i - 1) & (same(i - 2) | same(i + 1))) | (same(i + 1) & same(i + 2))
    places = lambda chosen: F.array_compact(F.transform("same", lambda x, i: F.when(x & chosen(i), i + F.greatest(-F.col("start_word"), F.lit(0)))))
    found = found.select("id", "item", "start_word", "n", places(lambda i: F.lit(True)).alias("here"), places(in_run).alias("runs"), (F.col("start_word") / F.col("n")).alias("along"))
    nearby = F.expr("flatten(collect_set(runs) OVER (PARTITION BY id, item ORDER BY along RANGE BETWEEN 0.3D PRECEDING AND 0.3D FOLLOWING))")
    found = found.withColumn("all", F.array_sort(F.array_union("here", nearby)))
    ahead = math.ceil(least_share * LONG) - 1
    long = F.exists(F.transform("all", lambda x, i: F.coalesce(F.get("all", i + ahead) - x < LONG, F.lit(False))), lambda x: x)
    enough = F.when(F.col("n") < LEAST_WORDS, F.size("here") == F.col("n")).otherwise((F.size("all") / F.col("n") >= least_share) | long)
    found = found.select("id", "item", "start_word", enough.alias("enough"), F.size("here").alias("here"), F.size("all").alias("matched"), (F.size("all") / F.col("n")).alias("share"))
    best = found.groupBy("id", "item").agg(F.max(F.struct("enough", "matched", "here", -F.col("start_word"), "share", "start_word")).alias("best")).where("best.enough")
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.start_word", "best.matched", "best.share")
