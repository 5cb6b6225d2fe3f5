"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
stores every stage's result before the next one reads it, so work that is done
survives the loss of executors. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.llm.boilerplate_lines import drop_boilerplate
from geocluster.operators.components import sent_if_small, store
from geocluster.llm.decontamination import find_contamination
from geocluster.llm.jobs import SOURCE_WEIGHTS
from geocluster.llm.language_id import UNKNOWN, identify_languages, train_language_model
from geocluster.llm.similar_documents import similar_documents
from geocluster.llm.source_mixing import mix_sources, word_count
from geocluster.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: without letters, or no likelier in one language than in the others."""
    own = docs.select(*[F.col(c).alias(f"own_{c}") for c in docs.columns])
    found = identify_languages(own, train_language_model(docs), keep=own.columns, text_column="own_text")
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return found.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur across a source from the texts."""
    cut = drop_boilerplate(docs)
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id, and one row of each id."""
    repeated = store(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        several = docs.join(sent_if_small(repeated), "doc_id", "left_semi").groupBy("doc_id")
        one = several.agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")).select("row.*")
        docs = store(docs.join(sent_if_small(repeated), "doc_id", "left_anti").select(*docs.columns).union(one), "one_of_each_id")
    copies = store(similar_documents(docs).where("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(sent_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items of ten words or more; shorter ones occur in any text."""
    items = spark.read.parquet(table_path(folder, "benchmark")).where(word_count(F.col("text")) >= 10)
    found = find_contamination(docs, items)
    return docs.join(sent_if_small(store(found.select("doc_id").distinct(), "contaminated")), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each with the number of ``copies`` to train on; equal ids get equal numbers."""
    docs = docs.drop("copies")
    mixed = mix_sources(docs, SOURCE_WEIGHTS).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    return docs.join(sent_if_small(store(mixed, "mixed")), "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("language identification", keep_known_languages),
    ("boilerplate lines", cut_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder), "stage")
    return docs
