"""The operators of this package over the tables of a folder: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocluster.llm.boilerplate_lines import drop_boilerplate
from geocluster.llm.decontamination import find_contamination
from geocluster.llm.fill_in_middle import fill_in_middle, restore_texts
from geocluster.llm.language_id import identify_languages, train_language_model
from geocluster.llm.manifest import build_manifest, extract_proofs, folded_root, leaf_digest, proof_digest
from geocluster.llm.pseudonyms import pseudonymise
from geocluster.llm.quality_classifier import score_quality, train_quality_model
from geocluster.llm.quality_rules import judge_quality, language_references
from geocluster.llm.repeated_passages import repeated_passages
from geocluster.llm.sampling import bounded_sample, held_out
from geocluster.llm.simhash import simhash_duplicates
from geocluster.llm.similar_documents import similar_documents
from geocluster.llm.source_mixing import mix_sources
from geocluster.llm.url_filter import judge_urls, label_by_text
from geocluster.sources.tables import table_path

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: each with the smallest id of its component."""
    return similar_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    return drop_boilerplate(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and where."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "replace this key") -> DataFrame:
    """All documents with personal values replaced. Give a secret ``key`` of your own in production."""
    return pseudonymise(_table(spark, folder, "documents"), key)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    model = train_quality_model(docs, _table(spark, folder, "labels").where(~held_out("doc_id")))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a verdict for each document, against references made from all of them."""
    docs = _table(spark, folder, "documents")
    judged = judge_quality(docs, language_references(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "divergence")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, judging by the texts of about 20,000 pages already fetched."""
    pages = _table(spark, folder, "pages")
    return judge_urls(pages, URL_RULES, label_by_text(bounded_sample(pages, "page_id", 20_000)))


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have nearly equal SimHash fingerprints: each with the smallest id of its component."""
    return simhash_duplicates(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digest of every document and its proof against the digest of them all.

    To show that proofs detect changes, about every fifth document is checked
    with its text in lower case: it is ``verified`` only if that changes nothing.
    """
    docs = _table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(held_out("doc_id"), F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, F.col("text")).alias("leaf"), leaf_digest(*fields, changed).alias("claimed"))
    proofs = extract_proofs(build_manifest(leaves))
    folded = folded_root(F.col("claimed"), F.col("proof"))
    proofs = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    rows = restore_texts(fill_in_middle(_table(spark, folder, "documents")))
    return rows.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
