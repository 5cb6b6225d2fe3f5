"""Pseudonyms leave tables of numbers alone, are never shared by two dates, and cope with very long texts."""

import random
import time

from pyspark.sql import functions as F

from geocluster.llm.pseudonyms import pseudonymise


def test_tables_of_numbers_stay(spark):
    pick = random.Random(2)
    texts = [" ".join(str(pick.randrange(100)) for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in pseudonymise(docs, "key").collect()} == dict(enumerate(texts))


def test_each_slashed_date_has_its_own_pseudonym(spark):
    days = spark.range(0, 60_000, 7).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    written = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("old")).distinct()
    new = pseudonymise(written.select("old", F.col("old").alias("text")), "key").cache()
    assert new.where(r"text not rlike '^\\d\\d/\\d\\d/\\d{4}$'").count() == 0
    assert new.select("text").distinct().count() == new.count() > 10_000


def test_cards_in_rows_of_groups_and_long_texts(spark):
    # Made up for the test, around well-known test card numbers.
    card, other = "4111 1111 1111 1111", "5500 0055 5555 5559"
    texts = [f"4234 {card} {other} 1234", f"{card} " * 3, "1 " * 500_000, "1234 " * 200_000, "7" * 1_000_000]
    started = time.monotonic()
    rows = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    assert [r["n_replaced"] for r in rows[:3]] == [2, 3, 0] and [r["text"] for r in rows[2:]] == texts[2:]
    assert rows[0]["text"].startswith("4234 ") and rows[0]["text"].endswith(" 1234") and card not in rows[0]["text"] + rows[1]["text"]
