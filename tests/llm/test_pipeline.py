"""Each stage of the corpus pipeline on a small table with repeated rows, clashing columns, nulls and a very long text."""

import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    """Made up for the tests."""
    pick = random.Random(1)
    vocabulary = [a + b for a in ("ri", "mo", "ta", "len", "shu", "go") for b in ("ver", "un", "ble", "d", "ther", "st")]
    texts = [" ".join(pick.choices(vocabulary, k=60)) for _ in range(40)]
    texts += [texts[3], None, "", "word " * 200_000, "0 1 2"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), 5, 6) for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (2, "another text with the same id", "en", "a", 29, 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score int, copies int")
    items = spark.createDataFrame([(1, texts[5]), (2, None), (3, "river")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return docs, str(tmp_path)


def test_every_stage_keeps_columns_and_handles_odd_rows(spark, corpus):
    docs, folder = corpus
    kept = {name: stage(spark, docs, folder) for name, stage in pipeline.STAGES}
    assert all(sorted(k.columns) == sorted(docs.columns) for k in kept.values())
    ids = {name: [r["doc_id"] for r in k.collect()] for name, k in kept.items()}
    known = ids["language identification"]
    assert known.count(1) == 3 and not {41, 42, 44} & set(known) and {0, 40, 43} <= set(known)
    assert sorted(ids["boilerplate lines"]) == sorted(r["doc_id"] for r in docs.collect())
    one = ids["near duplicates"]
    assert len(one) == len(set(one)) and 40 not in one and {1, 2, 3, 41, 42, 43, 44} <= set(one)
    assert set(range(45)) - set(ids["benchmark decontamination"]) == {5}
    mixed = ids["source mix"]
    assert all(mixed.count(i) == (3 if i == 1 else 2 if i == 2 else 1) for i in set(mixed))


def test_stages_of_an_empty_table(spark, corpus):
    docs, folder = corpus
    assert all(stage(spark, docs.where("false"), folder).count() == 0 for _, stage in pipeline.STAGES)
