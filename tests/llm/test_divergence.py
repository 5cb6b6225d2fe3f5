"""The distance of a text from its language, against plain Python, and the verdict it leads to."""

import math
import random
from collections import Counter

import numpy as np

from geocluster.llm.quality_rules import jensen_shannon, judge_quality, language_references


def test_distance_equals_plain_python():
    pick = random.Random(3)
    for _ in range(50):
        p, q = ([pick.choice([0, 1, 2, 5]) + (i == 0) for i in range(6)] for _ in range(2))
        p, q = [x / sum(p) for x in p], [x / sum(q) for x in q]
        entropy = lambda shares: -sum(x * math.log2(x) for x in shares if x)
        expected = math.sqrt(max(0, entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2))
        assert abs(jensen_shannon(np.array([p]), np.array(q))[0] - expected) < 1e-7


def test_references_count_all_texts_and_reject_other_writing(spark):
    """Made up for the test: two languages of thirty words, one text of symbols and one of unknown words."""
    pick = random.Random(4)
    vocabulary = {"xx": [f"{a}{b}" for a in "bdfgk" for b in ("a", "e", "i", "o", "u", "an")], "yy": [f"{a}{b}" for a in "mnprs" for b in ("al", "el", "il", "ol", "ul", "y")]}
    rows = [(i, " ".join(pick.choices(vocabulary[lang], k=300)), lang) for i, lang in enumerate(["xx", "yy", "xx"] * 40)]
    odd = [(900, "<| 12 #% & $ " * 9 + " ".join(f"#{i}|" for i in range(300)), None), (901, " ".join(f"q{i}w" for i in range(300)), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(7)
    references = language_references(docs)
    for lang, (kinds, _, words) in zip(("xx", "yy"), references):
        texts = [t for _, t, own in rows if own == lang]
        letters = sum(c != " " for t in texts for c in t) / sum(map(len, texts))
        counts = Counter(w for t in texts for w in t.split())
        assert abs(kinds[1] - letters) < 1e-12
        assert sorted(x for x in words if x) == sorted(n / sum(counts.values()) for n in counts.values())
    judged = {r["doc_id"]: r for r in judge_quality(docs, references).collect()}
    assert all(judged[i]["kept"] for i, _, _ in rows)
    assert not any(judged[i]["kept"] or judged[i]["base_failed"] for i in (900, 901))
