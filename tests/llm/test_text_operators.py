"""Operators on documents against brute force, held-out accuracy, and odd or empty tables."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from geocluster.llm.boilerplate_lines import drop_boilerplate
from geocluster.operators.components import connected_components, store
from geocluster.llm.decontamination import find_contamination
from geocluster.llm.language_id import identify_languages, train_language_model
from geocluster.llm.pseudonyms import permute, pseudonymise
from geocluster.llm.quality_classifier import score_quality, train_quality_model
from geocluster.llm.quality_rules import judge_quality, language_references
from geocluster.llm.repeated_passages import repeated_passages
from geocluster.llm.sampling import held_out
from geocluster.llm.similar_documents import similar_documents
from geocluster.llm.source_mixing import mix_sources, source_targets
from geocluster.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_with_copies(seed=1):
    """Made up for the tests: random word texts, with exact and near copies of some."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [[pick.choice(vocabulary) for _ in range(pick.choice([3, 60, 150]))] for _ in range(60)]
    for i in range(60):
        copy = list(texts[i % 12])
        for _ in range(i % 4):
            copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
        texts.append(copy)
    return [" ".join(t) for t in texts]


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_similar_documents_equal_brute_force(spark):
    texts = dict(enumerate(texts_with_copies()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in ((i, t.split()) for i, t in texts.items())}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(links, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in texts}
    assert any(i != c for i, c in expected.items())


def test_pages_of_one_template_never_meet(spark, monkeypatch):
    """Pages with 170 common and 30 own words are not similar; what is stored about them grows with their number only."""
    sizes = {}

    def counted(df, name):
        df = store(df, name)
        sizes[name] = df.count()
        return df

    monkeypatch.setattr("geocluster.llm.similar_documents.store", counted)
    template = " ".join(f"t{i}" for i in range(170))
    pages = [(i, template + "".join(f" p{i}x{k}" for k in range(30))) for i in range(300)]
    pages += [(i + 1000, pages[i][1] + " more") for i in range(3)]
    got = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(pages, "doc_id long, text string")).collect()}
    assert got == {i: i % 1000 for i, _ in pages}
    assert sizes["shared"] <= 100 * len(pages) and sizes["bounds"] <= len(pages)


def test_many_edits_of_one_text_are_compared_through_it(spark, monkeypatch):
    """Most edits of a text are not similar to each other; what is compared grows with their number, not with that of their pairs."""
    sizes = {}

    def counted(df, name):
        df = store(df, name)
        sizes[name] = max(df.count(), sizes.get(name, 0))
        return df

    monkeypatch.setattr("geocluster.llm.similar_documents.store", counted)
    # Made up for the test: copies with up to seven replaced words, and slightly changed copies of some of those.
    pick, original = random.Random(3), [f"w{i}" for i in range(150)]
    texts = [original]
    for i in range(400):
        copy = list(original if i % 10 else texts[-1])
        for k in range(i % 8 if i % 10 else 1):
            copy[pick.randrange(len(copy))] = f"own{i}x{k}"
        texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = components(links, range(len(texts)))
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(docs).collect()} == expected
    assert len(set(expected.values())) > 100 and any(0 < c < i for i, c in expected.items())
    assert sizes["bounds"] <= len(texts) and sizes["pairs"] <= 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_passages_equal_brute_force(spark):
    texts = dict(enumerate([*texts_with_copies(2), "own words first " + "again and " * 90, "again and " * 40 + "other words last", "once more " * 60]))
    words = {i: t.split() for i, t in texts.items()}
    owners = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            owners[tuple(w[k : k + 50])].add(i)
    expected = {i: {j for k in range(len(w) - 49) if len(owners[tuple(w[k : k + 50])]) > 1 for j in range(k, k + 50)} for i, w in words.items()}
    got = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        got[r["doc_id"]] |= set(range(r["start_word"], r["end_word"]))
    assert dict(got) == {i: w for i, w in expected.items() if w}


def test_passages_are_found_among_many_and_at_each_place(spark):
    # Made up for the test: two documents share 51 words, 200 others only the middle 48 of them.
    pick = random.Random(3)
    fresh = lambda n: [f"w{pick.randrange(10**9)}" for _ in range(n)]
    expected, docs = set(), []
    for group in range(0, 5000, 1000):
        passage = fresh(51)
        docs += [(group + i, fresh(9) + passage[1:49] + fresh(9)) for i in range(200)]
        docs += [(group + 500, fresh(5) + passage + fresh(20) + passage), (group + 501, fresh(30) + passage + fresh(3))]
        expected |= {(group + 500, 5, 56), (group + 500, 76, 127), (group + 501, 30, 81)}
    got = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"))
    assert {tuple(r) for r in got.collect()} == expected


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = identify_languages(docs, train_language_model(docs.where(~held_out("doc_id")))).where(held_out("doc_id"))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scored = score_quality(docs, train_quality_model(docs, labels.where(~held_out("doc_id")))).where(held_out("doc_id"))
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93


def test_quality_counts_equal_plain_python(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in judge_quality(docs, language_references(docs)).collect():
        text = texts[r["doc_id"]]
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert counts == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_benchmark_item_is_found_with_a_replaced_word(spark):
    item = [f"b{i}" for i in range(20)]
    changed = item[:9] + ["other"] + item[10:]
    docs = [(1, " ".join(["x"] * 7 + item + ["y"] * 5)), (2, " ".join(["x"] * 3 + changed)), (3, "x " * 50), (4, " ".join(item[:8]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"], r["matched"]) for r in got} == {(1, 9, 7, 20), (2, 9, 3, 19)}


def test_items_are_found_wherever_words_were_replaced(spark):
    items = {n: [f"b{n}x{i}" for i in range(n)] for n in (10, 14, 15, 40)}
    places = [(n, gone) for n, most in ((10, 3), (14, 4), (15, 4)) for gone in combinations(range(n), most)] + [(40, range(3, 40, 4))]
    docs = [(i, " ".join("other" if k in gone else word for k, word in enumerate(items[n]))) for i, (n, gone) in enumerate(places)]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["matched"]) for r in got} == {(i, n, n - len(gone)) for i, (n, gone) in enumerate(places)}


def test_long_quotes_inserted_words_and_short_items_are_found(spark):
    passage, item = [f"p{i}" for i in range(200)], [f"b{i}" for i in range(20)]
    texts = [passage[40:160], item[:10] + ["new"] + item[10:], "so who was first then".split(), ["x", "yes"], item[:10], "who was second".split()]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    items = [(1, " ".join(passage)), (2, " ".join(item)), (3, "Who was first"), (4, "yes")]
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["matched"]) for r in got} == {(0, 1, 120), (1, 2, 20), (2, 3, 3), (3, 4, 1)}


def test_pseudonyms_keep_format_and_links(spark):
    # Made up for the test: a well-known test card number and reserved addresses.
    text = "card 4111 1111 1111 1111 on 1980-02-29, mail a.Smith9@example.org from 10.0.0.255 or (736) 555-2678; id 4111111111111112"
    docs = spark.createDataFrame([(1, text), (2, f"again {text}"), (3, None), (4, "plain 12")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in pseudonymise(docs, "key").collect()}
    new, count = got[1]
    assert count == 5 and got[2] == (f"again {new}", 5) and got[3] == (None, 0) and got[4] == ("plain 12", 0)
    shape = r"card \d{4} \d{4} \d{4} \d{4} on \d{4}-\d\d-\d\d, mail [a-z]\.[A-Z][a-z]{4}\d@example\.org from [\d.]+ or \(7\d\d\) \d{3}-\d{4}; id 4111111111111112"
    assert re.fullmatch(shape, new)
    digits = [int(d) for d in re.sub(r"\D", "", new[5:24])][::-1]
    assert sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def test_neighbouring_numbers_do_not_hide_personal_values(spark):
    # Made up for the test: well-known test card numbers, a private address and invented phone numbers.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 123", f"{spaced} 05/27", f"12 {card}", f"{card} 10.20.30.40", f"1234 {spaced} 99", f"{card} 5500005555555559", "3782 822463 10005 7", "+49 30 12345678", "call +442079460958.", f"{card} 2020-01-31"]
    counts = [1, 1, 1, 2, 1, 2, 1, 1, 1, 2]
    rows = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == counts
    for old, row in zip(texts, rows):
        assert re.sub(r"\d+", "0", old) == re.sub(r"\d+", "0", row["text"])
        assert not any(value in row["text"] for value in (card, spaced, "5500005555555559", "822463", "10.20.30.40", "12345678", "79460958", "2020-01-31"))
    assert rows[0]["text"].endswith(" 123") and rows[2]["text"].startswith("12 ") and rows[4]["text"].startswith("1234 ")


def test_permutation_is_one_to_one(spark):
    values = spark.range(300).select(F.array((F.col("id") / 30).cast("long"), F.col("id") % 30).alias("v"))
    moved = values.select(permute(F.col("v"), F.array(F.lit(10).cast("long"), F.lit(30).cast("long")), "key", "test").alias("p")).distinct()
    assert moved.count() == 300


def test_mix_reaches_targets(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = mix_sources(docs, [5, 2, 1]).join(docs.select("doc_id", "source"), "doc_id")
    for r in rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("largest")).collect():
        assert abs(r["taken"] - r["target"]) <= r["largest"]
    assert rows.where("taken > 3 * size").count() == 0
    total = rows.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s")).agg(F.sum("t") / F.sum("s")).first()[0]
    assert abs(total - 1) < 1e-9


def test_targets_equal_a_resharing_loop(spark):
    """Random tables of a few sources, many with equal ratios of size and weight."""
    pick = random.Random(6)
    for _ in range(25):
        sizes = {name: pick.choice([0, 100, 200, 500, 1000, 5000]) for name in pick.sample(["a", "b", "c", "é", "Z", None], pick.randrange(1, 7))}
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
        expected, left, unfilled = {}, sum(sizes.values()), set(names)
        while unfilled:
            share = {s: left * weights[s] / sum(weights[u] for u in unfilled) for s in unfilled}
            full = {s for s in unfilled if share[s] > 3 * sizes[s] + 1e-9}
            if not full:
                expected |= share
                break
            expected |= {s: 3 * sizes[s] for s in full}
            left -= sum(3 * sizes[s] for s in full)
            unfilled -= full
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [5, 2, 1]).collect()
        assert {r["source"]: round(r["target"], 6) for r in rows} == {s: round(t, 6) for s, t in expected.items()}


def test_boilerplate_equals_a_plain_count(spark):
    """Made up for the test: sites with menus, copied pages, blank lines and Windows line ends."""
    pick = random.Random(8)
    rows = []
    for i in range(240):
        lines = [pick.choice(["menu", "menu ", "imprint", "", "\r"]) for _ in range(3)] + [f"line {pick.randrange(900)}" for _ in range(4)]
        rows.append((i, ("\r\n" if i % 3 else "\n").join(lines), pick.choice(["a", "b", None])))
    rows += [(1000 + i, "only here\n\nand copied", "small") for i in range(2)] + [(1100 + i, f"menu\r\n\r\npage {i}", "small") for i in range(28)]
    pages = defaultdict(set)
    for _, text, site in rows:
        pages[site].add(text)
    blank = " \t\x0b\x0c\r"
    counts = Counter((site, line) for site, texts in pages.items() for text in texts for line in {part.strip(blank) for part in text.split("\n")} if line)
    cut = {(site, line) for (site, line), n in counts.items() if n >= 2 and n > 0.05 * len(pages[site])}
    expected = {i: "\n".join(part for part in text.split("\n") if (site, part.strip(blank)) not in cut) for i, text, site in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").selectExpr("*", "1 as lines_dropped", "2 as kept", "3 as own_text")
    got = drop_boilerplate(docs, site_column="site").collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected and {(r["kept"], r["own_text"]) for r in got} == {(2, 3)}
    assert expected[1000] == "only here\n\nand copied" and expected[1100] == "\r\npage 0"


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"menu\nown line {i}", "a") for i in range(20)] + [(100 + i, "menu\nx" if i == 0 else f"line {i}", "b") for i in range(40)] + [(200, None, None)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[3] == "own line 3" and got[100] == "menu\nx" and got[200] is None and len(got) == 61


def test_boilerplate_goes_from_sites_of_every_size(spark):
    rows = [(100 * pages + i, f"menu\nown line {i}" if i < 4 else f"own line {i}", f"site of {pages}") for pages in (2, 9, 60, 100) for i in range(pages)]
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: text if i >= 10000 else text.removeprefix("menu\n") for i, text, _ in rows}


def test_longest_rule_wins_and_odd_urls_get_a_verdict(spark):
    urls = [(1, "http://A.example.NET/en/1?x"), (2, "https://b.net/x"), (3, None), (4, "no scheme"), (5, "http://c.org/fr/2"), (6, "http://d.com#x/"), (6, "http://d.com#x/")]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = [tuple(r) for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()]
    assert {(1, "a.example.net", "/en/1", "example.net/en/", "allow"), (2, "b.net", "/x", "net/", "block"), (5, "c.org", "/fr/2", "org/fr/", "allow")} <= set(got)
    assert len(got) == 7 and {r[4] for r in got} <= {"allow", "block"} and (3, "", "") in {r[:3] for r in got}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_odd_and_empty_tables(odd_docs, no_docs):
    items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for docs in (odd_docs, no_docs):
        rows = docs.count()
        assert similar_documents(docs).count() == rows
        assert identify_languages(docs, train_language_model(docs)).count() == rows
        assert score_quality(docs, train_quality_model(docs, labels)).count() >= rows
        assert judge_quality(docs, language_references(docs)).count() == rows
        assert mix_sources(docs, [5, 2, 1]).count() == rows
        assert drop_boilerplate(docs).count() == rows
        assert pseudonymise(docs, "key").count() == rows
        assert repeated_passages(docs).count() == 0
        assert find_contamination(docs, items).count() == (4 if rows else 0)
