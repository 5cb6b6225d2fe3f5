"""SimHash, manifest and fill-in-the-middle against plain Python versions of the same results."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from geocluster.llm.fill_in_middle import fill_in_middle, restore_texts
from geocluster.llm.manifest import build_manifest, extract_proofs, folded_root, leaf_digest, proof_digest
from geocluster.llm.simhash import simhash_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(n=260, seed=3):
    """Made up for the tests: random texts with near copies, odd characters, nulls, sentinels and a very long text."""
    pick = random.Random(seed)
    words = ["Ab", "cd", "né", "x1", "日本", "👍🏽", "é", "--", "the", "END", "q\tr", "s\n"]
    texts = [" ".join(pick.choice(words) + str(pick.randrange(90)) for _ in range(pick.choice([0, 1, 3, 4, 80, 200]))) for _ in range(n)]
    for i in range(0, n, 4):
        copy = texts[i // 8].split(" ")
        copy[pick.randrange(len(copy))] = "changed"
        texts[i] = " ".join(copy)
    texts[5], texts[6], texts[7] = None, "a <S> b", "Long text, " * 60_000
    sources = [None, "b", "é", "a", "Z", "=", ""]
    return [(i, t, pick.choice(["en", None]), sources[min(i % 11, 6)], pick.choice([3, None]), 0) for i, t in enumerate(texts)]


def test_simhash_components_equal_brute_force(spark):
    rows = documents()
    prints = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < component[a]
            component[a] = min(least, component[a])
    docs = spark.createDataFrame(rows, SCHEMA)
    for largest in (1 << 16, 9):
        got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_duplicates(docs, largest=largest).collect()}
        assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert 20 < len(set(component.values())) < len(rows) - 20


@pytest.mark.parametrize("n", [1, 17, 260])
def test_manifest_equals_plain_tree(spark, n):
    rows = documents()[:n]

    def encode(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def tree(nodes):
        """The root, and the siblings of each node on its way up."""
        siblings, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
            for leaf, place in enumerate(at):
                siblings[leaf] += [d for k, d in enumerate(runs[place // 16]) if k != place % 16]
                at[leaf] = place // 16
            nodes = [sha("".join(run)) for run in runs]
        return nodes[0], siblings

    by_source = defaultdict(list)
    for i, text, lang, source, n_chars, _ in rows:
        by_source[source].append((i, sha("".join(map(encode, (i, source, lang, n_chars, text))))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in by_source[s]]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    expected = {}
    for s, above in zip(names, upper):
        for (i, leaf), own in zip(by_source[s], trees[s][1]):
            expected[i] = (leaf, trees[s][0], root, sha("".join(own + above)), i % 3 > 0)

    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "source", leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf"))
    proofs = extract_proofs(build_manifest(leaves.withColumn("wrong", F.col("doc_id") % 3 == 0)))
    claimed = F.when(F.col("wrong"), F.sha2(F.lit("another row"), 256)).otherwise(F.col("leaf"))
    checked = folded_root(claimed, F.col("proof")) == F.col("root")
    got = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), checked).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == n


def test_manifest_over_several_stored_levels(spark):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 9 > 0, "big").otherwise("small").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proofs = extract_proofs(build_manifest(rows)).withColumn("right", folded_root(F.col("leaf"), F.col("proof")) == F.col("root"))
    by_source = {r["source"]: (r["n"], r["steps"], r["right"]) for r in proofs.groupBy("source").agg(F.count("*").alias("n"), F.max(F.size("proof")).alias("steps"), F.min("right").alias("right")).collect()}
    assert by_source == {"big": (8000, 5, True), "small": (1000, 4, True)}


def test_fill_in_middle_equals_plain_version(spark):
    expected = {}
    rows = documents()
    for i, text, *_ in rows:
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        drawn = sha(f"1:{i}")
        one, two, kept, order = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
        if not text or kept % 100 >= 90 or re.search("<[PSM]>", text):
            expected[i] = (len(tokens), "plain", None, None, text, text)
        elif order % 100 < 20:
            expected[i] = (len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text)
        else:
            expected[i] = (len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text)
    got = restore_texts(fill_in_middle(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) for r in got} == expected
    assert all(r["output_sha256"] == sha(r["output"]) and r["restored_sha256"] == sha(r["restored"]) for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    """Repeated rows are returned as often as they occur; a null text counts as empty."""
    for docs, n in ((odd_docs, odd_docs.count()), (no_docs, 0)):
        found = simhash_duplicates(docs).collect()
        assert len(found) == n and all(r["fingerprint"] == "0" * 16 and r["component_id"] == 2 for r in found if r["doc_id"] in (2, 3, 4))
        assert restore_texts(fill_in_middle(docs)).where("coalesce(restored, '') <> '' or doc_id in (2, 3)").count() == (n and n)
        leaves = docs.select("doc_id", "source", "score", leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
        proofs = extract_proofs(build_manifest(leaves)).where(folded_root(F.col("leaf"), F.col("proof")) == F.col("root"))
        assert proofs.count() == n and "score" in proofs.columns


def test_zero_codes_do_not_overflow():
    from geocluster.llm.simhash import near_components

    codes = np.array([0, 1, 2**64 - 1], np.uint64)
    assert near_components(codes, 0, 4, 0).tolist() == [0, 0, 2]


def test_large_groups_of_near_fingerprints_are_split(spark):
    """Made up for the test: 1,500 fingerprints around one, and 500 random ones."""
    from geocluster.llm.simhash import near_fingerprints

    pick = random.Random(5)
    codes = {pick.getrandbits(64) for _ in range(500)}
    for _ in range(1500):
        code = 0x0123456789ABCDEF
        for _ in range(pick.randrange(1, 7)):
            code ^= 1 << pick.randrange(64)
        codes.add(code)
    codes = np.array(sorted(codes), np.uint64)
    component = np.arange(len(codes))
    while True:
        least = np.array([component[np.bitwise_count(codes ^ code) <= 4].min() for code in codes])
        if (least == component).all():
            break
        component = least
    prints = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes.view(np.int64))], "print long, first long")
    links = [(r["a"], r["b"]) for r in near_fingerprints(prints, largest=100).collect()]
    found = {i: i for i in range(len(codes))}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != found[b]
            found[a] = found[b] = least
    assert list(found.values()) == component.tolist()
    assert 500 < len(set(component.tolist())) < 1900
