"""Judging URLs: hand-kept rules first, then boosted trees over the look of the URL.

A rule is a host and the start of a path, such as ``example.net/en/``. It fits
the host and all its subdomains. URLs that no rule fits are judged by
gradient-boosted trees that learned from labelled URLs: length, depth, share of
digits, entropy of the characters, number of parameters, and how often other
URLs of the same suffix were bad. Labels come from pages already fetched: a URL
is bad when its page has too little text or mostly repeats itself. Everything is
built-in functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.llm.sampling import bounded_sample
from geocluster.operators.components import sent_if_small, store

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_parts", "hyphens", "suffix_bad"]


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (rule, verdict) that fits columns ``host`` and ``path``, or null.

    ``rules`` maps ``host/start-of-path`` to a verdict. It is a short list kept by hand.
    """
    found = []
    for rule, verdict in sorted(rules.items(), key=lambda r: (-len(r[0]), r[0])):
        host, _, start = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{start}"))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path and more) with the numeric features and the host's last two parts as ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / length).alias("digit_share"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_parts"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )


def page_words(html: Column) -> Column:
    """The words of a page's text, without scripts, styles, comments, menus and footers."""
    unread = r"(?is)<(script|style|nav|header|footer|aside)\b[^>]*+>.*?</\1\s*+>|<!--.*?-->|<[^>]*+>"
    return F.regexp_extract_all(F.regexp_replace(html, unread, " "), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def label_by_text(pages: DataFrame, html_column: str = "html", shortest: int = 50) -> DataFrame:
    """``pages`` with ``bad``: whether a page has fewer than ``shortest`` words, or over half of its three-word runs repeat others.

    Pages without HTML were not fetched and are left out.
    """

    def judged(words: Column) -> Column:
        runs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
        distinct = F.size(F.array_distinct(F.slice(runs, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))))
        return (F.size(words) < shortest) | (2 * distinct < F.size(words) - 2)

    # The words go through a one-element array, so that they are found once and not again for every run.
    bad = F.get(F.transform(F.array(page_words(F.col(html_column))), judged), F.lit(0))
    return pages.where(F.col(html_column).isNotNull()).withColumn("bad", bad)


def _suffix_shares(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``labelled`` with the share of bad URLs of its suffix in the other folds; then (of, suffix_bad) over all of them."""
    counts = labelled.groupBy("suffix", "fold").agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
    share = lambda bad, n: ((bad + 1) / (n + 2)).alias("suffix_bad")
    whole = counts.groupBy("suffix").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"))
    others = counts.join(whole, "suffix").select("suffix", "fold", share(F.col("all_bad") - F.col("bad"), F.col("all_n") - F.col("n")))
    return labelled.join(others, ["suffix", "fold"]), whole.select(F.col("suffix").alias("of"), share(F.col("all_bad"), F.col("all_n")))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_column: str = "page_id", url_column: str = "url", sample: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """The id, host, path, rule and verdict (``allow`` or ``block``) of each URL.

    The trees learn from ``labelled`` (url, bad): all of its rows, or about
    ``sample`` chosen by a hash of the URL. Without rows of both kinds there is
    nothing to learn, and URLs that no rule fits are allowed. Null URLs and those
    without ``://`` have empty hosts and paths, fit no rule, and are judged by
    the trees like others. Repeated rows stay, other columns are ignored.
    """

    def described(urls: DataFrame) -> DataFrame:
        return lexical_features(urls.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))

    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    urls = described(urls).withColumn("found", matching_rule(rules))
    rule, verdict = F.col("found.rule").alias("rule"), F.col("found.verdict")
    columns = [F.col("id").alias(id_column), "host", "path", rule]
    if labelled is not None:
        labelled = labelled.select("url", F.col("bad").cast("double").alias("label")).where("url is not null and label is not null")
        labelled = store(described(labelled).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(5))), "labelled_urls")
    if labelled is None or labelled.select("label").distinct().count() < 2:
        return urls.select(*columns, F.coalesce(verdict, F.lit("allow")).alias("verdict"))

    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known, suffixes = _suffix_shares(bounded_sample(labelled, "url", sample))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(vector.transform(known))
    judged = urls.join(sent_if_small(store(suffixes, "suffixes")), F.col("suffix") == F.col("of"), "left")
    judged = model.transform(vector.transform(judged.withColumn("suffix_bad", F.coalesce("suffix_bad", F.lit(0.5)))))
    return judged.select(*columns, F.coalesce(verdict, F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
