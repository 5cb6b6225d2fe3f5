"""URLs are judged by what pages with similar URLs held."""

import random

from pyspark.sql import functions as F

from geocluster.llm.url_filter import judge_urls, label_by_text


def test_labels_follow_the_text_of_a_page(spark):
    # Made up for the test.
    text = " ".join(f"w{i}" for i in range(60))
    pages = [(1, f"<html><p>{text}</p></html>"), (2, f"<nav>{text}</nav><p>short</p>"), (3, "<p>buy it now " * 40), (4, f"<script>{text}</script><!-- {text} -->"), (5, None), (6, "")]
    got = {r["page_id"]: r["bad"] for r in label_by_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 6: True}


def test_held_out_urls_are_judged_better_than_by_the_commoner_label(spark):
    """Made up for the test: pages are bad when their URL is long and full of digits, on every suffix, up to some noise."""
    pick = random.Random(9)
    rows = []
    for i in range(3000):
        bad = pick.random() < 0.35
        path = "".join(pick.choice("0123456789") for _ in range(25)) + "?a=1&b=2" if bad else "-".join(pick.choices(["news", "town", "river"], k=3))
        rows.append((i, f"https://site{i % 90}.{pick.choice(['com', 'net', 'org'])}/{path}", bad if pick.random() < 0.97 else not bad))
    urls = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = judge_urls(urls, {"net/": "block"}, urls.where("page_id % 5 <> 0")).where("rule is null and page_id % 5 = 0")
    judged = judged.join(urls, "page_id").withColumn("right", (F.col("verdict") == "block") == F.col("bad"))
    shares = {r["suffix"]: r["right"] for r in judged.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.avg(F.col("right").cast("int")).alias("right")).collect()}
    assert set(shares) == {"com", "org"} and min(shares.values()) > 0.9
