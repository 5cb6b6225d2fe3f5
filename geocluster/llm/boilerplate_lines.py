"""Dropping boilerplate lines: those that recur on a large share of a site's pages.

A line counts once per page, and pages of a site with equal texts count as one,
so a text that was copied is no boilerplate of itself. The count is divided by
the number of pages of the site, so a line common on one site stays where it is
rare. Counting is pre-aggregated in each task and by line, so a large site is
spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocluster.operators.components import sent_if_small, store


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\x0b\x0c\r")))


def _counted_pages(docs: DataFrame, text_column: str, site_column: str) -> DataFrame:
    """(site, text, weight) of every page; the weights of equal pages of a site add up to 1."""
    pages = docs.select(F.col(site_column).alias("site"), F.col(text_column).alias("text"))
    pages = pages.withColumn("page", F.xxhash64(F.col("site").isNull(), "site", F.col("text").isNull(), "text"))
    copies = store(pages.groupBy("page").agg(F.count("*").alias("copies")).where("copies > 1"), "copied_pages")
    pages = pages.join(sent_if_small(copies), "page", "left")
    return pages.select("site", "text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))


def boilerplate_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source", ratio: float = 0.05, least_pages: int = 2) -> DataFrame:
    """(site, line, pages, share): lines on more than ``ratio`` of their site's pages, and on ``least_pages`` or more.

    The share decides for sites of every size. The least number of pages only
    spares lines that don't recur, which have a large share of a small site.

    ``line`` is a 64-bit hash of the line without surrounding white space. Blank
    lines don't count. Null sites form one site; a null text has no lines.
    """
    pages = _counted_pages(docs, text_column, site_column)
    number = F.round(F.sum("weight")).cast("long")
    totals = pages.groupBy("site").agg(number.alias("site_pages")).withColumnRenamed("site", "of")
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    counts = pages.select("site", "weight", F.explode(lines).alias("line")).where(F.col("line") != _line_hash(F.lit("")))
    counts = counts.groupBy("site", "line").agg(number.alias("pages")).where(F.col("pages") >= least_pages)
    counts = counts.join(totals, F.col("site").eqNullSafe(F.col("of"))).withColumn("share", F.col("pages") / F.col("site_pages"))
    return counts.where(F.col("share") > ratio).select("site", "line", "pages", "share")


def drop_boilerplate(docs: DataFrame, text_column: str = "text", site_column: str = "source", ratio: float = 0.05, least_pages: int = 2) -> DataFrame:
    """``docs`` with boilerplate lines cut from their texts, and ``lines_dropped``, how many went from each.

    Rows, their other columns and the order of the remaining lines stay as they
    are; a column ``lines_dropped`` is replaced. A text may end up empty; a null
    text stays null with 0 dropped.
    """
    found = boilerplate_lines(docs, text_column, site_column, ratio, least_pages)
    found = store(found.groupBy("site").agg(F.collect_set("line").alias("dropped")), "boilerplate")
    names = [c for c in docs.columns if c != "lines_dropped"]
    own = docs.select(*[F.col(c).alias(f"own_{c}") for c in names])
    text, lines = F.col(f"own_{text_column}"), F.split(f"own_{text_column}", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", _line_hash(line)))
    joined = own.join(found, F.col(f"own_{site_column}").eqNullSafe(F.col("site")), "left").withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
    joined = joined.withColumn("n_dropped", F.when(text.isNull(), 0).otherwise(F.coalesce(F.size(lines) - F.size("kept"), F.lit(0))))
    cut = F.when(F.col("n_dropped") > 0, F.array_join("kept", "\n")).otherwise(text)
    columns = [(cut if c == text_column else F.col(f"own_{c}")).alias(c) for c in names]
    return joined.select(*columns, F.col("n_dropped").alias("lines_dropped"))
