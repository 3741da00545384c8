"""Removing the lines that a site repeats on many of its pages.

A line is boilerplate of its site when more than a given share of the site's documents hold
it: menus, licences, cookie notices. The share is relative, so the same line may be
boilerplate on one site and content on another.

A page that was copied often must not lose its own text. Pages with the same lines count once. Near
copies of a page share most of its lines, so a line picked from each at random, but by the same rule, is
mostly the same one, while pages that only have a menu in common give different ones. If the pages that
hold a line give few different picks, these are counted instead of the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.tables import NOT_SPACE, saved, with_text

# On sites of 500 pages, 98 % of the lines stand on one page and 99.5 % on fewer than five.
MAX_SHARE = 0.01
# A line on fewer different documents than this is never boilerplate, however small its site.
MIN_DOCUMENTS = 5
# Lines picked from each page, and the share of different picks up to which pages are near copies. Pages that
# share 80 % of all their lines pick different ones in about 11 %.
PICKS = 8
MAX_DIFFERENT = 0.15


def boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(site, codes): for each site the hashes of its boilerplate lines.

    A site has at most as many as a document has lines on average, divided by ``max_share``.
    """
    lines = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)), lambda line: F.xxhash64(line)))
    pages = docs.select(F.col(site).alias("site"), lines.alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    frequent = (pages.select("site", F.explode("lines").alias("code"))
                .groupBy("site", "code").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_documents))
    totals = saved(totals, "site-totals").withColumnRenamed("site", "_site")
    frequent = saved(frequent.join(totals, F.col("site").eqNullSafe(F.col("_site")))
                     .where(F.col("n") > max_share * F.col("total")).drop("_site"), "frequent-lines")
    different = different_pages(pages, frequent)
    # One page stands for each group of near copies; it is no evidence that they are different.
    counted = F.when(F.col("different") - 1 <= MAX_DIFFERENT * (F.col("n") - 1), F.col("different")).otherwise(F.col("n"))
    return (frequent.join(different.withColumnsRenamed({"site": "_site", "code": "_code"}),
                          F.col("site").eqNullSafe(F.col("_site")) & (F.col("code") == F.col("_code")))
            .where((counted >= min_documents) & (counted > max_share * F.col("total")))
            .groupBy("site").agg(F.collect_set("code").alias("codes")))


def different_pages(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """(site, code, different): how many different lines the pages with a line give, picking one from each.

    Every pick takes the line with the smallest hash; the number is the mean over ``PICKS`` ways to hash.
    """
    picks = F.transform(F.sequence(F.lit(1), F.lit(PICKS)), lambda way: F.struct(
        way.alias("way"), F.array_min(F.transform("lines", lambda line: F.xxhash64(line, way))).alias("line")))
    codes = saved(frequent.groupBy(F.col("site").alias("_site")).agg(F.collect_set("code").alias("frequent")), "frequent-by-site")
    held = (pages.join(codes, F.col("site").eqNullSafe(F.col("_site")))
            .withColumn("held", F.array_intersect("lines", "frequent")).where(F.size("held") > 0)
            .select("site", "held", F.explode(picks).alias("pick")).select("site", F.explode("held").alias("code"), "pick"))
    return (held.distinct().groupBy("site", "code").agg((F.count(F.lit(1)) / PICKS).alias("different")))


def without_boilerplate(docs: DataFrame, site: str = "source", counted: str | None = "n_dropped_lines") -> DataFrame:
    """Drop each site's boilerplate lines from ``text`` and add their number as ``counted``, if named.

    All rows and other columns stay. Blank lines stay too, and so does a null text. Documents
    without a site count as one site. A column of the added name is replaced.
    """
    common = saved(boilerplate(docs, site), "boilerplate")
    text = F.col("row")["text"]
    lines = F.split(text, "\n")
    # Only texts of a site with boilerplate are taken apart.
    kept = F.when(F.col("codes").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("codes", F.xxhash64(line))))
    cut = (docs.select(F.struct("*").alias("row"))
           .join(common, F.col("row")[site].eqNullSafe(F.col("site")), "left").withColumn("kept", kept)
           .withColumn("n_dropped", F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long")))
    new_text = F.when(F.col("n_dropped") > 0, F.array_join("kept", "\n")).otherwise(text)
    if counted is None:
        return cut.select(*with_text(docs, new_text))
    return cut.select(*with_text(docs.drop(counted), new_text), F.col("n_dropped").alias(counted))


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """Each document's text without its site's boilerplate, and how many lines went."""
    return without_boilerplate(docs.select("doc_id", "source", "text"))
