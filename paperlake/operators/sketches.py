"""One-pass estimates: distinct counts with HLL sketches and count quantiles.

Sketches are built per partition and merged, so a group holding a third of
all rows costs one small sketch per partition instead of a shuffle of its
distinct values. ``hll_sketch_agg`` uses Apache DataSketches; with
``lg_config_k = 16`` its relative standard error is about 0.4%, and small
sets are counted exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.marts import filter_past_dates, papers_framework_counts

DEFAULT_LG_CONFIG_K = 16
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_distinct(c: str, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> F.Column:
    """Estimated distinct non-null values of a column, as a double (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)),
                      F.lit(0)).cast("double")


def approx_authors_per_task(papers: DataFrame, as_of: dt.date,
                            lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct non-blank authors per task over dated rows (0 when none)."""
    rows = (filter_past_dates(papers.select("tasks", "authors", "date"), as_of)
            .select(F.explode("tasks").alias("task"),
                    F.filter("authors", lambda a: a != "").alias("authors"))
            .select("task", F.explode_outer("authors").alias("author")))
    return rows.groupBy("task").agg(approx_distinct("author", lg_config_k).alias("n_authors"))


def approx_papers_per_framework(papers: DataFrame, links: DataFrame, as_of: dt.date,
                                lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """Exact implementations and estimated distinct titles per framework."""
    counted = papers_framework_counts(papers, links, as_of)
    return counted.groupBy("framework").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                            approx_distinct("title", lg_config_k).alias("n_papers"))


def approx_links_per_paper_quantiles(links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of links per paper URL; the largest value is exact.

    The counts per paper come from an ordinary aggregation; their quantiles
    from Spark's Greenwald-Khanna summary, whose rank error is 1/accuracy.
    """
    per_paper = (links.where(F.col("paper_url").isNotNull()).groupBy("paper_url")
                 .agg(F.count(F.lit(1)).alias("c")))
    qs = [q for q in QUANTILES if q < 1.0]
    summary = per_paper.agg(F.percentile_approx("c", qs, accuracy).alias("values"),
                            F.max("c").alias("top"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                         F.concat(F.col("values"), F.array(F.col("top"))).alias("value"))
    return (summary.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").cast("double").alias("q"),
                    F.col("p.value").cast("double").alias("value")))
