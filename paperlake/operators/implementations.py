"""Reports on code implementations: links per paper, hot repositories, coverage.

Links are skewed: one repository holds about a tenth of all rows and a few
famous papers hold thousands of links. Every job here aggregates links per
key before any join, so joins see at most one row per key from the links.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.operators.marts import (
    CATALOGUE_SQL,
    CUTOFF_SQL,
    filter_past_dates,
    framework_link_counts,
)


def implementations_per_paper(links: DataFrame) -> DataFrame:
    """Per linked paper URL: links, distinct repositories, official links, frameworks."""
    return (links.where(F.col("paper_url").isNotNull()).groupBy("paper_url")
            .agg(F.count(F.lit(1)).alias("n_links"),
                 F.count_distinct("repo_url").alias("n_repos"),
                 F.count(F.when(F.col("is_official"), True)).alias("n_official"),
                 F.array_sort(F.collect_set("framework")).alias("frameworks")))


def hot_repositories(links: DataFrame, k: int = 20) -> DataFrame:
    """The k repositories implementing the most distinct papers (ties by URL)."""
    per_repo = (links.groupBy("repo_url")
                .agg(F.count_distinct("paper_url").alias("n_papers"),
                     F.count(F.lit(1)).alias("n_links")))
    order = [F.col("n_papers").desc(), F.col("repo_url").asc()]
    top = per_repo.orderBy(*order).limit(k)
    # The window sees only the k rows the top-k sort kept, so one partition is enough.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "repo_url", "n_papers", "n_links")


def papers_without_code(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct paper URLs of the catalogue that no link points to."""
    linked = links.where(F.col("paper_url").isNotNull()).select("paper_url").distinct()
    return papers.select("paper_url").distinct().join(linked, "paper_url", "left_anti")


def code_coverage_by_year(papers: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Per publication year: dated papers, those with at least one link, and the share.

    A paper is a distinct URL; its year is that of its earliest date.
    """
    per_paper = (filter_past_dates(papers.select("paper_url", "date"), as_of)
                 .groupBy("paper_url").agg(F.min("date").alias("date")))
    linked = (links.where(F.col("paper_url").isNotNull()).select("paper_url").distinct()
              .withColumn("has_code", F.lit(True)))
    joined = per_paper.join(linked, "paper_url", "left")
    return (joined.groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_papers"),
                 F.count(F.col("has_code")).alias("n_with_code"))
            .withColumn("share", F.col("n_with_code").cast("double") / F.col("n_papers")))


def top_frameworks_per_task(papers: DataFrame, links: DataFrame, as_of: dt.date,
                            k: int = 3) -> DataFrame:
    """For each task, the k frameworks with most (paper row, task, link) pairs.

    Both sides are folded before the join: papers to (paper, task) with a row
    count, links to (paper, framework) with a link count. The pair count is the
    product of the two, summed per (task, framework).
    """
    task_rows = (filter_past_dates(papers.select("paper_url", "date", "tasks"), as_of)
                 .select("paper_url", F.explode("tasks").alias("task"))
                 .groupBy("paper_url", "task").agg(F.count(F.lit(1)).alias("m")))
    fw = (framework_link_counts(links).groupBy("paper_url", "framework")
          .agg(F.sum("n").alias("n")))
    per_pair = (task_rows.join(fw, "paper_url")
                .groupBy("task", "framework")
                .agg(F.sum(F.col("m") * F.col("n")).cast("bigint").alias("n_links")))
    return rank_within(per_pair, "task", [F.col("n_links").desc(), F.col("framework").asc()], k) \
        .select("task", "rank", "framework", "n_links")


def rank_within(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """Keep the k first rows of each group in ``order``; ``rank`` starts at 1.

    Spark applies the ``rank <= k`` limit on each map partition before the
    shuffle (a window group limit), so a large group is cut to k rows per
    partition before it moves.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


IMPLEMENTATIONS_PER_PAPER_SQL = (
    "SELECT paper_url, count(*) AS n_links, count(DISTINCT repo_url) AS n_repos, "
    "count(*) FILTER (WHERE is_official) AS n_official, "
    "coalesce(list_sort(list_distinct(list(framework))), []) AS frameworks "
    "FROM links_between_papers_and_code WHERE paper_url IS NOT NULL GROUP BY paper_url")
HOT_REPOSITORIES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n_papers DESC, repo_url) AS INTEGER) AS rank, "
    "repo_url, n_papers, n_links FROM (SELECT repo_url, count(DISTINCT paper_url) AS n_papers, "
    "count(*) AS n_links FROM links_between_papers_and_code GROUP BY repo_url) "
    "ORDER BY n_papers DESC, repo_url LIMIT 20")
PAPERS_WITHOUT_CODE_SQL = (
    "SELECT DISTINCT paper_url FROM papers_with_abstracts p WHERE NOT EXISTS (SELECT 1 FROM "
    "links_between_papers_and_code l WHERE l.paper_url = p.paper_url)")
CODE_COVERAGE_BY_YEAR_SQL = CATALOGUE_SQL + (
    ", pp AS (SELECT paper_url, min(date) AS date FROM p WHERE date < " + CUTOFF_SQL +
    " GROUP BY paper_url) SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_papers, "
    "count(*) FILTER (WHERE paper_url IN (SELECT paper_url FROM l WHERE paper_url IS NOT NULL)) "
    "AS n_with_code, n_with_code::DOUBLE / n_papers AS share FROM pp GROUP BY 1")
TOP_FRAMEWORKS_PER_TASK_SQL = CATALOGUE_SQL + (
    ", pt AS (SELECT paper_url, unnest(tasks) AS task FROM p WHERE date < " + CUTOFF_SQL + "), "
    "c AS (SELECT task, framework, count(*) AS n_links FROM pt JOIN l ON pt.paper_url = l.paper_url "
    "WHERE l.framework <> 'none' GROUP BY ALL) "
    "SELECT task, CAST(rank AS INTEGER) AS rank, framework, n_links FROM (SELECT *, row_number() "
    "OVER (PARTITION BY task ORDER BY n_links DESC, framework) AS rank FROM c) WHERE rank <= 3")
