"""The five dashboard analyses over the marts, and their trends by year.

Each analysis returns the number of mart rows of a group (``n_rows``, repeats
included, so it counts implementations or listings) and the number of
distinct titles or dataset names (``n_papers`` / ``n_datasets``; papers that
share a title count once). Spark plans a distinct count as two aggregations,
first by (group, title) and then by group, so a group holding a large share
of the rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.marts import (
    MART_CTE_SQL,
    datasets_languages,
    datasets_tasks,
    papers_framework_counts,
    papers_proceedings,
    papers_tasks,
)


def count_rows_and_distinct(mart: DataFrame, group: str | list[str], distinct_col: str,
                            distinct_alias: str, weight: str | None = None) -> DataFrame:
    """Group a mart: row count (or the sum of ``weight``) and a distinct count."""
    groups = [group] if isinstance(group, str) else list(group)
    n_rows = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return mart.groupBy(*groups).agg(n_rows.alias("n_rows"),
                                     F.count_distinct(distinct_col).alias(distinct_alias))


def papers_per_task(papers: DataFrame, as_of: dt.date) -> DataFrame:
    return count_rows_and_distinct(papers_tasks(papers, as_of), "task", "title", "n_papers")


def datasets_per_task(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    return count_rows_and_distinct(datasets_tasks(datasets, as_of), "task", "dataset_name",
                                   "n_datasets")


def papers_per_framework(papers: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Implementations and distinct titles per framework.

    Works on the folded mart (one row per paper, framework and flag with a
    link count), so the hot papers and repositories never expand.
    """
    counted = papers_framework_counts(papers, links, as_of)
    return count_rows_and_distinct(counted, "framework", "title", "n_papers", weight="n")


def papers_per_proceeding(papers: DataFrame, as_of: dt.date) -> DataFrame:
    return count_rows_and_distinct(papers_proceedings(papers, as_of), "proceeding", "title",
                                   "n_papers")


def datasets_per_language(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    return count_rows_and_distinct(datasets_languages(datasets, as_of), "language",
                                   "dataset_name", "n_datasets")


def tasks_by_year(papers: DataFrame, as_of: dt.date) -> DataFrame:
    mart = papers_tasks(papers, as_of).withColumn("year", F.year("date"))
    return count_rows_and_distinct(mart, ["year", "task"], "title", "n_papers")


def frameworks_by_year(papers: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    counted = papers_framework_counts(papers, links, as_of).withColumn("year", F.year("date"))
    return counted.groupBy("year", "framework").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_distinct("title").alias("n_papers"),
        F.sum(F.when(F.col("is_official"), F.col("n")).otherwise(0)).cast("bigint")
        .alias("n_official"))


def venue_year_counts(papers: DataFrame, as_of: dt.date) -> DataFrame:
    mart = papers_proceedings(papers, as_of).withColumn("year", F.year("date"))
    return count_rows_and_distinct(mart, ["proceeding", "year"], "title", "n_papers") \
        .select("proceeding", "year", "n_rows", "n_papers")


def official_rate_per_framework(papers: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    counted = papers_framework_counts(papers, links, as_of)
    n_official = F.sum(F.when(F.col("is_official"), F.col("n")).otherwise(0)).cast("bigint")
    n_known = F.sum(F.when(F.col("is_official").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
    return (counted.groupBy("framework")
            .agg(F.sum("n").cast("bigint").alias("n_rows"), n_official.alias("n_official"),
                 n_known.alias("n_known"))
            .withColumn("official_share",
                        F.when(F.col("n_known") > 0,
                               F.col("n_official").cast("double") / F.col("n_known"))))


def tasks_papers_vs_datasets(papers: DataFrame, datasets: DataFrame, as_of: dt.date) -> DataFrame:
    """Per task, distinct titles and distinct dataset names addressing it (0 when absent)."""
    p = papers_per_task(papers, as_of).select("task", "n_papers")
    d = datasets_per_task(datasets, as_of).select("task", "n_datasets")
    return (p.join(d, "task", "full_outer")
            .select("task", F.coalesce("n_papers", F.lit(0)).cast("bigint").alias("n_papers"),
                    F.coalesce("n_datasets", F.lit(0)).cast("bigint").alias("n_datasets")))


def new_tasks_per_year(papers: DataFrame, as_of: dt.date) -> DataFrame:
    """First date each task appears in the dated paper record, and titles on that date.

    Distinct titles are counted per (task, date) first; the earliest date's
    count is then picked per task with ``min_by``. Both steps are plain
    aggregations, so no task's rows ever meet in one join or window.
    """
    per_day = (papers_tasks(papers, as_of)
               .groupBy("task", "date").agg(F.count_distinct("title").alias("n")))
    return (per_day.groupBy("task")
            .agg(F.min("date").alias("first_date"), F.min_by("n", "date").alias("n_first"))
            .select("task", "first_date", F.year("first_date").alias("first_year"),
                    F.col("n_first").cast("bigint").alias("n_first")))


ANALYSES = ("papers_per_task", "datasets_per_task", "papers_per_framework",
            "papers_per_proceeding", "datasets_per_language")


# DuckDB oracles of the analyses, each over its mart's rows.
def _over_mart(mart: str, select: str) -> str:
    return f"WITH m AS ({MART_CTE_SQL[mart]}) {select}"


PAPERS_PER_TASK_SQL = _over_mart(
    "papers_tasks", "SELECT task, count(*) AS n_rows, count(DISTINCT title) AS n_papers "
    "FROM m GROUP BY task")
DATASETS_PER_TASK_SQL = _over_mart(
    "datasets_tasks", "SELECT task, count(*) AS n_rows, count(DISTINCT dataset_name) AS n_datasets "
    "FROM m GROUP BY task")
PAPERS_PER_FRAMEWORK_SQL = _over_mart(
    "papers_framework", "SELECT framework, count(*) AS n_rows, count(DISTINCT title) AS n_papers "
    "FROM m GROUP BY framework")
PAPERS_PER_PROCEEDING_SQL = _over_mart(
    "papers_proceedings", "SELECT proceeding, count(*) AS n_rows, "
    "count(DISTINCT title) AS n_papers FROM m GROUP BY proceeding")
DATASETS_PER_LANGUAGE_SQL = _over_mart(
    "datasets_languages", "SELECT language, count(*) AS n_rows, "
    "count(DISTINCT dataset_name) AS n_datasets FROM m GROUP BY language")
TASKS_BY_YEAR_SQL = _over_mart(
    "papers_tasks", "SELECT CAST(year(date) AS INTEGER) AS year, task, count(*) AS n_rows, "
    "count(DISTINCT title) AS n_papers FROM m GROUP BY ALL")
FRAMEWORKS_BY_YEAR_SQL = _over_mart(
    "papers_framework", "SELECT CAST(year(date) AS INTEGER) AS year, framework, count(*) AS n_rows, "
    "count(DISTINCT title) AS n_papers, count(*) FILTER (WHERE is_official) AS n_official "
    "FROM m GROUP BY ALL")
VENUE_YEAR_COUNTS_SQL = _over_mart(
    "papers_proceedings", "SELECT proceeding, CAST(year(date) AS INTEGER) AS year, "
    "count(*) AS n_rows, count(DISTINCT title) AS n_papers FROM m GROUP BY ALL")
OFFICIAL_RATE_PER_FRAMEWORK_SQL = _over_mart(
    "papers_framework", "SELECT framework, count(*) AS n_rows, "
    "count(*) FILTER (WHERE is_official) AS n_official, count(is_official) AS n_known, "
    "CASE WHEN count(is_official) > 0 THEN (count(*) FILTER (WHERE is_official))::DOUBLE "
    "/ count(is_official) END AS official_share FROM m GROUP BY framework")
TASKS_PAPERS_VS_DATASETS_SQL = (
    f"WITH pt AS ({PAPERS_PER_TASK_SQL}), dt AS ({DATASETS_PER_TASK_SQL}) "
    "SELECT coalesce(pt.task, dt.task) AS task, coalesce(pt.n_papers, 0) AS n_papers, "
    "coalesce(dt.n_datasets, 0) AS n_datasets FROM pt FULL OUTER JOIN dt ON pt.task = dt.task")
NEW_TASKS_PER_YEAR_SQL = _over_mart(
    "papers_tasks", "SELECT task, min(date) AS first_date, CAST(year(min(date)) AS INTEGER) AS "
    "first_year, count(DISTINCT title) FILTER (WHERE date = (SELECT min(date) FROM m m2 "
    "WHERE m2.task = m.task)) AS n_first FROM m GROUP BY task")
