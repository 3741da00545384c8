"""The five warehouse marts and their undated drafts.

Each mart keeps rows dated strictly before the run's cut-off ``as_of`` and
drops undated rows. Repeated input rows give repeated mart rows: the marts
are bags, and the dashboard counts rely on that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions import strip_venue_suffix
from paperlake.operators.curate import CURATED_DATASETS_SQL, CURATED_PAPERS_SQL, venue_sql


def cutoff_literal(as_of: dt.date) -> Column:
    """The cut-off as a ``timestamp_ntz`` literal, independent of the session zone."""
    return F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_past_dates(df: DataFrame, as_of: dt.date, date_col: str = "date") -> DataFrame:
    """Keep rows dated strictly before ``as_of``; undated rows drop."""
    return df.where(F.col(date_col) < cutoff_literal(as_of))


def filter_known_framework(links: DataFrame) -> DataFrame:
    """Drop links whose framework is null or exactly 'none' ('None' and '' stay)."""
    return links.where(F.col("framework") != "none")


def dated_datasets(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    """Curated datasets renamed for the marts and cut at ``as_of``."""
    renamed = datasets.withColumnsRenamed({"introduced_date": "date", "name": "dataset_name"})
    return filter_past_dates(renamed, as_of)


def framework_link_counts(links: DataFrame) -> DataFrame:
    """Links with a known framework, folded to one row per (paper, framework, flag).

    A famous paper can hold thousands of links. Folding them before the join
    (with a map-side partial aggregation) keeps the join input per paper small,
    so a hot key cannot overload one join task. ``n`` is the number of links
    folded into the row.
    """
    return (filter_known_framework(links)
            .where(F.col("paper_url").isNotNull())
            .groupBy("paper_url", "framework", "is_official")
            .agg(F.count(F.lit(1)).alias("n")))


def papers_framework_counts(papers: DataFrame, links: DataFrame,
                            as_of: dt.date | None) -> DataFrame:
    """(title, date, framework, is_official, n): the mart with repeated rows as a count.

    ``as_of=None`` keeps every paper row, dated or not (the draft mart).
    """
    kept = papers.select("paper_url", "title", "date")
    if as_of is not None:
        kept = filter_past_dates(kept, as_of)
    return (kept.join(framework_link_counts(links), "paper_url", "inner")
            .select("title", "date", "framework", "is_official", "n"))


def expand_counts(counted: DataFrame, count_col: str = "n") -> DataFrame:
    """Turn a row with count ``n`` back into ``n`` identical rows (a narrow step)."""
    cols = [c for c in counted.columns if c != count_col]
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col))))
            .select(*cols))


def papers_framework(papers: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dated paper row and code link with a known framework.

    Every link gives a row of its own, so links meet the papers in one shuffle, whose measured
    size lets adaptive execution split a famous paper's links.
    """
    known = filter_known_framework(links).select("paper_url", "framework", "is_official")
    return (filter_past_dates(papers.select("paper_url", "title", "date"), as_of)
            .join(known, "paper_url").select("title", "date", "framework", "is_official"))


def datasets_languages(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dated dataset row and language."""
    return (dated_datasets(datasets, as_of)
            .select("dataset_name", "date", F.explode("languages").alias("language")))


def papers_proceedings(papers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dated paper with a venue, its year and month suffix removed."""
    return (filter_past_dates(papers, as_of)
            .where(F.col("proceeding").isNotNull())
            .select("title", strip_venue_suffix("proceeding").alias("proceeding"), "date"))


def papers_tasks(papers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dated paper row and normalised task."""
    return (filter_past_dates(papers, as_of)
            .select("title", "date", F.explode("tasks").alias("task")))


def datasets_tasks(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per dated dataset row and normalised task."""
    return (dated_datasets(datasets, as_of)
            .select("dataset_name", "date", F.explode("tasks").alias("task")))


def build_marts(papers: DataFrame, links: DataFrame, datasets: DataFrame,
                as_of: dt.date) -> dict[str, DataFrame]:
    """All five marts for one cut-off, in write order."""
    return {
        "papers_framework": papers_framework(papers, links, as_of),
        "datasets_languages": datasets_languages(datasets, as_of),
        "papers_proceedings": papers_proceedings(papers, as_of),
        "papers_tasks": papers_tasks(papers, as_of),
        "datasets_tasks": datasets_tasks(datasets, as_of),
    }


def exploratory_marts(papers: DataFrame, links: DataFrame, datasets: DataFrame) -> DataFrame:
    """Drafts of the five marts with no date filter, as one table tagged by mart.

    Columns: mart, name (title or dataset name; null for the task draft),
    date, value (framework, language, venue or task), is_official.
    """
    null_str = F.lit(None).cast("string")
    null_bool = F.lit(None).cast("boolean")
    framework = (expand_counts(papers_framework_counts(papers, links, None))
                 .select(F.lit("papers_framework").alias("mart"), F.col("title").alias("name"),
                         "date", F.col("framework").alias("value"), "is_official"))
    languages = datasets.select(F.lit("datasets_languages").alias("mart"), F.col("name"),
                                F.col("introduced_date").alias("date"),
                                F.explode("languages").alias("value"), null_bool.alias("is_official"))
    proceedings = (papers.where(F.col("proceeding").isNotNull())
                   .select(F.lit("papers_proceedings").alias("mart"), F.col("title").alias("name"),
                           "date", strip_venue_suffix("proceeding").alias("value"),
                           null_bool.alias("is_official")))
    tasks = papers.select(F.lit("papers_tasks").alias("mart"), null_str.alias("name"), "date",
                          F.explode("tasks").alias("value"), null_bool.alias("is_official"))
    dtasks = datasets.select(F.lit("datasets_tasks").alias("mart"), F.col("name"),
                             F.col("introduced_date").alias("date"),
                             F.explode("tasks").alias("value"), null_bool.alias("is_official"))
    return framework.unionByName(languages).unionByName(proceedings).unionByName(tasks) \
        .unionByName(dtasks)



# DuckDB oracles of the marts over the raw tables, cut at 2023-01-01.
CUTOFF_SQL = "TIMESTAMP '2023-01-01 00:00:00'"
CATALOGUE_SQL = (f"WITH p AS ({CURATED_PAPERS_SQL}), d AS ({CURATED_DATASETS_SQL}), "
                 "l AS (SELECT * FROM links_between_papers_and_code) ")

PAPERS_FRAMEWORK_SQL = CATALOGUE_SQL + (
    "SELECT p.title, p.date, l.framework, l.is_official FROM p JOIN l ON p.paper_url = l.paper_url "
    f"WHERE p.date < {CUTOFF_SQL} AND l.framework <> 'none'")
DATASETS_LANGUAGES_SQL = CATALOGUE_SQL + (
    "SELECT name AS dataset_name, introduced_date AS date, unnest(languages) AS language FROM d "
    f"WHERE introduced_date < {CUTOFF_SQL}")
PAPERS_PROCEEDINGS_SQL = CATALOGUE_SQL + (
    f"SELECT title, {venue_sql('proceeding')} AS proceeding, date FROM p "
    f"WHERE date < {CUTOFF_SQL} AND proceeding IS NOT NULL")
PAPERS_TASKS_SQL = CATALOGUE_SQL + (
    f"SELECT title, date, unnest(tasks) AS task FROM p WHERE date < {CUTOFF_SQL}")
DATASETS_TASKS_SQL = CATALOGUE_SQL + (
    "SELECT name AS dataset_name, introduced_date AS date, unnest(tasks) AS task FROM d "
    f"WHERE introduced_date < {CUTOFF_SQL}")
EXPLORATORY_MARTS_SQL = CATALOGUE_SQL + (
    "SELECT 'papers_framework' AS mart, p.title AS name, p.date, l.framework AS value, "
    "l.is_official FROM p JOIN l ON p.paper_url = l.paper_url WHERE l.framework <> 'none' "
    "UNION ALL SELECT 'datasets_languages', name, introduced_date, unnest(languages), NULL FROM d "
    f"UNION ALL SELECT 'papers_proceedings', title, date, {venue_sql('proceeding')}, NULL FROM p "
    "WHERE proceeding IS NOT NULL "
    "UNION ALL SELECT 'papers_tasks', NULL, date, unnest(tasks), NULL FROM p "
    "UNION ALL SELECT 'datasets_tasks', name, introduced_date, unnest(tasks), NULL FROM d")

# Each mart's rows as a CTE named ``m``, for the analyses' oracles.
MART_CTE_SQL = {
    "papers_framework": PAPERS_FRAMEWORK_SQL,
    "datasets_languages": DATASETS_LANGUAGES_SQL,
    "papers_proceedings": PAPERS_PROCEEDINGS_SQL,
    "papers_tasks": PAPERS_TASKS_SQL,
    "datasets_tasks": DATASETS_TASKS_SQL,
}
