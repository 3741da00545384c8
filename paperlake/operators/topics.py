"""Authors, tasks, venues and datasets: counts, rankings and co-occurrence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import strip_venue_suffix
from paperlake.operators.implementations import rank_within
from paperlake.operators.marts import (
    CATALOGUE_SQL,
    CUTOFF_SQL,
    dated_datasets,
    filter_past_dates,
)
from paperlake.operators.curate import venue_sql


def papers_per_author(papers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per normalised author ('' excluded): rows, distinct papers, earliest date."""
    rows = (filter_past_dates(papers.select("paper_url", "authors", "date"), as_of)
            .select("paper_url", "date", F.explode("authors").alias("author"))
            .where(F.col("author") != ""))
    return rows.groupBy("author").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_distinct("paper_url").alias("n_papers"),
                                      F.min("date").alias("first_date"))


def top_tasks_per_venue(papers: DataFrame, as_of: dt.date, k: int = 3) -> DataFrame:
    """For each stripped venue (not ''), its k most frequent tasks over dated rows."""
    rows = (filter_past_dates(papers.select("proceeding", "tasks", "date"), as_of)
            .where(F.col("proceeding").isNotNull())
            .select(strip_venue_suffix("proceeding").alias("venue"), F.explode("tasks").alias("task"))
            .where(F.col("venue") != ""))
    counts = rows.groupBy("venue", "task").agg(F.count(F.lit(1)).alias("n_rows"))
    return rank_within(counts, "venue", [F.col("n_rows").desc(), F.col("task").asc()], k) \
        .select("venue", "rank", "task", "n_rows")


def task_pairs(tasks: F.Column) -> F.Column:
    """All unordered pairs (a, b) with a < b of a sorted, distinct task list."""
    n = F.array_size(tasks)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice(tasks, i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at(tasks, i).alias("task_a"),
                                                 b.alias("task_b")))))


def task_cooccurrence(papers: DataFrame) -> DataFrame:
    """Rows holding each unordered pair of different tasks (every row and date).

    Identical task lists are folded first, so each distinct list expands to its
    pairs once, weighted by how many rows carry it.
    """
    lists = (papers.where(F.array_size("tasks") >= 2).groupBy("tasks")
             .agg(F.count(F.lit(1)).alias("n")))
    pairs = lists.select(F.explode(task_pairs(F.col("tasks"))).alias("pair"), "n")
    return (pairs.groupBy(F.col("pair.task_a").alias("task_a"), F.col("pair.task_b").alias("task_b"))
            .agg(F.sum("n").cast("bigint").alias("n_rows")))


def datasets_per_task_language(datasets: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct dataset names per (task, language) occurring together on a dated dataset."""
    rows = (dated_datasets(datasets, as_of)
            .select("dataset_name", F.explode("tasks").alias("task"), "languages")
            .select("dataset_name", "task", F.explode("languages").alias("language")))
    return rows.groupBy("task", "language").agg(F.count_distinct("dataset_name").alias("n_datasets"))


def dataset_popularity_rank(datasets: DataFrame, k: int = 5) -> DataFrame:
    """Per task, the k datasets with most papers (ties by URL), over all dates."""
    unique = datasets.dropDuplicates(["url"]).where(F.col("num_papers").isNotNull())
    rows = unique.select("url", "name", "num_papers", F.explode("tasks").alias("task"))
    return rank_within(rows, "task", [F.col("num_papers").desc(), F.col("url").asc()], k) \
        .select("task", "rank", "url", "name", "num_papers")


PAPERS_PER_AUTHOR_SQL = CATALOGUE_SQL + (
    ", a AS (SELECT paper_url, date, unnest(authors) AS author FROM p WHERE date < " + CUTOFF_SQL +
    ") SELECT author, count(*) AS n_rows, count(DISTINCT paper_url) AS n_papers, "
    "min(date) AS first_date FROM a WHERE author <> '' GROUP BY author")
TOP_TASKS_PER_VENUE_SQL = CATALOGUE_SQL + (
    ", v AS (SELECT " + venue_sql("proceeding") + " AS venue, unnest(tasks) AS task FROM p "
    "WHERE date < " + CUTOFF_SQL + " AND proceeding IS NOT NULL), "
    "c AS (SELECT venue, task, count(*) AS n_rows FROM v WHERE venue <> '' GROUP BY ALL) "
    "SELECT venue, CAST(rank AS INTEGER) AS rank, task, n_rows FROM (SELECT *, row_number() "
    "OVER (PARTITION BY venue ORDER BY n_rows DESC, task) AS rank FROM c) WHERE rank <= 3")
TASK_COOCCURRENCE_SQL = CATALOGUE_SQL + (
    ", r AS (SELECT row_number() OVER () AS rid, tasks FROM p), "
    "t AS (SELECT rid, unnest(tasks) AS task FROM r) "
    "SELECT a.task AS task_a, b.task AS task_b, count(*) AS n_rows FROM t a JOIN t b "
    "ON a.rid = b.rid AND a.task < b.task GROUP BY ALL")
DATASETS_PER_TASK_LANGUAGE_SQL = CATALOGUE_SQL + (
    ", t AS (SELECT name, unnest(tasks) AS task, languages FROM d WHERE introduced_date < "
    + CUTOFF_SQL + "), tl AS (SELECT name, task, unnest(languages) AS language FROM t) "
    "SELECT task, language, count(DISTINCT name) AS n_datasets FROM tl GROUP BY ALL")
DATASET_POPULARITY_RANK_SQL = CATALOGUE_SQL + (
    ", u AS (SELECT DISTINCT ON (url) * FROM d WHERE num_papers IS NOT NULL), "
    "t AS (SELECT url, name, num_papers, unnest(tasks) AS task FROM u) "
    "SELECT task, CAST(rank AS INTEGER) AS rank, url, name, num_papers FROM (SELECT *, "
    "row_number() OVER (PARTITION BY task ORDER BY num_papers DESC, url) AS rank FROM t) "
    "WHERE rank <= 5")
