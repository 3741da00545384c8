"""One record per paper with everything the catalogue knows about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.operators.curate import CURATED_PAPERS_SQL
from paperlake.operators.leaderboards import flatten_evaluation_results, FLATTEN_EVALUATION_RESULTS_SQL

RESULT_FIELDS = ("task", "dataset", "model_name", "metric", "value")


def _labels(lists: str) -> Column:
    """The distinct non-blank labels of all lists of a group."""
    return F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_set(lists)), lambda x: x != "")))


def _per_paper(rows: DataFrame, *lists: Column) -> DataFrame:
    return rows.where(F.col("paper_url").isNotNull()).groupBy("paper_url").agg(*lists)


def paper_pages(papers: DataFrame, links: DataFrame, evaluation: DataFrame, methods: DataFrame) -> DataFrame:
    """Titles, authors, tasks, repositories, leaderboard results and methods of each paper URL.

    ``papers`` are curated. Repeats are dropped by all columns before the lists are gathered, so
    a famous paper's links and results are spread over tasks until only the different ones are
    left. Each source then has one row per paper, and the joins add no rows. Lists are empty,
    never null, when there is nothing to say.
    """
    pages = papers.groupBy("paper_url").agg(F.array_sort(F.collect_set("title")).alias("titles"),
                                            _labels("authors").alias("authors"), _labels("tasks").alias("tasks"))
    repos = links.groupBy("paper_url", "repo_url").agg(F.max(F.coalesce("is_official", F.lit(False))).alias("official"))
    code = _per_paper(repos, F.sort_array(F.collect_list("repo_url")).alias("repos"),
                      F.sort_array(F.collect_list(F.when(F.col("official"), F.col("repo_url")))).alias("official_repos"))
    results = _per_paper(flatten_evaluation_results(evaluation).select("paper_url", *RESULT_FIELDS).distinct(),
                         F.sort_array(F.collect_list(F.struct(*RESULT_FIELDS))).alias("results"))
    introduced = _per_paper(methods.select(F.col("paper.url").alias("paper_url"), "name").distinct(),
                            F.sort_array(F.collect_list("name")).alias("methods"))
    joined = pages.join(code, "paper_url", "left").join(results, "paper_url", "left").join(introduced, "paper_url", "left")
    return joined.select("paper_url", "titles", "authors", "tasks", *[
        F.coalesce(c, F.array().cast(joined.schema[c].dataType)).alias(c)
        for c in ("repos", "official_repos", "results", "methods")])


# Each list is looked up by itself, as a reader of the page would.
PAPER_PAGES_SQL = (
    f"WITH p AS ({CURATED_PAPERS_SQL}), f AS ({FLATTEN_EVALUATION_RESULTS_SQL}), "
    "a AS (SELECT DISTINCT paper_url, unnest(authors) AS x FROM p), t AS (SELECT DISTINCT paper_url, unnest(tasks) AS x FROM p), "
    "l AS (SELECT paper_url, list(DISTINCT repo_url) AS repos, "
    "list(DISTINCT repo_url) FILTER (WHERE is_official) AS official FROM links_between_papers_and_code GROUP BY 1), "
    "r AS (SELECT paper_url, list({'task': task, 'dataset': dataset, 'model_name': model_name, 'metric': metric, 'value': value}) "
    "AS results FROM (SELECT DISTINCT paper_url, task, dataset, model_name, metric, value FROM f) GROUP BY 1), "
    "m AS (SELECT paper.url AS paper_url, list(DISTINCT name) AS methods FROM methods GROUP BY 1), "
    "u AS (SELECT paper_url, list(DISTINCT title) AS titles FROM p GROUP BY 1) "
    "SELECT u.paper_url, titles, "
    "coalesce((SELECT list(x) FROM a WHERE a.paper_url = u.paper_url AND x <> ''), []) AS authors, "
    "coalesce((SELECT list(x) FROM t WHERE t.paper_url = u.paper_url AND x <> ''), []) AS tasks, "
    "coalesce(repos, []), coalesce(official, []), coalesce(results, []), coalesce(methods, []) "
    "FROM u LEFT JOIN l USING (paper_url) LEFT JOIN r USING (paper_url) LEFT JOIN m USING (paper_url)")
