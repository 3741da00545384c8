"""Leaderboards ("evaluation tables"): flattening, best results and cross-checks.

A leaderboard record nests datasets, their results and each result's metric
values. Flattening uses Spark generators row by row (no shuffle); metric text
such as '85.3%' or '12.1M' is read as the number written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import metric_number, parse_catalogue_date
from paperlake.operators.curate import date_sql

# Metrics where a smaller value is better (matched on the lower-cased name).
LOWER_IS_BETTER = ("error", "fid", "mae", "mse", "rmse", "perplexity", "params", "loss", "wer",
                   "cer", "latency")
# Metrics of any size, whose small values are no shares of a whole.
QUANTITIES = ("fid", "mae", "mse", "rmse", "perplexity", "params", "loss", "latency", "psnr")


def flatten_evaluation_results(evaluation: DataFrame, *result_fields: str) -> DataFrame:
    """One row per (record, dataset entry, result, metric value), value read as a number.

    Further fields of the results can be named; they follow the paper URL.
    """
    entries = evaluation.select("task", F.explode("datasets").alias("d"))
    results = entries.select("task", F.col("d.dataset").alias("dataset"),
                             F.explode("d.results").alias("r"))
    values = results.select("task", "dataset", F.col("r.model_name").alias("model_name"),
                            F.col("r.paper_url").alias("paper_url"),
                            *[F.col(f"r.{f}").alias(f) for f in result_fields],
                            F.explode("r.metric_values").alias("m"))
    return values.select("task", "dataset", "model_name", "paper_url", *result_fields,
                         F.col("m.metric").alias("metric"), F.col("m.value").alias("value"),
                         metric_number("m.value").alias("value_num"))


def evaluation_first_dataset(evaluation: DataFrame, index: int = 0) -> DataFrame:
    """The dataset entry at ``index`` of each record (null when the list is shorter)."""
    entry = F.get(F.col("datasets"), index)
    return evaluation.select("task", entry.getField("dataset").alias("dataset"),
                             F.array_size(entry.getField("results")).alias("n_results"))


def _names(words: tuple[str, ...]) -> str:
    """Pattern that finds one of the words, whole or in the plural, in a lower-cased metric name."""
    return "(^|[^a-z0-9])(" + "|".join(words) + ")s?([^a-z0-9]|$)"


def metric_direction(metric: F.Column) -> F.Column:
    """'min' for metrics where lower is better, else 'max'."""
    return F.when(F.lower(metric).rlike(_names(LOWER_IS_BETTER)), F.lit("min")).otherwise(F.lit("max"))


def comparable_score(metric: F.Column, value: F.Column, number: F.Column) -> F.Column:
    """A metric value on one scale: millions written out, and shares as percentages.

    Shares come as 0.8531, 85.31 or 85.3%. Numbers up to one without a sign count as
    shares, unless the metric measures a quantity such as a latency. Scaled values are
    rounded, so that 0.853 equals 85.3%.
    """
    is_share = ~F.lower(metric).rlike(_names(QUANTITIES)) & ~value.contains("%") & (F.abs(number) <= 1)
    return (F.when(value.contains("M"), F.round(number * 1e6, 4))
            .when(is_share, F.round(number * 100, 10)).otherwise(number))


def scored_results(evaluation: DataFrame, *result_fields: str) -> DataFrame:
    """The numeric results of every board (task, dataset, metric) with their direction, score and cost.

    The cost is the score, negated where higher is better: the smallest cost is the best result.
    """
    flat = (flatten_evaluation_results(evaluation, *result_fields)
            .where(F.col("value_num").isNotNull() & F.col("dataset").isNotNull()
                   & F.col("metric").isNotNull())
            .withColumn("direction", metric_direction(F.col("metric")))
            .withColumn("score", comparable_score(F.col("metric"), F.col("value"), F.col("value_num"))))
    return flat.withColumn("cost", F.when(F.col("direction") == "min", F.col("score")).otherwise(-F.col("score")))


def leaderboard_best_results(evaluation: DataFrame) -> DataFrame:
    """Best reported result per (task, dataset, metric) over all leaderboard records.

    Only numeric values compete, on one scale; the direction comes from the metric name.
    One ``min`` over a struct (cost first, then model name and paper URL)
    picks the winner, ties going to the smallest model name, so it is a single
    aggregation with a map-side partial step and a repeatable answer.
    """
    candidate = F.struct("cost", "model_name", "paper_url", "value", "value_num")
    best = (scored_results(evaluation).groupBy("task", "dataset", "metric", "direction")
            .agg(F.min(candidate).alias("best"), F.count(F.lit(1)).alias("n_results")))
    return best.select("task", "dataset", "metric", "direction",
                       F.col("best.model_name").alias("model_name"),
                       F.col("best.paper_url").alias("paper_url"),
                       F.col("best.value").alias("value"),
                       F.col("best.value_num").alias("value_num"), "n_results")


def leaderboard_progress(evaluation: DataFrame) -> DataFrame:
    """The records of every board over time: each date whose best score beats all earlier dates.

    Results are first folded to the best of each board and day, so the window that follows
    holds one row per day, however many results a famous board has. Of several models with
    the day's best score the smallest name is given. Undated results take no part.
    """
    board = ["task", "dataset", "metric"]
    dated = (scored_results(evaluation, "paper_date")
             .withColumn("date", parse_catalogue_date("paper_date")).where(F.col("date").isNotNull()))
    best = F.min(F.struct("cost", F.col("model_name").isNull().alias("unnamed"), "model_name", "score"))
    daily = dated.groupBy(*board, "date").agg(best.alias("best"))
    earlier = Window.partitionBy(*board).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.withColumn("before", F.min(F.struct("best.cost", "best.score")).over(earlier))
    return (before.where(F.col("before").isNull() | (F.col("best.cost") < F.col("before.cost")))
            .select(*board, "date", F.col("best.model_name").alias("model_name"),
                    F.col("best.score").alias("score"), F.col("before.score").alias("previous_score")))


def leaderboard_paper_links(evaluation: DataFrame, papers: DataFrame, links: DataFrame) -> DataFrame:
    """Per cited result paper URL: results citing it, catalogue presence, official links."""
    cited = (evaluation.select(F.explode("datasets").alias("d"))
             .select(F.explode("d.results").alias("r"))
             .select(F.col("r.paper_url").alias("paper_url"))
             .where(F.col("paper_url").isNotNull())
             .groupBy("paper_url").agg(F.count(F.lit(1)).alias("n_results")))
    known = papers.select("paper_url").distinct().withColumn("in_catalogue", F.lit(True))
    official = (links.where(F.col("is_official") & F.col("paper_url").isNotNull())
                .groupBy("paper_url").agg(F.count(F.lit(1)).alias("n_official")))
    return (cited.join(known, "paper_url", "left").join(official, "paper_url", "left")
            .select("paper_url", "n_results",
                    F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
                    F.coalesce("n_official", F.lit(0)).cast("bigint").alias("n_official")))


def leaderboard_datasets_in_catalogue(evaluation: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per leaderboard dataset name: entries using it and catalogue datasets of that name."""
    entries = (evaluation.select(F.explode("datasets").alias("d"))
               .select(F.col("d.dataset").alias("dataset")).where(F.col("dataset").isNotNull())
               .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_entries")))
    catalogue = (datasets.groupBy(F.col("name").alias("dataset"))
                 .agg(F.count_distinct("url").alias("n_catalogue")))
    return (entries.join(catalogue, "dataset", "left")
            .select("dataset", "n_entries",
                    F.coalesce("n_catalogue", F.lit(0)).cast("bigint").alias("n_catalogue")))


_FLAT_SQL = (
    "WITH e AS (SELECT task, unnest(datasets) AS d FROM evaluation_tables), "
    "r AS (SELECT task, d.dataset AS dataset, unnest(d.results) AS r FROM e), "
    "m AS (SELECT task, dataset, r.model_name AS model_name, r.paper_url AS paper_url, "
    "unnest(r.metric_values) AS m FROM r) ")
FLATTEN_EVALUATION_RESULTS_SQL = _FLAT_SQL + (
    "SELECT task, dataset, model_name, paper_url, m.metric AS metric, m.value AS value, "
    r"CASE WHEN regexp_matches(trim(m.value), '^([+-]?(?:\d+(?:\.\d*)?|\.\d+))[%M]?$') "
    r"THEN TRY_CAST(regexp_extract(trim(m.value), '^([+-]?(?:\d+(?:\.\d*)?|\.\d+))', 1) AS DOUBLE) "
    "END AS value_num FROM m")
EVALUATION_FIRST_DATASET_SQL = (
    "SELECT task, datasets[1].dataset AS dataset, CAST(len(datasets[1].results) AS INTEGER) "
    "AS n_results FROM evaluation_tables")
LEADERBOARD_PAPER_LINKS_SQL = (
    "WITH e AS (SELECT unnest(datasets) AS d FROM evaluation_tables), "
    "r AS (SELECT unnest(d.results) AS r FROM e), "
    "c AS (SELECT r.paper_url AS paper_url, count(*) AS n_results FROM r "
    "WHERE r.paper_url IS NOT NULL GROUP BY 1) "
    "SELECT paper_url, n_results, paper_url IN (SELECT paper_url FROM papers_with_abstracts) "
    "AS in_catalogue, (SELECT count(*) FROM links_between_papers_and_code l WHERE "
    "l.paper_url = c.paper_url AND l.is_official) AS n_official FROM c")
LEADERBOARD_DATASETS_IN_CATALOGUE_SQL = (
    "WITH e AS (SELECT unnest(datasets) AS d FROM evaluation_tables), "
    "n AS (SELECT d.dataset AS dataset, count(*) AS n_entries FROM e WHERE d.dataset IS NOT NULL "
    "GROUP BY 1) SELECT dataset, n_entries, (SELECT count(DISTINCT url) FROM datasets x "
    "WHERE x.name = n.dataset) AS n_catalogue FROM n")

_DIRECTION_SQL = f"CASE WHEN regexp_matches(lower(metric), '{_names(LOWER_IS_BETTER)}') THEN 'min' ELSE 'max' END"
_SCORE_SQL = ("CASE WHEN contains(value, 'M') THEN round(value_num * 1000000, 4) WHEN NOT contains(value, '%') "
              f"AND abs(value_num) <= 1 AND NOT regexp_matches(lower(metric), '{_names(QUANTITIES)}') "
              "THEN round(value_num * 100, 10) ELSE value_num END")
LEADERBOARD_BEST_RESULTS_SQL = (
    f"WITH f AS ({FLATTEN_EVALUATION_RESULTS_SQL}), "
    f"g AS (SELECT *, {_DIRECTION_SQL} AS direction FROM f WHERE value_num IS NOT NULL "
    "AND dataset IS NOT NULL AND metric IS NOT NULL), "
    "r AS (SELECT *, count(*) OVER (PARTITION BY task, dataset, metric) AS n_results, "
    "row_number() OVER (PARTITION BY task, dataset, metric ORDER BY "
    f"CASE WHEN direction = 'min' THEN {_SCORE_SQL} ELSE -({_SCORE_SQL}) END, model_name NULLS FIRST, "
    "paper_url NULLS FIRST, value NULLS FIRST) AS pick FROM g) "
    "SELECT task, dataset, metric, direction, model_name, paper_url, value, value_num, n_results "
    "FROM r WHERE pick = 1")
# A date is a record when no result of the board up to that date is better than its best, and none before as good.
LEADERBOARD_PROGRESS_SQL = _FLAT_SQL.replace("r.paper_url AS paper_url", "r.paper_date AS paper_date") + (
    ", v AS (SELECT task, dataset, model_name, m.metric AS metric, m.value AS value, "
    + date_sql("paper_date") + " AS date, "
    r"TRY_CAST(regexp_extract(trim(m.value), '^([+-]?(?:\d+(?:\.\d*)?|\.\d+))[%M]?$', 1) AS DOUBLE) AS value_num FROM m), "
    f"s AS (SELECT *, {_SCORE_SQL} AS score, CASE WHEN {_DIRECTION_SQL} = 'min' THEN 1 ELSE -1 END AS sign FROM v "
    "WHERE value_num IS NOT NULL AND date IS NOT NULL AND dataset IS NOT NULL AND metric IS NOT NULL), "
    "daily AS (SELECT task, dataset, metric, date, sign, min(sign * score) AS cost FROM s GROUP BY ALL), "
    "b AS (SELECT *, (SELECT min(o.cost) FROM daily o WHERE o.task = d.task AND o.dataset = d.dataset "
    "AND o.metric = d.metric AND o.date < d.date) AS before FROM daily d) "
    "SELECT task, dataset, metric, date, (SELECT min(model_name) FROM s WHERE s.task = b.task AND s.dataset = b.dataset "
    "AND s.metric = b.metric AND s.date = b.date AND s.sign * s.score = b.cost) AS model_name, "
    "sign * cost AS score, sign * before AS previous_score FROM b WHERE before IS NULL OR cost < before")
