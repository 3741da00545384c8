"""Tasks from general to special, by the papers they share.

A task covers another one if it has more papers and most papers of the other one too. Covering tasks
always have more papers, so there are no circles; pairs that a chain of other covering tasks implies
are left out, which keeps each task below its nearest general ones only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir, remove_work_dir
from paperlake.operators.curate import labels_sql

COVERED_PERCENT = 80


def paper_tasks(papers: DataFrame, topics: DataFrame) -> DataFrame:
    """(paper_url, task): the distinct non-blank tasks of each paper, reader topics included.

    ``papers`` has normalised ``tasks``, ``topics`` normalised ``topics``.
    """
    return (papers.select("paper_url", F.explode("tasks").alias("task"))
            .unionAll(topics.select("paper_url", F.explode("topics")))
            .where("paper_url IS NOT NULL AND task <> ''").distinct())


def covering_tasks(tasks: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """(parent, child, n_papers): pairs where ``parent`` has more papers, and ``percent`` % of the child's."""
    counts = tasks.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    counted = tasks.join(counts, "task")
    one, two = (counted.select("paper_url", F.col("task").alias(name), F.col("n").alias(f"n_{name}")) for name in ("parent", "child"))
    return (one.join(two, "paper_url").where("n_parent > n_child")
            .groupBy("parent", "child", "n_child").agg(F.count(F.lit(1)).alias("n_papers"))
            .where(100 * F.col("n_papers") >= percent * F.col("n_child")).drop("n_child"))


def without_implied(pairs: DataFrame) -> DataFrame:
    """The pairs of a relation without circles that no longer chain of its pairs implies.

    Chains are followed from each parent, one pair further each round, until nothing new is reached.
    Every round starts from a written table.
    """
    spark = pairs.sparkSession
    work = new_work_dir(spark, "chains")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    pairs = written(pairs, "pairs")
    step = pairs.select(F.col("parent").alias("through"), F.col("child").alias("next"))
    # Pairs at the end of chains of two and more.
    implied = spark.createDataFrame([], pairs.select("parent", "child").schema)
    newest, rounds = pairs.select("parent", "child"), 0
    while True:
        rounds += 1
        further = (newest.join(step, newest["child"] == step["through"])
                   .select("parent", F.col("next").alias("child")).distinct()
                   .join(implied, ["parent", "child"], "left_anti"))
        newest = written(further, f"new-{rounds}")
        if newest.isEmpty():
            break
        implied = written(implied.unionAll(newest), f"implied-{rounds}")
        if rounds > 1:
            remove_work_dir(spark, f"{work}/implied-{rounds - 1}")
    return pairs.join(implied, ["parent", "child"], "left_anti")


def task_hierarchy(papers: DataFrame, topics: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """(parent, child, n_papers): each task below the nearest tasks that cover it, with their shared papers."""
    return without_implied(covering_tasks(paper_tasks(papers, topics), percent)).select("parent", "child", "n_papers")


# DuckDB restatement: chains by a recursive query.
TASK_HIERARCHY_SQL = (
    "WITH RECURSIVE t AS (SELECT DISTINCT paper_url, task FROM ("
    f"SELECT paper_url, unnest({labels_sql('tasks')}) AS task FROM papers_with_abstracts UNION ALL "
    f"SELECT paper_url, unnest({labels_sql('topics')}) FROM reader_topics) WHERE paper_url IS NOT NULL AND task <> ''), "
    "n AS (SELECT task, count(*) AS n FROM t GROUP BY task), "
    "c AS (SELECT a.task AS parent, b.task AS child, count(*) AS n_papers FROM t a JOIN t b USING (paper_url) "
    "JOIN n m ON m.task = a.task JOIN n k ON k.task = b.task WHERE m.n > k.n GROUP BY a.task, b.task, k.n "
    "HAVING 100 * count(*) >= 80 * k.n), "
    "r(parent, child) AS (SELECT a.parent, b.child FROM c a JOIN c b ON a.child = b.parent "
    "UNION SELECT r.parent, c.child FROM r JOIN c ON r.child = c.parent) "
    "SELECT parent, child, n_papers FROM c WHERE (parent, child) NOT IN (SELECT (parent, child) FROM r)")
