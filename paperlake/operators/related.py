"""Recommending earlier papers on the same subject as a new paper.

New papers often come without tasks, so their subject is read from their text: the task tagger
learns from earlier papers how surely a phrase in title or abstract means its task. A new paper
is matched with the newest earlier papers of its surest task, then of the next one, and last
with the newest papers of any subject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.config import new_work_dir
from paperlake.operators import tagging
from paperlake.operators.marts import cutoff_literal

ANY_SUBJECT = ""


def newest_per_task(earlier: DataFrame, n: int) -> DataFrame:
    """(label, papers): the ``n`` newest of the earlier papers for each task and for any subject.

    Spark keeps ``n`` papers per task and partition before the shuffle, so a task that holds a
    third of all papers is no burden.
    """
    labels = F.array_append(F.filter(F.coalesce("tasks", F.array().cast("array<string>")), lambda t: t != ANY_SUBJECT),
                            F.lit(ANY_SUBJECT))
    rows = earlier.select("paper_url", "date", F.explode(F.array_distinct(labels)).alias("label"))
    newest = Window.partitionBy("label").orderBy(F.desc("date"), "paper_url")
    return (rows.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= n)
            .groupBy("label").agg(F.collect_list(F.struct("date", "paper_url")).alias("papers")))


def related_papers(papers: DataFrame, year: int = tagging.TEST_YEAR, n: int = 10) -> DataFrame:
    """The ``n`` best earlier papers for every paper of ``year``: paper_url, rank, related_url.

    ``papers`` are curated; rows without a date or an abstract take no part, and a paper dates
    from its earliest row. Candidates are ranked by the precision of the surest task they share
    with the new paper's text, then by date. The ``n`` newest papers per task suffice for that:
    whatever outranks a paper within its surest task outranks it in the whole list as well.
    """
    spark = papers.sparkSession
    start = dt.date(year, 1, 1)
    rows = papers.where(F.col("date").isNotNull() & F.col("abstract").isNotNull())
    works = rows.groupBy("paper_url").agg(F.min("date").alias("date"), F.flatten(F.collect_set("tasks")).alias("tasks"))
    new = works.where(F.year("date") == year).select("paper_url")
    folder = new_work_dir(spark, "related-papers")
    lexicon, max_n = tagging.train_phrase_model(tagging.training_papers(rows, start), f"{folder}/lexicon", min_precision=0.0)
    choices = tagging.save_model(newest_per_task(works.where(F.col("date") < cutoff_literal(start)), n), f"{folder}/newest")

    subjects = (tagging.task_phrases(rows.join(new, "paper_url", "left_semi"), lexicon, max_n)
                .join(lexicon.select("label", "precision"), "label")
                .unionByName(new.select(F.lit(ANY_SUBJECT).alias("label"), "paper_url", F.lit(-1.0).alias("precision"))))
    offers = (subjects.join(choices, "label").select("paper_url", "precision", F.explode("papers").alias("p"))
              .groupBy("paper_url", F.col("p.paper_url").alias("related_url"), F.col("p.date").alias("date"))
              .agg(F.max("precision").alias("precision")))
    best = Window.partitionBy("paper_url").orderBy(F.desc("precision"), F.desc("date"), "related_url")
    return (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("paper_url", "rank", "related_url"))
