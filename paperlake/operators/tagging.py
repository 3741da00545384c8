"""Tagging papers with tasks, learned from earlier tagged papers.

The model is a learned phrase lexicon. Training papers (dated before a
split date, with an abstract and at least one task) give the vocabulary of
task labels. Each label is matched as a phrase of lower-cased word tokens
against the title and abstract of every training paper, which measures how
often the phrase's presence means the paper carries the label (its
precision); labels whose precision reaches ``min_precision`` form the model.
A later paper is tagged with every model label whose phrase appears in its
title or abstract.

Matching joins each paper's words with the first words of the label phrases, and the
n-grams that start there with the phrases themselves. Both are equi-joins over whole texts:
no text is cut, and no paper is compared with every label. The lexicon is a written table,
so Spark plans each join from its real size. Only the longest phrase length passes through
Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir
from paperlake.operators.marts import cutoff_literal

TRAIN_BEFORE = dt.date(2022, 1, 1)
TEST_YEAR = 2022
MIN_PRECISION = 0.5
MIN_SUPPORT = 2


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def word_runs(tokens: Column, max_n: int) -> Column:
    """(word, run) for each token: the token and the up to ``max_n`` tokens that start with it."""
    places = F.sequence(F.lit(1), F.greatest(F.array_size(tokens), F.lit(1)))
    runs = F.transform(places, lambda i: F.struct(
        F.get(tokens, i - 1).alias("word"), F.slice(tokens, i, max_n).alias("run")))
    return F.filter(runs, lambda r: r["word"].isNotNull())


def run_phrases(run: Column) -> Column:
    """Every phrase that begins a run of words: its first word, its first two, and so on."""
    return F.transform(F.sequence(F.lit(1), F.array_size(run)),
                       lambda n: F.array_join(F.slice(run, F.lit(1), n), " "))


def _documents(papers: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    return papers.withColumn("tokens", word_tokens(text))


def _phrase_hits(docs: DataFrame, lexicon: DataFrame, max_n: int, key: str) -> DataFrame:
    """(key, label) for each document whose text contains the label's phrase.

    ``lexicon`` (phrase, label) is a written table. Spark cannot see how many rows an explode
    yields, so the texts stand on the left of semi-joins, which never broadcast their left
    side; the few phrases found are then shuffled to their labels.
    """
    first_words = lexicon.select(F.split("phrase", " ").getItem(0).alias("word"))
    starts = (docs.select(key, F.explode(word_runs(F.col("tokens"), max_n)).alias("r"))
              .select(key, "r.word", "r.run").join(first_words, "word", "left_semi"))
    found = (starts.select(key, F.explode(run_phrases(F.col("run"))).alias("phrase"))
             .join(lexicon, "phrase", "left_semi").distinct())
    return found.hint("merge").join(lexicon, "phrase").select(key, "label").distinct()


def train_phrase_model(train: DataFrame, model_path: str, min_precision: float = MIN_PRECISION,
                       min_support: int = MIN_SUPPORT) -> tuple[DataFrame, int]:
    """Learn (label, phrase, precision) from tagged papers and save it to ``model_path``.

    Returns the saved lexicon and the longest phrase length. A paper that is repeated counts
    as often as it stands there. The tokenised training papers are persisted while training,
    since both the label vocabulary and the phrase matches read them.
    """
    docs = (_documents(train)
            .withColumn("doc", F.sha2(F.to_json(F.struct("paper_url", "title", "abstract",
                                                         "date", "tasks")), 256))
            .groupBy("doc", "tokens", "tasks").agg(F.count(F.lit(1)).alias("copies"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _train(docs, model_path, min_precision, min_support)
    finally:
        docs.unpersist()


def _train(docs: DataFrame, model_path: str, min_precision: float,
           min_support: int) -> tuple[DataFrame, int]:
    labels = (docs.select(F.explode("tasks").alias("label")).distinct()
              .withColumn("phrase", F.array_join(word_tokens(F.col("label")), " "))
              .where(F.col("phrase") != ""))
    labels = save_model(labels, f"{new_work_dir(docs.sparkSession, 'task-labels')}/labels")
    max_n = labels.agg(F.max(F.array_size(F.split("phrase", " ")))).first()[0] or 1
    hits = _phrase_hits(docs, labels, max_n, "doc")
    truth = docs.select("doc", F.explode(F.array_distinct("tasks")).alias("label"), F.lit(1).alias("right"))
    scored = (hits.hint("merge").join(truth, ["doc", "label"], "left")
              .join(docs.select("doc", "copies"), "doc")
              .groupBy("label").agg(F.sum("copies").alias("matches"),
                                    F.sum(F.when(F.col("right") == 1, F.col("copies")).otherwise(0)).alias("correct")))
    model = (labels.join(scored, "label")
             .withColumn("precision", F.col("correct") / F.col("matches"))
             .where((F.col("precision") >= min_precision) & (F.col("correct") >= min_support))
             .select("label", "phrase", "precision"))
    return save_model(model, model_path), max_n


def task_phrases(papers: DataFrame, model: DataFrame, max_n: int) -> DataFrame:
    """(paper_url, label): model labels whose phrase occurs in any of the paper's rows."""
    return _phrase_hits(_documents(papers), model.select("phrase", "label"), max_n, "paper_url")


def tag_papers(papers: DataFrame, model: DataFrame, max_n: int) -> DataFrame:
    """(paper_url, tasks): the labels of ``task_phrases`` as one list per paper."""
    hits = task_phrases(papers, model, max_n)
    tagged = hits.groupBy("paper_url").agg(F.array_sort(F.collect_set("label")).alias("tasks"))
    return (papers.select("paper_url").distinct().join(tagged, "paper_url", "left")
            .select("paper_url", F.coalesce("tasks", F.array().cast("array<string>")).alias("tasks")))


def training_papers(papers: DataFrame, before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Tagged papers dated before ``before`` with an abstract; blank labels dropped."""
    return (papers.where((F.col("date") < cutoff_literal(before)) & F.col("abstract").isNotNull())
            .withColumn("tasks", F.filter("tasks", lambda t: t != ""))
            .where(F.array_size("tasks") > 0))


def test_papers(papers: DataFrame, year: int = TEST_YEAR) -> DataFrame:
    return papers.where((F.year("date") == year) & F.col("abstract").isNotNull())


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Write the learned lexicon (label, phrase, precision) and continue from the copy."""
    model.write.mode("overwrite").parquet(path)
    return model.sparkSession.read.parquet(path)


def task_tagging_model(papers: DataFrame, before: dt.date = TRAIN_BEFORE,
                       year: int = TEST_YEAR, model_path: str | None = None) -> DataFrame:
    """Train on papers before ``before`` and tag the distinct papers of ``year``.

    The lexicon is trained once and written (to ``model_path``, or a fresh
    folder under the shared checkpoint root), so tagging reads the saved
    model instead of retraining it.
    """
    path = model_path or f"{new_work_dir(papers.sparkSession, 'task-tagger')}/lexicon"
    model, max_n = train_phrase_model(training_papers(papers, before), path)
    return tag_papers(test_papers(papers, year), model, max_n)


def micro_f1(predicted: DataFrame, truth: DataFrame) -> float:
    """Micro-averaged F1 of (paper_url, tasks) predictions over papers with non-empty truth."""
    t = truth.where(F.array_size("tasks") > 0).select("paper_url", F.col("tasks").alias("truth"))
    j = t.hint("merge").join(predicted.select("paper_url", F.col("tasks").alias("pred")),
                             "paper_url", "left")
    pred = F.coalesce("pred", F.array().cast("array<string>"))
    row = j.agg(F.sum(F.array_size(F.array_intersect(pred, "truth"))).alias("tp"),
                F.sum(F.array_size(pred)).alias("np"), F.sum(F.array_size("truth")).alias("nt")).first()
    tp, n_pred, n_true = (row["tp"] or 0), (row["np"] or 0), (row["nt"] or 0)
    if tp == 0:
        return 0.0
    precision, recall = tp / n_pred, tp / n_true
    return 2 * precision * recall / (precision + recall)


def test_truth(papers: DataFrame, year: int = TEST_YEAR) -> DataFrame:
    """Union of each test paper's non-blank tasks."""
    rows = test_papers(papers, year).select("paper_url", F.explode_outer(
        F.filter("tasks", lambda t: t != "")).alias("task"))
    return rows.groupBy("paper_url").agg(F.array_sort(F.collect_set("task")).alias("tasks"))


def most_frequent_label_baseline(papers: DataFrame, before: dt.date = TRAIN_BEFORE,
                                 year: int = TEST_YEAR) -> DataFrame:
    """Predict the single most frequent training label for every test paper."""
    top = (training_papers(papers, before).select(F.explode("tasks").alias("label"))
           .groupBy("label").count().orderBy(F.desc("count"), "label").first())
    label = F.array(F.lit(top["label"])) if top else F.array().cast("array<string>")
    return test_papers(papers, year).select("paper_url").distinct().select("paper_url",
                                                                           label.alias("tasks"))
