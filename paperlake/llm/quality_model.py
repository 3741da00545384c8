"""Document quality from a text classifier and from what its site is like.

A logistic model over text measures gives each document its own evidence. Those scores are
then averaged for each host and for each path of a host, and shrunk: a host towards the mean
of all documents, a path towards its host, the more so the fewer documents they have. How
much, the spread between the hosts (or paths) tells, as in a beta-binomial model. The final
score adds the path's advantage over the mean to the document's own evidence, as log odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.quality_rules import text_measures
from paperlake.llm.tables import saved

# The model is fitted on so many labelled documents at most, chosen by the hash of their id.
TRAINING_ROWS = 20_000
RIDGE = 0.05


def features() -> list[Column]:
    """Bounded text measures; they need the columns of ``text_measures``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.lit(1.0), F.log1p("n_words") / 5, F.col("word_chars") / words / 10,
            F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_shouts") / chars),
            F.sqrt(F.col("n_repeat_words") / words), F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            (F.col("n_words") < 10).cast("double")]


def log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def fit(measured: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a ridge logistic regression on the labelled documents, by Newton steps.

    Rows without an id or a label are left out, and repeated rows count once. Without any
    labelled row all weights are zero. At most ``rows`` are taken, those whose ids have the
    smallest hashes. All others are filtered out before sorting, so that the tasks send the
    driver little more than the sample, however many rows have labels.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("_y"))
    labelled = saved(measured.join(known, "doc_id").select(
        "doc_id", F.array(*features()).alias("x"), "_y").distinct(), "labelled-documents")
    code, share = F.xxhash64("doc_id"), (2 * rows + 1000) / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(code < int(share * 2**64) - 2**63)
    sample = labelled.orderBy(code, "doc_id", "x").limit(rows).collect()
    if not sample:
        return np.zeros(len(features()))
    x, y = np.array([r["x"] for r in sample]), np.array([r["_y"] for r in sample])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + RIDGE * np.eye(len(w)), x.T @ (y - p) - RIDGE * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def shrunk_means(groups: DataFrame, prior: str, n: str = "n", total: str = "total") -> DataFrame:
    """Add ``posterior``, each group's mean drawn towards its ``prior`` mean by their common strength.

    The strength is the number of documents that the prior counts for. It follows from how much
    the groups' means differ beyond what their sizes alone explain.
    """
    mean = F.col(total) / F.col(n)
    noise = F.col(prior) * (1 - F.col(prior))
    moments = groups.agg(
        F.sum(F.col(n) * (mean - F.col(prior)) ** 2).alias("seen"), F.sum(noise).alias("noise"),
        F.sum(F.col(n) * noise).alias("scale"), F.sum(n).alias("docs")).first()
    between = max((moments["seen"] or 0.0) - (moments["noise"] or 0.0), 0.0) / max(moments["docs"] or 1, 1)
    within = (moments["scale"] or 0.0) / max(moments["docs"] or 1, 1)
    strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return groups.withColumn("posterior", (F.col(total) + strength * F.col(prior)) / (F.col(n) + strength))


def site_posteriors(scored: DataFrame, host: str, path: str) -> tuple[DataFrame, float]:
    """(host, path, host_score, path_score) and the mean of all ``text_score`` values."""
    paths = saved(scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("total")), "path-scores")
    overall = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = shrunk_means(paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
                         .withColumn("prior", F.lit(overall)), "prior")
    hosts = hosts.select(F.col("_host").alias("_own"), F.col("posterior").alias("host_score"))
    nested = shrunk_means(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_own"))), "host_score")
    return nested.select("_host", "_path", "host_score", F.col("posterior").alias("path_score")), overall


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                   label: str = "quality") -> DataFrame:
    """(doc_id, text_score, host_score, path_score, score, good) of every document.

    Scores are probabilities, and ``good`` means a score of a half or more. A null text counts
    as empty; documents without a host or path form groups of their own.
    """
    measured = saved(text_measures(docs.select("doc_id", "text", host, path)).drop("text"), "measured-documents")
    weights = fit(measured, labels, label)
    evidence = sum((F.lit(float(w)) * x for w, x in zip(weights, features())), F.lit(0.0))
    scored = measured.withColumn("text_score", 1 / (1 + F.exp(-evidence)))
    sites, overall = site_posteriors(scored, host, path)
    sites = saved(sites, "site-scores")
    final = log_odds(F.col("text_score")) + log_odds(F.col("path_score")) - log_odds(F.lit(overall))
    return (scored.join(sites, scored[host].eqNullSafe(F.col("_host")) & scored[path].eqNullSafe(F.col("_path")), "left")
            .withColumn("score", 1 / (1 + F.exp(-final)))
            .select("doc_id", "text_score", "host_score", "path_score", "score", (F.col("score") >= 0.5).alias("good")))
