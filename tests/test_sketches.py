"""Estimates stay within their stated error of the exact values."""

import os

from pyspark.sql import functions as F

from paperlake import jobs
from paperlake.config import DEFAULT_AS_OF
from paperlake.operators import marts


def test_approx_papers_per_framework(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.framework: r for r in jobs.papers_per_framework(spark, folder).collect()}
    approx = {r.framework: r for r in jobs.approx_papers_per_framework(spark, folder).collect()}
    assert set(exact) == set(approx)
    for fw, row in exact.items():
        assert approx[fw].n_rows == row.n_rows
        allowed = 2 if row.n_papers < 100 else 0.02 * row.n_papers
        assert abs(approx[fw].n_papers - row.n_papers) <= allowed


def test_approx_authors_per_task(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    papers = jobs.papers(spark, folder)
    rows = (marts.filter_past_dates(papers, DEFAULT_AS_OF)
            .select(F.explode("tasks").alias("task"), "authors")
            .select("task", F.explode_outer(F.filter("authors", lambda a: a != "")).alias("a")))
    exact = {r.task: r.n for r in rows.groupBy("task").agg(F.count_distinct("a").alias("n")).collect()}
    approx = {r.task: r.n_authors for r in jobs.approx_authors_per_task(spark, folder).collect()}
    assert set(approx) == {r.task for r in jobs.papers_per_task(spark, folder).collect()}
    for task, n in exact.items():
        assert abs(approx[task] - n) <= max(0.05 * n, 3 if n < 1000 else 0)


def test_link_quantiles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    counts = sorted(r.c for r in jobs.links(spark, folder).where(F.col("paper_url").isNotNull())
                    .groupBy("paper_url").agg(F.count(F.lit(1)).alias("c")).collect())
    n = len(counts)
    got = {r.q: r.value for r in jobs.approx_links_per_paper_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == counts[-1]
    for q, v in got.items():
        ranks = [i for i, c in enumerate(counts, start=1) if c == v]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), q
