"""Connected components against a union-find brute force."""

import datetime as dt
import logging

from pyspark.sql import functions as F

from paperlake import jobs
from paperlake.config import new_work_dir
from paperlake.operators import graphs
from paperlake.schemas import PROCESSED_PAPERS_COLUMNS


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        a, b = self.find(a), self.find(b)
        if a != b:
            lo, hi = sorted([a, b], key=lambda s: s.encode())
            self.parent[hi] = lo


def expected_components(lists):
    uf = UnionFind()
    for xs in lists:
        xs = [x for x in (xs or []) if x != ""]
        for x in xs:
            uf.find(x)
        for x in xs[1:]:
            uf.union(xs[0], x)
    return {x: uf.find(x) for x in list(uf.parent)}


PAPER_SCHEMA = ("paper_url string, arxiv_id string, title string, abstract string, "
                "proceeding string, authors array<string>, tasks array<string>, date timestamp_ntz")


def papers_frame(spark, rows):
    full = [tuple(r.get(c) for c in PROCESSED_PAPERS_COLUMNS) for r in rows]
    return spark.createDataFrame(full, PAPER_SCHEMA)


def test_components_on_built_rows(spark):
    # A long chain (many propagation rounds), a hub, a blank, isolated and repeated lists.
    chain = [[f"c{i:03d}", f"c{i + 1:03d}"] for i in range(60)]
    hub = [["hub", f"h{i}"] for i in range(30)]
    lists = chain[::-1] + hub + [["", "solo"], ["zeta"], ["b", "a"], ["b", "a"], None, []]
    rows = [{"paper_url": f"p{i}", "title": "t", "authors": xs, "tasks": xs}
            for i, xs in enumerate(lists)]
    papers = papers_frame(spark, rows)
    got = {r.author: r.component for r in graphs.coauthor_components(papers).collect()}
    assert got == expected_components(lists)
    fam = graphs.task_graph_components(papers).collect()
    sizes = {}
    for r in fam:
        sizes[r.component] = sizes.get(r.component, 0) + 1
    assert all(r.component_size == sizes[r.component] for r in fam)
    assert {r.task: r.component for r in fam} == expected_components(lists)


def test_long_chain_settles_in_few_steps(spark, caplog):
    # 1,000 nodes in a row with the two smallest at the ends.
    names = ["a0"] + [f"n{i:04d}" for i in range(998)] + ["a1"]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    with caplog.at_level(logging.INFO, logger=graphs.__name__):
        got = graphs.connected_components(edges.select(F.col("src").alias("node")), edges)
    assert {tuple(r) for r in got.collect()} == {(n, "a0") for n in names}
    assert len(caplog.records) < 20


def test_hub_of_a_component_is_split(spark):
    """The join that meets at a component's smallest node is divided among tasks."""
    links = graphs._written(spark.range(1, 200_000).selectExpr("id AS node", "0L AS near"),
                            new_work_dir(spark, "hub") + "/links")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        tied = graphs._tie_larger(links, lambda df: graphs._written(df, new_work_dir(spark, "hub") + "/least"))
        assert tied.count() == 199_999
        plan = tied._jdf.queryExecution().executedPlan()
        tied.collect()
        assert "skew=true" in plan.toString() or "skewed" in plan.toString()
    finally:
        for key in small:
            spark.conf.unset(key)


def test_dedupe_clusters_on_built_rows(spark):
    d = dt.datetime(2020, 1, 1)
    rows = [
        {"paper_url": "u1", "arxiv_id": "2001.00001", "title": "Deep  Nets", "date": d},
        {"paper_url": "u2", "arxiv_id": "2001.00001", "title": "Other", "date": None},
        {"paper_url": "u3", "arxiv_id": None, "title": "deep nets ", "date": d},
        {"paper_url": "u4", "arxiv_id": " ", "title": "Lone", "date": d},
        {"paper_url": "u5", "arxiv_id": " ", "title": "Lone", "date": None},
        {"paper_url": "u6", "arxiv_id": "", "title": "Deep Nets", "date": None},
        {"paper_url": "u1", "arxiv_id": None, "title": "Revised", "date": d},
    ]
    got = {r.paper_url: (r.cluster, r.cluster_size)
           for r in graphs.dedupe_papers(papers_frame(spark, rows)).collect()}
    assert got == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u4": ("u4", 1),
                   "u5": ("u5", 1), "u6": ("u6", 1)}


def test_components_on_catalogue(spark, small_dir):
    papers = jobs.papers(spark, small_dir).collect()
    for name, column, key in [("coauthor_components", "authors", "author"),
                              ("task_graph_components", "tasks", "task")]:
        got = {r[key]: r.component for r in getattr(jobs, name)(spark, small_dir).collect()}
        assert got == expected_components([r[column] for r in papers]), name
