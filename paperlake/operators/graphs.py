"""Connected components on Spark: collaboration communities, task families, paper clusters.

Components are found by alternating two star steps until nothing changes. In the first,
every node hands its smallest neighbour to its larger neighbours; in the second, every node
and its smaller neighbours are tied to the smallest of them. Each step roughly halves the
distance to a component's smallest node, long chains included, and ends with every node tied
to that node alone. A step is a ``min`` aggregation, which Spark combines map-side, and a
join. The aggregated side is written to the shared checkpoint folder and read back, so both
sides of the join are plain shuffles, and adaptive execution can split the hub that a giant
component becomes.

Groups (an author list, a shared identifier) are linked as a star from their
smallest member rather than as all pairs, which keeps the edge count linear
in the group size while preserving connectivity.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir, remove_work_dir
from paperlake.functions import collapse_whitespace
from paperlake.functions.labels import SPACE
from paperlake.operators.marts import CATALOGUE_SQL

log = logging.getLogger(__name__)


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """Edges (src, dst) from the smallest element of each list to every other element."""
    sorted_members = F.array_sort(F.array_distinct(F.col(members)))
    return (groups.select(sorted_members.alias("m")).where(F.array_size("m") >= 2)
            .select(F.element_at("m", 1).alias("src"), F.explode(F.slice("m", 2, 1 << 30)).alias("dst"))
            .distinct())


def key_edges(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking rows that share a key: each node to the smallest node of its key."""
    keyed = rows.select(F.col(node).alias("node"), F.col(key).alias("key")).where(F.col("key").isNotNull())
    smallest = keyed.groupBy("key").agg(F.min("node").alias("src"))
    return (keyed.join(smallest, "key").where(F.col("node") != F.col("src"))
            .select("src", F.col("node").alias("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node, itself included.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` and is taken as
    undirected. Nodes without edges are their own component.

    Each step's edges are written as a table under the shared checkpoint folder: a lost
    executor recomputes one step at most. Tables of earlier steps are removed as soon as the
    next one stands.
    """
    spark = nodes.sparkSession
    work = new_work_dir(spark, "components")
    own = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    links = _written(own.where("node <> near").distinct(), f"{work}/links-0")
    before, step = _fingerprint(links), 0
    while before[0]:
        for star in (_tie_larger, _tie_smaller):
            step += 1
            links = _written(star(links, lambda df, at=step: _written(df, f"{work}/least-{at}")),
                             f"{work}/links-{step}")
            remove_work_dir(spark, f"{work}/least-{step}")
            remove_work_dir(spark, f"{work}/links-{step - 1}")
        now = _fingerprint(links)
        log.info("components step %d: %d links", step, now[0])
        if now == before:
            break
        before = now
    every = nodes.select("node").unionByName(edges.select(F.col("src").alias("node"))).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    return every.join(links, "node", "left").select(
        "node", F.coalesce("near", "node").alias("component"))


def _tie_larger(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each node's larger neighbours, tied to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = write(both.groupBy("node").agg(F.least(F.min("near"), "node").alias("least")))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())


def _tie_smaller(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each node and its smaller neighbours, tied to the smallest of them."""
    least = write(links.groupBy("node").agg(F.min("near").alias("least")))
    return (links.join(least, "node").where("near <> least")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(least.withColumnRenamed("least", "near")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to see whether a step changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first())


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a step's table to shared storage and continue from the written copy."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")


def list_components(papers: DataFrame, column: str) -> DataFrame:
    """(node, component) over the non-blank labels of a list column.

    The normalised lists feed both the node set and the edges, so they are
    persisted for the duration of the loop instead of being cleaned twice.
    """
    lists = (papers.select(F.filter(column, lambda x: x != "").alias("m"))
             .where(F.array_size("m") >= 1).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        nodes = lists.select(F.explode("m").alias("node")).distinct()
        return connected_components(nodes, star_edges(lists, "m"))
    finally:
        lists.unpersist()


def coauthor_components(papers: DataFrame) -> DataFrame:
    """Collaboration communities: authors linked by appearing in one row's author list."""
    comps = list_components(papers, "authors")
    return comps.select(F.col("node").alias("author"), "component")


def task_graph_components(papers: DataFrame) -> DataFrame:
    """Task families: tasks linked by appearing in one row's task list, with family size."""
    comps = with_component_size(list_components(papers, "tasks"))
    return comps.select(F.col("node").alias("task"), "component", "component_size")


def title_key(c: str) -> F.Column:
    """Title compared case- and spacing-insensitively."""
    return F.lower(collapse_whitespace(c))


def dedupe_papers(papers: DataFrame) -> DataFrame:
    """Clusters of paper records describing the same work.

    Rows match on paper URL, on a non-blank preprint identifier, or on the same
    date and title (case and spacing ignored); clusters are the transitive
    closure. Each distinct URL gets its cluster's smallest URL and size.
    """
    rows = papers.select(
        "paper_url",
        F.when(F.regexp_replace("arxiv_id", SPACE, "") != "", F.col("arxiv_id")).alias("arxiv_key"),
        F.when(F.col("date").isNotNull(),
               F.to_json(F.struct(F.col("date").cast("string").alias("d"),
                                  title_key("title").alias("t")))).alias("title_date_key"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges = key_edges(rows, "paper_url", "arxiv_key").unionByName(
            key_edges(rows, "paper_url", "title_date_key"))
        nodes = rows.select(F.col("paper_url").alias("node")).distinct()
        comps = connected_components(nodes, edges)
    finally:
        rows.unpersist()
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("paper_url"), F.col("component").alias("cluster"),
                    "cluster_size"))


# DuckDB oracles: the same components by min-label relaxation in a keyed recursive query.
def _components_sql(nodes_cte: str, star_cte: str) -> str:
    return (f", nodes AS ({nodes_cte}), star AS ({star_cte}), "
            "edges AS (SELECT src, dst FROM star WHERE src <> dst UNION "
            "SELECT dst, src FROM star WHERE src <> dst), "
            "comp AS (WITH RECURSIVE cc(node, label) USING KEY (node) AS ("
            "SELECT node, node FROM nodes UNION "
            "SELECT e.dst, min(cc.label) FROM cc JOIN edges e ON e.src = cc.node "
            "JOIN recurring.cc r ON r.node = e.dst GROUP BY e.dst "
            "HAVING min(cc.label) < min(r.label)) SELECT node, label FROM cc) ")


def _list_components_sql(column: str) -> str:
    return CATALOGUE_SQL + (
        f", lists AS (SELECT list_filter({column}, lambda a: a <> '') AS m FROM p)"
        + _components_sql("SELECT DISTINCT unnest(m) AS node FROM lists",
                          "SELECT DISTINCT list_min(m) AS src, unnest(m) AS dst FROM lists "
                          "WHERE len(m) >= 2"))


COAUTHOR_COMPONENTS_SQL = (_list_components_sql("authors")
                           + "SELECT node AS author, label AS component FROM comp")
TASK_GRAPH_COMPONENTS_SQL = (_list_components_sql("tasks")
                             + "SELECT node AS task, label AS component, "
                             "count(*) OVER (PARTITION BY label) AS component_size FROM comp")
_SPACE_SQL = r"'[\t-\r\x1c-\x1f\x85\p{Z}]+'"
DEDUPE_PAPERS_SQL = CATALOGUE_SQL + (
    ", k AS (SELECT paper_url, CASE WHEN regexp_replace(arxiv_id, " + _SPACE_SQL + ", '', 'g') <> '' "
    "THEN arxiv_id END AS arxiv_key, CASE WHEN date IS NOT NULL THEN CAST(date AS VARCHAR) || '|' || "
    "lower(trim(regexp_replace(title, " + _SPACE_SQL + ", ' ', 'g'))) END AS td_key FROM p), "
    "keyed AS (SELECT paper_url, 'ax:' || arxiv_key AS key FROM k WHERE arxiv_key IS NOT NULL UNION ALL "
    "SELECT paper_url, 'td:' || td_key FROM k WHERE td_key IS NOT NULL), "
    "mins AS (SELECT key, min(paper_url) AS src FROM keyed GROUP BY key)"
    + _components_sql("SELECT DISTINCT paper_url AS node FROM p",
                      "SELECT DISTINCT mins.src, keyed.paper_url AS dst FROM keyed JOIN mins "
                      "ON keyed.key = mins.key")
    + "SELECT node AS paper_url, label AS cluster, count(*) OVER (PARTITION BY label) "
    "AS cluster_size FROM comp")
