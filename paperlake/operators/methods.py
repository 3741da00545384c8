"""Methods and the research areas of their collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import normalize_label
from paperlake.operators.curate import label_sql


def flatten_method_collections(methods: DataFrame) -> DataFrame:
    """One row per method and collection element: normalised collection name, area."""
    return (methods.select("name", F.explode("collections").alias("c"))
            .select("name", normalize_label(F.col("c.collection")).alias("collection"),
                    F.col("c.area").alias("area")))


def methods_per_area(methods: DataFrame) -> DataFrame:
    """Per area: distinct methods in it and the sum of their paper counts (once per area)."""
    member = (methods.select("name", "num_papers", F.explode("collections").alias("c"))
              .select("name", "num_papers", F.col("c.area").alias("area"))
              .where(F.col("area").isNotNull())
              .dropDuplicates(["area", "name"]))
    return member.groupBy("area").agg(F.count(F.lit(1)).alias("n_methods"),
                                      F.sum("num_papers").cast("bigint").alias("n_papers"))


def methods_by_year(methods: DataFrame) -> DataFrame:
    """Methods introduced per year and area, with their papers (each method once per group).

    Methods without a year or collections without an area are left out.
    """
    member = (methods.where(F.col("introduced_year").isNotNull())
              .select("name", "num_papers", F.col("introduced_year").cast("int").alias("year"),
                      F.explode("collections").alias("c"))
              .select("year", F.col("c.area").alias("area"), "name", "num_papers")
              .where(F.col("area").isNotNull())
              .dropDuplicates(["year", "area", "name"]))
    return member.groupBy("year", "area").agg(F.count(F.lit(1)).alias("n_methods"),
                                              F.sum("num_papers").cast("bigint").alias("n_papers"))


FLATTEN_METHOD_COLLECTIONS_SQL = (
    "WITH c AS (SELECT name, unnest(collections) AS c FROM methods) "
    f"SELECT name, {label_sql('c.collection')} AS collection, c.area AS area FROM c")
METHODS_PER_AREA_SQL = (
    "WITH c AS (SELECT DISTINCT name, num_papers, area FROM (SELECT name, num_papers, "
    "unnest(collections).area AS area FROM methods) WHERE area IS NOT NULL) "
    "SELECT area, count(DISTINCT name) AS n_methods, sum(num_papers) AS n_papers FROM c GROUP BY area")
METHODS_BY_YEAR_SQL = (
    "WITH c AS (SELECT DISTINCT CAST(introduced_year AS INTEGER) AS year, area, name, num_papers "
    "FROM (SELECT introduced_year, name, num_papers, unnest(collections).area AS area FROM methods "
    "WHERE introduced_year IS NOT NULL) WHERE area IS NOT NULL) "
    "SELECT year, area, count(DISTINCT name) AS n_methods, sum(num_papers) AS n_papers "
    "FROM c GROUP BY year, area")
