"""Cleaning the raw zone into the processed zone."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paperlake.operators.curate import CLEANERS, MissingColumnsError
from paperlake.sources.lake import list_zone_tables, read_lake_table, write_lake_table

log = logging.getLogger(__name__)

CURATE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("cleaned", T.BooleanType()),
])


def curate_table(spark: SparkSession, raw_zone: str, processed_zone: str, name: str,
                 on_error: str = "raise") -> tuple[str, int, int, bool]:
    """Clean one raw table into the processed zone under the same name.

    A table without a cleaner is copied unchanged. A table that lacks a
    column its cleaner needs fails the run, unless ``on_error="passthrough"``,
    which logs the problem and copies the raw table unchanged.
    """
    raw = read_lake_table(spark, raw_zone, name)
    cleaner = CLEANERS.get(name)
    cleaned = cleaner is not None
    out = raw
    if cleaner is not None:
        try:
            out = cleaner(raw)
        except MissingColumnsError:
            if on_error != "passthrough":
                raise
            log.warning("copying %s unchanged: its cleaner could not run", name, exc_info=True)
            cleaned = False
    write_lake_table(out, processed_zone, name)
    rows_in = raw.count()
    rows_out = read_lake_table(spark, processed_zone, name).count()
    return name, rows_in, rows_out, cleaned


def curate_lake(spark: SparkSession, raw_zone: str, processed_zone: str,
                tables: list[str] | tuple[str, ...] | None = None,
                on_error: str = "raise") -> DataFrame:
    """Clean every table of the raw zone (its direct children, or ``tables``).

    Returns one row per table: table_name, rows_in, rows_out, cleaned. Rows
    are never added or removed, so rows_out equals rows_in.
    """
    names = list(tables) if tables is not None else list_zone_tables(spark, raw_zone)
    report = run_concurrently(
        [lambda n=n: curate_table(spark, raw_zone, processed_zone, n, on_error) for n in names])
    return spark.createDataFrame(report, CURATE_REPORT)


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark jobs (one per table) at the same time, results in order.

    Each table is a separate job; submitting them together lets small tables
    share the cluster instead of queueing behind each other. Any failure is
    raised after all jobs end.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


# DuckDB oracle of the curation report over the five catalogue tables.
CURATE_LAKE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_in, count(*) AS rows_out, "
    f"{'true' if name in CLEANERS else 'false'} AS cleaned FROM {name}"
    for name in ("papers_with_abstracts", "links_between_papers_and_code", "datasets",
                 "evaluation_tables", "methods"))
