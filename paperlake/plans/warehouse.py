"""The warehouse: five marts from the processed zone, and the weekly refresh.

One cut-off is resolved at the start of a run and used by every mart and
count of that run, so a run across midnight cannot mix two cut-offs. Each
mart replaces its old copy. The marts read the processed zone, where
``date`` is a typed timestamp, so the cut-off filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.config import new_work_dir, remove_work_dir, resolve_as_of
from paperlake.operators import analyses, marts
from paperlake.operators.analyses import count_rows_and_distinct
from paperlake.operators.curate import CLEANERS
from paperlake.plans.lake import curate_lake, run_concurrently
from paperlake.schemas import DUMP_SCHEMAS, MART_NAMES, table_name
from paperlake.sources import dumps
from paperlake.sources.lake import read_lake_table, read_warehouse_table, write_warehouse_table

# Each dashboard analysis: its mart, the grouped column and the distinct-counted column.
ANALYSIS_SPECS = {
    "papers_per_task": ("papers_tasks", "task", "title"),
    "datasets_per_task": ("datasets_tasks", "task", "dataset_name"),
    "papers_per_framework": ("papers_framework", "framework", "title"),
    "papers_per_proceeding": ("papers_proceedings", "proceeding", "title"),
    "datasets_per_language": ("datasets_languages", "language", "dataset_name"),
}


def build_warehouse(spark: SparkSession, processed_zone: str, warehouse: str,
                    as_of: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the five marts (replacing old copies); return (mart, n_rows) read back."""
    cutoff = resolve_as_of(spark, as_of)
    papers = read_lake_table(spark, processed_zone, "papers_with_abstracts")
    links = read_lake_table(spark, processed_zone, "links_between_papers_and_code")
    datasets = read_lake_table(spark, processed_zone, "datasets")
    built = marts.build_marts(papers, links, datasets, cutoff)
    run_concurrently([lambda n=n: write_warehouse_table(built[n], warehouse, n, fmt=fmt)
                      for n in MART_NAMES])
    return mart_sizes(spark, warehouse, fmt)


def mart_sizes(spark: SparkSession, warehouse: str, fmt: str = "parquet") -> DataFrame:
    counts = run_concurrently(
        [lambda n=n: (n, read_warehouse_table(spark, warehouse, n, fmt).count()) for n in MART_NAMES])
    return spark.createDataFrame(counts, "mart string, n_rows bigint")


def dashboard_counts(spark: SparkSession, warehouse: str, fmt: str = "parquet") -> DataFrame:
    """The five analyses over the written marts, as one table tagged by analysis."""
    out = None
    for analysis, (mart, group, distinct) in ANALYSIS_SPECS.items():
        counted = count_rows_and_distinct(read_warehouse_table(spark, warehouse, mart, fmt),
                                          group, distinct, "n_items")
        part = counted.select(F.lit(analysis).alias("analysis"), F.col(group).alias("label"),
                              "n_rows", "n_items")
        out = part if out is None else out.unionByName(part)
    return out


VERSION_FOLDER = "%Y-%m-%dT%H-%M-%S-%f"
VERSION_PATTERN = "yyyy-MM-dd'T'HH-mm-ss-SSSSSS"


def build_versions(spark: SparkSession, records: DataFrame, warehouse: str,
                   weeks: Sequence[dt.datetime] | None = None) -> list[dt.datetime]:
    """Build the five marts of every weekly dump among the staged records, or of the given weeks.

    Each week's marts come from that week's landed records alone and are cut at the day of its
    dump. They are kept as ``<warehouse>/<mart>/version=<week>``: building a week again replaces
    its own folders and no others. The records are classified once, for all weeks.
    """
    if weeks is not None:
        records = records.where(F.col("dumped_at").isin(*[F.lit(str(w)).cast("timestamp_ntz") for w in weeks]))
    classified = dumps.classify_records(records).where(F.col("status") == "landed")
    staging = new_work_dir(spark, "dump-versions")
    (dumps.for_staging(classified).withColumn("version", F.date_format("dumped_at", VERSION_PATTERN))
     .write.partitionBy("dump", "version").parquet(staging))
    landed = spark.read.schema("record variant, status string, dumped_at timestamp_ntz, dump string, version string").parquet(staging)
    found = [row["dumped_at"] for row in landed.select("dumped_at").distinct().collect()]

    def build(week: dt.datetime) -> None:
        version = week.strftime(VERSION_FOLDER)
        mine = landed.where(F.col("version") == version)
        papers, links, datasets = (CLEANERS[table_name(d)](dumps.land_records(mine, d)) for d in DUMP_SCHEMAS)
        for name, mart in marts.build_marts(papers, links, datasets, week.date()).items():
            write_warehouse_table(mart, warehouse, f"{name}/version={version}")

    run_concurrently([lambda w=w: build(w) for w in found])
    remove_work_dir(spark, staging)
    return sorted(found)


def version_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The five dashboard counts of every kept version."""
    parts = []
    for analysis, (mart, group, distinct) in ANALYSIS_SPECS.items():
        columns = f"{group} string, {distinct} string, version string"
        kept = spark.read.schema(columns).parquet(f"{warehouse.rstrip('/')}/{mart}")
        parts.append(count_rows_and_distinct(kept, ["version", group], distinct, "n_items").select(
            F.to_timestamp_ntz("version", F.lit(VERSION_PATTERN)).alias("version"), F.lit(analysis).alias("analysis"),
            F.col(group).alias("label"), "n_rows", "n_items"))
    return functools.reduce(DataFrame.unionByName, parts)


def weekly_refresh(spark: SparkSession, raw_zone: str, lake: str, warehouse: str,
                   as_of: dt.date | str | None = None,
                   tables: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Clean the raw zone, build the five marts and compute the five counts, one cut-off."""
    cutoff = resolve_as_of(spark, as_of)
    processed = f"{lake.rstrip('/')}/processed"
    curate_lake(spark, raw_zone, processed, tables)
    build_warehouse(spark, processed, warehouse, cutoff)
    return dashboard_counts(spark, warehouse)


def write_partitioned_marts(spark: SparkSession, papers: DataFrame, warehouse: str,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Write the paper-task mart partitioned by year, replacing every old partition.

    The overwrite is static (whatever the session's default), so partitions
    of earlier runs that the new rows lack are removed.
    """
    cutoff = resolve_as_of(spark, as_of)
    mart = marts.papers_tasks(papers, cutoff).withColumn("year", F.year("date"))
    # Rows of a year meet in few tasks, and a large year still spreads over several.
    mart = mart.hint("rebalance", "year")
    write_warehouse_table(mart, warehouse, "papers_tasks_by_year",
                          options={"partitionOverwriteMode": "static"}, partition_by=["year"])
    back = read_warehouse_table(spark, warehouse, "papers_tasks_by_year")
    return back.select("title", "date", "task", F.col("year").cast("int").alias("year"))


# DuckDB oracles over the raw tables, cut at 2023-01-01.
BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS n_rows FROM ({marts.MART_CTE_SQL[name]})"
    for name in MART_NAMES)
WEEKLY_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{analysis}' AS analysis, {group} AS label, n_rows, "
    f"{'n_datasets' if distinct == 'dataset_name' else 'n_papers'} AS n_items "
    f"FROM ({getattr(analyses, analysis.upper() + '_SQL')})"
    for analysis, (_, group, distinct) in ANALYSIS_SPECS.items())
WRITE_PARTITIONED_MARTS_SQL = (
    f"SELECT title, date, task, CAST(year(date) AS INTEGER) AS year FROM ({marts.PAPERS_TASKS_SQL})")
