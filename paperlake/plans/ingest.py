"""Ingestion: staged dump records to raw, quarantine and processed lake tables.

Lake layout under one root (local or any Hadoop URI):

* ``raw/<table>.parquet``: landed records of each dump, typed by its raw
  schema, unknown fields in ``extra_fields``;
* ``quarantine/<table>.parquet``: rejected records with their reason;
* ``processed/<table>.parquet``: the cleaned tables;
* ``_ingest/report/<table>.parquet`` and ``_ingest/status/<table>.parquet``:
  per-dump counts and per-record statuses.

Records are parsed once; the classified records are written to a staging
table so that the raw tables, quarantine and statuses read a short lineage
instead of parsing again. A dump's raw table is written last, after its
report and statuses, so its ``_SUCCESS`` marker means the whole dump is
done. With ``skip_complete`` a rerun lands only dumps whose raw table is
absent or lacks the marker, and never reads the records of the others.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.plans.lake import curate_lake, run_concurrently
from paperlake.schemas import DUMP_SCHEMAS, FILE_SCHEMAS, table_name
from paperlake.sources import arrays, dumps
from paperlake.sources.lake import (
    clear_lake_table,
    is_complete,
    list_zone_tables,
    path_exists,
    read_lake_table,
    remove_own_path,
    write_lake_table,
)


UNKNOWN_DUMPS = "unknown_dumps"


def zones(lake: str) -> dict[str, str]:
    root = lake.rstrip("/")
    return {"raw": f"{root}/raw", "processed": f"{root}/processed",
            "quarantine": f"{root}/quarantine", "report": f"{root}/_ingest/report",
            "status": f"{root}/_ingest/status", "staging": f"{root}/_ingest/staging"}


def land_dumps(spark: SparkSession, records: DataFrame, lake: str,
               skip_complete: bool = False,
               dump_names: list[str] | tuple[str, ...] | None = None) -> list[str]:
    """Land the dumps (all known ones by default) into the raw zone; return those written."""
    z = zones(lake)
    names = list(dump_names) if dump_names is not None else list(DUMP_SCHEMAS)
    wanted = [d for d in names
              if not (skip_complete and is_complete(spark, z["raw"], table_name(d)))]
    if not wanted:
        return []
    chosen = F.col("dump").isin(*wanted)
    if dump_names is None:
        chosen = chosen | F.col("dump").isNull() | ~F.col("dump").isin(*DUMP_SCHEMAS)
    todo = records.where(chosen)
    staging = f"{z['staging']}/run-{uuid.uuid4().hex[:12]}"
    dumps.for_staging(dumps.classify_records(todo)).write.partitionBy("dump").parquet(staging)
    classified = spark.read.parquet(staging)

    def land(dump: str) -> None:
        name = table_name(dump)
        if is_complete(spark, z["raw"], name):
            clear_lake_table(spark, z["raw"], name)
        mine = classified.where(F.col("dump") == dump)
        counts = mine.agg(
            F.lit(dump).alias("dump"),
            F.count(F.when(F.col("status") == "landed", True)).alias("landed_rows"),
            F.count(F.when(F.col("status") != "landed", True)).alias("rejected_rows"))
        write_lake_table(counts, z["report"], name)
        write_lake_table(dumps.record_statuses(mine), z["status"], name)
        write_lake_table(dumps.quarantine_records(mine), z["quarantine"], name)
        # Written last: its completion marker means the whole dump is done.
        write_lake_table(dumps.land_records(mine, dump), z["raw"], name)

    def land_unknown() -> None:
        """Records of dumps without a raw schema get a status and go to quarantine."""
        stray = classified.where(F.col("dump").isNull() | ~F.col("dump").isin(*DUMP_SCHEMAS))
        write_lake_table(dumps.record_statuses(stray), z["status"], UNKNOWN_DUMPS)
        write_lake_table(dumps.quarantine_records(stray), z["quarantine"], UNKNOWN_DUMPS)

    run_concurrently([lambda d=d: land(d) for d in wanted] + [land_unknown] * (dump_names is None))
    remove_own_path(spark, staging)
    return wanted


def ingest_dumps(spark: SparkSession, records: DataFrame, lake: str,
                 skip_complete: bool = False, on_error: str = "raise") -> DataFrame:
    """Land, quarantine and clean the staged records; return each record's status.

    The processed zone is rebuilt from the whole raw zone, so it matches an
    uninterrupted run whatever was skipped.
    """
    land_dumps(spark, records, lake, skip_complete)
    z = zones(lake)
    curate_lake(spark, z["raw"], z["processed"], list_zone_tables(spark, z["raw"]), on_error)
    return read_lake_statuses(spark, lake)


STATUS_SCHEMA = "record_id bigint, dump string, dumped_at timestamp_ntz, status string"
REPORT_SCHEMA = "dump string, landed_rows bigint, rejected_rows bigint"


def _union_or_empty(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_lake_statuses(spark: SparkSession, lake: str) -> DataFrame:
    z = zones(lake)
    parts = [read_lake_table(spark, z["status"], n) for n in list_zone_tables(spark, z["status"])]
    return _union_or_empty(spark, parts, STATUS_SCHEMA)


def ingest_report(spark: SparkSession, lake: str) -> DataFrame:
    """Per dump: landed and rejected record counts of the last landing."""
    z = zones(lake)
    names = [table_name(d) for d in DUMP_SCHEMAS if is_complete(spark, z["raw"], table_name(d))]
    parts = [read_lake_table(spark, z["report"], n) for n in names]
    return _union_or_empty(spark, parts, REPORT_SCHEMA)


# DuckDB oracle: the status of every staged record.
INGEST_DUMPS_SQL = f"SELECT record_id, dump, dumped_at, status FROM ({dumps.RECORD_STATUS_SQL})"


# Whole dumps: a folder of shards with one record per line, or one file with an array of records.

def dump_file_uri(base_uri: str, dump: str, suffix: str = ".json.gz") -> str:
    """Location of a staged dump file; the dump name keeps its hyphens."""
    return f"{base_uri.rstrip('/')}/{dump}{suffix}"


def land_raw_if_absent(spark: SparkSession, base_uri: str, lake: str, dump: str,
                       skip_existing: bool = True) -> bool:
    """Land one dump into the raw zone unless a complete raw table is already there.

    A folder named like the dump holds shards with one record per line, which are read in
    parallel; without it, the dump is the single file ``<dump>.json.gz`` with an array of records, which is
    cut into such shards first. A file that is cut short fails there, and the raw table stays as it was.
    The schema is inferred, so fields the dump added later are kept; the
    fields of the dump's raw schema are then given their declared types (and
    added as nulls when the file lacks them). Returns whether the table was
    written.
    """
    z = zones(lake)
    name = table_name(dump)
    if skip_existing and is_complete(spark, z["raw"], name):
        return False
    shards = dump_file_uri(base_uri, dump, suffix="")
    staging = None if path_exists(spark, shards) else f"{z['staging']}/array-{uuid.uuid4().hex[:12]}"
    if staging:
        arrays.write_shards(spark, dump_file_uri(base_uri, dump), staging)
    schema = FILE_SCHEMAS.get(dump)
    df = dumps.read_json_dump(spark, staging or shards, schema)
    if schema is not None:
        df = dumps.conform_to_schema(df, schema)
    write_lake_table(df, z["raw"], name)
    if staging:
        remove_own_path(spark, staging)
    return True


def ingest_dump_files(spark: SparkSession, base_uri: str, dump_names: list[str] | tuple[str, ...],
                      lake: str, skip_existing: bool = False, on_error: str = "raise") -> DataFrame:
    """Weekly dump files to the raw and processed zones; returns the curation report."""
    run_concurrently([lambda d=d: land_raw_if_absent(spark, base_uri, lake, d, skip_existing)
                      for d in dump_names])
    z = zones(lake)
    return curate_lake(spark, z["raw"], z["processed"], list_zone_tables(spark, z["raw"]), on_error)


def publish_zone(spark: SparkSession, source_lake: str, target_lake: str, zone: str) -> list[str]:
    """Copy every table of a zone to another lake root under the same relative path.

    Used to promote a lake built in one place (a staging bucket, a local run)
    to where readers look; the copy is a distributed read and write.
    """
    src, dst = zones(source_lake)[zone], zones(target_lake)[zone]
    names = list_zone_tables(spark, src)
    run_concurrently([lambda n=n: write_lake_table(read_lake_table(spark, src, n), dst, n)
                      for n in names])
    return names


def catalogue_records(spark: SparkSession, zone: str) -> DataFrame:
    """One row per record of the five processed tables of a zone: table_name, url, name, labels, date."""
    nothing = F.lit(None)
    shown = {
        "papers_with_abstracts": (F.col("paper_url"), F.col("title"), F.col("tasks"), F.col("date")),
        "links_between_papers_and_code": (F.col("paper_url"), F.col("repo_url"), nothing, nothing),
        "datasets": (F.col("url"), F.col("name"), F.col("tasks"), F.col("introduced_date")),
        "evaluation_tables": (nothing, F.col("task"), F.col("datasets.dataset"), nothing),
        "methods": (F.col("paper.url"), F.col("name"), F.col("collections.collection"), nothing),
    }
    parts = [read_lake_table(spark, zone, table).select(
        F.lit(table).alias("table_name"), url.cast("string").alias("url"), name.alias("name"),
        labels.cast("array<string>").alias("labels"), date.cast("timestamp_ntz").alias("date"))
        for table, (url, name, labels, date) in shown.items()]
    return functools.reduce(DataFrame.unionByName, parts)
