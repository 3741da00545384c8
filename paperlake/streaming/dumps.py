"""Streaming jobs over staged dump records.

Dump record files arrive in a landing folder (``dump_records*.parquet``) and
are read by Spark's file stream source in arrival order, a bounded number of
files per micro-batch. Each job keeps its progress in a checkpoint folder on
shared storage, so a stopped job resumes where it stopped: files already
committed are not read again, and a micro-batch that was cut short is
replayed. Every sink is written per micro-batch into a folder named by the
batch id and replaced on replay, so a replay never duplicates rows.

* ``start_ingest_stream``: lands records per dump, quarantines rejected ones
  and records every record's status;
* ``start_weekly_task_counts_stream``: counts paper records per dump week
  and task, keeping each week's state until records more than six weeks late
  can no longer arrive (watermark on ``dumped_at``);
* ``start_latest_papers_stream``: appends the newest version of each paper in
  a micro-batch, from which the current papers are read;
* ``start_late_records_stream``: reports records that arrived more than a
  day after their dump.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paperlake.functions import normalize_labels, parse_catalogue_date
from paperlake.operators.curate import date_sql, labels_sql
from paperlake.schemas import DUMP_SCHEMAS, table_name
from paperlake.sources import dumps
from paperlake.sources.lake import path_exists

PAPERS_DUMP = "papers-with-abstracts"
# Staged records as read from landing files (a file source reads every column as nullable).
RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("dump", T.StringType()),
    T.StructField("dumped_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
LATE_AFTER_HOURS = 24
LATENESS_ALLOWED = "6 weeks"
MAX_BYTES_PER_TRIGGER = 64 << 30


def dump_record_stream(spark: SparkSession, landing_dir: str,
                       pattern: str = "dump_records*.parquet",
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Dump record files of a landing folder as a stream, oldest files first.

    A micro-batch takes whole files: up to ``max_files_per_trigger`` if that is given, else
    files of ``max_bytes_per_trigger`` together, and one file at least.
    """
    reader = (spark.readStream.schema(RECORD_SCHEMA).option("basePath", landing_dir)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def read_sink(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs of a sink; an empty table before the first batch."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(root)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _run(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
         output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# Ingestion with quarantine.

def ingest_stream_paths(lake: str) -> dict[str, str]:
    root = lake.rstrip("/")
    return {"raw": f"{root}/raw", "quarantine": f"{root}/quarantine/dump_records.parquet",
            "status": f"{root}/_ingest/status.parquet"}


def start_ingest_stream(records: DataFrame, lake: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Land each micro-batch: raw rows per dump, quarantine, and per-record statuses."""
    paths = ingest_stream_paths(lake)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Parsed once for all sinks; a lost executor's share is parsed again from the landing files.
        classified = dumps.for_staging(dumps.classify_records(batch)).persist()
        try:
            for dump in DUMP_SCHEMAS:
                raw_root = f"{paths['raw']}/{table_name(dump)}.parquet"
                dumps.land_records(classified, dump).write.mode("overwrite") \
                    .parquet(_batch_path(raw_root, batch_id))
            dumps.quarantine_records(classified).write.mode("overwrite") \
                .parquet(_batch_path(paths["quarantine"], batch_id))
            dumps.record_statuses(classified).write.mode("overwrite") \
                .parquet(_batch_path(paths["status"], batch_id))
        finally:
            classified.unpersist()

    return _run(records, checkpoint, land, available_now=available_now)


def read_ingest_statuses(spark: SparkSession, lake: str) -> DataFrame:
    """Status of every record landed so far (one row per record)."""
    statuses = read_sink(spark, ingest_stream_paths(lake)["status"],
                         "record_id bigint, dump string, dumped_at timestamp_ntz, status string")
    return statuses.select("record_id", "dump", "dumped_at", "status")


# Weekly task counts.

def landed_papers(records: DataFrame) -> DataFrame:
    """Landed paper records with their parsed record (batch or stream)."""
    classified = dumps.classify_records(records.where(F.col("dump") == PAPERS_DUMP))
    return classified.where(F.col("status") == "landed")


def weekly_task_rows(records: DataFrame) -> DataFrame:
    """(week, task) per landed paper record and normalised task."""
    tasks = normalize_labels(dumps.record_field(F.col("record"), "tasks", "array<string>"))
    return landed_papers(records).select(F.col("dumped_at").alias("week"),
                                         F.explode(tasks).alias("task"))


def utc_instant(wall_clock: Column) -> Column:
    """A ``timestamp_ntz`` read as UTC, as the instant type watermarks need.

    It goes through seconds since the epoch, so the session time zone (and its
    daylight-saving gaps) cannot shift it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall_clock))


def weekly_task_counts(records: DataFrame) -> DataFrame:
    """Batch form: usable paper records per dump week and task."""
    return weekly_task_rows(records).groupBy("week", "task").agg(
        F.count(F.lit(1)).alias("n_records"))


def start_weekly_task_counts_stream(records: DataFrame, output: str, checkpoint: str,
                                    lateness: str = LATENESS_ALLOWED,
                                    available_now: bool = True) -> StreamingQuery:
    """Running counts per (week, task); each micro-batch writes the groups it changed."""
    counts = (weekly_task_rows(records).withColumn("event_time", utc_instant(F.col("week")))
              .withWatermark("event_time", lateness)
              .groupBy("event_time", "week", "task").agg(F.count(F.lit(1)).alias("n_records")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.drop("event_time").write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _run(counts, checkpoint, write, output_mode="update", available_now=available_now)


def read_latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final count per (week, task): the value written by the latest micro-batch."""
    changes = read_sink(spark, output, "week timestamp_ntz, task string, n_records bigint")
    return (changes.groupBy("week", "task")
            .agg(F.max_by("n_records", "batch_id").alias("n_records")))


# Newest version of each paper.

def paper_versions(records: DataFrame) -> DataFrame:
    """(paper_url, title, date, dumped_at, record_id) of landed paper records with a URL."""
    rec = F.col("record")
    return (landed_papers(records)
            .select(dumps.record_field(rec, "paper_url").alias("paper_url"),
                    dumps.record_field(rec, "title").alias("title"),
                    parse_catalogue_date(dumps.record_field(rec, "date")).alias("date"),
                    "dumped_at", "record_id")
            .where(F.col("paper_url").isNotNull()))


def newest_per_paper(versions: DataFrame) -> DataFrame:
    """Keep, per paper URL, the version with the latest dump, then the largest record id."""
    newest = F.max_by(F.struct("title", "date", "dumped_at", "record_id"), F.struct("dumped_at", "record_id"))
    return (versions.groupBy("paper_url").agg(newest.alias("v"))
            .select("paper_url", "v.title", "v.date", "v.dumped_at", "v.record_id"))


def start_latest_papers_stream(records: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's newest version of every paper it holds.

    A replayed batch rewrites its own folder. ``read_current_papers`` picks the newest version of
    all batches, so a late record never replaces a version with a later dump date.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        newest_per_paper(paper_versions(batch)).write.mode("overwrite").parquet(_batch_path(table, batch_id))

    return _run(records, checkpoint, append, available_now=available_now)


def read_current_papers(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every paper that the stream has appended so far."""
    return newest_per_paper(read_sink(spark, table, "paper_url string, title string, date timestamp_ntz, "
                                                    "dumped_at timestamp_ntz, record_id bigint"))


# Late records.

def late_records(records: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Records that reached the lake more than ``hours`` after their dump (batch or stream).

    ``delay_hours`` is the whole number of hours from dump to arrival, rounded down.
    """
    return (records
            .where(F.col("arrived_at") > F.col("dumped_at") + F.expr(f"INTERVAL {hours} HOURS"))
            .select("record_id", "dump", "dumped_at", "arrived_at",
                    F.timestamp_diff("HOUR", "dumped_at", "arrived_at").cast("bigint")
                    .alias("delay_hours")))


def start_late_records_stream(records: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        late_records(batch).write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _run(records, checkpoint, write, available_now=available_now)


# DuckDB oracles of the streams' final states over the whole table.
_LANDED_PAPERS_SQL = (f"SELECT * FROM ({dumps.RECORD_STATUS_SQL}) "
                      f"WHERE dump = '{PAPERS_DUMP}' AND status = 'landed'")
STREAM_INGEST_DUMP_RECORDS_SQL = (
    f"SELECT record_id, dump, dumped_at, status FROM ({dumps.RECORD_STATUS_SQL})")
STREAM_WEEKLY_TASK_COUNTS_SQL = (
    "WITH t AS (SELECT dumped_at AS week, unnest("
    + labels_sql("from_json(json_extract(body, '$.tasks'), '[\"VARCHAR\"]')")
    + f") AS task FROM ({_LANDED_PAPERS_SQL})) "
    "SELECT week, task, count(*) AS n_records FROM t GROUP BY ALL")
MERGE_LATEST_PAPERS_SQL = (
    "SELECT json_extract_string(body, '$.paper_url') AS paper_url, "
    "json_extract_string(body, '$.title') AS title, "
    + date_sql("json_extract_string(body, '$.date')") + " AS date, dumped_at, record_id "
    f"FROM ({_LANDED_PAPERS_SQL}) WHERE json_extract_string(body, '$.paper_url') IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY json_extract_string(body, '$.paper_url') "
    "ORDER BY dumped_at DESC, record_id DESC) = 1")
LATE_RECORDS_SQL = (
    "SELECT record_id, dump, dumped_at, arrived_at, "
    "(epoch_us(arrived_at) - epoch_us(dumped_at)) // 3600000000 AS delay_hours FROM dump_records "
    "WHERE arrived_at > dumped_at + INTERVAL 24 HOUR")
