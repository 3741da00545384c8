"""Watching weekly dumps as they arrive, and reporting deliveries that stop early.

A delivery is all records of one dump and week. It is stalled if fewer than half as many of its records arrive
within a day as of the delivery before. Each micro-batch appends what it adds to the deliveries' counts: one row for
the records on time, and the times of late ones. The state of all deliveries follows from these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlake.streaming.dumps import LATE_AFTER_HOURS, _batch_path, _run, read_sink

ARRIVALS = "dump string, dumped_at timestamp_ntz, late_at timestamp_ntz, n bigint, newest timestamp_ntz"
REPORTS = "dump string, dumped_at timestamp_ntz, n_on_time bigint"


def arrivals(records: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """(dump, dumped_at, late_at, n, newest): records counted by delivery, and by time if they are late."""
    late = F.when(F.col("arrived_at") > F.col("dumped_at") + F.expr(f"INTERVAL {hours} HOURS"), F.col("arrived_at"))
    return (records.groupBy("dump", "dumped_at", late.alias("late_at"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("newest")))


def stalled_deliveries(counts: DataFrame) -> DataFrame:
    """(dump, dumped_at, n_on_time, recovered_at) of the stalled deliveries.

    ``recovered_at`` is when late records made up for half of the delivery before, null if they never did.
    """
    on_time = counts.groupBy("dump", "dumped_at").agg(
        F.coalesce(F.sum(F.when(F.col("late_at").isNull(), F.col("n"))), F.lit(0)).alias("n_on_time"))
    before = F.lag("n_on_time").over(Window.partitionBy("dump").orderBy("dumped_at"))
    stalled = (on_time.withColumn("missing", F.ceil(before / 2) - F.col("n_on_time")).where("missing > 0"))
    late = (counts.where("late_at IS NOT NULL").groupBy("dump", "dumped_at", "late_at").agg(F.sum("n").alias("n"))
            .join(stalled, ["dump", "dumped_at"]))
    so_far = F.sum("n").over(Window.partitionBy("dump", "dumped_at").orderBy("late_at"))
    recovered = (late.withColumn("so_far", so_far).where("so_far >= missing")
                 .groupBy("dump", "dumped_at").agg(F.min("late_at").alias("recovered_at")))
    return stalled.join(recovered, ["dump", "dumped_at"], "left").select("dump", "dumped_at", "n_on_time", "recovered_at")


def start_stalled_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count deliveries as their records arrive, and report each stalled one once.

    A delivery is reported by the first micro-batch that reaches beyond its day. A micro-batch that is replayed after a stop
    rewrites its own counts and reports from the same earlier ones.
    """
    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals(batch).write.mode("overwrite").parquet(_batch_path(f"{root}/arrivals", batch_id))
        counts = read_sink(spark, f"{root}/arrivals", ARRIVALS).where(F.col("batch_id") <= batch_id)
        newest = counts.agg(F.max("newest")).first()[0]
        told = read_sink(spark, f"{root}/reports", REPORTS).where(F.col("batch_id") < batch_id)
        is_over = F.col("dumped_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS") < F.lit(newest and str(newest)).cast("timestamp_ntz")
        new = (stalled_deliveries(counts).where(is_over)
               .join(told, ["dump", "dumped_at"], "left_anti").select("dump", "dumped_at", "n_on_time"))
        new.write.mode("overwrite").parquet(_batch_path(f"{root}/reports", batch_id))

    return _run(records, checkpoint, watch, available_now=available_now)


def read_stalled(spark: SparkSession, root: str) -> DataFrame:
    """The stalled deliveries by all records so far."""
    return stalled_deliveries(read_sink(spark, f"{root}/arrivals", ARRIVALS))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports given so far, with the micro-batch that gave each."""
    return read_sink(spark, f"{root}/reports", REPORTS)
