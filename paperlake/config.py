"""Run-wide settings: the date cut-off, session creation and shared scratch space."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The usual cut-off of the dashboards: rows dated on or after it are "future".
DEFAULT_AS_OF = dt.date(2023, 1, 1)

CATALOGUE_TABLES = (
    "papers_with_abstracts",
    "links_between_papers_and_code",
    "datasets",
    "evaluation_tables",
    "methods",
)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """Resolve the cut-off once per run.

    ``None`` means today in the session time zone. The result is a plain date
    so that every mart of one run uses the same literal cut-off.
    """
    if as_of is None:
        return spark.sql("SELECT current_date() AS d").first()["d"]
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def build_session(app_name: str = "paperlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create a session tuned for the catalogue jobs.

    Adaptive execution re-plans every shuffle from its measured size: it
    coalesces small partitions towards 128 MB, turns joins whose measured
    side is small into broadcasts, and splits skewed join partitions (one
    repository holds a tenth of all links; one author may sit on many papers).
    Scans cut files into 128 MB splits, which keeps a split of paper rows with
    200 KB abstracts well inside a task's memory. ``shuffle_partitions`` is
    the starting partition count that adaptive execution coalesces from; size
    it to the largest shuffle divided by about 128 MB (for example 8000 for a
    1 TB shuffle) and leave the rest to coalescing.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, an object
    store). Only a local-mode session without the setting gets a fresh
    temporary folder, so that tests and laptops work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable from every executor")
        root = tempfile.mkdtemp(prefix="paperlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh, unique folder under the shared checkpoint root for one run.

    Spark's writers make the folder on whatever file system the path names.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a work table that the calling step wrote and no longer needs."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
