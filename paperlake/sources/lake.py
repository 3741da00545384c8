"""Lake zones: directories of Parquet tables named ``<zone>/<table>.parquet``.

A zone may live on a local disk or on any Hadoop-compatible store (HDFS, an
object store). Tables are replaced whole on every run; a table counts as
complete only when Spark's ``_SUCCESS`` marker is present, so a write that
stopped half-way is never mistaken for a finished one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(zone: str, name: str) -> str:
    """Location of a table; tolerates one trailing '/' on the zone."""
    return f"{zone.rstrip('/')}/{name}.parquet"


def read_lake_table(spark: SparkSession, zone: str, name: str) -> DataFrame:
    """Scan one table of a zone. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(zone, name))


def write_lake_table(df: DataFrame, zone: str, name: str,
                     partition_by: Iterable[str] | None = None) -> str:
    """Write a table under its name, replacing the old copy (stale partitions included)."""
    path = table_path(zone, name)
    writer = df.write.mode("overwrite")
    cols = list(partition_by or ())
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, zone: str, name: str) -> bool:
    """True when the table exists and its write finished (``_SUCCESS`` is present)."""
    fs, hpath = _hadoop_path(spark, table_path(zone, name) + "/_SUCCESS")
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def clear_lake_table(spark: SparkSession, zone: str, name: str) -> None:
    """Replace a table by an empty one without a completion marker, before it is written anew.

    A run that stops in between then leaves a table that the next run knows to be incomplete.
    """
    (spark.createDataFrame([], "pending string")
     .write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{zone.rstrip('/')}/{name}.parquet"))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never an input path)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_zone_tables(spark: SparkSession, zone: str) -> list[str]:
    """Names of the tables that are direct children of a zone, sorted.

    Only ``*.parquet`` entries directly under the zone count; nested folders of
    earlier tools are not tables of this zone.
    """
    fs, hpath = _hadoop_path(spark, zone.rstrip("/"))
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        entry = status.getPath().getName()
        if entry.endswith(".parquet") and not entry.startswith(("_", ".")):
            names.append(entry[: -len(".parquet")])
    return sorted(names)


def write_warehouse_table(df: DataFrame, warehouse: str, table: str, fmt: str = "parquet",
                          options: dict[str, str] | None = None,
                          partition_by: Iterable[str] | None = None) -> str:
    """Replace one warehouse table.

    ``warehouse`` is either a storage location (a path or URI, written as
    ``<warehouse>/<table>``) or, prefixed with ``catalog:``, a database of
    the session catalog written with ``saveAsTable``. A connector such as a
    cloud warehouse is reached through ``fmt`` and ``options``.
    """
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    cols = list(partition_by or ())
    if cols:
        writer = writer.partitionBy(*cols)
    if warehouse.startswith("catalog:"):
        name = f"{warehouse[len('catalog:'):]}.{table}"
        writer.saveAsTable(name)
        return name
    path = f"{warehouse.rstrip('/')}/{table}"
    writer.save(path)
    return path


def read_warehouse_table(spark: SparkSession, warehouse: str, table: str,
                         fmt: str = "parquet") -> DataFrame:
    if warehouse.startswith("catalog:"):
        return spark.table(f"{warehouse[len('catalog:'):]}.{table}")
    return spark.read.format(fmt).load(f"{warehouse.rstrip('/')}/{table}")
