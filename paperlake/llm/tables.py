"""Steps that several corpus operators share: document columns and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir, remove_work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def write_table(df: DataFrame, path: str) -> None:
    """Write a table, and drop what Spark shuffled for it as soon as it is written.

    Spark otherwise keeps the shuffled files until the driver collects its garbage, which may be hours later.
    """
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(cleanup, before)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, and Spark plans
    joins from the table's real size: a small table is broadcast, a large one shuffled.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    write_table(df, path)
    for paths in _recorded:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_recorded: list[list[str]] = []


@contextmanager
def saved_paths() -> Iterator[list[str]]:
    """The paths of the tables that ``saved`` writes inside the ``with`` block, in order."""
    paths: list[str] = []
    _recorded.append(paths)
    try:
        yield paths
    finally:
        _recorded.remove(paths)


@contextmanager
def temporary(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``saved``, for a table that is only read inside the ``with`` block and removed after it."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    write_table(df, path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_work_dir(df.sparkSession, path)


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null gives none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), lambda w: w != "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs``, read from a struct named ``row``, with another text.

    Steps that carry rows in one struct can name their own columns freely.
    """
    return [(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns]
