"""Repeatable looks at raw rows, as a person inspecting a dump would take them.

Spark tables have no row order, so every look fixes one: paper URL, then
title, then date, nulls first, in UTF-8 byte order. A top-n sort keeps only
n rows per partition, so no global sort of the table happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSPECTION_ORDER = ("paper_url", "title", "date")


def _order():
    return [F.col(c).asc_nulls_first() for c in INSPECTION_ORDER]


def preview_rows(raw_papers: DataFrame, n: int = 10) -> DataFrame:
    """The first n raw paper rows in the inspection order (repeats are separate rows)."""
    return raw_papers.select("paper_url", "title", "date").orderBy(*_order()).limit(n)


def row_at_position(raw_papers: DataFrame, position: int = 20) -> DataFrame:
    """The raw paper row at a zero-based position of the inspection order, or none."""
    cols = ["paper_url", "title", "arxiv_id", "proceeding", "date"]
    # arxiv_id and proceeding only break ties between rows equal on the order keys.
    order = _order() + [F.col("arxiv_id").asc_nulls_first(), F.col("proceeding").asc_nulls_first()]
    return raw_papers.select(*cols).orderBy(*order).offset(position).limit(1)


def rows_at_positions(table: DataFrame, name: str, columns: list[str], positions: list[int]) -> DataFrame:
    """(table_name, position, cells): the rows at zero-based positions when ordered by ``columns``.

    Only as many rows as the last position needs are sorted out of each partition.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    first = table.select(*columns).orderBy(*order).limit(max(positions) + 1)
    number = F.row_number().over(Window.orderBy(*order)) - 1
    return (first.withColumn("position", number).where(F.col("position").isin(*positions))
            .select(F.lit(name).alias("table_name"), "position",
                    F.array(*[F.col(c).cast("string") for c in columns]).alias("cells")))


PREVIEW_ROWS_SQL = (
    "SELECT paper_url, title, date FROM papers_with_abstracts "
    "ORDER BY paper_url NULLS FIRST, title NULLS FIRST, date NULLS FIRST LIMIT 10")
ROW_AT_POSITION_SQL = (
    "SELECT paper_url, title, arxiv_id, proceeding, date FROM papers_with_abstracts "
    "ORDER BY paper_url NULLS FIRST, title NULLS FIRST, date NULLS FIRST, arxiv_id NULLS FIRST, "
    "proceeding NULLS FIRST LIMIT 1 OFFSET 20")
