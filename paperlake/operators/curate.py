"""Cleaners that turn raw catalogue tables into the processed zone.

A cleaner is one projection: it never adds, removes or deduplicates rows, so
it streams through the data with no shuffle. Unused columns are pruned by
Catalyst, so a job that only needs the tasks never reads the abstracts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions import normalize_labels, parse_catalogue_date, pluck_field
from paperlake.schemas import (
    PROCESSED_DATASETS_COLUMNS,
    PROCESSED_LINKS_COLUMNS,
    PROCESSED_PAPERS_COLUMNS,
)


class MissingColumnsError(ValueError):
    """A raw table lacks a column its cleaner needs."""


def _require(df: DataFrame, columns, table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns {missing}")


def curate_papers(raw: DataFrame) -> DataFrame:
    """Normalise author and task labels, parse the date, keep the eight processed columns."""
    _require(raw, PROCESSED_PAPERS_COLUMNS, "papers_with_abstracts")
    return raw.select(
        "paper_url", "arxiv_id", "title", "abstract", "proceeding",
        normalize_labels("authors").alias("authors"),
        normalize_labels("tasks").alias("tasks"),
        parse_catalogue_date("date").alias("date"),
    )


def curate_links(raw: DataFrame) -> DataFrame:
    """Keep the eight processed columns of the links unchanged, in their fixed order."""
    _require(raw, PROCESSED_LINKS_COLUMNS, "links_between_papers_and_code")
    return raw.select(*PROCESSED_LINKS_COLUMNS)


def _task_names(df: DataFrame) -> F.Column:
    """Task names of a dataset; raw tasks are records with a ``task`` field.

    A dump whose task lists are all empty may have been read with an inferred
    list-of-strings type; such a list is taken as names already.
    """
    element = df.schema["tasks"].dataType
    if isinstance(element, T.ArrayType) and isinstance(element.elementType, T.StructType):
        return pluck_field("tasks", "task")
    return F.col("tasks").cast("array<string>")


def curate_datasets(raw: DataFrame) -> DataFrame:
    """Take task names out of their records, normalise labels, parse the introduction date."""
    _require(raw, PROCESSED_DATASETS_COLUMNS, "datasets")
    return raw.select(
        "url", "name", "full_name", "description",
        parse_catalogue_date("introduced_date").alias("introduced_date"),
        normalize_labels(_task_names(raw)).alias("tasks"),
        normalize_labels("languages").alias("languages"),
        normalize_labels("variants").alias("variants"),
        F.col("num_papers").cast("bigint").alias("num_papers"),
    )


# Cleaner of each raw table, by table name. Tables without one pass through.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "papers_with_abstracts": curate_papers,
    "links_between_papers_and_code": curate_links,
    "datasets": curate_datasets,
}


def cast_paper_counts(datasets: DataFrame) -> DataFrame:
    """Narrow ``num_papers`` to a 32-bit integer; values that do not fit become null."""
    return datasets.select("url", "name", F.col("num_papers").try_cast("int").alias("num_papers"))


# DuckDB spellings of the cleaners. They restate the rules above independently
# (RE2 patterns, DuckDB list lambdas) and serve as test oracles over the same
# raw tables; ``{x}`` stands for the value being cleaned.
LABEL_SQL = (r"trim(regexp_replace(array_to_string(list_transform(regexp_extract_all(lower({x}), "
             r"'[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+'), lambda r: upper(r[1]) || r[2:]), ''), "
             r"'[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))")
DATE_PATTERN_SQL = (r"'^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?"
                    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?$'")
DATE_SQL = ("CASE WHEN regexp_matches({x}, " + DATE_PATTERN_SQL + ") THEN TRY_CAST("
            "regexp_extract({x}, " + DATE_PATTERN_SQL + ", 1) || '-' || "
            "coalesce(nullif(regexp_extract({x}, " + DATE_PATTERN_SQL + ", 2), ''), '01') || '-' || "
            "coalesce(nullif(regexp_extract({x}, " + DATE_PATTERN_SQL + ", 3), ''), '01') || ' ' || "
            "coalesce(nullif(regexp_extract({x}, " + DATE_PATTERN_SQL + ", 4), ''), '00:00:00') "
            "AS TIMESTAMP) END")
VENUE_SQL = r"regexp_extract({x}, '(?s)^(.*\p{L})', 1)"


def label_sql(x: str) -> str:
    return LABEL_SQL.replace("{x}", x)


def labels_sql(xs: str) -> str:
    return ("list_sort(list_distinct(list_transform(list_filter(" + xs +
            ", lambda e: e IS NOT NULL), lambda e: " + label_sql("e") + ")))")


def date_sql(x: str) -> str:
    return DATE_SQL.replace("{x}", x)


def venue_sql(x: str) -> str:
    return VENUE_SQL.replace("{x}", x)


CURATED_PAPERS_SQL = (
    "SELECT paper_url, arxiv_id, title, abstract, proceeding, "
    f"{labels_sql('authors')} AS authors, {labels_sql('tasks')} AS tasks, "
    f"{date_sql('date')} AS date FROM papers_with_abstracts")

CURATED_LINKS_SQL = (
    "SELECT paper_url, paper_title, paper_arxiv_id, repo_url, is_official, mentioned_in_paper, "
    "mentioned_in_github, framework FROM links_between_papers_and_code")

CURATED_DATASETS_SQL = (
    "SELECT url, name, full_name, description, "
    f"{date_sql('introduced_date')} AS introduced_date, "
    + labels_sql("list_transform(list_filter(tasks, lambda t: t IS NOT NULL), lambda t: t.task)")
    + f" AS tasks, {labels_sql('languages')} AS languages, {labels_sql('variants')} AS variants, "
    "num_papers FROM datasets")

CAST_PAPER_COUNTS_SQL = "SELECT url, name, TRY_CAST(num_papers AS INTEGER) AS num_papers FROM datasets"
