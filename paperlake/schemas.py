"""Schemas of the raw dumps, the processed zone and the warehouse marts.

Raw schemas list the fields a dump is read with; a raw table may hold more
columns (fields the dump adds later), which the raw zone keeps and the
cleaners drop. Dump names use hyphens, table names underscores.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_STRINGS = T.ArrayType(T.StringType())

RAW_PAPERS = T.StructType([
    T.StructField("paper_url", _S),
    T.StructField("arxiv_id", _S),
    T.StructField("title", _S),
    T.StructField("abstract", _S),
    T.StructField("proceeding", _S),
    T.StructField("authors", _STRINGS),
    T.StructField("tasks", _STRINGS),
    T.StructField("date", _S),
    T.StructField("url_pdf", _S),
])

RAW_LINKS = T.StructType([
    T.StructField("paper_url", _S),
    T.StructField("paper_title", _S),
    T.StructField("paper_arxiv_id", _S),
    T.StructField("repo_url", _S),
    T.StructField("is_official", T.BooleanType()),
    T.StructField("mentioned_in_paper", T.BooleanType()),
    T.StructField("mentioned_in_github", T.BooleanType()),
    T.StructField("framework", _S),
])

RAW_DATASETS = T.StructType([
    T.StructField("url", _S),
    T.StructField("name", _S),
    T.StructField("full_name", _S),
    T.StructField("description", _S),
    T.StructField("introduced_date", _S),
    T.StructField("tasks", T.ArrayType(T.StructType([T.StructField("task", _S)]))),
    T.StructField("languages", _STRINGS),
    T.StructField("variants", _STRINGS),
    T.StructField("num_papers", T.LongType()),
])

RAW_RESULTS = T.StructType([
    T.StructField("model_name", _S),
    T.StructField("paper_url", _S),
    T.StructField("paper_title", _S),
    T.StructField("paper_date", _S),
    T.StructField("code_url", _S),
    T.StructField("uses_additional_data", T.BooleanType()),
    T.StructField("metric_values", T.ArrayType(T.StructType([
        T.StructField("metric", _S), T.StructField("value", _S)]))),
])

RAW_EVALUATIONS = T.StructType([
    T.StructField("task", _S),
    T.StructField("categories", _STRINGS),
    T.StructField("description", _S),
    T.StructField("subtasks", _STRINGS),
    T.StructField("datasets", T.ArrayType(T.StructType([
        T.StructField("dataset", _S), T.StructField("description", _S),
        T.StructField("metrics", _STRINGS), T.StructField("results", T.ArrayType(RAW_RESULTS))]))),
])

RAW_METHODS = T.StructType([
    T.StructField("name", _S),
    T.StructField("full_name", _S),
    T.StructField("description", _S),
    T.StructField("paper", T.StructType([T.StructField("title", _S), T.StructField("url", _S)])),
    T.StructField("introduced_year", T.LongType()),
    T.StructField("source_url", _S),
    T.StructField("code_snippet_url", _S),
    T.StructField("num_papers", T.LongType()),
    T.StructField("collections", T.ArrayType(T.StructType([
        T.StructField("collection", _S), T.StructField("area", _S)]))),
])

# Raw schema of each weekly dump, keyed by the dump name.
DUMP_SCHEMAS = {
    "papers-with-abstracts": RAW_PAPERS,
    "links-between-papers-and-code": RAW_LINKS,
    "datasets": RAW_DATASETS,
}

# Raw schema of each dump file; leaderboards and methods arrive as whole files only.
FILE_SCHEMAS = DUMP_SCHEMAS | {"evaluation-tables": RAW_EVALUATIONS, "methods": RAW_METHODS}

# Field that identifies a record of each dump (links use two).
DUMP_KEYS = {
    "papers-with-abstracts": ("paper_url",),
    "links-between-papers-and-code": ("paper_url", "repo_url"),
    "datasets": ("url",),
}

# Staged dump records: one JSON object per record, in arrival order.
DUMP_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("dump", _S, False),
    T.StructField("dumped_at", T.TimestampNTZType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("body", _S, False),
])


def table_name(dump: str) -> str:
    """Lake table name of a dump: hyphens become underscores."""
    return dump.replace("-", "_")


PROCESSED_PAPERS_COLUMNS = (
    "paper_url", "arxiv_id", "title", "abstract", "proceeding", "authors", "tasks", "date")
PROCESSED_LINKS_COLUMNS = (
    "paper_url", "paper_title", "paper_arxiv_id", "repo_url", "is_official",
    "mentioned_in_paper", "mentioned_in_github", "framework")
PROCESSED_DATASETS_COLUMNS = (
    "url", "name", "full_name", "description", "introduced_date", "tasks", "languages",
    "variants", "num_papers")

# Warehouse marts, in the order they are written.
MART_NAMES = (
    "papers_framework",
    "datasets_languages",
    "papers_proceedings",
    "papers_tasks",
    "datasets_tasks",
)
