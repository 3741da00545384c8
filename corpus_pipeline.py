"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlake.config import remove_work_dir
from paperlake.llm import line_dedup, packing, quality_rules, secrets, simhash
from paperlake.llm.queries import table, vocabulary
from paperlake.llm.tables import saved, saved_paths


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its documents."""
    return line_dedup.without_boilerplate(docs, counted=None)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials and other secrets in the texts."""
    return secrets.redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed into training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary()))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("secret redaction", redaction),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each starts from its predecessor's written result.

    A stage's own tables, and the result it started from, are removed once its result is written.
    """
    docs, before = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        with saved_paths() as paths:
            docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
        for path in [*before, *paths[:-1]]:
            remove_work_dir(spark, path)
        before = paths[-1:]
    return docs
