"""The corpus jobs over a folder of tables: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paperlake.llm import (
    bpe,
    line_dedup,
    minhash,
    packing,
    phrases,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    suffix_dedup,
    topk,
)

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> bytes:
    """The tokenizer's vocabulary, from the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.token_digests(table(spark, folder, "documents"), vocabulary())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_documents(table(spark, folder, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.fingerprint_report(table(spark, folder, "documents"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.quality_report(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.secret_report(table(spark, folder, "documents"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.cleaned_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return topk.nearest_to_sampled(table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return suffix_dedup.removal_report(table(spark, folder, "documents"))


def near_duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    return minhash.near_duplicate_sets(table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.top_phrases(table(spark, folder, "documents"))
