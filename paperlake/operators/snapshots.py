"""Versioning of the weekly dumps: which records changed from one dump to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.schemas import DUMP_KEYS
from paperlake.sources import dumps


def record_key(record: F.Column, dump: F.Column) -> F.Column:
    """The identifying key of a record of each dump; null when a part is missing.

    Links are identified by paper and repository, joined by one space.
    """
    key = F.lit(None).cast("string")
    for name, fields in DUMP_KEYS.items():
        parts = [dumps.record_field(record, f) for f in fields]
        joined = parts[0] if len(parts) == 1 else F.concat_ws(" ", *parts)
        any_null = F.lit(False)
        for p in parts:
            any_null = any_null | p.isNull()
        key = F.when(dump == name, F.when(~any_null, joined)).otherwise(key)
    return key


# Largest number of one key's versions whose order is settled by a single task.
VERSION_BLOCK_ROWS = 1 << 14


def weekly_snapshot_changes(records: DataFrame,
                            block_rows: int = VERSION_BLOCK_ROWS) -> DataFrame:
    """Usable record versions whose content differs from the previous version of their key.

    Content is compared on the parsed record: Spark's variant form sorts object
    keys and normalises white space and escapes, so only a real change of a
    value counts. Only a SHA-256 of that form travels through the shuffles.

    A key may hold a large share of all records (one record re-dumped many
    times), so its versions are not ordered by one task. They are cut into
    groups of one dump week and one block of ``block_rows`` consecutive
    record ids, which keeps the version order (week, then record id) and holds
    at most ``block_rows`` versions. A first window finds each version's
    predecessor inside its group and the group's last content; a second
    window, over one row per group, hands that last content to the first
    version of the next group of the same key.
    """
    classified = dumps.classify_records(records).where(F.col("status") == "landed")
    versions = (classified
                .select("dump", record_key(F.col("record"), F.col("dump")).alias("key"),
                        "dumped_at", "record_id",
                        F.sha2(F.to_json(F.col("record")), 256).alias("content"))
                .where(F.col("key").isNotNull())
                .withColumn("block", F.expr(
                    f"(record_id - pmod(record_id, {int(block_rows)})) div {int(block_rows)}")))
    group = Window.partitionBy("dump", "key", "dumped_at", "block").orderBy("record_id")
    in_group = (versions
                .withColumn("position", F.row_number().over(group))
                .withColumn("previous", F.lag("content").over(group))
                .withColumn("group_last", F.last("content").over(
                    group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    within = in_group.where(F.col("position") > 1)
    across = (in_group.where(F.col("position") == 1)
              .withColumn("previous", F.lag("group_last").over(
                  Window.partitionBy("dump", "key").orderBy("dumped_at", "block"))))
    return (within.unionByName(across)
            .where(F.col("previous").isNotNull() & (F.col("content") != F.col("previous")))
            .select("dump", "key", "dumped_at", "record_id"))


# DuckDB oracle: a record's content is its sorted (key, JSON value) pairs.
WEEKLY_SNAPSHOT_CHANGES_SQL = (
    "WITH s AS (" + dumps.RECORD_STATUS_SQL + "), "
    "v AS (SELECT dump, CASE dump "
    "WHEN 'papers-with-abstracts' THEN json_extract_string(body, '$.paper_url') "
    "WHEN 'links-between-papers-and-code' THEN json_extract_string(body, '$.paper_url') || ' ' || "
    "json_extract_string(body, '$.repo_url') "
    "WHEN 'datasets' THEN json_extract_string(body, '$.url') END AS key, dumped_at, record_id, "
    "list_transform(list_sort(json_keys(body)), lambda k: [k, CAST(json_extract(body, "
    "'$.\"' || k || '\"') AS VARCHAR)]) AS content FROM s WHERE status = 'landed'), "
    "w AS (SELECT *, lag(content) OVER (PARTITION BY dump, key ORDER BY dumped_at, record_id) "
    "AS previous FROM v WHERE key IS NOT NULL) "
    "SELECT dump, key, dumped_at, record_id FROM w WHERE previous IS NOT NULL "
    "AND content <> previous")
