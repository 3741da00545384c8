"""A gate that keeps weekly deliveries of the dumps out of the processed zone when they arrive broken.

A delivery is all records of one dump and week. It is compared with the last accepted one: it is held back
if it has fewer than half as many usable records, or if a field is filled in less than half as often. Both
come from one profile of counts per delivery, so the records themselves are read once.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.plans.ingest import zones
from paperlake.plans.lake import curate_lake, run_concurrently
from paperlake.schemas import FILE_SCHEMAS, table_name
from paperlake.sources import dumps
from paperlake.sources.lake import read_lake_table, remove_own_path, write_lake_table

FIELDS = sorted({f for schema in FILE_SCHEMAS.values() for f in schema.fieldNames()})


def delivery_profiles(classified: DataFrame) -> DataFrame:
    """(dump, dumped_at, usable, one count per field): the usable records of each delivery, and those with each field."""
    landed = F.col("status") == "landed"

    def filled(field: str) -> F.Column:
        value = F.try_variant_get("record", f"$.{field}", "variant")
        return landed & value.isNotNull() & (F.schema_of_variant(value) != "VOID")

    return classified.groupBy("dump", "dumped_at").agg(
        F.count(F.when(landed, True)).alias("usable"), *[F.count(F.when(filled(f), True)).alias(f) for f in FIELDS])


def judge_deliveries(profiles: pd.DataFrame) -> pd.DataFrame:
    """One dump's deliveries in order of time, each with the reasons to hold it back; without any it is accepted."""
    last, reasons = None, []
    profiles = profiles.sort_values("dumped_at")
    for row in profiles.to_dict("records"):
        schema = FILE_SCHEMAS.get(row["dump"])
        fields = schema.fieldNames() if schema else []
        found = [] if row["usable"] and not (last and 2 * row["usable"] < last["usable"]) else ["records"]
        if row["usable"] and last:
            found += [f for f in fields if 2 * row[f] * last["usable"] < last[f] * row["usable"]]
        reasons.append(found)
        if not found:
            last = row
    return pd.DataFrame({"dump": profiles["dump"], "dumped_at": profiles["dumped_at"],
                         "accepted": [not r for r in reasons], "reasons": reasons})


def gate_deliveries(spark: SparkSession, records: DataFrame, lake: str) -> DataFrame:
    """Judge all deliveries, publish each dump's newest accepted one, and keep the others aside.

    Returns (dump, dumped_at, accepted, reasons). The raw and processed tables of a dump are replaced only if it has
    an accepted delivery. Records of the others go to the table ``held_back`` of the quarantine
    zone, with their reasons.
    """
    z = zones(lake)
    staging = f"{z['staging']}/gate-{uuid.uuid4().hex[:12]}"
    dumps.classify_records(records, FILE_SCHEMAS).write.parquet(staging)
    classified = spark.read.parquet(staging)
    # A dump has one profile a week, so judging a dump's weeks one after the other is a small task.
    write_lake_table(delivery_profiles(classified).groupBy("dump").applyInPandas(
        judge_deliveries, "dump string, dumped_at timestamp_ntz, accepted boolean, reasons array<string>"), z["report"], "deliveries")
    verdicts = read_lake_table(spark, z["report"], "deliveries")

    held = classified.join(verdicts.where("NOT accepted"), ["dump", "dumped_at"])
    write_lake_table(held.select("record_id", "dump", "dumped_at", "arrived_at", "status", "reasons", "body"), z["quarantine"], "held_back")
    newest = {r.dump: r.newest for r in verdicts.where("accepted").groupBy("dump").agg(F.max("dumped_at").alias("newest")).collect()}
    run_concurrently([
        lambda d=d, at=at: write_lake_table(dumps.land_records(classified.where(F.col("dumped_at") == F.lit(str(at)).cast("timestamp_ntz")), d), z["raw"], table_name(d))
        for d, at in newest.items()])
    curate_lake(spark, z["raw"], z["processed"], [table_name(d) for d in newest])
    remove_own_path(spark, staging)
    return verdicts
