"""The catalogue's records with the time they were valid, built from the weekly dumps.

A record's content is valid from the first dump that holds it to the next dump that doesn't. A record
that returns later is valid anew. Contents are compared as parsed values: the order of fields, white space
and escapes don't matter, and a null field is like an absent one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.schemas import FILE_SCHEMAS
from paperlake.sources import dumps


def plain_json(value: Column, kind: T.DataType) -> Column:
    """A variant as JSON with its fields sorted and null ones left out, down through the records that ``kind`` names.

    Nulls inside fields that ``kind`` doesn't name are kept.
    """
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.to_json(F.transform(elements, lambda e: plain_json(e, kind.elementType)))
    if not isinstance(kind, T.StructType):
        return F.to_json(value)
    nested = [f for f in kind.fields if isinstance(f.dataType, T.StructType) or isinstance(f.dataType, T.ArrayType)
              and isinstance(f.dataType.elementType, T.StructType)]

    def text(name: Column, field: Column) -> Column:
        out = F.to_json(field)
        for f in nested:
            out = F.when(name == f.name, plain_json(field, f.dataType)).otherwise(out)
        return out

    fields = F.map_filter(F.try_variant_get(value, "$", "map<string,variant>"),
                          lambda _, v: v.isNotNull() & (F.schema_of_variant(v) != "VOID"))
    return F.to_json(F.array_sort(F.map_entries(F.transform_values(fields, text))))


def record_content(record: Column, dump: Column) -> Column:
    """A hash of a usable record's content, the same for equal contents."""
    content = F.lit(None).cast("string")
    for name, schema in FILE_SCHEMAS.items():
        content = F.when(dump == name, plain_json(record, schema)).otherwise(content)
    return F.sha2(content, 256)


def catalogue_history(records: DataFrame) -> DataFrame:
    """(dump, record_id, valid_from, valid_to) for each unbroken run of dumps that hold a content.

    ``record_id`` names a record with that content in the run's first dump. ``valid_to`` is the first
    dump without it, null while the newest dump still has it. A record that arrives late
    changes its own dump only.
    """
    # A dump's dates are its weeks, so ordering them by one task is no burden, however large the dumps are.
    dates = records.select("dump", "dumped_at").distinct()
    by_date = Window.partitionBy("dump").orderBy("dumped_at")
    dates = dates.select("dump", "dumped_at", F.row_number().over(by_date).alias("nth"), F.lead("dumped_at").over(by_date).alias("next"))
    usable = dumps.classify_records(records, FILE_SCHEMAS).where("status = 'landed'")
    held = (usable.select("dump", "dumped_at", "record_id", record_content(F.col("record"), F.col("dump")).alias("content"))
            .groupBy("dump", "content", "dumped_at").agg(F.min("record_id").alias("record_id"))
            .join(dates, ["dump", "dumped_at"]))
    # Consecutive dumps have the same difference between their number and their place among the content's dumps.
    place = F.row_number().over(Window.partitionBy("dump", "content").orderBy("nth"))
    return (held.withColumn("run", F.col("nth") - place).groupBy("dump", "content", "run")
            .agg(F.min_by("record_id", "nth").alias("record_id"), F.min("dumped_at").alias("valid_from"),
                 F.max_by("next", "nth").alias("valid_to"))
            .select("dump", "record_id", "valid_from", "valid_to"))


def with_records(history: DataFrame, records: DataFrame) -> DataFrame:
    """The history with each record's text in ``body``."""
    return history.join(records.select("record_id", "body"), "record_id").select(*history.columns, "body")


def catalogue_as_of(history: DataFrame, day: dt.date | dt.datetime | str) -> DataFrame:
    """The part of a history that was valid on a day: what the newest dump of each kind held then."""
    at = F.lit(str(day)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
