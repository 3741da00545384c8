"""Dump files that are one JSON array, cut into records without holding the file in memory.

Spark reads the file as pieces that end with a closing brace. Going through the pieces in order, it is
enough to know whether a text is open and how many braces are, to see which brace ends a record; one
record at a time is held. The records are written as shards with one record per line, which many
tasks can then parse. Only this cutting is bound to one task per file, as is unpacking gzip.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_RECORDS = 100_000
NO_SPACE = str.maketrans("", "", " \t\n\r")
# A whole text with its quotes, and the rest of one that an earlier piece has opened.
TEXT = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)
TEXT_END = re.compile(r'[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)


def array_records(pieces: Iterable[str]) -> Iterator[str]:
    """The records of a JSON array, given its text cut after every closing brace, without those braces.

    Fails if the text is not an array of objects or stops before its end.
    """
    depth, in_text, held, first, ended = 0, False, [], True, False
    for piece in pieces:
        rest = piece
        if not depth:
            between, brace, rest = piece.partition("{")
            expected = ("[" if first else ",") if brace else "[]" if first else "]"
            if ended or between.translate(NO_SPACE) != expected:
                raise ValueError("not one complete JSON array of records")
            if not brace:
                ended = True
                continue
            depth, first, held = 1, False, ["{"]
        held.append(rest + "}")
        if in_text:
            end = TEXT_END.match(rest)
            if not end:
                continue
            rest, in_text = rest[end.end():], False
        plain, quote, _ = TEXT.sub("", rest).partition('"')
        in_text = bool(quote)
        depth += plain.count("{") - (not in_text)
        if not depth:
            yield "".join(held)
    if not ended:
        raise ValueError("the JSON array is cut short")


def write_shards(spark: SparkSession, path: str, shards: str, shard_records: int = SHARD_RECORDS) -> None:
    """Write the records of the array in a file as a folder of gzipped shards, one record per line.

    Fails if the file is not one complete array; the shards written by then are of no use.
    """
    pieces = spark.read.text(path, lineSep="}")
    if not all(name.endswith(".gz") for name in pieces.inputFiles()):
        # Spark reads other files in several parts, which are put in order again.
        pieces = (pieces.select("value", F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"))
                  .repartition(1).sortWithinPartitions("part", "at").select("value"))

    broken = spark.sparkContext.accumulator(0)

    def whole_records(texts: Iterator[str]) -> Iterator[str]:
        try:
            yield from array_records(texts)
        except ValueError:
            # A task that fails is tried again, and each time would cut the whole file in vain.
            broken.add(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in whole_records(piece for batch in batches for piece in batch["value"].to_pylist()):
            # Line ends can only stand between values: within texts they are escaped.
            held.append(record.replace("\n", " ").replace("\r", " "))
            size += len(record)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])

    (pieces.mapInArrow(run, "value string").write.option("maxRecordsPerFile", shard_records)
     # The shards are soon read and removed, and the one task that cuts the file also packs them.
     .option("zlib.compress.level", "BEST_SPEED").text(shards, compression="gzip"))
    if broken.value:
        raise ValueError(f"{path} is not one complete JSON array of records")
