"""Packing token pieces into sequences of fixed length by bulk best fit.

Pieces and gaps (the free ends of open sequences) are sorted by size. In each step one size of
pieces, the largest left, sweeps the gaps upwards from its own size and fills the tightest
gaps that hold it; equal pieces share them out by rank. The gaps are then updated and the
next size follows. Pieces of one size are interchangeable, as are gaps of one size, so a step
needs only their numbers: at most ``capacity`` of them, however large the corpus. Ranks are
counted and pieces put in their places by Spark, in blocks of rows, so that no task holds all
pieces of a frequent size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.bpe import codec, text_blocks
from paperlake.llm.tables import saved

CAPACITY = 1024
END_OF_DOCUMENT = 2
BLOCK_ROWS = 1 << 13


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens, cut only where they exceed ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``end_id`` closes each document. The
    first piece takes the remainder, all others are full. A null text counts as empty and gives
    one piece with the end token.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shipped.value)
        for batch in batches:
            for rows in text_blocks(batch, "text", 8 << 20):
                ids, counts = own.encode([t or "" for t in rows["text"].to_pylist()])
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                n_pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = counts - (n_pieces - 1) * capacity
                length = np.where(piece == 0, first[row], capacity)
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                offsets = pa.py_buffer((4 * np.r_[0, np.cumsum(length)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)])],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, given how many there are of each length.

    Each placement (length, from_rank, per_sequence, sequence, offset) tells that the pieces of
    this length from that rank on fill ``sequence`` and its successors, ``per_sequence`` in each.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of (first sequence, how many)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while rank < n:
            size = min((g for g in gaps if g >= length), default=capacity)
            fit = size // length
            if size in gaps:
                first, run = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size]
            else:
                first, run = opened, -(-(n - rank) // fit)
                opened += run
            full = min(run, (n - rank) // fit)
            placed.append((length, rank, fit, first, capacity - size))
            rank += full * fit
            rest = min(n - rank, fit) if full < run else 0
            for at, many, left in ((first, full, size - fit * length),
                                   (first + full, int(rest > 0), size - rest * length),
                                   (first + full + (rest > 0), run - full - (rest > 0), size)):
                if many and left:
                    gaps.setdefault(left, []).append((at, many))
            rank += rest
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0. Rows with another
    or no length get nulls. Columns of those two names are replaced.
    """
    spark = pieces.sparkSession
    table = saved(pieces.drop("sequence_id", "offset"), "pieces")
    # Row positions in the written files give each row a rank that a repeated task finds again.
    file = table.metadataColumn("_metadata")
    rows = table.select(F.struct("*").alias("row"), "length", F.xxhash64(
        file["file_path"], F.floor(file["row_index"] / BLOCK_ROWS)).alias("_block"), file["row_index"].alias("_row"))
    counts = saved(rows.groupBy("length", "_block").count(), "lengths")
    before = counts.select(
        "length", "_block", (F.sum("count").over(Window.partitionBy("length").orderBy("_block"))
                             - F.col("count")).alias("_before"))
    totals = counts.where(F.col("length").between(1, capacity)).groupBy("length").agg(F.sum("count"))
    plan = best_fit({int(length): n for length, n in totals.collect()}, capacity)
    steps = (spark.createDataFrame(plan, "length long, from_rank long, fit long, first long, at long")
             .groupBy(F.col("length").alias("_length"))
             .agg(F.array_sort(F.collect_list(F.struct("from_rank", "fit", "first", "at"))).alias("_steps")))
    local = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    ranked = rows.withColumn("_local", local).join(before, ["length", "_block"], "left")
    # The plan has a few rows for each length up to the capacity, whatever the corpus.
    placed = (ranked.join(F.broadcast(steps), F.col("length") == F.col("_length"), "left")
              .withColumn("_rank", F.col("_before") + F.col("_local"))
              .withColumn("_step", F.element_at(F.filter("_steps", lambda s: s["from_rank"] <= F.col("_rank")), -1))
              .withColumn("_nth", F.col("_rank") - F.col("_step.from_rank")))
    return placed.select(
        "row.*", F.expr("_step.first + _nth div _step.fit").alias("sequence_id"),
        F.expr("_step.at + _nth % _step.fit * length").alias("offset"))


def packed_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its token ids."""
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
