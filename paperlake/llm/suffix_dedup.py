"""Removing passages that already stand earlier in the corpus, found by suffix sorting.

A byte goes when some string of ``LENGTH`` bytes around it also starts at an earlier place. Equal
strings must meet in one task, so each string is filed under an anchor: the least hash among its
runs of ``ANCHOR`` bytes, which depends on the string alone. Successive strings mostly share their
anchor and travel as one segment. Anchors that occur once are mostly dropped before any text moves, by a
table of bits that every task holds, and equal segments are merged to the earliest one.

The suffixes of the segments under one anchor are then merge sorted. Prefix sums of a
polynomial hash give the hash of any substring, so a binary search finds how far two suffixes agree
in a logarithmic number of steps. Suffixes that agree over the full length are compared byte by
byte; a hash collision makes the sort start anew with another base.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.llm.bpe import text_blocks
from paperlake.llm.tables import saved, temporary

LENGTH = 100
ANCHOR = 24
# Window starts handled at a time; a place takes 24 bits of a key, its hash the other 40.
PART = 1 << 22
PLACE = (1 << 24) - 1
# The table of repeated anchors has at least 32 bits for each, up to this many in all (64 MB).
MOST_BITS = 1 << 29
# More segments than this under one anchor are taken apart into single strings.
CROWD = 4096


def powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b, dtype=np.uint64)])
                 for b in (base, pow(base, -1, 1 << 64)))


BASE = 0x9E3779B97F4A7C1B
UP, DOWN = powers(1 << 16, BASE)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``ANCHOR`` bytes, the same wherever a run stands."""
    out, size = np.zeros(max(0, len(data) - ANCHOR + 1), dtype=np.uint64), len(UP) - ANCHOR
    for at in range(0, len(out), size):
        part = data[at:at + size + ANCHOR - 1]
        prefix = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * UP[:len(part)], out=prefix[1:])
        out[at:at + size] = (prefix[ANCHOR:] - prefix[:-ANCHOR]) * DOWN[:len(part) - ANCHOR + 1]
    out ^= out >> np.uint64(31)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first start, strings, anchor's place, anchor) of each run of strings with one anchor.

    ``data`` holds texts end to end; ``ends`` tells where each ends. Starts and places count in ``data``.
    """
    parts = []
    for a in range(0, len(data) - LENGTH + 1, PART):
        piece = data[a:a + PART + LENGTH - 1]
        hashes = gram_hashes(piece)
        least = (hashes & ~np.uint64(PLACE)) | np.arange(len(hashes), dtype=np.uint64)
        width, span = LENGTH - ANCHOR + 1, 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        place = (least & np.uint64(PLACE)).astype(np.int64)
        start = np.arange(len(place)) + a
        text = np.searchsorted(ends, start, side="right")
        whole = start + LENGTH <= ends[text]
        start, text, place = start[whole], text[whole], place[whole]
        if not len(start):
            continue
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
        parts.append((text[first], start[first], np.diff(np.r_[first, len(start)]), place[first] + a,
                      (hashes[place[first]] >> np.uint64(16)).astype(np.int64)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, dtype=np.int64),) * 5


def joined_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of some texts end to end, and where each ends. Null texts are empty."""
    parts = [(t or "").encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([len(p) for p in parts])


def cut(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given slices of ``data`` end to end, and where each ends."""
    ends = np.cumsum(length)
    return data[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)], ends


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.r_[0, ends].astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(np.ascontiguousarray(data))])


class Suffixes:
    """Suffixes of segments, compared over ``LENGTH`` bytes by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        self.data = data
        self.up, self.down = powers(len(data), base)
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:-1], out=self.prefix[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the first ``LENGTH`` bytes agree, by binary search."""
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), LENGTH)
        down_a, down_b, from_a, from_b = self.down[a], self.down[b], self.prefix[a], self.prefix[b]
        for _ in range(LENGTH.bit_length()):
            half = (low + high + 1) // 2
            same = (self.prefix[a + half] - from_a) * down_a == (self.prefix[b + half] - from_b) * down_b
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b, or, where asked, is equal."""
        n = self.common(a, b)
        at = np.minimum(n, LENGTH - 1)
        return np.where(n == LENGTH, or_equal, self.data[a + at] < self.data[b + at])

    def merge_sorted(self, place: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Order that sorts each group of suffixes and keeps equal ones as they come.

        ``first`` tells where the groups begin. Neighbouring runs of doubling length are merged by
        finding each suffix's rank in the other run.
        """
        size = np.diff(np.r_[first, len(place)])
        begin, length = np.repeat(first, size), np.repeat(size, size)
        order, width = np.arange(len(place)), 1
        while width < size.max(initial=0):
            live = np.flatnonzero(length > width)
            own = live - begin[live]
            is_left = own // width % 2 == 0
            left = own // (2 * width) * 2 * width
            low = np.minimum(np.where(is_left, left + width, left), length[live])
            high = np.minimum(low + width, length[live])
            start, suffix = low.copy(), place[order[live]]
            while (open_ := np.flatnonzero(low < high)).size:
                half = (low[open_] + high[open_]) // 2
                other = place[order[begin[live[open_]] + half]]
                # Of equal suffixes, those of the left run come first.
                goes_before = self.before(other, suffix[open_], ~is_left[open_])
                low[open_] = np.where(goes_before, half + 1, low[open_])
                high[open_] = np.where(goes_before, high[open_], half)
            target = begin[live] + left + own - np.where(is_left, left, left + width) + low - start
            merged = order.copy()
            merged[target] = order[live]
            order, width = merged, 2 * width
        return order

    def repeats(self, place: np.ndarray, first: np.ndarray) -> np.ndarray | None:
        """Which suffixes equal an earlier one of their group; None after a hash collision."""
        order = self.merge_sorted(place, first)
        again = np.zeros(len(place), dtype=bool)
        inner = np.ones(len(place), dtype=bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        a, b = place[order[at - 1]], place[order[at]]
        same = self.common(a, b) == LENGTH
        for i in range(0, int(same.sum()), 1 << 16):
            rows = np.arange(LENGTH) + a[same][i:i + (1 << 16), None], np.arange(LENGTH) + b[same][i:i + (1 << 16), None]
            if not np.array_equal(self.data[rows[0]], self.data[rows[1]]):
                return None
        again[order[at[same]]] = True
        return again


def first_strings(data: np.ndarray, ends: np.ndarray, group: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which strings of the segments, all end to end, appear in no earlier segment of their group.

    ``at`` is the anchor's place in each segment. Equal strings have their anchor at the same place,
    so only strings with equal distance to it are sorted together.
    """
    length = np.diff(ends, prepend=0)
    strings = length - LENGTH + 1
    segment = np.repeat(np.arange(len(ends)), strings)
    own = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    key = group[segment] * (2 * LENGTH) + at[segment] - own + LENGTH
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]] if len(key) else np.zeros(0, dtype=bool)
    alone = new & np.r_[new[1:], True] if len(key) else new
    order, new = order[~alone], new[~alone]
    place = (ends - length)[segment[order]] + own[order]
    base, again = BASE, None
    while again is None:
        again = Suffixes(data, base).repeats(place, np.flatnonzero(new))
        base = random.getrandbits(64) | 5
    out = np.ones(len(segment), dtype=bool)
    out[order[again]] = False
    return out


def row_key(docs: DataFrame) -> Column:
    """Rows in corpus order: by doc_id, then by text, where a null id comes first."""
    return F.struct(docs["doc_id"], F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def repeated_anchors(docs: DataFrame) -> Broadcast:
    """A table of bits in which those of all anchors that occur at least twice in the corpus are set.

    Other anchors may share a bit with them. Their strings are then compared too, and found to be first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(anchored_runs(*joined_texts(rows["text"]))[4])], names=["anchor"])

    found = docs.select("text").mapInArrow(run, "anchor long")
    with temporary(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors") as often:
        size = min(MOST_BITS, max(1 << 15, 1 << (32 * often.count()).bit_length()))
        bit = F.col("anchor").bitwiseAND(F.lit(size - 1)) + 1
        parts = (often.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
                 .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], dtype=np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def chosen_runs(data: np.ndarray, ends: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of the texts whose anchor has its bit set."""
    runs = anchored_runs(data, ends)
    bit = runs[4] & (8 * len(bits) - 1)
    chosen = bits[bit >> 3] >> (bit & 7) & 1 == 1
    return tuple(x[chosen] for x in runs)


def segments(docs: DataFrame, anchors: Broadcast) -> DataFrame:
    """(anchor, at, segment, row, start): the texts' segments under repeated anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, "text", 1 << 20):
                data, ends = joined_texts(rows["text"])
                text, start, strings, place, anchor = chosen_runs(data, ends, anchors.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(place - start, pa.int32()),
                     binary_column(*cut(data, start, strings + LENGTH - 1)), rows["row"].take(pa.array(text)),
                     pa.array(start - np.r_[0, ends][text])], names=["anchor", "at", "segment", "row", "start"])

    schema = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("at", T.IntegerType()),
                           T.StructField("segment", T.BinaryType()), docs.schema["row"],
                           T.StructField("start", T.LongType())])
    return docs.select("row", "text").mapInArrow(run, schema)


def first_places(parts: DataFrame) -> DataFrame:
    """(row, firsts): for each text the starts, as ranges, of strings that appear there first."""
    earliest = F.min(F.struct("row", "start")).alias("first")
    n = F.octet_length("segment") - LENGTH + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            batch = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            anchor = batch["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            done = int(np.searchsorted(anchor, anchor[-1]))
            rest = batch.slice(done)
            if done:
                yield firsts_batch(batch.slice(0, done))
        if rest is not None:
            yield firsts_batch(rest)

    schema = T.StructType([parts.schema["row"], T.StructField("from", T.LongType()), T.StructField("to", T.LongType())])
    with (temporary(parts.groupBy("anchor", "at", "segment").agg(earliest), "segments") as distinct,
          temporary(distinct.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowds") as crowds):
        single = (distinct.join(crowds, "anchor").withColumn("i", F.explode(F.sequence(F.lit(0), n - 1)))
                  .select(F.substring("segment", F.col("i") + 1, F.lit(LENGTH)).alias("segment"),
                          F.col("first.row").alias("row"), (F.col("first.start") + F.col("i")).alias("start"))
                  .groupBy("segment").agg(earliest)
                  .select(F.xxhash64("segment").alias("anchor"), F.lit(0).alias("at"), "segment", "first"))
        grouped = distinct.join(crowds, "anchor", "left_anti").unionByName(single)
        ranges = (grouped.repartition("anchor").sortWithinPartitions("anchor", "first")
                  .select("anchor", "at", "segment", F.col("first.row").alias("row"), F.col("first.start").alias("start"))
                  .mapInArrow(run, schema))
        return saved(ranges.groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("firsts")), "first-places")


def firsts_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Ranges of first strings of some whole anchors' segments, which come in corpus order."""
    parts = rows["segment"].to_pylist()
    data, ends = np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([len(p) for p in parts])
    anchor = rows["anchor"].to_numpy()
    group = np.cumsum(np.r_[0, anchor[1:] != anchor[:-1]])
    first = first_strings(data, ends, group, rows["at"].to_numpy().astype(np.int64))
    strings = np.diff(ends, prepend=0) - LENGTH + 1
    segment = np.repeat(np.arange(len(parts)), strings)
    own = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    begins = first & ~(np.r_[False, first[:-1]] & (own > 0))
    stops = first & ~np.r_[first[1:] & (own[1:] > 0), False]
    at, to = np.flatnonzero(begins), np.flatnonzero(stops)
    start = rows["start"].to_numpy()[segment[at]]
    return pa.RecordBatch.from_arrays([rows["row"].take(pa.array(segment[at])), pa.array(start + own[at]),
                                       pa.array(start + own[to] + 1)], names=["row", "from", "to"])


def removed_spans(text_runs: tuple[np.ndarray, np.ndarray], firsts: list[dict], size: int) -> np.ndarray:
    """(start, end) of the maximal runs of bytes that repeated strings cover."""
    edges = np.zeros(size + 1, dtype=np.int32)
    for start, strings in zip(*text_runs):
        edges[start] += 1
        edges[start + strings] -= 1
    for span in firsts:
        edges[span["from"]] -= 1
        edges[span["to"]] += 1
    again = np.flatnonzero(np.cumsum(edges) > 0)
    if not len(again):
        return np.zeros((0, 2), dtype=np.int64)
    gap = np.flatnonzero(np.diff(again) > LENGTH)
    return np.stack([again[np.r_[0, gap + 1]], again[np.r_[gap, len(again) - 1]] + LENGTH], axis=1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text's removed byte spans, and its bytes without them.

    Strings of ``LENGTH`` bytes are compared within and across texts, and the one that starts first stays:
    in the smallest doc_id, then at the earliest place. Matches never cross texts. A null text
    counts as empty. Rows that repeat both id and text count as one document, and each gives the
    same result; rows that share only an id are ordered by the hash of their text.
    """
    docs = docs.select("doc_id", "text")
    docs = docs.withColumn("row", row_key(docs))
    anchors = repeated_anchors(docs)
    firsts = first_places(segments(docs, anchors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, "text", 4 << 20):
                data, ends = joined_texts(rows["text"])
                text, start, strings, _, _ = chosen_runs(data, ends, anchors.value)
                edge = np.searchsorted(text, np.arange(len(ends) + 1))
                kept, removed = [], []
                for i, (begin, end, own) in enumerate(zip(np.r_[0, ends], ends, rows["firsts"].to_pylist())):
                    runs = slice(edge[i], edge[i + 1])
                    spans = (removed_spans((start[runs] - begin, strings[runs]), own or [], int(end - begin)).tolist()
                             if edge[i] < edge[i + 1] else [])
                    at, parts = int(begin), []
                    for a, b in spans:
                        parts.append(data[at:begin + a].tobytes())
                        at = int(begin + b)
                    kept.append(b"".join([*parts, data[at:end].tobytes()]))
                    removed.append([{"start": a, "end": b} for a, b in spans])
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(ends, prepend=0)), pa.array(removed, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    return docs.join(firsts, "row", "left").select("doc_id", "text", "firsts").mapInArrow(run, schema)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select("doc_id", "n_bytes", length.alias("n_removed"),
                                        F.size("removed").cast("long").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256"))
