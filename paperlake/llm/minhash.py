"""Near-duplicate documents by the Jaccard similarity of their word shingles, with b-bit MinHash.

Each document becomes the set of its distinct word shingles. For each of 192 orders of all
shingles the smallest of a set is taken; two sets agree on it with a probability that equals
their similarity. Three steps find the links between similar documents:

* bands of six minima each name candidates: sets that share a band meet in one cluster. At a
  similarity of 0.85, one pair in four million shares none of the 32 bands;
* only the two low bits of each minimum are kept as a set's signature. The share of equal
  entries, corrected for those that agree by chance, estimates the similarity of all pairs of a
  cluster with a few bit counts per pair;
* pairs that may be similar enough, and aren't connected yet, are confirmed on the full sets.

Equal sets are handled as one. A large cluster is cut into blocks whose pairs are spread over
tasks, and a task reports only links that join two groups, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.bpe import text_blocks
from paperlake.llm.tables import saved
from paperlake.operators.graphs import connected_components

SHINGLE_WORDS = 3
MIN_PERCENT = 85
BANDS, BAND_ROWS = 32, 6
# Estimates vary by 0.03; pairs are checked in full down to five times that below the limit.
ESTIMATE_MARGIN = 0.15
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 21
KNOWN_WORDS = 1_000_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
ORDERS = np.random.default_rng(7).integers(0, 1 << 64, (2, BANDS * BAND_ROWS), dtype=np.uint64) | np.uint64(1)
EVEN_BITS = np.uint64(0x5555555555555555)


def mixed(codes: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled one to one, so that every bit depends on all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class WordCodes(dict):
    """The 64-bit hash of each word, remembered for words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def shingle_set(text: str, codes: WordCodes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    words = text.encode().translate(LOWER).split()
    found = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(shingle_words, len(words))
    if not size:
        return found
    shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        shingles = mixed(shingles + found[i:len(words) - size + 1 + i])
    return np.unique(shingles)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each order of all shingles (rows), the smallest shingle of each set (columns). No set may be empty."""
    shingles = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    out = np.empty((ORDERS.shape[1], len(sets)), dtype=np.uint64)
    for i, (factor, shift) in enumerate(ORDERS.T):
        out[i] = np.minimum.reduceat(shingles * factor + shift, starts)
    return out


def band_codes(least: np.ndarray) -> np.ndarray:
    """A number for each set (rows) and band (columns) that sets with the same minima in the band share."""
    codes = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], least.shape[1], axis=1)
    for i in range(BAND_ROWS):
        codes = mixed(codes + least[i::BAND_ROWS])
    return codes.T.view(np.int64)


def signatures(least: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, 32 to a 64-bit number: one row per set."""
    low = (mixed(least) & np.uint64(3)).reshape(-1, 32, least.shape[1])
    return np.bitwise_or.reduce(low << (2 * np.arange(32, dtype=np.uint64))[None, :, None], axis=1).T


def estimated_similarity(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others: the share of equal entries, less the quarter that agrees by chance."""
    differ = own ^ others
    unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & EVEN_BITS).sum(axis=1, dtype=np.int64)
    return 1 - unequal / (32 * others.shape[1]) / 0.75


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, shingles, bands, signature) of each row.

    ``shingles`` names the set by a 128-bit hash, null for a text without words. Only the first row
    of a set in a task carries its bands and signature.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = WordCodes(), set()
        for batch in batches:
            for rows in text_blocks(batch, "text", 1 << 20):
                sets = [shingle_set(t or "", codes, shingle_words) for t in rows["text"].to_pylist()]
                names = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                new = {name: i for i, name in enumerate(names) if name and name not in seen}
                seen.update(new)
                bands, packed = [None] * len(sets), [None] * len(sets)
                if new:
                    least = minima([sets[i] for i in new.values()])
                    for i, band, signature in zip(new.values(), band_codes(least), signatures(least)):
                        bands[i], packed[i] = band, signature.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                    names=["doc_id", "n_shingles", "shingles", "bands", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, shingles binary, "
             "bands array<long>, signature binary")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(shingles, members): the distinct sets of each task's rows, with the hashes of their shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = WordCodes(), set()
        for batch in batches:
            for rows in text_blocks(batch, "text", 1 << 20):
                new = {}
                for text in rows["text"].to_pylist():
                    members = shingle_set(text or "", codes, shingle_words)
                    name = hashlib.blake2b(members, digest_size=16).digest()
                    if len(members) and name not in seen:
                        new[name] = members.tobytes()
                        seen.add(name)
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array(list(new.values()), pa.binary())],
                                                 names=["shingles", "members"])

    return docs.select("text").mapInArrow(run, "shingles binary, members binary")


def candidate_clusters(distinct: DataFrame) -> DataFrame:
    """(shingles, cluster): sets that share bands, directly or through others, have one cluster."""
    banded = distinct.select("shingles", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("shingles").alias("first"), F.max("shingles").alias("last"))
              .where("first <> last").drop("last"))
    ties = saved(banded.join(shared, "band").where("shingles <> first")
                 .select(F.col("first").alias("src"), F.col("shingles").alias("dst")).distinct(), "band-ties")
    found = connected_components(ties.select(F.col("src").alias("node")), ties)
    return found.select(F.col("node").alias("shingles"), F.col("component").alias("cluster"))


class Block:
    """Sets of two blocks of a cluster, and the links that join their groups."""

    def __init__(self, same_block: bool, percent: int):
        self.same_block, self.percent = same_block, percent
        self.names: tuple[list[bytes], list[bytes]] = ([], [])
        self.packed: tuple[list[bytes], list[bytes]] = ([], [])
        self.sets: tuple[list[bytes], list[bytes]] = ([], [])

    def add(self, second: bool, name: bytes, signature: bytes, members: bytes) -> None:
        """Take a set in; rows arrive in the order of names, so repeated ones follow each other."""
        if self.names[second][-1:] != [name]:
            for column, value in zip((self.names, self.packed, self.sets), (name, signature, members)):
                column[second].append(value)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two full sets are similar enough, in whole numbers."""
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    def links(self) -> Iterator[tuple[bytes, bytes]]:
        names = self.names[0] + self.names[1]
        if len(names) < 2:
            return
        packed = np.frombuffer(b"".join(self.packed[0] + self.packed[1]), dtype=np.uint64).reshape(len(names), -1)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in self.sets[0] + self.sets[1]]
        group = np.arange(len(names))
        cut = self.percent / 100 - ESTIMATE_MARGIN
        for i in range(len(self.names[0])):
            first = i + 1 if self.same_block else len(self.names[0])
            likeness = estimated_similarity(packed[i], packed[first:])
            maybe = np.flatnonzero((likeness >= cut) & (group[first:] != group[i]))
            for j in (first + maybe[np.argsort(-likeness[maybe], kind="stable")]).tolist():
                if group[i] != group[j] and self.linked(sets[i], sets[j]):
                    group[group == group[j]] = group[i]
                    yield names[i], names[j]


def similarity_links(docs: DataFrame, distinct: DataFrame, shingle_words: int, percent: int,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(src, dst): links that connect the sets of similar documents as all similar pairs would."""
    clusters = saved(distinct.select("shingles", "signature", "n_shingles").join(candidate_clusters(distinct), "shingles"),
                     "candidate-clusters")
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / block_rows, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Numbers of two blocks, smaller first, name a task's share of a cluster.
    placed = (clusters.join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("shingles"), F.col("blocks")).cast("int"))
              .select("shingles", "signature", "cluster", "block", "blocks"))
    placed = saved(placed, "placed-sets")
    share = ["cluster", "one", "two"]
    members = (full_sets(docs, shingle_words).join(placed, "shingles")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                       (F.col("block") > F.col("other")).alias("is_second"), "shingles", "signature", "members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, out = Block(True, percent), None, []
        for batch in batches:
            names = zip(*[batch[c].to_pylist() for c in share])
            for i, (name, second, key) in enumerate(zip(names, batch["is_second"].to_pylist(), batch["shingles"].to_pylist())):
                if name != last:
                    out += held.links()
                    held, last = Block(name[1] == name[2], percent), name
                held.add(second, key, batch["signature"][i].as_py(), batch["members"][i].as_py())
            yield links_batch(out)
            out = []
        yield links_batch([*out, *held.links()])

    return (members.repartition(*share).sortWithinPartitions(*share, "is_second", "shingles")
            .mapInArrow(run, "src binary, dst binary").distinct())


def links_batch(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.binary()) for i in (0, 1)], names=["src", "dst"])


def near_duplicate_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Each row's doc_id with n_shingles, component_id and kept.

    Documents are linked when their sets of distinct shingles have at least ``percent`` % of their
    union in common, and ``component_id`` is the smallest doc_id that links reach. ``kept`` marks the
    rows of that id. A text without words has no shingles and is linked with nothing. Rows that
    repeat a doc_id are compared each on their own; a row without an id is kept only if its
    whole component lacks ids. Texts of any length are read whole, and further columns are ignored.
    """
    rows = saved(sketches(docs, shingle_words), "shingle-sketches")
    distinct = rows.where("bands IS NOT NULL").dropDuplicates(["shingles"])
    links = saved(similarity_links(docs, distinct, shingle_words, percent), "similarity-links")
    groups = connected_components(links.select(F.col("src").alias("node")), links)
    copies = (rows.where("shingles IS NOT NULL").groupBy("shingles")
              .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    # A set that stands alone needs no entry: its document is its own component.
    named = (copies.join(groups, copies["shingles"] == groups["node"], "left")
             .where("node IS NOT NULL OR copies > 1")
             .select("shingles", "first", F.coalesce("component", "shingles").alias("component")))
    named = saved(named, "shingle-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = saved(named.join(smallest, "component").select("shingles", "component_id"), "shingle-components")
    return (rows.join(known, "shingles", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
