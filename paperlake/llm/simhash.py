"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits: one for each bit position set in more than half of the hashes of
the document's word shingles. Fingerprints within a few bits of each other link their
documents, and links join documents to groups.

Close fingerprints are found in shards. The 64 bits are cut into ``radius + 2`` blocks; two
fingerprints that differ in at most ``radius`` bits agree on two blocks at least, so they
meet in the shard of those two blocks. Each shard is indexed by BK-trees, whose children are
keyed by their integer Hamming distance to the parent: a search follows only the edges
within the radius of its own distance. A large shard is cut into parts, and each part's tree is
sent to every part's queries, so no task ever holds a whole hot shard. Only links that join
two groups of a shard leave a task, never all pairs within a group.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.llm.bpe import text_blocks
from paperlake.llm.tables import saved
from paperlake.operators.graphs import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
PART_ROWS = 1024

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The SimHash of a text over its lower-cased (A-Z) words; zero if it has none."""
    words = WORD.findall(text.encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed)
                          for a, b in zip(starts.tolist(), last.tolist())), dtype=np.uint64, count=len(last))
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """The rows with ``fingerprint``, the SimHash of their whole text as a signed 64-bit number, for ``text``."""
    keys = docs.drop("text", "fingerprint").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, "text", 4 << 20):
                codes = np.array([fingerprint(t or "", shingle_words, seed)
                                  for t in rows["text"].to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([*[rows[k] for k in keys], pa.array(codes.view(np.int64))],
                                                 names=[*keys, "fingerprint"])

    schema = T.StructType([*[docs.schema[k] for k in keys], T.StructField("fingerprint", T.LongType())])
    return docs.select(*keys, "text").mapInArrow(run, schema)


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self, codes: list[int]):
        self.codes = codes
        self.children: list[dict[int, int]] = [{} for _ in codes]
        for i in range(1, len(codes)):
            at = 0
            while (edge := (codes[i] ^ codes[at]).bit_count()) in self.children[at]:
                at = self.children[at][edge]
            self.children[at][edge] = i

    def within(self, code: int, radius: int) -> Iterator[int]:
        """Numbers of the fingerprints that differ from ``code`` in at most ``radius`` bits."""
        todo = [0] if self.codes else []
        while todo:
            at = todo.pop()
            distance = (code ^ self.codes[at]).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            if children:
                for edge in range(distance - radius, distance + radius + 1):
                    if edge in children:
                        todo.append(children[edge])


def shard_links(tree_codes: list[int], queries: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the groups which close fingerprints of tree and queries form."""
    tree, group, links = BKTree(tree_codes), {}, []

    def root(code: int) -> int:
        while (up := group.get(code, code)) != code:
            group[code] = group.get(up, up)
            code = up
        return code

    for code in queries:
        for i in tree.within(code, radius):
            a, b = root(code), root(tree_codes[i])
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((code, tree_codes[i]))
    return links


def block_masks(blocks: int) -> list[int]:
    """Masks of 64-bit numbers that keep two of ``blocks`` bit ranges, for every two of them."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in itertools.combinations(ranges, 2)]


def fingerprint_links(codes: DataFrame, radius: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """(src, dst) links that connect the distinct ``fingerprint`` values within ``radius`` bits.

    Groups are connected as they would be by all pairs, with fewer links.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius + 2)]
    keyed = codes.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits"))
    sizes = saved(keyed.groupBy("mask", "bits").count().where("count > 1"), "shards")
    # Part numbers of a pair, smaller first, name the task: tree of the one, queries of the other.
    parts = F.ceil(F.col("count") / part_rows).cast("int")
    members = (keyed.join(sizes, ["mask", "bits"])
               .withColumn("parts", parts)
               .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("mask", "bits", F.least("part", "other").alias("tree"),
                       F.greatest("part", "other").alias("query"),
                       (F.col("part") <= F.col("other")).alias("in_tree"), "fingerprint"))
    keys = ["mask", "bits", "tree", "query"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = ([], []), None
        out: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in [*keys, "in_tree", "fingerprint"]]
            for mask, bits, tree, query, in_tree, code in zip(*columns):
                if (mask, bits, tree, query) != last:
                    out += shard_links(held[0], held[1] or held[0], radius)
                    held, last = ([], []), (mask, bits, tree, query)
                held[0 if in_tree else 1].append(code & (1 << 64) - 1)
            if len(out) > 10_000:
                yield links_batch(out)
                out = []
        out += shard_links(held[0], held[1] or held[0], radius)
        yield links_batch(out)

    return (members.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "src bigint, dst bigint").distinct())


def links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], names=["src", "dst"])


def linked_fingerprints(codes: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, component_id): the group of each fingerprint, and the group's smallest doc_id."""
    distinct = saved(codes.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = saved(fingerprint_links(distinct, max_bits), "fingerprint-links")
    groups = connected_components(distinct.select(F.col("fingerprint").alias("node")), links)
    smallest = (groups.join(distinct, groups["node"] == distinct["fingerprint"])
                .groupBy("component").agg(F.min("first").alias("component_id")))
    return saved(groups.join(smallest, "component")
                 .select(F.col("node").alias("fingerprint"), "component", "component_id"), "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of ``docs`` with ``fingerprint`` and ``component_id`` for its text.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and a
    component's id is its smallest doc_id. Rows that repeat a doc_id are fingerprinted each on
    their own. A null or blank text has fingerprint zero and links like any other. A component
    whose rows all lack an id has none. Columns of the two added names are replaced.
    """
    codes = saved(fingerprints(docs.drop("component_id"), shingle_words), "fingerprints")
    named = linked_fingerprints(codes, max_bits).drop("component")
    return codes.join(named, "fingerprint").select(*codes.columns, "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest doc_id of each group of near duplicates; columns stay as they are.

    Repeated rows are copies of each other, so one of them stays. Rows without an id come last.
    """
    cells = [F.col("row")[c] for c in docs.columns]
    content = F.xxhash64(*[x for cell in cells for x in (cell, cell.isNull())])
    doc_id = F.col("row")["doc_id"]
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", F.struct(doc_id.isNull(), doc_id, content))
    codes = saved(fingerprints(keyed.select("row.doc_id", "key", "row.text"), shingle_words), "fingerprints")
    # A component's smallest doc_id does not name it: rows may lack ids.
    first = saved(codes.groupBy("fingerprint").agg(F.min("key").alias("key"))
                  .join(linked_fingerprints(codes, max_bits), "fingerprint")
                  .groupBy("component").agg(F.min("key").alias("key")).select("key"), "group-heads")
    return keyed.join(first, "key").dropDuplicates(["key"]).select("row.*")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and the smallest document it connects to."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
