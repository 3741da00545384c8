"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns the one into the other.
Then their common beginning and their common ending together reach the length of the longer
word less one, so one of the two covers half of that length. Words therefore meet in groups of
words that begin or end alike, and within a group they are compared as dense tiles: matrices of
code points, padded to the longer length, which give the common beginnings and endings of all
rows of two blocks at once. A large group is cut into blocks whose pairs are spread over tasks.

A tile reports per word only how many near words it has and the most frequent of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.bpe import text_blocks
from paperlake.llm.tables import saved

MIN_CHARS = 5
MIN_COUNT = 3
# A word is taken for a variant of a near word that occurs this many times as often.
FORM_RATIO = 2
BLOCK_ROWS = 1024
SMALL_GROUP = 128
DISTINCT_WORDS = 500_000

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and every other character as it is."""
    return text.encode().translate(LOWER).decode()


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in the whole texts, A to Z in lower case, that are long and frequent enough.

    Each task adds up its own words first, so a frequent word reaches the shuffle once per
    task and half a million distinct words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in found.items() if len(w) >= min_chars}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for part in text_blocks(batch, "text", 1 << 20):
                for text in part["text"].to_pylist():
                    found.update(RUN.findall(lower_ascii(text or "")))
                if len(found) > DISTINCT_WORDS:
                    yield rows()
        yield rows()

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def code_matrix(words: list[str], width: int, right: bool = False) -> np.ndarray:
    """The words' code points, one word a row, padded with zeros at the end or in front."""
    padded = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32).reshape(len(words), width)


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` shares with each row of ``b``."""
    alike = np.ones((len(a), len(b)), dtype=bool)
    length = np.zeros(alike.shape, dtype=np.int32)
    for column in range(a.shape[1]):
        alike &= a[:, column, None] == b[None, :, column]
        if not alike.any():
            break
        length += alike
    return length


def near_words(a: list[str], b: list[str], longer: int, by_ending: bool, rows: int = 128) -> Iterator[tuple[int, np.ndarray]]:
    """Tiles of the near pairs whose longer word has ``longer`` characters: first row, and a matrix of rows of ``a`` by ``b``.

    Pairs that share half of their beginning are left to the groups by beginning.
    """
    start, end = code_matrix(b, longer), code_matrix(b, longer, right=True)[:, ::-1]
    is_long = np.array([len(w) == longer for w in b])
    for at in range(0, len(a), rows):
        part = a[at:at + rows]
        before = common_length(code_matrix(part, longer), start)
        after = common_length(code_matrix(part, longer, right=True)[:, ::-1], end)
        near = (before + after >= longer - 1) & (before < longer)
        near &= np.array([len(w) == longer for w in part])[:, None] | is_long
        if by_ending:
            near &= before < longer // 2
        yield at, near


class Tile:
    """The words of two blocks of a group, or of several small groups, and what they find in each other."""

    def __init__(self, longer: int, by_ending: bool, key: int, one: int, two: int):
        self.longer, self.by_ending, self.same_block = longer, by_ending, one == two
        self.blocks: tuple[list, list] = ([], [])
        self.groups = 0

    def takes(self, longer: int, by_ending: bool, key: int, one: int, two: int) -> bool:
        """Whether another group fits in: small ones share a tile, as each tile costs some time of its own."""
        return (self.same_block and one == two and (longer, by_ending) == (self.longer, self.by_ending)
                and len(self.blocks[0]) < SMALL_GROUP)

    def found(self) -> Iterator[tuple[str, int, int, str]]:
        """(word, number of near words, count of the most frequent one, that word) of this tile."""
        one, two = (sorted(block, key=lambda row: (-row[1], row[0])) for block in self.blocks)
        for own, others in [(one, one)] if self.same_block else [(one, two), (two, one)] if one and two else []:
            groups, words = np.array([g for *_, g in others]), [w for w, *_ in others]
            own_groups = np.array([g for *_, g in own])
            for at, near in near_words([w for w, *_ in own], words, self.longer, self.by_ending):
                near &= own_groups[at:at + len(near), None] == groups
                numbers, best = near.sum(axis=1), near.argmax(axis=1)
                for i in np.flatnonzero(numbers).tolist():
                    word, n, _ = others[best[i]]
                    yield own[at + i][0], int(numbers[i]), n, word


def near_report(words: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(word, n_near, near): each word's number of near words, and the most frequent of them with its count.

    ``words`` has distinct words and their counts ``n``. Words without near words are left out.
    """
    length = F.char_length("word")
    # The longer word of a pair is as long as this word, or one character longer.
    longer = F.explode(F.array(length, length + 1)).alias("longer")
    half = F.expr("longer div 2")
    keyed = (words.select("word", "n", longer)
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_ending"))
             .withColumn("key", F.xxhash64(F.when(F.col("by_ending"), F.expr("right(word, longer div 2)"))
                                           .otherwise(F.substring(F.col("word"), F.lit(1), half)))))
    group = ["longer", "by_ending", "key"]
    sizes = saved(keyed.groupBy(*group).count().where("count > 1"), "word-groups")
    # Numbers of two blocks, smaller first, name a tile.
    members = (keyed.join(sizes, group)
               .withColumn("blocks", F.ceil(F.col("count") / block_rows).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("word", "longer"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(*group, F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                       (F.col("block") > F.col("other")).alias("is_second"), "word", "n"))
    tile = [*group, "one", "two"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, out = None, None, []
        for batch in batches:
            for *name, is_second, word, n in zip(*[batch[c].to_pylist() for c in [*tile, "is_second", "word", "n"]]):
                if name != last:
                    if held and not held.takes(*name):
                        out += held.found()
                        held = None
                    held, last = held or Tile(*name), name
                    held.groups += 1
                held.blocks[is_second].append((word, n, held.groups))
            if len(out) > 10_000:
                yield report_batch(out)
                out = []
        if held:
            out += held.found()
        yield report_batch(out)

    found = (members.repartition(*tile).sortWithinPartitions(*tile)
             .mapInArrow(run, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("near")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.struct((-F.col("near.less")).alias("n"), F.col("near.word").alias("word")).alias("near")))


def report_batch(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n_near", "near_n", "near"])


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: the word reached from ``word`` by following ``form`` to the last one.

    Every step doubles the distance covered. Forms must not form circles.
    """
    links = saved(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "word-roots")
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """The corpus's words with the form each is a variant of: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of several the first in code-point order), if it
    occurs at least ``ratio`` times as often as the word; ``root`` follows forms to the last.
    Only ``text`` is read. A null or empty text has no words, repeated rows count as often as they
    stand, texts of any length are read whole, and an empty table gives an empty result.
    """
    words = saved(word_counts(docs, min_chars, min_count), "words")
    named = words.join(near_report(words), "word", "left")
    is_variant = F.col("near.n") >= ratio * F.col("n")
    forms = saved(named.select("word", F.when(is_variant, F.col("near.word")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(is_variant, F.col("near.n")).alias("form_n")), "word-variants")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
