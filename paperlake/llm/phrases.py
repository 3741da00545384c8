"""Phrases whose words stand together more often than apart, by relational set mining (SETM).

The occurrences of frequent word groups are kept as a sorted relation: the words' codes in text
order, with a zero where a piece of text ends or a group is not frequent. One level after the
other, groups that follow each other at adjacent positions of a piece are merged to groups of
one word more, these are counted over the whole corpus, and the occurrences of the frequent ones
are kept for the next level.

That last step is a semi-join with all frequent groups. They reach the tasks as a bitmap of fixed
size, whatever their number. A bit may be shared, so a rare group can slip through and
be extended; its extensions are counted exactly like all others and found to be rare.

Words are told apart by 64-bit codes. Before they are used, the table of all words proves that no
frequent word shares its code with another word.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.bpe import text_blocks
from paperlake.llm.tables import saved, temporary

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one makes up this share of its occurrences.
CONTAINED_PERCENT = 80
PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

BITS = 1 << 27
BITMAP_BITS = 1 << 15  # of one row of Spark's bitmap aggregate
ROW_CODES = 1000
COUNTED_AT_ONCE = 1 << 22
DISTINCT_WORDS = 500_000

# A to Z in lower case; line ends and punctuation end a piece, a tab is a space.
LETTERS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n\n\n\n\n\n\n\n\n ")


def tokens(text: str) -> Iterator[bytes]:
    """The words of a text, with a line end between pieces."""
    return filter(None, text.encode().translate(LETTERS).replace(b"\n", b" \n ").split(b" "))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in the texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[bytes]] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            for count in found.values():
                count.pop(b"\n", None)
            cells = [(lang, word, n) for lang, count in found.items() for word, n in count.items()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([c[0] for c in cells], pa.string()),
                                               pa.array([c[1] for c in cells], pa.binary()).cast(pa.string()),
                                               pa.array([c[2] for c in cells], pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for part in text_blocks(batch, "text", 1 << 20):
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    found[lang].update(tokens(text or ""))
                if sum(map(len, found.values())) > DISTINCT_WORDS:
                    yield rows()
        yield rows()

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_codes(words: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """The words with a ``code`` each, which no frequent word shares, and the seed that gives these codes."""
    for seed in itertools.count():
        code = F.xxhash64(F.concat_ws(" ", F.lit(str(seed)), "lang", "word"))
        coded = words.withColumn("code", code)
        shared = coded.groupBy("code").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= min_count) | (F.col("code") == 0)).isEmpty():
            return coded, seed


def bit_places(columns: list[np.ndarray]) -> np.ndarray:
    """The bit of each group of word codes; ``frequent_bits`` does the same on columns."""
    place = columns[0].copy()
    for i, column in enumerate(columns[1:], 1):
        place ^= column >> np.uint64(9 * i)
    return place & np.uint64(BITS - 1)


def frequent_bits(groups: DataFrame, size: int) -> np.ndarray:
    """A bitmap of all groups of ``size`` words: 16 MB whatever their number."""
    place = F.get("words", F.lit(0))
    for i in range(1, size):
        place = place.bitwiseXOR(F.shiftrightunsigned(F.get("words", F.lit(i)), 9 * i))
    rows = (groups.select(place.bitwiseAND(F.lit(BITS - 1)).alias("place"))
            .groupBy(F.expr(f"place div {BITMAP_BITS}").alias("row"))
            .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bits")))
    bits = np.zeros((BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row, part in rows.toLocalIterator():
        bits[row] = np.frombuffer(part, dtype=np.uint8)
    return bits.reshape(-1)


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def windows(codes: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns of the words at ``size`` adjacent positions, and whether all of them are in one piece."""
    n = max(0, len(codes) - size + 1)
    columns = [codes[i:i + n] for i in range(size)]
    return columns, np.logical_and.reduce([c != 0 for c in columns])


def frequent_runs(codes: np.ndarray, size: int, bits: np.ndarray) -> np.ndarray:
    """The runs of words in which all groups of ``size`` adjacent words may be frequent.

    A zero follows each run. Runs of one group are left out, as nothing can extend them.
    """
    columns, whole = windows(codes, size)
    stays = np.zeros(len(whole) + 2, dtype=bool)
    stays[1:-1] = whole
    stays[1:-1][whole] = has_bit(bits, bit_places([c[whole] for c in columns]))
    edges = np.flatnonzero(stays[1:] != stays[:-1])
    first, groups = edges[::2], edges[1::2] - edges[::2]
    first, groups = first[groups > 1], groups[groups > 1]
    lengths = groups + size  # the run's words and a zero
    ends = np.cumsum(lengths)
    at = np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
    runs = np.r_[codes, np.uint64(0)][at]
    runs[ends - 1] = 0
    return runs


def relation_batch(codes: np.ndarray) -> pa.RecordBatch:
    """Word codes as rows of about a thousand, cut where a run ends."""
    zeros = np.flatnonzero(codes == 0) + 1
    cuts = np.searchsorted(zeros, np.arange(ROW_CODES, len(codes), ROW_CODES))
    offsets = np.unique(np.r_[0, zeros[cuts[cuts < len(zeros)]], len(codes)])
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes.view(np.int64)))],
                                      names=["codes"])


def word_occurrences(docs: DataFrame, seed: int, bits: np.ndarray) -> DataFrame:
    """The relation of the texts' frequent words."""
    shipped = docs.sparkSession.sparkContext.broadcast(bits)

    class Codes(dict):
        """Codes of one language's words; zero for ends of pieces."""

        def __init__(self, lang: str):
            super().__init__({b"\n": 0})
            self.start = f"{seed} {lang} ".encode()

        def __missing__(self, word: bytes) -> int:
            code = self[word] = xxhash.xxh64_intdigest(self.start + word, 42)
            return code

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Codes] = {}
        for batch in batches:
            for part in text_blocks(batch, "text", 1 << 20):
                if sum(map(len, known.values())) > DISTINCT_WORDS:
                    known.clear()
                found = [np.zeros(0, dtype=np.uint64)]
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    if lang not in known:
                        known[lang] = Codes(lang)
                    found += [np.fromiter(map(known[lang].__getitem__, tokens(text or "")), dtype=np.uint64), np.zeros(1, np.uint64)]
                yield relation_batch(frequent_runs(np.concatenate(found), 1, shipped.value))

    return docs.mapInArrow(run, "codes array<long>")


def flat_codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["codes"].flatten().to_numpy().view(np.uint64)


def extended_occurrences(relation: DataFrame, size: int, bits: np.ndarray) -> DataFrame:
    """The relation of the frequent groups of ``size`` words, from that of the groups one word shorter."""
    shipped = relation.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield relation_batch(frequent_runs(flat_codes(batch), size, shipped.value))

    return relation.mapInArrow(run, "codes array<long>")


def counted_groups(codes: np.ndarray, size: int) -> np.ndarray:
    """The distinct groups of ``size`` adjacent words: their codes by column, and their counts in the last one."""
    columns, whole = windows(codes, size)
    columns = [c[whole] for c in columns]
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.logical_or.reduce([np.diff(c, prepend=~c[:1]) != 0 for c in columns])
    first = np.flatnonzero(new)
    return np.stack([*[c[first] for c in columns], np.diff(first, append=len(order)).astype(np.uint64)])


def count_groups(relation: DataFrame, size: int, min_count: int) -> DataFrame:
    """(words, n): the codes and the count of each frequent group of ``size`` words."""
    names = [f"word{i}" for i in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def rows() -> pa.RecordBatch:
            groups = counted_groups(np.concatenate([np.zeros(0, np.uint64), *held]), size)
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in groups], names=[*names, "n"])

        for batch in batches:
            held.append(flat_codes(batch))
            total += len(held[-1])
            if total > COUNTED_AT_ONCE:
                yield rows()
                held, total = [], 0
        yield rows()

    return (relation.mapInArrow(run, ", ".join(f"{n} long" for n in [*names, "n"]))
            .groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .select(F.array(*names).alias("words"), "n"))


def frequent_groups(docs: DataFrame, words: DataFrame, seed: int, max_words: int, min_count: int) -> DataFrame:
    """(words, n): all groups of up to ``max_words`` adjacent words that occur often enough, as word codes."""
    levels = [words.where(F.col("n") >= min_count).select(F.array("code").alias("words"), "n")]
    with ExitStack() as tables:
        relation = tables.enter_context(temporary(word_occurrences(docs, seed, frequent_bits(levels[0], 1)), "occurrences"))
        for size in range(2, max_words + 1):
            levels.append(saved(count_groups(relation, size, min_count), "frequent-groups"))
            if size < max_words:
                longer = extended_occurrences(relation, size, frequent_bits(levels[-1], size))
                relation = tables.enter_context(temporary(longer, "occurrences"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionAll(level)
    return saved(every, "phrase-groups")


def scored(groups: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of each group of two words or more, at its weakest cut."""
    size = F.size("words")
    cuts = (groups.where(size > 1).select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumn("first", F.slice("words", F.lit(1), F.col("cut")))
            .withColumn("rest", F.slice("words", F.col("cut") + 1, size)))
    left = groups.select(F.col("words").alias("first"), F.col("n").alias("l"))
    right = groups.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)").alias("score")
    return (cuts.join(left, "first").join(right, "rest")
            .groupBy("words", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
            .select("words", "a", "weakest.l", "weakest.r", "weakest.score"))


def contained(groups: DataFrame) -> DataFrame:
    """(words, longer): groups inside a longer one, with the count of the most frequent longer one."""
    size = F.size("words")
    return (groups.where(size > 2)
            .select("words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
            .select("n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1),
                                               lambda at: F.slice("words", at, F.col("length")))).alias("words"))
            .groupBy("words").agg(F.max("n").alias("longer")))


def top_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                per_language: int = PER_LANGUAGE) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``max_words`` words occurs ``a`` times within pieces of text, at least
    ``min_count`` times. Its score compares that with the counts ``l`` and ``r`` of its two parts, cut where
    the score is lowest (of several cuts, after the fewest words); 1,000,000 means that the parts never
    occur apart. ``n`` is the language's number of words. Phrases that mostly occur as part of a longer one
    are left out. Ranks go by score, then ``a``, then the phrase itself.

    Texts are read whole, whatever their length. A null text is empty, a missing language is called ``und``,
    repeated rows count as often as they stand, and an empty table gives no phrases. Further columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counted = saved(count_words(texts), "phrase-words")
    words, seed = with_codes(counted, min_count)
    groups = frequent_groups(texts, words, seed, max_words, min_count)
    names = saved(words.where(F.col("n") >= min_count).select("code", "lang", "word"), "phrase-names")

    kept = (scored(groups).join(contained(groups), "words", "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))).drop("longer")
            .join(names.select(F.col("code").alias("first"), "lang"), F.get("words", F.lit(0)) == F.col("first")).drop("first"))
    # Phrases that tie with the last place stay until their texts decide.
    place = F.expr("rank() OVER (PARTITION BY lang ORDER BY score DESC, a DESC)")
    best = saved(kept.withColumn("place", place).where(F.col("place") <= per_language).drop("place"), "best-phrases")

    spelt = (best.select("words", F.posexplode("words").alias("at", "code")).join(names.select("code", "word"), "code")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("text"))
             .select("words", F.array_join("text.word", " ").alias("phrase")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").alias("rank")
    return (best.join(spelt, "words").join(totals, "lang")
            .select("lang", rank, "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= per_language))
