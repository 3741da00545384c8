"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a batch are laid end to end as bytes. An index maps every mergeable
pair to all the positions where it stands; the active ranks are then applied in ascending
order, each at all of its positions at once, and only the neighbours of a merge enter the
index anew. Since every step takes the lowest rank present in any word, each word meets
its merges in the same order as it would alone.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 1 << 20
KNOWN_WORDS = 2_000_000
NO_RANK = np.iinfo(np.int64).max

# Character classes of the word splitter.
BREAK, LETTER, NUMBER, SPACE, OTHER = range(5)
TEXT_END, SPECIAL = 0x110000, 0x110001
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def char_classes() -> np.ndarray:
    """The class of every code point; text ends and special tokens are breaks."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.array([major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)]
                     + [BREAK] * 1024, dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


@functools.cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C1B
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b, dtype=np.uint64)])
                 for b in (base, inverse))


def word_starts(chars: np.ndarray) -> np.ndarray:
    """Where words begin: letters, numbers and other signs apart, each with one space before it.

    White space that remains is a word of its own, and so are English contractions.
    """
    kind = char_classes()[chars]
    start = np.ones(len(chars), dtype=bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == BREAK)
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != BREAK))
    start[last_space] = True
    start[last_space[chars[last_space] == 0x20] + 1] = False
    for i in np.flatnonzero((chars == 0x27) & start):
        after = chars[i + 1:i + 3]
        for letters in CONTRACTIONS:
            if len(after) >= len(letters) and all(after[j] == ord(x) for j, x in enumerate(letters)):
                start[i + 1:i + 1 + len(letters)] = False
                if i + 1 + len(letters) < len(start):
                    start[i + 1 + len(letters)] = True
                break
    return np.flatnonzero(start)


def ragged(offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flat positions of the chosen lists' elements, and the lists' lengths."""
    lengths = offsets[which + 1] - offsets[which]
    ends = np.cumsum(lengths)
    return np.repeat(offsets[which] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0), lengths


def word_hashes(chars: np.ndarray, start: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each word: the sum of a scrambled number for every character and its place in the word.

    The words follow each other without gaps.
    """
    place = np.arange(len(chars)) - np.repeat(start, np.diff(np.r_[start, len(chars)]))
    mixed = (chars + np.uint64(salt + 1)) * np.uint64(0x9FB21C651E98DF25) + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), start)


class HashClash(Exception):
    """Two different words have the same hash."""


class Codec:
    """Encoder and decoder of one byte-level BPE vocabulary (a ``tokenizers`` JSON file)."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        # The file writes bytes as printable characters: printable ones as they are, the rest from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, b in byte_of.items():
            self.byte_ids[b] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.size = size
        self.rank_type = np.min_scalar_type(len(pairs))  # 16 bits sort fastest
        keys = self.left * size + self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = np.r_[keys[self.rank_order], NO_RANK]
        self.salt = 0
        self.forget()

    def forget(self) -> None:
        """Start anew with the special tokens as the only words known."""
        ids = np.array([*self.special.values()], dtype=np.int32)
        self.tokens, self.offsets = ids, np.arange(len(ids) + 1)
        # Known words: their hashes in ascending order, the number of each, and a second hash that must agree.
        chars = SPECIAL + np.arange(len(ids), dtype=np.uint64)
        codes = word_hashes(chars, np.arange(len(ids)), self.salt) if len(ids) else chars
        self.numbers = np.argsort(codes)
        self.codes, self.checks = codes[self.numbers], chars[self.numbers] + np.uint64(1)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.searchsorted(self.keys, key)
        found = (self.keys[at] == key) & (a >= 0) & (b >= 0)
        return np.where(found, self.rank_order[np.minimum(at, len(self.rank_order) - 1)], NO_RANK)

    def merge_words(self, text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words laid end to end, given their bytes, and each word's number of tokens."""
        n = int(lengths.sum())
        # Position n stands for "no neighbour".
        symbol = np.r_[self.byte_ids[np.frombuffer(text, dtype=np.uint8)], -1]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(lengths)
        after[ends - 1] = n
        before[ends - lengths] = n
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = self.pair_ranks(symbol[at], symbol[after[at]])
            found = rank != NO_RANK
            at, rank = at[found], rank[found].astype(self.rank_type)
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts) if len(cuts) else [at]):
                if r in places:
                    places[r].append(part)
                else:
                    places[r] = [part]
                    heapq.heappush(active, r)

        enter(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            a, b = self.left[rank], self.right[rank]
            parts = places.pop(rank)
            at = parts[0] if len(parts) == 1 else np.concatenate(parts)
            at = np.sort(at[(symbol[at] == a) & (symbol[after[at]] == b)])
            at = at[np.diff(at, prepend=-1) > 0]
            if a == b and len(at) > 1:
                # In a run of the same symbol, every second pair overlaps the one before.
                i = np.arange(len(at))
                first = np.r_[True, at[1:] != after[at[:-1]]]
                at = at[(i - np.maximum.accumulate(np.where(first, i, 0))) % 2 == 0]
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            symbol[at], symbol[second] = self.merged[rank], -1
            after[at], before[third] = third, at
            left = before[at]
            enter(np.concatenate([left[left != n], at]))
        alive = symbol[:n] >= 0
        counts = np.add.reduceat(alive, ends - lengths, dtype=np.int64) if n else lengths
        return symbol[:n][alive].astype(np.int32), counts

    def characters(self, text: str) -> bytes:
        """The text as 32-bit code points, special tokens as codes beyond them."""
        for i, token in enumerate(self.special):
            if token in text:
                if len(self.special) > 1:
                    return self.with_specials(text)
                code = (SPECIAL + i).to_bytes(4, "little")
                return code.join(part.encode("utf-32-le") for part in text.split(token))
        return text.encode("utf-32-le")

    def with_specials(self, text: str) -> bytes:
        """As ``characters``, for several special tokens: the leftmost one first, the longest of them."""
        out, at, tokens = [], 0, list(self.special)
        while hits := [(i, -len(t), k) for k, t in enumerate(tokens) if (i := text.find(t, at)) >= 0]:
            i, length, k = min(hits)
            out += [text[at:i].encode("utf-32-le"), (SPECIAL + k).to_bytes(4, "little")]
            at = i - length
        return b"".join([*out, text[at:].encode("utf-32-le")])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, end to end, and each text's number of tokens.

        A word is taken for a known one only if two hashes of different kinds agree. If just one does, all
        words are forgotten and hashed in another way.
        """
        while True:
            if len(self.codes) > KNOWN_WORDS:
                self.forget()
            try:
                return self.encode_known(texts)
            except HashClash:
                self.salt += 1
                self.forget()

    def encode_known(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new: list[tuple[bytes, np.ndarray]] = []
        words, counts, part, size = [], [], [], 0
        for i, text in enumerate(texts):
            part.append(self.characters(text))
            size += len(part[-1])
            if size >= 4 * CHUNK_CHARS or i + 1 == len(texts):
                self.split(part, new, words, counts)
                part, size = [], 0
        if new:
            tokens, lengths = self.merge_words(b"".join(x for x, _ in new),
                                               np.concatenate([x for _, x in new]))
            self.tokens = np.concatenate([self.tokens, tokens])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        ids, lengths = [], []
        for which, per_text in zip(words, counts):
            at, per_word = ragged(self.offsets, which)
            ids.append(self.tokens[at])
            total = np.r_[0, np.cumsum(per_word)]
            edge = np.r_[0, np.cumsum(per_text)]
            lengths.append(total[edge[1:]] - total[edge[:-1]])
        none = np.zeros(0, dtype=np.int32)
        return np.concatenate([none, *ids]), np.concatenate([none.astype(np.int64), *lengths])

    def split(self, part: list[bytes], new: list, words: list, counts: list) -> None:
        """Number the words of some texts; words not met before are appended to ``new``."""
        end = TEXT_END.to_bytes(4, "little")
        chars = np.frombuffer(end.join([*part, b""]), dtype=np.uint32)
        start = word_starts(chars)
        stop = np.r_[start[1:], len(chars)]
        up, down = powers(1 << max(20, (len(chars) - 1).bit_length()))
        prefix = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum((chars + np.uint64(1)) * up[:len(chars)], out=prefix[1:])
        check = (prefix[stop] - prefix[start]) * down[start]
        code = word_hashes(chars, start, self.salt)
        is_end = chars[start] == TEXT_END
        counts.append(np.diff(np.cumsum(~is_end)[is_end], prepend=0))
        start, stop, code, check = start[~is_end], stop[~is_end], code[~is_end], check[~is_end]
        distinct, first, inverse = np.unique(code, return_index=True, return_inverse=True)
        at = np.searchsorted(self.codes, distinct)
        known = np.r_[self.codes, np.uint64(0)][at] == distinct
        fresh = np.flatnonzero(~known)
        if np.any(check != check[first][inverse]) or np.any(self.checks[at[known]] != check[first[known]]):
            raise HashClash
        if len(fresh):
            total = len(self.codes)
            self.codes = np.insert(self.codes, at[fresh], distinct[fresh])
            self.numbers = np.insert(self.numbers, at[fresh], total + np.arange(len(fresh)))
            self.checks = np.insert(self.checks, at[fresh], check[first[fresh]])
            at = np.searchsorted(self.codes, distinct)
            start, stop = start[first[fresh]], stop[first[fresh]]
            lengths = stop - start
            ends = np.cumsum(lengths)
            own = chars[np.repeat(start - ends + lengths, lengths) + np.arange(ends[-1])]
            size = 1 + (own > 0x7F).astype(np.int64) + (own > 0x7FF) + (own > 0xFFFF)
            new.append((own.tobytes().decode("utf-32-le").encode(), np.add.reduceat(size, ends - lengths)))
        words.append(self.numbers[at][inverse])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a token sequence; ids outside the vocabulary give nothing."""
        size, table = self.size, self.token_bytes
        ids = ids if isinstance(ids, list) else list(ids)
        if ids and not 0 <= min(ids) <= max(ids) < size:
            ids = [i for i in ids if 0 <= i < size]
        return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file, to be shipped with the tasks: it is a few MB whatever the corpus."""
    with open(path, "rb") as f:
        return f.read()


def text_blocks(batch: pa.RecordBatch, column: str, chars: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text size; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + chars, side="right")))
        yield batch.slice(at, to - at)
        at = to


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``ids`` (array<int>), the tokens of every whole text, and with ``decode`` also
    ``decoded``, the text made from those ids again.

    A null text counts as empty and has no tokens. Other columns stay as they are; columns
    called ``ids`` or ``decoded`` are replaced.
    """
    added = [("ids", pa.list_(pa.int32()), T.ArrayType(T.IntegerType())),
             ("decoded", pa.string(), T.StringType())][:1 + decode]
    names = [a[0] for a in added]
    docs = docs.select(*[docs[c] for c in docs.columns if c not in names])
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shipped.value)
        for batch in batches:
            for rows in text_blocks(batch, text):
                ids, counts = own.encode([t or "" for t in rows[text].to_pylist()])
                offsets = np.r_[0, np.cumsum(counts)]
                columns = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
                if decode:
                    columns.append(pa.array([own.decode(ids[a:b].tolist()) for a, b in
                                             zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *names])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, kind) for n, _, kind in added]])
    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the text decoded from them."""
    tokens = encode_texts(docs.select("doc_id", "text"), vocabulary, decode=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
