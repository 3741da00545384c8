"""BPE, packing and chat trees against the tokenizers library, exact round trips and brute force."""

import hashlib
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paperlake.llm import bpe, chat, packing
from paperlake.llm.queries import VOCABULARY, vocabulary

PIECES = ["a", "b", "'", "s", "'s", "'re", " ", "  ", "\n", "\t", "1", "é", "中", "!", "<|endoftext|>", "the", "aaaaaaa",
          "😀", "²", "\x1c", "\x85", "'T", " '"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def odd_texts(n):
    """Made-up texts of letters, signs, white space and special tokens."""
    rng = random.Random(1)
    return [None, "", "a" * 5000, "the cat " * 900] + ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(n)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_text_match_the_library(spark, library):
    rows = list(enumerate(odd_texts(2000)))
    want = Counter()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[(i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, bpe.token_digests(docs, vocabulary()).collect())) == want


def test_pieces_fill_sequences_without_gaps(spark, library):
    rows = list(enumerate(odd_texts(300))) + [(3, "repeated id"), (None, "no id")]
    want, total = Counter(), 0
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        total += len(ids)
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[(i, k, a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b])))] += 1
    packed = packing.packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary()).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= total // 1024 + 2


def test_rows_without_a_usable_length_stay(spark):
    rows = [(1, None), (2, 0), (3, 2000), (4, 7)]
    got = {r.k: (r.sequence_id, r.offset) for r in packing.pack(spark.createDataFrame(rows, "k long, length long")).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (0, 0)}


def test_transcripts_read_back(spark):
    # Made-up chat turns full of control strings and of the characters that escape them.
    rng = random.Random(2)
    signs = ["<|turn|>", "<|end|>\n", "<\\|", "<", "|", "\\", "\n", "[INST]", "[\\\\/INST]", "a", "</s>", "<<SYS>>", "é"]
    some = lambda: "".join(rng.choices(signs, k=rng.randint(0, 8)))
    texts = [some() for _ in range(6)] + [None]
    rows = [(c, t, rng.choice(["user", "assistant", None, some()]), rng.choice(texts))
            for c in range(300) for t in range(rng.randint(1, 5))]
    rows += [(1000 + c, t, "user", "same start") for c in range(200) for t in range(3)]
    told = defaultdict(list)
    for c, t, role, text in rows:
        told[c].append((t, role or "", text or ""))
    want = Counter()
    for c, turns in told.items():
        learned = "".join(x for _, role, x in sorted(turns) if role == "assistant")
        want[(c, len(turns), sha("".join(f"{role}\n{x}\n" for _, role, x in sorted(turns))), len(learned), sha(learned))] += 1
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert Counter(tuple(r)[:5] for r in chat.transcript_digests(df, vocabulary()).collect()) == want
    trees = chat.prefix_trees(chat.whole_conversations(df.where("conv_id >= 1000")), vocabulary()).collect()
    # Shared turns are written once in each tree.
    assert all(len(t.nodes) == 3 for t in trees)
    assert [n.position for n in trees[0].nodes] == [n.start for n in trees[0].nodes]


def test_turns_attend_to_their_own_conversation(spark, library):
    """Positions and attention spans against each conversation encoded by itself."""
    rng = random.Random(3)
    # Made-up turns: few different ones, so that conversations share beginnings of every length.
    turns = [("user", "hello there"), ("assistant", "how can I help?"), ("user", ""), ("assistant", "yes <|end|>\n")]
    told = {c: [rng.choice(turns) for _ in range(rng.randint(1, 6))] for c in range(200)}
    rows = [(c, t, *turn) for c, talk in told.items() for t, turn in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    trees = chat.prefix_trees(chat.whole_conversations(df), vocabulary()).collect()

    def encoded(talk):
        return [i for turn in talk for part in chat.turn_parts(*turn) for i in library.encode(part, add_special_tokens=False).ids]

    seen = []
    for tree in trees:
        ends = [c for node in tree.nodes for c in node.conversations]
        prefixes = {tuple(told[c][:n + 1]) for c in ends for n in range(len(told[c]))}
        assert len(tree.nodes) == len(prefixes) and len(tree.ids) == tree.nodes[-1].end
        for node in tree.nodes:
            above = [i for span in node.attends for i in tree.ids[span.start:span.end]]
            own = tree.ids[node.start:node.end]
            assert node.position == len(above) and all(span.end <= node.start for span in node.attends)
            assert all(encoded(told[c]) == above + own for c in node.conversations)
        seen += ends
    assert sorted(seen) == sorted(told)


def test_words_that_polynomial_hashes_confuse(spark, library):
    """Thue-Morse words and their opposites collide under every polynomial hash modulo 2**64."""
    rows = []
    for bits in (10, 11, 12):
        word = "".join("ab"[i.bit_count() % 2] for i in range(1 << bits))
        rows += [word, word.translate(str.maketrans("ab", "ba"))]
    own = bpe.codec(vocabulary())
    for batches in ([rows], [[row] for row in rows]):  # in one batch, and across batches
        own.forget()
        ids = [i for texts in batches for i in own.encode(texts)[0].tolist()]
        assert ids == [i for row in rows for i in library.encode(row, add_special_tokens=False).ids]


def test_clashing_hashes_start_anew(monkeypatch, library):
    """Words whose first hash agrees by chance are told apart by the second."""
    own = bpe.Codec(vocabulary())
    plain = bpe.word_hashes
    monkeypatch.setattr(bpe, "word_hashes", lambda chars, start, salt: plain(chars, start, salt) & np.uint64(0xF if salt < 2 else 2**64 - 1))
    own.forget()
    text = "some words of a text that need more than four bits to tell them apart"
    assert own.encode([text, text])[0].tolist() == 2 * library.encode(text, add_special_tokens=False).ids and own.salt == 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.token_digests(docs, vocabulary()).collect() == [] and packing.packed_documents(docs, vocabulary()).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.transcript_digests(turns, vocabulary()).collect() == []
