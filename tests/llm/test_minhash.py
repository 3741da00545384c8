"""Near duplicates by shingle sets against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paperlake.llm import minhash


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def near_copies():
    """Made-up texts: families of copies with more and more words changed, short and blank texts."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(5))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.choice((1, 2, 3, 40, 150)))]
        for _ in range(rng.choice((1, 2, 6, 12))):
            for _ in range(rng.choice((0, 1, 2, 5))):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    return [*texts, None, "", " \t", texts[0].upper(), texts[1] + "\n", "a b", "a  B", "b a", "a b a b a b a", "b a b a b"]


@pytest.mark.parametrize("block_rows", [1024, 4])
def test_components_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(minhash.similarity_links, "__defaults__", (block_rows,))
    texts = near_copies()
    sets = [shingles(t) for t in texts]
    linked = np.array([[bool(a) and 100 * len(a & b) >= 85 * len(a | b) or a is b for b in sets] for a in sets])
    group = np.arange(len(texts))
    while not np.array_equal(new := np.array([group[row].min() for row in linked]), group):
        group = new
    assert 1 < len(set(group.tolist())) < len(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shingles int")
    got = minhash.near_duplicate_sets(docs.repartition(5)).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group.tolist()))]


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(None, "one two three four"), (5, "One two three four"), (5, "one two three four"), (None, "x"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, minhash.near_duplicate_sets(docs).collect()))
    assert got == Counter([(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 1, None, True), (None, 0, None, True),
                           (7, 0, 7, True)])
    assert minhash.near_duplicate_sets(docs.where("false")).collect() == []


def test_estimates_are_close():
    # Made-up sets that share nine tenths of their union.
    shared, own = np.arange(1, 1801, dtype=np.uint64), np.arange(5000, 5200, dtype=np.uint64)
    sets = [np.unique(minhash.mixed(np.r_[shared, part])) for part in (own[:100], own[100:])]
    packed = minhash.signatures(minhash.minima(sets))
    assert abs(minhash.estimated_similarity(packed[0], packed[1:])[0] - 0.9) < 0.1
