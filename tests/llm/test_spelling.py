"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from paperlake.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def brute_force(texts):
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    letters = sorted({c for w in count for c in w})
    near = {w: sorted(edits(w, letters) & set(count), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= 2 * count[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), count[form[w]] if form[w] else None) for w, n in count.items()}


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_variants_match_all_pairs(spark, monkeypatch, block_rows):
    # Made-up words over few letters, so that many differ by one character.
    monkeypatch.setattr(spelling.near_report, "__defaults__", (block_rows,))
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉé", (5, 3, 1, 1), k=rng.randint(1, 9))) for _ in range(400)]
    words += ["a" * 3000, "a" * 3001, "b" + "a" * 3000]
    texts = [None, "", " ,", "aaaab" * 2000] + [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=150)) + "1x."
                                                for _ in range(40)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(texts)
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("abc",)], "text string")).collect() == []
