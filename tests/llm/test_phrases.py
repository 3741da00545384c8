"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from paperlake.llm import phrases


def brute_force(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        ranked = []
        for p, a in found.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return out


def made_up_texts():
    rng = random.Random(4)
    words = ["New", "york", "é", "the", "of", "\x00", "x" * 300, "a\x1cb", "中", "a", "b"]
    fixed = ["new York city", "of the a b", "a a a a a", "é 中"]
    text = lambda: "".join(rng.choice([rng.choice(fixed), rng.choice(words)]) + rng.choice([" ", "  ", "\t", " ", ". ", "\n", "\r\n", ","])
                           for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(150)] + [("en", None), ("de", ""), ("fr", "a b " * 5000)]


def test_phrases_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, *rows[:9]]], "lang string, text string, n int").repartition(4)
    got = phrases.top_phrases(docs, min_count=12, per_language=25)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force([*rows, *rows[:9]], 12, 25))
    assert phrases.top_phrases(docs.where("false")).collect() == []


def test_shared_bits_change_nothing(spark, monkeypatch):
    """With every bit set, all groups are extended and the counts alone decide."""
    monkeypatch.setattr(phrases, "frequent_bits", lambda groups, size: np.full(phrases.BITS // 8, 255, dtype=np.uint8))
    rows = made_up_texts()[:60]
    got = phrases.top_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=5)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 5, 2000))
