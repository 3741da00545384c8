"""Repeated passages, boilerplate lines and near duplicates against brute force on small rows."""

import glob
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from paperlake.config import checkpoint_root
from paperlake.llm import line_dedup, simhash, suffix_dedup

DOCS = "doc_id long, text string, lang string, source string, row long"


def passages():
    """Made-up texts from shared passages, with null, empty and self-repeating ones."""
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcé ") for _ in range(rng.choice((30, 99, 100, 101, 180, 400)))) for _ in range(12)]
    rows = [(i, "".join(rng.choice([rng.choice(parts), "x" * rng.randint(1, 5), rng.choice(parts)[:rng.randint(1, 150)]])
                        for _ in range(rng.randint(0, 8)))) for i in range(200)]
    return [*rows, (400, None), (401, "a" * 1000), (402, "ab" * 400), (None, parts[5] + parts[4])]


@pytest.mark.parametrize("crowd", [4096, 3])
def test_repeated_bytes_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rows, seen, want = passages(), set(), Counter()
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        spans = sum(1 for a, b in zip(b"\0" + bytes(covered), covered) if b and not a)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want[(doc, len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert Counter(map(tuple, suffix_dedup.removal_report(docs).collect())) == want
    assert suffix_dedup.removal_report(docs.where("false")).count() == 0


def test_only_first_places_stay_on_disk(spark):
    """Work tables go once used: of a repeated passage only its first place is kept until the texts are cut."""
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    docs = spark.createDataFrame(passages(), "doc_id long, text string")
    assert suffix_dedup.removal_report(docs).count() == len(passages())
    left = [name for name in set(os.listdir(root)) - before if glob.glob(f"{root}/{name}/**/*.parquet", recursive=True)]
    assert [name.rsplit("-", 1)[0] for name in left] == ["first-places"]


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"menu\nown line {i}\n\nfooter", "en", "small" if i % 2 else None, i) for i in range(40)]
    rows += [(100 + i, f"menu\nother {i}" if i < 6 else f"page {i}", "en", "big", 0) for i in range(800)] + [(999, None, None, "big", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(docs).collect()}
    assert got[1].text == "own line 1\n" and got[2].text == "own line 2\n" and got[1].n_dropped_lines == 2
    assert got[100].text == "menu\nother 0"  # on 6 of 801 pages
    assert got[999].text is None and len(got) == len(rows)


def test_a_header_on_a_twentieth_of_the_pages_goes_and_copied_pages_stay(spark):
    rows = [(i, f"header\npage {i}" if i % 20 == 0 else f"page {i}", "en", "site", 0) for i in range(400)]
    rows += [(1000 + i, "a page\ncopied often", "en", "site", 0) for i in range(40)]
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {r[0]: r[1].removeprefix("header\n") for r in rows}


def test_near_copies_of_an_article_keep_it(spark):
    """An article with a new first line in each copy stays, and menus go, from short pages and long ones."""
    rng = random.Random(8)
    line = lambda: " ".join(rng.choices(["made", "up", "words", "of", "pages"], k=4)) + str(rng.random())
    article = [line() for _ in range(50)]
    for copies in (6, 40):
        own = [[line() for _ in range(rng.choice((1, 3, 30)))] for _ in range(500 - copies)]
        pages = [["menu", "home", *lines] if i % 20 == 0 else lines for i, lines in enumerate(own)]
        pages += [[line(), *article] for _ in range(copies)]
        docs = spark.createDataFrame([(i, "\n".join(page), "en", "site", 0) for i, page in enumerate(pages)], DOCS)
        got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
        assert got == {i: "\n".join(x for x in page if x not in ("menu", "home")) for i, page in enumerate(pages)}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies():
    """Made-up texts: groups of copies with a few words changed, ties, blanks and nulls."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(6))
    rows = []
    for i in range(60):
        base = [word() for _ in range(rng.choice((2, 4, 300, 600)))]
        for _ in range(rng.choice((1, 1, 2, 8))):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy), "en", "s", 0))
    return [*rows, (900, None, None, None, 1), (901, " \t", None, None, 1), (None, "", "en", "s", 2), rows[3], rows[3]]


def test_near_duplicates_match_all_pairs(spark):
    rows = near_copies()
    codes = np.array([fingerprint(r[1]) for r in rows], dtype=np.uint64)
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    group = np.arange(len(rows))
    while not np.array_equal(new := np.array([group[c].min() for c in close]), group):
        group = new
    first = {g: min(r[0] for r, own in zip(rows, group) if own == g and r[0] is not None) for g in set(group)}
    docs = spark.createDataFrame(rows, DOCS)
    want = Counter((r[0], f"{int(c):016x}", first[g]) for r, c, g in zip(rows, codes, group))
    assert Counter(map(tuple, simhash.fingerprint_report(docs).collect())) == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_one_of_several_near_copies_without_ids_stays(spark):
    # Made-up texts: copies of a long one with a word changed.
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join([*words[:at], "changed", *words[at + 1:]]) for at in range(0, 3000, 300)]
    texts = [text for text in texts if (fingerprint(text) ^ fingerprint(texts[0])).bit_count() <= 4]
    assert len({fingerprint(text) for text in texts}) > 1
    docs = spark.createDataFrame([(None, text, "en", "s", 0) for text in texts], DOCS)
    assert simhash.keep_one_per_group(docs).count() == 1


def test_large_shards_are_split(spark):
    """Parts of two fingerprints each give the same groups as whole shards."""
    codes = spark.createDataFrame([((1 << i) - 1,) for i in range(0, 60, 3)] + [(-1,)], "fingerprint long")
    links = simhash.fingerprint_links(codes, part_rows=2).collect()
    assert {c for link in links for c in link} == {(1 << i) - 1 for i in range(0, 60, 3)}
