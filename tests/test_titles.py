"""Titles and papers with words from a small vocabulary, against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from paperlake.operators.titles import match_titles, shared_keys


def test_matches_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(90)]
    papers = [(f"p{i:03}", rng.sample(words, rng.choice([1, 2, 3, 4, 5, 8, 12, 13, 20, 61, 70]))) for i in range(300)]
    # Retold titles: some words go, and others come.
    asked = {" ".join(rng.sample(t, max(1, len(t) - rng.randint(0, len(t) // 3))) + rng.sample(words, rng.randint(0, len(t) // 4)))
             for _, t in papers}
    want = {}
    for title in asked:
        own = set(title.split())
        alike = [(-len(own & set(t)) / len(own | set(t)), url) for url, t in papers if 5 * len(own & set(t)) >= 3 * len(own | set(t))]
        want[title] = (min(alike)[1], -min(alike)[0]) if alike else (None, None)
    got = match_titles(spark.createDataFrame([(t,) for t in asked], "paper_title string"),
                       spark.createDataFrame([(u, " ".join(t)) for u, t in papers], "paper_url string, title string"))
    assert {r.paper_title: (r.paper_url, r.similarity) for r in got.collect()} == want


def test_one_common_word_makes_no_candidates(spark):
    sets = spark.range(200).select(F.array(F.lit(-1).cast("long"), *[F.col("id") * 7 + i for i in range(7)]).alias("ranked"))
    keys = sets.select(F.explode(shared_keys(F.col("ranked"), F.lit(5), F.lit(8))).alias("key"))
    assert keys.groupBy("key").count().where("count > 1").count() == 0 and keys.count() == 200 * 20


def test_keys_take_the_ranked_words_once(spark):
    # Once for the words and once for their number, in each of the five cases of a size.
    assert str(shared_keys(F.col("ranked"), F.lit(5), F.lit(8))).count("ranked") <= 10
