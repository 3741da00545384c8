"""Finding the papers of titles that differ in case, punctuation, word order or a few words.

Titles are compared as sets of words, by the share of their common words. Comparing every pair is
avoided by prefix filtering: with each set's words in one global order, rare ones first, two sets
that are similar enough must share three words among the first few of each. Only sets that do, and whose
sizes can reach the limit, are compared in full. One shared word would be enough to find them, but as
a language has few words, each stands in ever more titles of a growing catalogue; three together stay rare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir

# Titles match from this share of common words on, as a fraction in whole numbers.
SHARED, OF = 3, 5
# (largest size, words in a key): long titles have many choices of words, so their keys have fewer.
KEY_WORDS = ((12, 3), (60, 2))


def title_words(title: Column | str) -> Column:
    """The distinct runs of letters and digits of a lower-cased title."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), 0))


def rare_first(sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(id, n, ranked): the size of each word set, and the hashes of its words, rare ones first."""
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n_titles", F.lit(0)).alias("n"), "word")))
    return (sets.select("id", F.explode("words").alias("word"))
            .join(frequencies, "word", "left").groupBy("id").agg(order.alias("r"))
            .select("id", F.size("r").alias("n"), F.transform("r.word", lambda w: F.xxhash64(w)).alias("ranked")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def shared_keys(ranked: Column, least_common: Column, size: Column) -> Column:
    """Keys of a set, one of which it shares with any set that has ``least_common`` of its words.

    A key stands for some words together, and for ``size``, on which their number depends.
    """
    def keys(words: Column, n: int) -> Column:
        if n == 1:
            return F.transform(words, lambda w: F.xxhash64(size, w))

        # Keys are ordered by their last word, so those of the words before the i-th one come first.
        def before(i: Column) -> Column:
            return i if n == 2 else F.shiftright(i * (i - 1), 1)

        return bound(keys(words, n - 1), lambda fewer: F.flatten(F.transform(words, lambda w, i: F.transform(
            F.slice(fewer, F.lit(1), before(i)), lambda key: F.xxhash64(key, w)))))

    def of(n: int) -> Column:
        return bound(F.slice(ranked, F.lit(1), F.size(ranked) - least_common + n), lambda words: keys(words, n))

    # Sets of one to three words may have fewer words in common than a key has.
    found = F.when(size == 1, of(1)).when(size <= 3, of(2))
    for largest, n in KEY_WORDS:
        found = found.when(size <= largest, of(n))
    return found.otherwise(of(1))


def match_titles(titles: DataFrame, papers: DataFrame) -> DataFrame:
    """(paper_title, paper_url, similarity): for each title the paper with the most similar one.

    ``titles`` has a column ``paper_title``; each distinct one gives a row. ``papers`` has ``paper_url``
    and ``title``, and a paper counts with each of its titles. Equally similar papers are settled by the
    smallest URL. Titles without a paper that shares three fifths of all words of both, or without words, get nulls.
    """
    spark = titles.sparkSession
    work = new_work_dir(spark, "title-match")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    wanted = titles.where("paper_title IS NOT NULL").select("paper_title").distinct().withColumn("words", F.array_sort(title_words("paper_title")))
    # Papers whose titles have the same words are one candidate: the smallest URL stands for them. Titles without
    # words stay here, as a filter would take every title apart once more; having no word, they get no key.
    known = written(papers.where("title IS NOT NULL").select("paper_url", F.array_sort(title_words("title")).alias("words"))
                    .groupBy("words").agg(F.min("paper_url").alias("paper_url"))
                    .withColumn("id", F.monotonically_increasing_id()), "papers")
    frequencies = written(known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_titles")),
                          "words")
    sets = written(wanted.select("words").distinct().withColumn("id", F.monotonically_increasing_id()), "titles")
    fewest = f"({SHARED} * n + {OF - 1}) div {OF}"
    common_of = f"cast(({SHARED} * (n + size) + {OF + SHARED - 1}) div {OF + SHARED} as int)"
    asked = (rare_first(sets, frequencies)
             .withColumn("size", F.explode(F.expr(f"sequence(cast({fewest} as int), cast({OF} * n div {SHARED} as int))")))
             .select(F.col("id").alias("own"), F.explode(shared_keys(F.col("ranked"), F.expr(common_of), F.col("size"))).alias("key")))
    # The smallest similar set has the fewest words in common: all of its own.
    offered = (rare_first(known, frequencies)
               .select(F.col("id").alias("other"), F.explode(shared_keys(F.col("ranked"), F.expr(f"cast({fewest} as int)"), F.col("n"))).alias("key")))
    # Keys are hashes: sets that share one by chance fail the comparison of the words.
    near = asked.join(offered, "key").select("own", "other").distinct()
    common = F.size(F.array_intersect("words", "theirs"))
    best = (near.join(sets.withColumnRenamed("id", "own"), "own")
            .join(known.select(F.col("id").alias("other"), F.col("words").alias("theirs"), "paper_url"), "other")
            .withColumn("common", common).withColumn("either", F.size("words") + F.size("theirs") - F.col("common"))
            .where(OF * F.col("common") >= SHARED * F.col("either"))
            .groupBy("words").agg(F.min(F.struct((-F.col("common") / F.col("either")).alias("less"), "paper_url")).alias("best")))
    return (wanted.join(best, "words", "left")
            .select("paper_title", "best.paper_url", (-F.col("best.less")).alias("similarity")))


def untraced_titles(links: DataFrame, papers: DataFrame) -> DataFrame:
    """(paper_title) of the links whose paper URL is missing or unknown to the catalogue."""
    return links.join(papers.select("paper_url").distinct(), "paper_url", "left_anti").select("paper_title")


# DuckDB restatement: all pairs of untraced titles and papers.
MATCH_LINKS_BY_TITLE_SQL = r"""
WITH t AS (
  SELECT paper_title FROM reported_links UNION SELECT paper_title FROM links_between_papers_and_code l
  WHERE NOT EXISTS (FROM papers_with_abstracts p WHERE p.paper_url = l.paper_url)),
q AS (SELECT paper_title, list_distinct(regexp_extract_all(lower(paper_title), '[\p{L}\p{Nd}]+')) AS w FROM t WHERE paper_title IS NOT NULL),
p AS (SELECT DISTINCT paper_url, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS v FROM papers_with_abstracts),
c AS (SELECT paper_title, paper_url, len(list_intersect(w, v)) AS n, len(w) + len(v) AS m FROM q, p WHERE list_has_any(w, v)),
b AS (SELECT paper_title, paper_url, n / (m - n) AS similarity FROM c WHERE 5 * n >= 3 * (m - n)
  QUALIFY row_number() OVER (PARTITION BY paper_title ORDER BY similarity DESC, paper_url) = 1)
SELECT paper_title, paper_url, similarity FROM q LEFT JOIN b USING (paper_title)"""
