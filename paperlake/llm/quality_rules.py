"""Quality rules whose limits adapt to each language and source.

Two fixed rules catch texts that are never of use: too short, or mostly repeating themselves.
All other limits come from the corpus. The share of symbols, of capitals, of repeated lines and of repeated
words and the mean word length are gathered, for each language and source, in quantile
sketches: counts of values in buckets that grow by a fixed factor. Such sketches merge by
adding counts, so hot sources are aggregated before any shuffle, sparse sources fall back on
their language's merged sketch, and repeated runs give the same limits. A text fails when a
value lies far outside the spread of its own group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.tables import NOT_SPACE, bound, saved, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
SHOUTS = "[A-Z!]"

# Each bucket of the sketch is this much wider than the one before: 2 % relative error.
GROWTH = 1.04
# Fewer documents than this make no limits of their own.
MIN_GROUP = 100
# A limit lies this many times the spread between the quartiles beyond the quartile ...
FENCE = 4.0
# ... and the spread counts as at least this much, so that uniform groups tolerate small differences.
MIN_SPREAD = {"symbol_share": 0.01, "shout_share": 0.04, "dup_line_share": 0.1, "repeat_share": 0.04, "word_length": 1.0}


def repeated_window_words(tokens: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that the text holds twice or more."""
    def window_codes(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(WINDOW)]))

    def repeated(places: Column) -> Column:
        """Starts of the windows whose neighbour in hash order is equal."""
        return F.array_sort(F.transform(F.filter(places, lambda p, k: (
            F.coalesce(F.get(places, k + 1)["h"] == p["h"], F.lit(False))
            | F.coalesce(F.get(places, k - 1)["h"] == p["h"], F.lit(False)))), lambda p: p["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
            lambda s: s["n"])

    def count(windows: Column) -> Column:
        places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            covered(bound(places, repeated)))

    codes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(bound(bound(codes, window_codes), count))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    with_lists = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE))})
    return with_lists.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_shouts": (F.length(body) - F.length(F.regexp_replace(body, SHOUTS, ""))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


def limited_values() -> Column:
    """The values that limits are set on, by name."""
    some = F.greatest("n_words", F.lit(1))
    values = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "shout_share": F.col("n_shouts") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / some,
        "word_length": F.col("word_chars") / some,
    }
    return F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in values.items()])


def adaptive_limits(measured: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """(lang, source, limits): for each group the highest value of each measure that passes.

    A group with fewer than ``MIN_GROUP`` documents takes the limits of its language, and a
    rare language those of the whole corpus.
    """
    bucket = F.when(F.col("m.value") > 1e-6, F.ceil(F.log("m.value") / math.log(GROWTH))).otherwise(F.lit(None))
    sketch = saved(
        measured.select(*by, F.explode(limited_values()).alias("m"))
        .groupBy(*by, F.col("m.measure").alias("measure"), F.coalesce(bucket, F.lit(-1_000_000)).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n")), "quantile-sketches")

    def limits(*keys: str) -> DataFrame:
        """Limits of the sketches merged to ``keys``."""
        merged = sketch.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "measure")
        ranked = merged.withColumns({"below": F.sum("n").over(group.orderBy("bucket")),
                                     "total": F.sum("n").over(group)})
        value = F.when(F.col("bucket") == -1_000_000, 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bucket")))
        quartile = [F.min(F.when(F.col("below") >= q * F.col("total"), value)) for q in (0.25, 0.75)]
        floor = F.create_map(*[F.lit(x) for pair in MIN_SPREAD.items() for x in pair])[F.col("measure")]
        return (ranked.groupBy(*keys, "measure")
                .agg(F.max("total").alias("total"), quartile[0].alias("low"), quartile[1].alias("high"))
                .withColumn("limit", F.col("high") + FENCE * F.greatest(F.col("high") - F.col("low"), floor))
                .groupBy(*keys).agg(F.max("total").alias("docs"),
                                    F.map_from_entries(F.collect_list(F.struct("measure", "limit"))).alias("limits")))

    own, parent = limits(*by), limits(by[0]).withColumnsRenamed({"docs": "lang_docs", "limits": "lang_limits"})
    whole = limits().first()["limits"]
    whole = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair]) if whole else F.lit(None)
    lang = parent[by[0]]
    return (own.join(parent, own[by[0]].eqNullSafe(lang)).drop(lang)
            .select(*by, F.when(F.col("docs") >= MIN_GROUP, F.col("limits"))
                    .when(F.col("lang_docs") >= MIN_GROUP, F.col("lang_limits"))
                    .otherwise(whole).alias("limits")))


def quality_verdicts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows that carry their lang and source.

    All rows and columns stay. Null languages and sources form groups of their own.
    """
    measured = saved(measured, "measured-documents")
    limits = saved(adaptive_limits(measured), "quality-limits").withColumnsRenamed(
        {"lang": "_lang", "source": "_source"})
    passes = F.forall(limited_values(), lambda m: m["value"] <= F.coalesce(F.col("limits")[m["measure"]], m["value"]))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & passes)
            .drop("_lang", "_source", "limits"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows that pass the rules, with the columns they came with."""
    whole = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return quality_verdicts(text_measures(whole).drop("text")).where("kept").select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document. A null text counts as empty."""
    measured = text_measures(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return quality_verdicts(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
