"""Secrets in texts: credential patterns, and strings too random to be words.

Known forms are found by pattern: assignments to password-like names, cloud access keys and
long hexadecimal strings. Other strings of 20 or more key characters are candidates. Over each
slides a window whose Shannon entropy follows from character counts: a step adds one
character's count, takes off another's and corrects the sum by the two terms that changed. The
limit depends on the kinds of characters in the string, since letters alone may be a long word.
Words and numbers between separators are left out first, since paths and slugs consist of them.
Strings on the allow-list are never reported for their entropy.

Texts are searched in sections of some thousand characters, cut where no secret can go on, so the time
grows with the text's length, however many secrets it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.tables import bound, with_text

# kind: pattern, its group that must be long enough, least length
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ENTROPY = "entropy"
KINDS = [*PATTERNS, ENTROPY]

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Least entropy in bits of some window, by the characters that the string is made of.
LIMITS = [(r"^[0-9]+$", math.inf), (r"^[0-9A-Fa-f]+$", 3.0), (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.6), ("", 4.0)]
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
# Parts of paths and slugs: UUIDs, and shorter than a window, words (also joined by capitals, or
# with a number behind), capitals, and numbers with a unit.
PLAIN = (rf"(?<![A-Za-z0-9])(?:{UUID}|(?![A-Za-z0-9]{{{WINDOW}}})"
         r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*[0-9]{0,4}|[A-Z]+|[0-9]+[a-z]{0,2}))(?![A-Za-z0-9])")
# Letters and digits that a random string has besides plain parts: a short part of a key may look like a word.
LEAST_RANDOM = 15
# A random string is more than the patterns' finds in it if so many characters besides are not plain.
LEAST_REST = 6
ALLOWED = (
    rf"^{UUID}$",
    r"(?i)example|sample|placeholder|dummy",
    r"(?i)abcdefgh|01234567",
)
MASK = "[SECRET]"

# Sections end at a sign that no pattern holds, or at a space between two words.
SECTION = (r"""(?s).{2000,}?(?:[^A-Za-z0-9+/_.=\-"':\x20]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|\z)|.+\z""")


def located(text: Column, kind: str, pattern: str, keep=lambda hit: F.lit(True)) -> Column:
    """Spans (start, rank, kind, end, hit) of a pattern's matches, in code points.

    The text between the matches, which splitting gives, tells where each match stands.
    """
    def spans(hits: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["hit"])
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                            end.alias("end"), pair["hit"].alias("hit"))
            return F.struct(end.alias("at"), F.when(keep(pair["hit"]), F.concat(state["out"], F.array(span)))
                            .otherwise(state["out"]).alias("out"))

        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("out"))
        return F.when(F.size(hits) == 0, no_spans()).otherwise(F.aggregate(
            F.slice(pairs, F.lit(1), F.size(hits)), start, step, lambda s: s["out"]))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,hit:string>>")


def highest_entropy(string: Column, enough: Column | float = math.inf) -> Column:
    """The highest Shannon entropy, in bits, of the string's windows of ``WINDOW`` characters.

    Once a window has ``enough`` of it, the others are not measured.
    """
    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.get(codes, i - WINDOW)
            counts = state["counts"]
            leaves = F.when(old.isNotNull(), term(F.get(counts, old) - 1) - term(F.get(counts, old))).otherwise(0.0)
            before = F.get(counts, new) - F.coalesce((new == old).cast("int"), F.lit(0))
            total = state["total"] + leaves + term(before + 1) - term(before)
            return F.when(state["best"] >= enough, state).otherwise(F.struct(
                F.transform(counts, lambda n, c: n + (c == new).cast("int")
                            - F.coalesce((c == old).cast("int"), F.lit(0))).alias("counts"),
                total.alias("total"),
                F.when(i >= WINDOW - 1, F.greatest(state["best"], math.log2(WINDOW) - total / WINDOW))
                .otherwise(state["best"]).alias("best")))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["best"])

    return bound(F.transform(F.split(string, ""), lambda c: F.ascii(c)), slide)


def signs(string: Column) -> Column:
    """How many letters and digits a string has."""
    return F.length(F.regexp_replace(string, "[^A-Za-z0-9]", ""))


def is_random(hit: Column) -> Column:
    """Whether a candidate string, without its plain parts, exceeds the limit of its characters and isn't allowed."""
    def exceeds(rest: Column) -> Column:
        limit = F.coalesce(*[F.when(rest.rlike(pattern), F.lit(bits)) for pattern, bits in LIMITS])
        measured = F.when(F.length(rest) >= WINDOW, rest).otherwise(hit)
        return (signs(rest) >= LEAST_RANDOM) & bound(
            limit, lambda bits: (bits < math.inf) & (highest_entropy(measured, bits) >= bits))

    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | hit.rlike(pattern)
    return ~allowed & bound(F.regexp_replace(hit, PLAIN, ""), exceeds)


def exceeds_base(span: Column, base: Column) -> Column:
    """Whether a random string holds more than plain parts outside the spans in ``base``."""
    def step(state: Column, own: Column) -> Column:
        gap = F.substring(span["hit"], state["at"] - span["start"] + 1, F.greatest(own["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], own["end"]).alias("at"), F.concat_ws("/", state["out"], gap).alias("out"))

    inside = F.filter(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    start = F.struct(span["start"].alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(inside, start, step, lambda s: F.concat_ws(
        "/", s["out"], F.substring(span["hit"], s["at"] - span["start"] + 1, F.greatest(span["end"] - s["at"], F.lit(0)))))
    return (F.size(inside) == 0) | (signs(F.regexp_replace(rest, PLAIN, "")) >= LEAST_REST)


def section_spans(section: Column) -> Column:
    """(base, spans) of a section: what patterns find, and that with the random strings, both in order."""
    found = [located(section, kind, pattern, lambda hit, p=pattern, g=group, n=least: F.length(F.regexp_extract(hit, p, g)) >= n)
             for kind, (pattern, group, least) in PATTERNS.items()]
    both = F.struct(F.array_sort(F.concat(*found)).alias("base"), located(section, ENTROPY, CANDIDATE).alias("random"))
    return bound(both, lambda s: F.struct(s["base"].alias("base"), F.array_sort(F.concat(
        s["base"], F.filter(s["random"], lambda r: exceeds_base(r, s["base"]) & is_random(r["hit"])))).alias("spans")))


def with_sections(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_sections``: the text of each section, where it starts, and its spans. A null text has none."""
    def step(state: Column, section: Column) -> Column:
        return F.struct((state["at"] + F.length(section)).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    sections = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SECTION), F.lit(0))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate("_sections", first, step, lambda s: s["starts"])
    return (docs.withColumn("_sections", sections).withColumn("_sections", F.zip_with("_sections", starts, lambda section, at: F.struct(
        section.alias("text"), at.alias("at"), section_spans(section).alias("found")))))


def with_secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_base``, the spans that patterns find, and ``_spans``, those and the random strings.

    Positions count code points, and spans are ordered by start, then by kind as in ``KINDS``.
    Random strings that hold only plain parts besides patterns' spans are not listed. A null text has no spans.
    """
    def placed(name: str) -> Column:
        return F.flatten(F.transform("_sections", lambda s: F.transform(s["found"][name], lambda span: F.struct(
            (span["start"] + s["at"]).alias("start"), span["kind"].alias("kind"), (span["end"] + s["at"]).alias("end")))))

    return with_sections(docs, text).withColumns({"_base": placed("base"), "_spans": placed("spans")}).drop("_sections")


def listed(spans: str) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(section: Column) -> Column:
    """A section's text with a mask in place of each secret; secrets that overlap share one."""
    text = section["text"]

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], between, F.lit(MASK))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(section["found"]["spans"], start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by a mask; rows, other columns and clean texts stay as they are."""
    found = with_sections(docs.select(F.struct("*").alias("row"), "text"))
    is_clean = F.forall("_sections", lambda s: F.size(s["found"]["spans"]) == 0)
    return found.select(*with_text(docs, F.when(is_clean, F.col("text")).otherwise(F.array_join(F.transform("_sections", masked), ""))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each pattern, a digest of their places, and all spans."""
    kinds = F.transform("_base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return with_secret_spans(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(listed("_base"), 256).alias("base_sha256"), listed("_spans").alias("spans"))
