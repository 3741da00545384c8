"""Column functions against hand-derived edge cases and Python's own string methods."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperlake.functions import (
    arxiv_problem,
    metric_number,
    normalize_labels,
    parse_catalogue_date,
    strip_venue_suffix,
)
from paperlake.functions.labels import collapse_whitespace, title_case


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_label_lists(spark):
    cases = [
        (["image  CLASSIFICATION", " Image Classification"], ["Image Classification"]),
        (["text-to-image", "3d pose", "word2vec"], ["3D Pose", "Text-To-Image", "Word2Vec"]),
        (["o'brien", "children's", "McDonald", "NER"], ["Children'S", "Mcdonald", "Ner", "O'Brien"]),
        (["a b\tc\n"], ["A B C"]),
        (["élodie ÅNGSTRÖM", "中文bert"], ["Élodie Ångström", "中文Bert"]),
        (["", "   "], [""]),
        ([], []),
        (None, None),
        (["a", None], ["A"]),
    ]
    got = one_column(spark, [c[0] for c in cases], "array<string>", normalize_labels)
    assert got == [c[1] for c in cases]


def test_dates(spark):
    cases = {
        "2020-01-02": dt.datetime(2020, 1, 2),
        "2020-09": dt.datetime(2020, 9, 1),
        "2021": dt.datetime(2021, 1, 1),
        "2020-05-22T00:00:00": dt.datetime(2020, 5, 22),
        "2020-05-22 13:45": dt.datetime(2020, 5, 22, 13, 45),
        "": None,
        "2020-02-30": None,
        "2019-02-30": None,
        "09/20/2012": None,
        "2020/01/02": None,
        "2020-01-02Z": None,
        None: None,
    }
    got = one_column(spark, list(cases), "string", parse_catalogue_date)
    assert got == list(cases.values())


def test_venues(spark):
    cases = {"CVPR 2020 6": "CVPR", "3DV 2021": "3DV", "ACL (WMT) 2021 8": "ACL (WMT",
             "Café 2020": "Café", " iclr 2018 1\n": " iclr", "2021": "", "": "", None: None}
    got = one_column(spark, list(cases), "string", strip_venue_suffix)
    assert got == list(cases.values())
    twice = one_column(spark, list(cases), "string", lambda c: strip_venue_suffix(strip_venue_suffix(c)))
    assert twice == list(cases.values())


def test_metric_values(spark):
    cases = {"85.31": 85.31, "85.3%": 85.3, "12.1M": 12.1, "0.8531": 0.8531, " 7 ": 7.0,
             "-": None, "": None, None: None, "abc": None, "1e5": None}
    assert one_column(spark, list(cases), "string", metric_number) == list(cases.values())


def test_arxiv_problems(spark):
    cases = {"1307.49809": None, "2208.1806": None, "": "blank", " \t": "blank",
             "1313.12345": "bad_month", "0000.12345": "bad_month", "12.34": "bad_format",
             "2208.123": "bad_format", None: None}
    assert one_column(spark, list(cases), "string", arxiv_problem) == list(cases.values())


# A stable alphabet: ASCII letters, digits, punctuation, accented Latin letters and
# white space, where Java's and Python's Unicode tables agree.
ALPHABET = st.sampled_from(list("abcXYZ09-'. _éÅöß") + ["\t", "\n", " ", " "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=6))
def test_labels_agree_with_python(spark, words):
    words = [w.replace("ß", "s") for w in words]
    got = one_column(spark, words, "string", lambda c: collapse_whitespace(title_case(c)))
    assert got == [" ".join(w.lower().title().split()) for w in words]


def test_trailing_newlines_are_not_dates_or_identifiers(spark):
    row = spark.range(1).select(parse_catalogue_date(F.lit("2020-01-02\n")).alias("date"),
                                arxiv_problem(F.lit("2001.12345\n")).alias("problem")).first()
    assert row.date is None and row.problem == "bad_format"


def test_further_date_formats(spark):
    formats = ("month/day/year", "day/month/year")
    texts = {"03/04/2020": "2020-03-04", "13/4/2020": "2020-04-13", "02/30/2020": None, " 3/4/2020": None,
             "3/4/2020\n": None, "2020-02": "2020-02-01", "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d and str(r.d.date()) for r in df.select("t", parse_catalogue_date("t", formats).alias("d")).collect()}
    assert got == texts
