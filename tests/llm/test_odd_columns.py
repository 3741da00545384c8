"""Steps keep further columns as they are, whatever their names, and accept empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from paperlake.llm.packing import pack

# Names that steps use for columns of their own, and one that Spark uses for files.
NAMES = ["row", "key", "site", "codes", "kept", "n_dropped", "_base", "_spans", "_random", "_words", "_lines", "n_words", "limits",
         "_lang", "fingerprint", "component_id", "first", "count", "parts", "_block", "_row", "length_", "a.b", "_metadata"]


def documents(spark):
    # Made-up texts with a menu line, a made-up credential, copies, nulls and an empty text.
    rows = [(i, f"menu\nthis is page {i // 2} about " + " ".join(f"w{(i // 2) * k % 97}x" for k in range(40))
             + "\npassword = hunter22 ", "en", "s", 9) for i in range(30)] + [(90, None, None, None, None), (91, "", "en", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_further_columns(spark, name, stage):
    docs = documents(spark)
    wide = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in NAMES])
    got = stage(spark, wide, "")
    assert got.columns == wide.columns
    rows = got.collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(map(tuple, stage(spark, docs, "").collect())) and rows
    assert all(tuple(r)[5:] == tuple(f"{n}{r.doc_id}" for n in NAMES) for r in rows)
    assert stage(spark, wide.where("false"), "").collect() == []


def test_packing_keeps_further_columns(spark):
    names = [n for n in NAMES if n != "_metadata"] + ["_before", "_local", "_length", "_steps", "_rank", "_step", "_nth"]
    pieces = spark.range(50).selectExpr("id", "id * 20 + 1 AS length", *[f"concat('{n}', id) AS `{n}`" for n in names])
    got = pack(pieces)
    assert got.columns == [*pieces.columns, "sequence_id", "offset"]
    assert all(tuple(r)[2:-2] == tuple(f"{n}{r.id}" for n in names) and r.offset is not None for r in got.collect())
    assert pack(pieces.where("false")).count() == 0
