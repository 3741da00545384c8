"""Cutting JSON arrays into records, in pieces of any size, and refusing files that are cut short."""

import gzip
import json
import os
import random

import pytest

from paperlake.plans.ingest import land_raw_if_absent, zones
from paperlake.sources.arrays import array_records, write_shards
from paperlake.sources.lake import read_lake_table

# Made-up records with signs that JSON gives a meaning, and nested ones.
RECORDS = [{"a": "}{][,\"", "b": [{"c": {}}, {"d": "\\"}]}, {}, {"a": "\\\"}", "é}": {"x": [1, {"y": "\n\r}"}]}}, {"a": None}]


def pieces(text):
    cut = text.split("}")
    return cut if cut[-1] else cut[:-1]


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"separators": (",", ":")}, {"ensure_ascii": False}])
def test_records_come_back(layout):
    rng = random.Random(2)
    for _ in range(50):
        rows = rng.choices(RECORDS, k=rng.randint(0, 6))
        text = json.dumps(rows, **layout) + rng.choice(["", "\n"])
        assert [json.loads(r) for r in array_records(pieces(text))] == rows
        for end in range(len(text.rstrip())):
            with pytest.raises(ValueError):
                list(array_records(pieces(text[:end])))


@pytest.mark.parametrize("text", ["{}", "[1]", "[{} {}]", "[{}]]", "[{}],", "[{}][{}]", "[,{}]", "[{},]", ""])
def test_other_texts_are_refused(text):
    with pytest.raises(ValueError):
        list(array_records(pieces(text)))


def test_a_file_cut_short_leaves_the_raw_table(spark, scratch):
    lake, path = os.path.join(scratch, "lake"), os.path.join(scratch, "datasets.json.gz")
    text = json.dumps([{"url": f"d{i}", "name": "}\n", "new": i} for i in range(50)], indent=1)
    with gzip.open(path, "wt") as f:
        f.write(text)
    assert land_raw_if_absent(spark, scratch, lake, "datasets")
    with gzip.open(path, "wt") as f:
        f.write(text[:len(text) // 2])
    with pytest.raises(Exception, match="JSON array"):
        land_raw_if_absent(spark, scratch, lake, "datasets", skip_existing=False)
    rows = read_lake_table(spark, zones(lake)["raw"], "datasets").collect()
    assert sorted((r.url, r.name, r.new) for r in rows) == sorted((f"d{i}", "}\n", i) for i in range(50))


def test_a_plain_file_in_several_parts(spark, scratch):
    text = json.dumps([{"at": i, "text": "x}" * 50} for i in range(2000)])
    with open(f"{scratch}/plain.json", "w") as f:
        f.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
        write_shards(spark, f"{scratch}/plain.json", f"{scratch}/shards", shard_records=300)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    rows = spark.read.json(f"{scratch}/shards").collect()
    assert sorted(r.at for r in rows) == list(range(2000)) and {r.text for r in rows} == {"x}" * 50}
    assert len([n for n in os.listdir(f"{scratch}/shards") if n.endswith(".gz")]) == 7


def test_a_broken_file_is_cut_only_once(spark, scratch):
    """It is refused after one pass, not by a failing task, which Spark would repeat."""
    with open(f"{scratch}/short.json", "w") as f:
        f.write('[{"a": 1}, {"a"')
    with pytest.raises(ValueError, match="short.json is not one complete JSON array"):
        write_shards(spark, f"{scratch}/short.json", f"{scratch}/shards")
