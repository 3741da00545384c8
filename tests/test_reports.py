"""Reports without a SQL restatement, against Python brute force over the same rows."""

import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from paperlake import jobs
from paperlake.operators import leaderboards, snapshots
from paperlake.sources import dumps
from tests import records as R


def test_snapshot_changes_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in jobs.weekly_snapshot_changes(spark, folder).collect())
    statuses = {r.record_id: r.status
                for r in dumps.classify_records(jobs.raw(spark, folder, "dump_records")).collect()}
    keys = {"papers-with-abstracts": ["paper_url"],
            "links-between-papers-and-code": ["paper_url", "repo_url"], "datasets": ["url"]}
    versions = defaultdict(list)
    for r in pd.read_parquet(os.path.join(folder, "dump_records.parquet")).itertuples():
        if statuses[r.record_id] != "landed":
            continue
        body = json.loads(r.body)
        parts = [body.get(k) for k in keys[r.dump]]
        if any(p is None for p in parts):
            continue
        versions[(r.dump, " ".join(parts))].append(
            (r.dumped_at.to_pydatetime(), r.record_id, json.dumps(body, sort_keys=True)))
    want = []
    for (dump, key), vs in versions.items():
        vs.sort()
        want += [(dump, key, b[0], b[1]) for a, b in zip(vs, vs[1:]) if a[2] != b[2]]
    assert got == sorted(want)


def test_snapshot_changes_ignore_layout(spark):
    # Made-up records: the same content re-dumped with other spacing, key order and escapes.
    same = '{"title": "caf\\u00e9", "paper_url": "p1"}'
    rows = [(1, R.PAPERS, R.W1, R.W1, '{"paper_url": "p1", "title": "café"}'),
            (2, R.PAPERS, R.W2, R.W2, same),
            (3, R.PAPERS, R.W3, R.W3, '{"paper_url": "p1", "title": "changed"}')]
    df = spark.createDataFrame(rows, R.SCHEMA)
    assert [r.record_id for r in snapshots.weekly_snapshot_changes(df).collect()] == [3]


@pytest.mark.parametrize("block_rows", [1, 2, 5, snapshots.VERSION_BLOCK_ROWS])
def test_snapshot_changes_of_a_hot_key(spark, block_rows):
    # Made-up records: one paper re-dumped 60 times over three weeks, out of id order,
    # with runs of equal content, next to a quiet key and a negative record id.
    rows, want, last = [], [], None
    for i in range(60):
        week = (R.W1, R.W2, R.W3)[i // 20]
        rid = (37 * i) % 61 + (i // 20) * 100 - 5
        title = "t%d" % (i // 4)
        rows.append((rid, R.PAPERS, week, week, '{"paper_url": "hot", "title": "%s"}' % title))
    for rid, _, week, _, body in sorted(rows, key=lambda r: (r[2], r[0])):
        if last is not None and body != last:
            want.append((R.PAPERS, "hot", week, rid))
        last = body
    rows += [(1000, R.PAPERS, R.W1, R.W1, '{"paper_url": "quiet", "title": "a"}'),
             (1001, R.PAPERS, R.W3, R.W3, '{"paper_url": "quiet", "title": "b"}')]
    want.append((R.PAPERS, "quiet", R.W3, 1001))
    df = spark.createDataFrame(rows, R.SCHEMA)
    got = [tuple(r) for r in snapshots.weekly_snapshot_changes(df, block_rows).collect()]
    assert sorted(got) == sorted(want)


def test_best_results_by_direction_and_scale(spark):
    """The winner of each metric, named by hand."""
    boards = {
        "Answer F1": [("good", "0.95"), ("worse", "85.3%")], "Fidelity": [("good", "91.2"), ("worse", "12")],
        "Top-1 Error": [("good", "4.1%"), ("worse", "0.05")], "Power": [("good", "80"), ("worse", "79.9%")],
        "Params": [("good", "900"), ("worse", "12.1M")], "FID": [("good", "0.9"), ("worse", "2.5")],
        "Accuracy": [("good", "85.31"), ("worse", "0.8530"), ("none", "-"), ("null", None)],
    }
    rows = [("t", [("d", [(name, None, [(metric, value)]) for name, value in results])]) for metric, results in boards.items()]
    schema = ("task string, datasets array<struct<dataset:string,results:array<struct<model_name:string,"
              "paper_url:string,metric_values:array<struct<metric:string,value:string>>>>>>")
    got = leaderboards.leaderboard_best_results(spark.createDataFrame(rows, schema)).collect()
    assert {r.metric: r.model_name for r in got} == dict.fromkeys(boards, "good")
    assert {r.metric: r.value for r in got}["Answer F1"] == "0.95"
