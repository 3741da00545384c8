"""Dump records: statuses, typed landing, quarantine, lake layout, reruns and restarts."""

import glob
import json
import os

import pytest

from paperlake.plans.ingest import ingest_dumps, ingest_report, land_dumps, zones
from paperlake.sources import dumps
from paperlake.sources.lake import is_complete, read_lake_table
from tests import records as R


def test_statuses(spark):
    got = {r.record_id: r.status for r in dumps.classify_records(R.frame(spark)).collect()}
    assert got == {r[0]: r[5] for r in R.RECORDS}


def test_framing_tricks_are_malformed(spark):
    # Made-up bodies: one object, then texts that hold more than one value or close early.
    one = '{"paper_url": "p1", "title": "t"}'
    bodies = {1: one, 2: one + "] x [" + one, 3: one + "],[" + one, 4: one + ", 0",
              5: one + ",0],[" + one, 6: one + one, 7: " \n" + one + "\t", 8: "[" + one + "]",
              9: one + "]", 10: "{}"}
    rows = [(i, R.PAPERS, R.W1, R.W1, b) for i, b in bodies.items()]
    got = {r.record_id: r.status for r in dumps.classify_records(spark.createDataFrame(rows, R.SCHEMA))
           .collect()}
    assert got == {1: "landed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "malformed",
                   6: "malformed", 7: "landed", 8: "malformed", 9: "malformed", 10: "landed"}


def test_landing_types_and_extra_fields(spark):
    classified = dumps.classify_records(R.frame(spark))
    papers = {r.paper_url: r for r in dumps.land_records(classified, R.PAPERS).collect()}
    assert json.loads(papers["p2"].extra_fields) == {"extra_field": 7}
    assert papers["p1"].extra_fields is None
    assert papers["p8"].title == "café"
    datasets = dumps.land_records(classified, R.DATASETS)
    assert datasets.schema["num_papers"].dataType.simpleString() == "bigint"
    assert [(r.url, r.num_papers, r.tasks[0].task) for r in datasets.collect()] == [("d4", 3, "ner")]
    bad = {r.record_id: r.reason for r in dumps.quarantine_records(classified).collect()}
    assert bad[6] == "wrong kind: authors" and bad[3] == "not one complete JSON object"


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_ingest_lake_and_reruns(spark, scratch):
    lake = os.path.join(scratch, "lake")
    statuses = ingest_dumps(spark, R.frame(spark), lake)
    assert {r.record_id: r.status for r in statuses.collect()} == {r[0]: r[5] for r in R.RECORDS}
    z = zones(lake)
    landed = sum(1 for r in R.RECORDS if r[1] == R.PAPERS and r[5] == "landed")
    assert read_lake_table(spark, z["raw"], "papers_with_abstracts").count() == landed
    processed = read_lake_table(spark, z["processed"], "papers_with_abstracts")
    assert processed.columns[-1] == "date" and "extra_fields" not in processed.columns
    assert read_lake_table(spark, z["quarantine"], "datasets").count() == 4
    report = {r.dump: (r.landed_rows, r.rejected_rows) for r in ingest_report(spark, lake).collect()}
    assert report == {R.PAPERS: (landed, 5), R.LINKS: (2, 3), R.DATASETS: (1, 4)}

    # A restart skips complete tables without rewriting them.
    raw_papers = os.path.join(z["raw"], "papers_with_abstracts.parquet")
    before = [(p, os.path.getmtime(p)) for p in part_files(raw_papers)]
    ingest_dumps(spark, R.frame(spark), lake, skip_complete=True)
    assert [(p, os.path.getmtime(p)) for p in part_files(raw_papers)] == before


def test_restart_redoes_half_written_tables(spark, scratch):
    lake = os.path.join(scratch, "lake")
    records = R.frame(spark)
    land_dumps(spark, records, lake, dump_names=[R.PAPERS])
    half = os.path.join(zones(lake)["raw"], "links_between_papers_and_code.parquet")
    (records.limit(1).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half))
    assert not is_complete(spark, zones(lake)["raw"], "links_between_papers_and_code")
    first = ingest_dumps(spark, records, lake, skip_complete=True).collect()
    again = ingest_dumps(spark, records, lake, skip_complete=True).collect()
    clean = ingest_dumps(spark, records, os.path.join(scratch, "clean")).collect()
    assert sorted(first) == sorted(again) == sorted(clean)
    links = read_lake_table(spark, zones(lake)["raw"], "links_between_papers_and_code")
    assert links.count() == 2 and "repo_url" in links.columns


def test_records_of_unknown_dumps_are_kept_apart(spark, scratch):
    lake = os.path.join(scratch, "lake")
    first = R.RECORDS[0]
    strays = [(9001, "unheard-of", *first[2:5]), (9002, None, *first[2:5])]
    records = R.frame(spark).unionByName(spark.createDataFrame(strays, R.SCHEMA))
    statuses = {r.record_id: r.status for r in ingest_dumps(spark, records, lake).collect()}
    assert len(statuses) == len(R.RECORDS) + 2
    assert statuses[9001] == "mistyped"
    assert {r.record_id for r in read_lake_table(spark, zones(lake)["quarantine"], "unknown_dumps").collect()} == {9001, 9002}


def test_a_stop_in_a_second_run_leaves_no_complete_old_table(spark, scratch, monkeypatch):
    lake = os.path.join(scratch, "lake")
    land_dumps(spark, R.frame(spark), lake)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(dumps, "quarantine_records", stop)
    with pytest.raises(RuntimeError):
        land_dumps(spark, R.frame(spark), lake, dump_names=[R.PAPERS])
    assert not is_complete(spark, zones(lake)["raw"], "papers_with_abstracts")
