"""Gzipped JSON dump files through landing, skipping, curation and publishing."""

import gzip
import json
import os

from paperlake.plans.ingest import ingest_dump_files, land_raw_if_absent, publish_zone, zones
from paperlake.sources.lake import read_lake_table

# Made-up dump content for the test.
PAPERS = [
    {"paper_url": "p1", "arxiv_id": "2001.00001", "title": "A", "abstract": "x", "proceeding": "CVPR 2020 6",
     "authors": ["ann  lee"], "tasks": ["3d pose", "3D POSE"], "date": "2020-01-02", "url_pdf": "u",
     "new_field": 1},
    {"paper_url": "p2", "arxiv_id": None, "title": "B", "abstract": None, "proceeding": None,
     "authors": [], "tasks": None, "date": "01/02/2020", "url_pdf": None},
]
LINKS = [{"paper_url": "p1", "paper_title": "A", "paper_arxiv_id": None, "repo_url": "r1",
          "is_official": True, "mentioned_in_paper": False, "mentioned_in_github": None,
          "framework": "pytorch"}]
DATASETS = [{"url": "d1", "name": "D", "full_name": "D", "description": "d",
             "introduced_date": "2019", "tasks": [{"task": "ner"}, {"task": None}],
             "languages": ["english"], "variants": [], "num_papers": 3}]


def stage(folder, dump, records):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, f"{dump}.json.gz"), "wt", encoding="utf-8") as f:
        json.dump(records, f, indent=2)


def test_dump_files_round_trip(spark, scratch):
    base = os.path.join(scratch, "dumps")
    stage(base, "papers-with-abstracts", PAPERS)
    stage(base, "links-between-papers-and-code", LINKS)
    stage(base, "datasets", DATASETS)
    lake = os.path.join(scratch, "lake")
    names = ["papers-with-abstracts", "links-between-papers-and-code", "datasets"]
    report = {r.table_name: (r.rows_in, r.rows_out, r.cleaned)
              for r in ingest_dump_files(spark, base, names, lake).collect()}
    assert report == {"papers_with_abstracts": (2, 2, True),
                      "links_between_papers_and_code": (1, 1, True), "datasets": (1, 1, True)}
    raw_papers = read_lake_table(spark, zones(lake)["raw"], "papers_with_abstracts")
    assert raw_papers.columns[:9] == ["paper_url", "arxiv_id", "title", "abstract", "proceeding",
                                      "authors", "tasks", "date", "url_pdf"]
    assert "new_field" in raw_papers.columns
    papers = {r.paper_url: r for r in read_lake_table(spark, zones(lake)["processed"],
                                                      "papers_with_abstracts").collect()}
    assert papers["p1"].tasks == ["3D Pose"] and papers["p1"].authors == ["Ann Lee"]
    assert papers["p2"].date is None and papers["p2"].tasks is None
    datasets = read_lake_table(spark, zones(lake)["processed"], "datasets").first()
    assert datasets.tasks == ["Ner"] and str(datasets.introduced_date) == "2019-01-01 00:00:00"

    # An existing complete table is neither read again nor rewritten.
    stage(base, "datasets", DATASETS + DATASETS)
    assert land_raw_if_absent(spark, base, lake, "datasets") is False
    assert read_lake_table(spark, zones(lake)["raw"], "datasets").count() == 1
    assert land_raw_if_absent(spark, base, lake, "datasets", skip_existing=False) is True
    assert read_lake_table(spark, zones(lake)["raw"], "datasets").count() == 2

    target = os.path.join(scratch, "published")
    assert sorted(publish_zone(spark, lake, target, "processed")) == sorted(report)
    assert read_lake_table(spark, zones(target)["processed"], "papers_with_abstracts").count() == 2


def test_shards_are_read_in_parallel(spark, scratch):
    base, lake = os.path.join(scratch, "shards"), os.path.join(scratch, "sharded-lake")
    os.makedirs(os.path.join(base, "datasets"))
    for i in range(3):
        with gzip.open(os.path.join(base, "datasets", f"part-{i}.json.gz"), "wt", encoding="utf-8") as f:
            f.writelines(json.dumps(r | {"url": f"d{i}-{k}"}) + "\n" for k in range(2) for r in DATASETS)
    assert land_raw_if_absent(spark, base, lake, "datasets") is True
    landed = read_lake_table(spark, zones(lake)["raw"], "datasets")
    assert sorted(r.url for r in landed.collect()) == [f"d{i}-{k}" for i in range(3) for k in range(2)]
