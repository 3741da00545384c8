"""A small hand-checked catalogue through the cleaners, marts and analyses."""

import datetime as dt
from collections import Counter

from paperlake.operators import analyses, curate, marts
from paperlake.schemas import RAW_DATASETS, RAW_LINKS, RAW_PAPERS

AS_OF = dt.date(2023, 1, 1)


def rows(schema, records):
    return [tuple(r.get(f.name) for f in schema.fields) for r in records]


PAPERS = [
    {"paper_url": "p1", "title": "Alpha", "proceeding": "CVPR 2020 6", "authors": ["a  b"],
     "tasks": ["3d pose", "3D  POSE", "ner"], "date": "2020-06-01"},
    {"paper_url": "p2", "title": "Beta", "proceeding": "2021", "authors": [], "tasks": [],
     "date": "2022-12-31"},
    {"paper_url": "p3", "title": "Alpha", "proceeding": None, "authors": [], "tasks": ["NER"],
     "date": "2021-01-01"},
    {"paper_url": "p4", "title": "Today", "proceeding": "ICLR 2023", "authors": [], "tasks": ["ner"],
     "date": "2023-01-01"},
    {"paper_url": "p5", "title": "Undated", "proceeding": "ICLR 2019", "authors": [],
     "tasks": ["ner"], "date": None},
]
LINKS = [
    {"paper_url": "p1", "repo_url": "r1", "framework": "pytorch", "is_official": True},
    {"paper_url": "p1", "repo_url": "r2", "framework": "pytorch", "is_official": False},
    {"paper_url": "p1", "repo_url": "r3", "framework": "pytorch", "is_official": False},
    {"paper_url": "p2", "repo_url": "r4", "framework": "none", "is_official": True},
    {"paper_url": "p2", "repo_url": "r5", "framework": "None", "is_official": False},
    {"paper_url": "p3", "repo_url": "r6", "framework": None, "is_official": True},
    {"paper_url": "p4", "repo_url": "r7", "framework": "tf", "is_official": True},
    {"paper_url": "p9", "repo_url": "r8", "framework": "jax", "is_official": True},
    {"paper_url": None, "repo_url": "r9", "framework": "jax", "is_official": True},
]
DATASETS = [
    {"name": "D1", "introduced_date": "2019-05-05", "tasks": [{"task": "ner"}, {"task": " NER"}],
     "languages": ["english", "FRENCH"], "variants": [], "num_papers": 7},
    {"name": "D2", "introduced_date": "2020-02-02", "tasks": [], "languages": ["English"],
     "variants": ["d2-small"], "num_papers": 0},
    {"name": "D3", "introduced_date": None, "tasks": [{"task": "ner"}], "languages": ["German"],
     "variants": [], "num_papers": 1},
]

D = dt.datetime
EXPECTED = {
    "papers_framework": [("Alpha", D(2020, 6, 1), "pytorch", True),
                         ("Alpha", D(2020, 6, 1), "pytorch", False),
                         ("Alpha", D(2020, 6, 1), "pytorch", False),
                         ("Beta", D(2022, 12, 31), "None", False)],
    "datasets_languages": [("D1", D(2019, 5, 5), "English"), ("D1", D(2019, 5, 5), "French"),
                           ("D2", D(2020, 2, 2), "English")],
    "papers_proceedings": [("Alpha", "CVPR", D(2020, 6, 1)), ("Beta", "", D(2022, 12, 31))],
    "papers_tasks": [("Alpha", D(2020, 6, 1), "3D Pose"), ("Alpha", D(2020, 6, 1), "Ner"),
                     ("Alpha", D(2021, 1, 1), "Ner")],
    "datasets_tasks": [("D1", D(2019, 5, 5), "Ner")],
    "papers_per_framework": [("pytorch", 3, 1), ("None", 1, 1)],
    "datasets_per_language": [("English", 2, 2), ("French", 1, 1)],
    "papers_per_proceeding": [("CVPR", 1, 1), ("", 1, 1)],
    "papers_per_task": [("3D Pose", 1, 1), ("Ner", 2, 1)],
    "datasets_per_task": [("Ner", 1, 1)],
}


def catalogue(spark):
    papers = curate.curate_papers(spark.createDataFrame(rows(RAW_PAPERS, PAPERS), RAW_PAPERS))
    links = curate.curate_links(spark.createDataFrame(rows(RAW_LINKS, LINKS), RAW_LINKS))
    datasets = curate.curate_datasets(spark.createDataFrame(rows(RAW_DATASETS, DATASETS),
                                                            RAW_DATASETS))
    return papers, links, datasets


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_golden_marts_and_analyses(spark):
    papers, links, datasets = catalogue(spark)
    built = marts.build_marts(papers, links, datasets, AS_OF)
    for name, df in built.items():
        assert bag(df) == Counter(EXPECTED[name]), name
    assert bag(analyses.papers_per_framework(papers, links, AS_OF)) == Counter(
        EXPECTED["papers_per_framework"])
    assert bag(analyses.datasets_per_language(datasets, AS_OF)) == Counter(
        EXPECTED["datasets_per_language"])
    assert bag(analyses.papers_per_proceeding(papers, AS_OF)) == Counter(
        EXPECTED["papers_per_proceeding"])
    assert bag(analyses.papers_per_task(papers, AS_OF)) == Counter(EXPECTED["papers_per_task"])
    assert bag(analyses.datasets_per_task(datasets, AS_OF)) == Counter(
        EXPECTED["datasets_per_task"])


def test_cleaners_keep_row_counts_and_columns(spark):
    papers, links, datasets = catalogue(spark)
    assert papers.count() == len(PAPERS) and links.count() == len(LINKS)
    assert datasets.count() == len(DATASETS)
    assert papers.columns == ["paper_url", "arxiv_id", "title", "abstract", "proceeding",
                              "authors", "tasks", "date"]
    assert datasets.schema["tasks"].dataType.simpleString() == "array<string>"


def test_counts_sum_to_mart_rows(spark):
    papers, links, datasets = catalogue(spark)
    mart = marts.papers_tasks(papers, AS_OF)
    per_task = analyses.papers_per_task(papers, AS_OF)
    assert sum(r["n_rows"] for r in per_task.collect()) == mart.count()
    assert all(r["n_papers"] <= r["n_rows"] for r in per_task.collect())
