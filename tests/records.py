"""Made-up dump records for the ingestion and streaming tests (not real catalogue data)."""

import datetime as dt
import json

W1 = dt.datetime(2022, 7, 4)
W2 = dt.datetime(2022, 7, 11)
W3 = dt.datetime(2022, 7, 18)
HOUR = dt.timedelta(hours=1)


def paper(url, title="T", tasks=("ner",), date="2020-01-01", **extra):
    body = {"paper_url": url, "arxiv_id": None, "title": title, "abstract": "a",
            "proceeding": None, "authors": ["x y"], "tasks": list(tasks), "date": date}
    body.update(extra)
    return json.dumps(body)


def link(url, repo, official=True):
    return json.dumps({"paper_url": url, "paper_title": "T", "paper_arxiv_id": None,
                       "repo_url": repo, "is_official": official, "mentioned_in_paper": True,
                       "mentioned_in_github": False, "framework": "pytorch"})


def dataset(url, num_papers=3):
    return json.dumps({"url": url, "name": "D", "full_name": "D", "description": "d",
                       "introduced_date": "2019-01-01", "tasks": [{"task": "ner"}],
                       "languages": ["english"], "variants": [], "num_papers": num_papers})


PAPERS = "papers-with-abstracts"
LINKS = "links-between-papers-and-code"
DATASETS = "datasets"

# (record_id, dump, dumped_at, arrived_at, body, expected status)
RECORDS = [
    (1, PAPERS, W1, W1 + HOUR, paper("p1", tasks=["ner", " NER"]), "landed"),
    (2, PAPERS, W1, W1 + HOUR, paper("p2", extra_field=7), "landed"),
    (3, PAPERS, W1, W1 + HOUR, paper("p3")[:-5], "malformed"),
    (4, PAPERS, W1, W1 + HOUR, "[" + paper("p4") + "]", "malformed"),
    (5, PAPERS, W1, W1 + HOUR, paper("p5") + " trailing", "malformed"),
    (6, PAPERS, W1, W1 + HOUR, paper("p6").replace('["x y"]', '"x y"'), "mistyped"),
    (7, PAPERS, W1, W1 + HOUR, paper("p7").replace('"title": "T"', '"title": ["T"]'), "mistyped"),
    (8, LINKS, W1, W1 + HOUR, link("p1", "r1").replace("true", '"yes"', 1), "mistyped"),
    (9, LINKS, W1, W1 + HOUR, link("p1", "r2"), "landed"),
    (10, DATASETS, W1, W1 + HOUR, dataset("d1").replace('"num_papers": 3', '"num_papers": "3"'),
     "mistyped"),
    (11, DATASETS, W1, W1 + HOUR, dataset("d2").replace('"num_papers": 3', '"num_papers": 1.5'),
     "mistyped"),
    (12, DATASETS, W1, W1 + HOUR, dataset("d3").replace('[{"task": "ner"}]', '["ner"]'), "mistyped"),
    (13, DATASETS, W1, W1 + HOUR, dataset("d4"), "landed"),
    (14, PAPERS, W2, W2 + HOUR, paper("p1", title="T2", tasks=["ner"]), "landed"),
    (15, PAPERS, W2, W2 + HOUR, '{\n  "paper_url" : "p8",\n  "title" : "caf\\u00e9" }', "landed"),
    (16, PAPERS, W2, W2 + HOUR, paper(None, title="nokey"), "landed"),
    (17, PAPERS, W3, W3 + HOUR, paper("p1", title="T3", tasks=["pose"]), "landed"),
    # Late: dumped in week 1, arrived after week 3's records.
    (18, PAPERS, W1, W3 + 30 * HOUR, paper("p9", tasks=["ner", "pose"]), "landed"),
    # An old version of p1 arriving late must not replace the newer one.
    (19, PAPERS, W1, W3 + 31 * HOUR, paper("p1", title="T-old"), "landed"),
    (20, LINKS, W2, W2 + HOUR, link("p1", "r2", official=False), "landed"),
    (21, LINKS, W2, W2 + HOUR, link("p2", "r3") + link("p2", "r4"), "malformed"),
    (22, LINKS, W2, W2 + HOUR, link("p2", "r5") + ", " + link("p2", "r6"), "malformed"),
    (23, DATASETS, W2, W2 + HOUR, "", "malformed"),
]

SCHEMA = ("record_id bigint, dump string, dumped_at timestamp_ntz, arrived_at timestamp_ntz, "
          "body string")


def frame(spark, records=RECORDS):
    return spark.createDataFrame([r[:5] for r in records], SCHEMA)
