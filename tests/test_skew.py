"""A key holding a third of all rows: results stay whole and the plan folds it early."""

import datetime as dt
from collections import Counter

from paperlake.operators import analyses, marts
from paperlake.schemas import RAW_LINKS

AS_OF = dt.date(2023, 1, 1)
PAPER_SCHEMA = "paper_url string, title string, date timestamp_ntz, tasks array<string>"


def skewed(spark, n_links=3000):
    papers = [(f"p{i}", f"T{i % 40}", dt.datetime(2020, 1, 1 + i % 28), ["Ner"]) for i in range(200)]
    links = []
    for i in range(n_links):
        url = "p0" if i % 3 == 0 else f"p{i % 200}"  # p0 holds a third of the links
        fw = ["pytorch", "tf", "None", None, "none"][i % 5]
        links.append((url, None, None, f"r{i % 50}", i % 2 == 0, None, None, fw))
    return (spark.createDataFrame(papers, PAPER_SCHEMA),
            spark.createDataFrame(links, RAW_LINKS), papers, links)


def test_hot_paper_results_are_whole(spark):
    papers_df, links_df, papers, links = skewed(spark)
    got = Counter(tuple(r) for r in marts.papers_framework(papers_df, links_df, AS_OF).collect())
    by_url = {p[0]: p for p in papers}
    want = Counter()
    for link in links:
        p = by_url.get(link[0])
        if p and link[7] is not None and link[7] != "none":
            want[(p[1], p[2], link[7], link[4])] += 1
    assert got == want
    counts = {r.framework: (r.n_rows, r.n_papers)
              for r in analyses.papers_per_framework(papers_df, links_df, AS_OF).collect()}
    assert sum(n for n, _ in counts.values()) == sum(want.values())


def test_links_fold_before_the_join(spark):
    papers_df, links_df, _, _ = skewed(spark)
    plan = analyses.papers_per_framework(papers_df, links_df, AS_OF)._jdf.queryExecution() \
        .executedPlan().toString()
    join_at = plan.find("Join")
    fold_at = plan.find("HashAggregate(keys=[paper_url", join_at)
    assert join_at >= 0 and fold_at > join_at
