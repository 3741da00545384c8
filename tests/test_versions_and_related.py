"""Kept warehouse versions and recommended papers."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from paperlake import jobs
from paperlake.operators.marts import CUTOFF_SQL
from paperlake.operators.related import related_papers
from paperlake.plans import warehouse
from paperlake.schemas import DUMP_SCHEMAS, table_name
from paperlake.sources.dumps import RECORD_STATUS_SQL
from tests import records as R
from tests.compare import diff, duckdb_rows, spark_rows


def test_versions_match_a_refresh_of_each_week(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dump_records AS SELECT * FROM read_parquet('{folder}/dump_records.parquet')")
    con.execute(f"CREATE TABLE landed AS SELECT * FROM ({RECORD_STATUS_SQL}) WHERE status = 'landed'")
    want = None
    for (week,) in con.execute("SELECT DISTINCT dumped_at FROM landed").fetchall():
        for dump, schema in DUMP_SCHEMAS.items():
            fields = {f.name: f.dataType.simpleString() for f in schema}
            kinds = {"string": "VARCHAR", "boolean": "BOOLEAN", "bigint": "BIGINT", "array<string>": "VARCHAR[]",
                     "array<struct<task:string>>": "STRUCT(task VARCHAR)[]"}
            columns = ", ".join(f"(json_transform(body, '{{\"{n}\": \"{kinds[t]}\"}}')).\"{n}\" AS \"{n}\"" for n, t in fields.items())
            con.execute(f"CREATE OR REPLACE TABLE {table_name(dump)} AS SELECT {columns} FROM landed "
                        f"WHERE dump = '{dump}' AND dumped_at = TIMESTAMP '{week}'")
        sql = warehouse.WEEKLY_REFRESH_SQL.replace(CUTOFF_SQL, f"TIMESTAMP '{week.date()} 00:00:00'")
        rows = duckdb_rows(con, f"SELECT TIMESTAMP '{week}' AS version, * FROM ({sql})")
        want = rows if want is None else want + rows
    got = spark_rows(jobs.versioned_warehouse(spark, folder))
    assert got == want, diff(got, want)


def test_rebuilding_a_week_leaves_the_others(spark, scratch):
    target = os.path.join(scratch, "warehouse")
    assert warehouse.build_versions(spark, R.frame(spark), target) == [R.W1, R.W2, R.W3]
    before = spark_rows(warehouse.version_counts(spark, target))
    # Week 2 is rebuilt from a made-up dump without papers: its old rows must go.
    others = [r for r in R.RECORDS if r[2] != R.W2] + [(1, R.DATASETS, R.W2, R.W2, R.dataset("d9"), "landed")]
    assert warehouse.build_versions(spark, R.frame(spark, others), target, weeks=[R.W2]) == [R.W2]
    after = spark_rows(warehouse.version_counts(spark, target))
    week = str(R.W2)
    assert {r: n for r, n in before.items() if r[0] != week} == {r: n for r, n in after.items() if r[0] != week}
    assert {r[1:] for r in after if r[0] == week} == {("datasets_per_task", "Ner", 1, 1), ("datasets_per_language", "English", 1, 1)}


def test_related_papers_share_tasks(spark, data_root):
    papers = jobs.papers(spark, os.path.join(data_root, "sf0.01"))
    rows = papers.where("date is not null and abstract is not null").select("paper_url", "date", "tasks").collect()
    tasks, date = {}, {}
    for r in rows:
        tasks.setdefault(r.paper_url, set()).update(t for t in r.tasks or [] if t)
        date[r.paper_url] = min(r.date, date.get(r.paper_url, r.date))
    new = {u for u, d in date.items() if d.year == 2022}
    earlier = [u for u, d in date.items() if d < dt.datetime(2022, 1, 1)]
    found = related_papers(papers).collect()
    assert sorted((r.paper_url, r.rank) for r in found) == sorted((u, k) for u in new for k in range(1, 11))
    assert len({(r.paper_url, r.related_url) for r in found}) == len(found)
    assert {r.related_url for r in found} <= set(earlier)
    best = sum(min(10, sum(bool(tasks[u] & tasks[e]) for e in earlier)) for u in new)
    assert sum(bool(tasks[r.paper_url] & tasks[r.related_url]) for r in found) >= 0.5 * best

    untagged = papers.withColumn("tasks", F.when(F.year("date") != 2022, F.col("tasks")))
    assert spark_rows(related_papers(untagged)) == spark_rows(related_papers(papers))


def test_few_earlier_papers_are_all_given(spark):
    # Made-up papers: three old ones, one of them without tasks, and an untagged new one.
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2022, 5, 1)
    rows = [("a", "T", "pose estimation", ["Pose"], old), ("b", "T", "x", None, old), ("c", "T", "pose", ["Pose"], old),
            ("n", "T", "", None, new), ("undated", "T", "pose", ["Pose"], None), ("bare", "T", None, ["Pose"], new)]
    papers = spark.createDataFrame(rows, "paper_url string, title string, abstract string, tasks array<string>, date timestamp_ntz")
    assert sorted(tuple(r) for r in related_papers(papers).collect()) == [("n", 1, "a"), ("n", 2, "b"), ("n", 3, "c")]
