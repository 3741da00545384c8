"""Pipelines (curation, warehouse, partitioned marts) and the shape of the physical plans."""

import datetime as dt
import os
from collections import Counter

import pytest

from paperlake import jobs
from paperlake.config import CATALOGUE_TABLES
from paperlake.operators import analyses
from paperlake.operators.curate import MissingColumnsError
from paperlake.plans.lake import curate_lake
from paperlake.plans.warehouse import build_warehouse, write_partitioned_marts
from paperlake.sources.lake import (
    read_lake_table,
    read_warehouse_table,
    write_lake_table,
    write_warehouse_table,
)

AS_OF = dt.date(2023, 1, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_curate_lake_report_and_passthrough(spark, small_dir, scratch):
    raw, processed = os.path.join(scratch, "raw"), os.path.join(scratch, "processed")
    for name in CATALOGUE_TABLES:
        write_lake_table(read_lake_table(spark, small_dir, name), raw, name)
    os.makedirs(os.path.join(raw, "older_tool", "nested.parquet"))
    report = {r.table_name: r for r in curate_lake(spark, raw, processed).collect()}
    assert set(report) == set(CATALOGUE_TABLES)
    assert all(r.rows_in == r.rows_out for r in report.values())
    assert {n for n, r in report.items() if r.cleaned} == {
        "papers_with_abstracts", "links_between_papers_and_code", "datasets"}
    methods_in = read_lake_table(spark, raw, "methods")
    methods_out = read_lake_table(spark, processed, "methods")
    assert methods_in.schema == methods_out.schema
    assert sorted(map(str, methods_in.collect())) == sorted(map(str, methods_out.collect()))

    write_lake_table(read_lake_table(spark, small_dir, "datasets").drop("languages"), raw, "datasets")
    with pytest.raises(MissingColumnsError):
        curate_lake(spark, raw, processed, ["datasets"])
    passed = curate_lake(spark, raw, processed, ["datasets"], on_error="passthrough").first()
    assert passed.cleaned is False and passed.rows_out == passed.rows_in


def test_build_warehouse_is_repeatable(spark, small_dir, scratch):
    processed, warehouse = os.path.join(scratch, "processed"), os.path.join(scratch, "wh")
    curate_lake(spark, small_dir, processed, CATALOGUE_TABLES)
    first = bag(build_warehouse(spark, processed, warehouse, AS_OF))
    marts_before = bag(read_warehouse_table(spark, warehouse, "papers_framework"))
    second = bag(build_warehouse(spark, processed, warehouse, AS_OF))
    assert first == second
    assert bag(read_warehouse_table(spark, warehouse, "papers_framework")) == marts_before
    assert marts_before == bag(jobs.papers_framework(spark, small_dir))


def test_partitioned_overwrite_drops_stale_partitions(spark, small_dir, scratch):
    warehouse = os.path.join(scratch, "wh")
    stale = spark.createDataFrame([("old", dt.datetime(1999, 1, 1), "X", 1999)],
                                  "title string, date timestamp_ntz, task string, year int")
    stale.write.partitionBy("year").parquet(os.path.join(warehouse, "papers_tasks_by_year"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        back = write_partitioned_marts(spark, jobs.papers(spark, small_dir), warehouse, AS_OF)
        years = {r.year for r in back.select("year").distinct().collect()}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert 1999 not in years
    assert back.count() == jobs.papers_tasks(spark, small_dir).count()
    assert not os.path.exists(os.path.join(warehouse, "papers_tasks_by_year", "year=1999"))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_prune_and_push_down(spark, small_dir, scratch):
    processed = os.path.join(scratch, "processed")
    curate_lake(spark, small_dir, processed, CATALOGUE_TABLES)
    papers = read_lake_table(spark, processed, "papers_with_abstracts")
    links = read_lake_table(spark, processed, "links_between_papers_and_code")
    plan = plan_text(analyses.papers_per_framework(papers, links, AS_OF))
    assert "abstract" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "LessThan(date," in plan
    assert "Not(EqualTo(framework,none))" in plan or "NOT (framework = none)" in plan


@pytest.mark.parametrize("name", ["papers_per_framework", "papers_tasks", "label_variant_report",
                                  "flatten_evaluation_results", "ingest_dumps", "task_cooccurrence",
                                  "implementations_per_paper", "weekly_snapshot_changes"])
def test_no_python_evaluation(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalog_warehouse_round_trip(spark, small_dir):
    mart = jobs.papers_proceedings(spark, small_dir)
    name = write_warehouse_table(mart, "catalog:default", "papers_proceedings_check")
    assert name == "default.papers_proceedings_check"
    write_warehouse_table(mart.limit(3), "catalog:default", "papers_proceedings_check")
    back = read_warehouse_table(spark, "catalog:default", "papers_proceedings_check")
    assert back.count() == 3 and back.columns == ["title", "proceeding", "date"]


def test_every_table_can_be_inspected(spark, small_dir):
    rows = jobs.inspect_tables(spark, small_dir).collect()
    assert rows == jobs.inspect_tables(spark, small_dir).collect()
    assert len({r.table_name for r in rows}) == 9
    assert len({(r.table_name, r.position) for r in rows}) == len(rows)


def test_a_mart_replaces_its_old_table(spark, scratch):
    old, new = spark.range(5), spark.range(7, 9)
    for mart in (old, new):
        write_warehouse_table(mart, scratch, "papers_tasks")
    assert sorted(r.id for r in read_warehouse_table(spark, scratch, "papers_tasks").collect()) == [7, 8]
