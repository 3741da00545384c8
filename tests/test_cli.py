"""The command line dispatches to the plans and jobs."""

import os

from paperlake import cli
from paperlake.config import CATALOGUE_TABLES
from paperlake.sources.lake import read_lake_table, write_lake_table


def test_job_and_weekly_refresh_commands(spark, small_dir, scratch):
    out = os.path.join(scratch, "out")
    cli.main(["job", "papers_per_framework", "--catalogue", small_dir, "--out", out], spark=spark)
    assert spark.read.parquet(out).columns == ["framework", "n_rows", "n_papers"]
    raw = os.path.join(scratch, "raw")
    for name in CATALOGUE_TABLES:
        write_lake_table(read_lake_table(spark, small_dir, name), raw, name)
    summary = cli.main(["weekly-refresh", "--raw", raw, "--lake", os.path.join(scratch, "lake"),
                        "--warehouse", os.path.join(scratch, "wh"), "--as-of", "2023-01-01"],
                       spark=spark)
    counts = spark.read.parquet(summary["dashboard_counts"])
    assert {r.analysis for r in counts.select("analysis").distinct().collect()} == {
        "papers_per_task", "datasets_per_task", "papers_per_framework", "papers_per_proceeding",
        "datasets_per_language"}
    assert "task_tagging_model" in cli.JOB_NAMES and "raw" not in cli.JOB_NAMES
