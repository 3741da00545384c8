"""Every job with a DuckDB restatement matches it on the small and the odd catalogue."""

import os

import pytest

from paperlake import jobs
from paperlake.operators import (
    analyses,
    curate,
    graphs,
    hierarchy,
    implementations,
    inspect,
    leaderboards,
    marts,
    methods,
    pages,
    quality,
    reported,
    snapshots,
    titles,
    topics,
)
from paperlake.plans import ingest as ingest_plan
from paperlake.plans import lake as lake_plan
from paperlake.plans import warehouse as warehouse_plan
from paperlake.streaming import dumps as dump_streams
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

PAIRS = {
    "curate_papers": curate.CURATED_PAPERS_SQL,
    "curate_links": curate.CURATED_LINKS_SQL,
    "curate_datasets": curate.CURATED_DATASETS_SQL,
    "cast_paper_counts": curate.CAST_PAPER_COUNTS_SQL,
    "papers_framework": marts.PAPERS_FRAMEWORK_SQL,
    "datasets_languages": marts.DATASETS_LANGUAGES_SQL,
    "papers_proceedings": marts.PAPERS_PROCEEDINGS_SQL,
    "papers_tasks": marts.PAPERS_TASKS_SQL,
    "datasets_tasks": marts.DATASETS_TASKS_SQL,
    "exploratory_marts": marts.EXPLORATORY_MARTS_SQL,
    "papers_per_task": analyses.PAPERS_PER_TASK_SQL,
    "datasets_per_task": analyses.DATASETS_PER_TASK_SQL,
    "papers_per_framework": analyses.PAPERS_PER_FRAMEWORK_SQL,
    "papers_per_proceeding": analyses.PAPERS_PER_PROCEEDING_SQL,
    "datasets_per_language": analyses.DATASETS_PER_LANGUAGE_SQL,
    "tasks_by_year": analyses.TASKS_BY_YEAR_SQL,
    "frameworks_by_year": analyses.FRAMEWORKS_BY_YEAR_SQL,
    "venue_year_counts": analyses.VENUE_YEAR_COUNTS_SQL,
    "official_rate_per_framework": analyses.OFFICIAL_RATE_PER_FRAMEWORK_SQL,
    "tasks_papers_vs_datasets": analyses.TASKS_PAPERS_VS_DATASETS_SQL,
    "new_tasks_per_year": analyses.NEW_TASKS_PER_YEAR_SQL,
    "arxiv_id_check": quality.ARXIV_ID_CHECK_SQL,
    "date_quality_report": quality.DATE_QUALITY_REPORT_SQL,
    "repeated_paper_records": quality.REPEATED_PAPER_RECORDS_SQL,
    "shared_titles": quality.SHARED_TITLES_SQL,
    "venue_lookup": quality.VENUE_LOOKUP_SQL,
    "label_variant_report": quality.LABEL_VARIANT_REPORT_SQL,
    "multi_task_papers": quality.MULTI_TASK_PAPERS_SQL,
    "dangling_links": quality.DANGLING_LINKS_SQL,
    "preview_rows": inspect.PREVIEW_ROWS_SQL,
    "row_at_position": inspect.ROW_AT_POSITION_SQL,
    "implementations_per_paper": implementations.IMPLEMENTATIONS_PER_PAPER_SQL,
    "hot_repositories": implementations.HOT_REPOSITORIES_SQL,
    "papers_without_code": implementations.PAPERS_WITHOUT_CODE_SQL,
    "code_coverage_by_year": implementations.CODE_COVERAGE_BY_YEAR_SQL,
    "top_frameworks_per_task": implementations.TOP_FRAMEWORKS_PER_TASK_SQL,
    "papers_per_author": topics.PAPERS_PER_AUTHOR_SQL,
    "top_tasks_per_venue": topics.TOP_TASKS_PER_VENUE_SQL,
    "task_cooccurrence": topics.TASK_COOCCURRENCE_SQL,
    "datasets_per_task_language": topics.DATASETS_PER_TASK_LANGUAGE_SQL,
    "dataset_popularity_rank": topics.DATASET_POPULARITY_RANK_SQL,
    "flatten_evaluation_results": leaderboards.FLATTEN_EVALUATION_RESULTS_SQL,
    "evaluation_first_dataset": leaderboards.EVALUATION_FIRST_DATASET_SQL,
    "leaderboard_progress": leaderboards.LEADERBOARD_PROGRESS_SQL,
    "paper_pages": pages.PAPER_PAGES_SQL,
    "leaderboard_paper_links": leaderboards.LEADERBOARD_PAPER_LINKS_SQL,
    "leaderboard_datasets_in_catalogue": leaderboards.LEADERBOARD_DATASETS_IN_CATALOGUE_SQL,
    "flatten_method_collections": methods.FLATTEN_METHOD_COLLECTIONS_SQL,
    "methods_per_area": methods.METHODS_PER_AREA_SQL,
    "curate_lake": lake_plan.CURATE_LAKE_SQL,
    "build_warehouse": warehouse_plan.BUILD_WAREHOUSE_SQL,
    "weekly_refresh": warehouse_plan.WEEKLY_REFRESH_SQL,
    "write_partitioned_marts": warehouse_plan.WRITE_PARTITIONED_MARTS_SQL,
    "ingest_dumps": ingest_plan.INGEST_DUMPS_SQL,
    "stream_ingest_dump_records": dump_streams.STREAM_INGEST_DUMP_RECORDS_SQL,
    "stream_weekly_task_counts": dump_streams.STREAM_WEEKLY_TASK_COUNTS_SQL,
    "merge_latest_papers": dump_streams.MERGE_LATEST_PAPERS_SQL,
    "late_records": dump_streams.LATE_RECORDS_SQL,
    "leaderboard_best_results": leaderboards.LEADERBOARD_BEST_RESULTS_SQL,
    "weekly_snapshot_changes": snapshots.WEEKLY_SNAPSHOT_CHANGES_SQL,
    "coauthor_components": graphs.COAUTHOR_COMPONENTS_SQL,
    "task_graph_components": graphs.TASK_GRAPH_COMPONENTS_SQL,
    "dedupe_papers": graphs.DEDUPE_PAPERS_SQL,
    "paper_revisions": quality.PAPER_REVISIONS_SQL,
    "methods_by_year": methods.METHODS_BY_YEAR_SQL,
    "dataset_variant_report": quality.DATASET_VARIANT_REPORT_SQL,
    "link_flag_consistency": quality.LINK_FLAG_CONSISTENCY_SQL,
    "match_links_by_title": titles.MATCH_LINKS_BY_TITLE_SQL,
    "task_hierarchy": hierarchy.TASK_HIERARCHY_SQL,
    "read_site_dates": reported.READ_SITE_DATES_SQL,
}

# The pipelines write whole lakes; they are compared on the small catalogue only.
WRITERS = {"curate_lake", "build_warehouse", "weekly_refresh", "ingest_dumps",
           "stream_ingest_dump_records", "stream_weekly_task_counts", "merge_latest_papers",
           "late_records", "write_partitioned_marts"}


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: (os.path.join(data_root, name), duckdb_connection(os.path.join(data_root, name)))
            for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("catalogue", ["sf0.001", "odd"])
def test_job_matches_sql(spark, connections, name, catalogue):
    if catalogue == "odd" and name in WRITERS:
        pytest.skip("pipelines are compared on the small catalogue")
    folder, con = connections[catalogue]
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(con, PAIRS[name])
    assert got == want, diff(got, want)
