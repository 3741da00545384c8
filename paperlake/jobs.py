"""Catalogue jobs: each reads the raw catalogue tables of a folder and returns a DataFrame.

Every job has the signature ``job(spark, catalogue_dir)``. The folder holds
the raw zone's tables as ``<name>.parquet`` (``papers_with_abstracts``,
``links_between_papers_and_code``, ``datasets``, ``evaluation_tables``,
``methods``, ``dump_records``). Jobs that write (the lake, the warehouse, the
streams) write under a fresh folder of the shared ``spark.checkpoint.dir``
and return what they wrote, read back.

Dated jobs use the dashboards' usual cut-off, 2023-01-01, so that their
results do not change with the day they run; the pipelines in
``paperlake.plans`` take ``as_of`` as a parameter and default to today.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.config import CATALOGUE_TABLES, DEFAULT_AS_OF, new_work_dir
from paperlake.functions import normalize_labels, parse_catalogue_date
from paperlake.operators import (
    analyses,
    curate,
    graphs,
    hierarchy,
    history,
    implementations,
    inspect,
    leaderboards,
    marts,
    methods,
    pages,
    quality,
    related,
    reported,
    sampling,
    sketches,
    snapshots,
    tagging,
    titles,
    topics,
)
from paperlake.plans import gate
from paperlake.plans import ingest as ingest_plan
from paperlake.plans import lake as lake_plan
from paperlake.plans import warehouse as warehouse_plan
from paperlake.schemas import MART_NAMES
from paperlake.sources.lake import read_lake_table, read_warehouse_table, write_lake_table, write_warehouse_table
from paperlake.streaming import counts, stalled
from paperlake.streaming import dumps as dump_streams


def raw(spark: SparkSession, catalogue_dir: str, name: str) -> DataFrame:
    return read_lake_table(spark, catalogue_dir, name)


def papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return curate.curate_papers(raw(spark, catalogue_dir, "papers_with_abstracts"))


def links(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return curate.curate_links(raw(spark, catalogue_dir, "links_between_papers_and_code"))


def datasets(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return curate.curate_datasets(raw(spark, catalogue_dir, "datasets"))


# Cleaners.

def curate_papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return papers(spark, catalogue_dir)


def curate_links(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return links(spark, catalogue_dir)


def curate_datasets(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return datasets(spark, catalogue_dir)


def cast_paper_counts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return curate.cast_paper_counts(raw(spark, catalogue_dir, "datasets"))


# Marts. Each replaces its warehouse table and returns it read back.

def _written_mart(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    warehouse = f"{new_work_dir(spark, name.replace('_', '-'))}/warehouse"
    write_warehouse_table(mart, warehouse, name)
    return read_warehouse_table(spark, warehouse, name)


def papers_framework(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    mart = marts.papers_framework(papers(spark, catalogue_dir), links(spark, catalogue_dir), DEFAULT_AS_OF)
    return _written_mart(spark, mart, "papers_framework")


def datasets_languages(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    mart = marts.datasets_languages(datasets(spark, catalogue_dir), DEFAULT_AS_OF)
    return _written_mart(spark, mart, "datasets_languages")


def papers_proceedings(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    mart = marts.papers_proceedings(papers(spark, catalogue_dir), DEFAULT_AS_OF)
    return _written_mart(spark, mart, "papers_proceedings")


def papers_tasks(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    mart = marts.papers_tasks(papers(spark, catalogue_dir), DEFAULT_AS_OF)
    return _written_mart(spark, mart, "papers_tasks")


def datasets_tasks(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    mart = marts.datasets_tasks(datasets(spark, catalogue_dir), DEFAULT_AS_OF)
    return _written_mart(spark, mart, "datasets_tasks")


def exploratory_marts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return marts.exploratory_marts(papers(spark, catalogue_dir), links(spark, catalogue_dir),
                                   datasets(spark, catalogue_dir))


# Dashboard analyses and trends.

def papers_per_task(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.papers_per_task(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def datasets_per_task(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.datasets_per_task(datasets(spark, catalogue_dir), DEFAULT_AS_OF)


def papers_per_framework(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.papers_per_framework(papers(spark, catalogue_dir),
                                         links(spark, catalogue_dir), DEFAULT_AS_OF)


def papers_per_proceeding(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.papers_per_proceeding(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def datasets_per_language(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.datasets_per_language(datasets(spark, catalogue_dir), DEFAULT_AS_OF)


def tasks_by_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.tasks_by_year(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def frameworks_by_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.frameworks_by_year(papers(spark, catalogue_dir),
                                       links(spark, catalogue_dir), DEFAULT_AS_OF)


def venue_year_counts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.venue_year_counts(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def official_rate_per_framework(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.official_rate_per_framework(papers(spark, catalogue_dir),
                                                links(spark, catalogue_dir), DEFAULT_AS_OF)


def tasks_papers_vs_datasets(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.tasks_papers_vs_datasets(papers(spark, catalogue_dir),
                                             datasets(spark, catalogue_dir), DEFAULT_AS_OF)


def new_tasks_per_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return analyses.new_tasks_per_year(papers(spark, catalogue_dir), DEFAULT_AS_OF)


# Data-quality reports over the raw tables.

def arxiv_id_check(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.arxiv_id_check(raw(spark, catalogue_dir, "papers_with_abstracts"))


def date_quality_report(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.date_quality_report(raw(spark, catalogue_dir, "papers_with_abstracts"),
                                       raw(spark, catalogue_dir, "datasets"))


def repeated_paper_records(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.repeated_paper_records(raw(spark, catalogue_dir, "papers_with_abstracts"))


def shared_titles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.shared_titles(raw(spark, catalogue_dir, "papers_with_abstracts"))


def venue_lookup(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.venue_lookup(raw(spark, catalogue_dir, "papers_with_abstracts"))


def label_variant_report(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.label_variant_report(raw(spark, catalogue_dir, "papers_with_abstracts"),
                                        raw(spark, catalogue_dir, "datasets"))


def dataset_variant_report(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.dataset_variant_report(raw(spark, catalogue_dir, "datasets"),
                                          raw(spark, catalogue_dir, "evaluation_tables"))


def link_flag_consistency(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.link_flag_consistency(raw(spark, catalogue_dir, "links_between_papers_and_code"))


def multi_task_papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.multi_task_papers(raw(spark, catalogue_dir, "papers_with_abstracts"))


def dangling_links(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.dangling_links(raw(spark, catalogue_dir, "papers_with_abstracts"),
                                  raw(spark, catalogue_dir, "links_between_papers_and_code"))


def preview_rows(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return inspect.preview_rows(raw(spark, catalogue_dir, "papers_with_abstracts"))


def row_at_position(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return inspect.row_at_position(raw(spark, catalogue_dir, "papers_with_abstracts"))


def inspect_tables(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """The first ten rows and the 21st of the raw tables other than papers and of the draft marts."""
    shown = {"links_between_papers_and_code": ["paper_url", "repo_url", "framework"],
             "datasets": ["url", "name", "introduced_date"],
             "evaluation_tables": ["task", "description"], "methods": ["name", "full_name"]}
    positions = [*range(10), 20]
    parts = [inspect.rows_at_positions(raw(spark, catalogue_dir, name), name, columns, positions)
             for name, columns in shown.items()]
    drafts = exploratory_marts(spark, catalogue_dir)
    parts += [inspect.rows_at_positions(drafts.where(F.col("mart") == mart), mart, ["name", "value"], positions)
              for mart in MART_NAMES]
    return functools.reduce(DataFrame.unionAll, parts)


def recover_dates(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Raw dates of papers and datasets, read in American and European order where all else fails."""
    parts = [raw(spark, catalogue_dir, table).select(
        F.lit(table).alias("table_name"), F.col(url).alias("url"), F.col(date).alias("raw_date"),
        parse_catalogue_date(date, ("month/day/year", "day/month/year")).alias("date"))
        for table, url, date in (("papers_with_abstracts", "paper_url", "date"), ("datasets", "url", "introduced_date"))]
    return parts[0].unionAll(parts[1])


# Implementations.

def implementations_per_paper(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return implementations.implementations_per_paper(links(spark, catalogue_dir))


def hot_repositories(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return implementations.hot_repositories(links(spark, catalogue_dir))


def papers_without_code(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return implementations.papers_without_code(raw(spark, catalogue_dir, "papers_with_abstracts"),
                                               links(spark, catalogue_dir))


def code_coverage_by_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return implementations.code_coverage_by_year(papers(spark, catalogue_dir),
                                                 links(spark, catalogue_dir), DEFAULT_AS_OF)


def top_frameworks_per_task(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return implementations.top_frameworks_per_task(papers(spark, catalogue_dir),
                                                   links(spark, catalogue_dir), DEFAULT_AS_OF)


# Authors, tasks, venues, datasets.

def papers_per_author(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return topics.papers_per_author(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def top_tasks_per_venue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return topics.top_tasks_per_venue(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def task_cooccurrence(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return topics.task_cooccurrence(papers(spark, catalogue_dir))


def datasets_per_task_language(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return topics.datasets_per_task_language(datasets(spark, catalogue_dir), DEFAULT_AS_OF)


def dataset_popularity_rank(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return topics.dataset_popularity_rank(datasets(spark, catalogue_dir))


# Leaderboards and methods.

def flatten_evaluation_results(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.flatten_evaluation_results(raw(spark, catalogue_dir, "evaluation_tables"))


def evaluation_first_dataset(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.evaluation_first_dataset(raw(spark, catalogue_dir, "evaluation_tables"))


def leaderboard_best_results(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.leaderboard_best_results(raw(spark, catalogue_dir, "evaluation_tables"))


def leaderboard_progress(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.leaderboard_progress(raw(spark, catalogue_dir, "evaluation_tables"))


def paper_pages(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return pages.paper_pages(papers(spark, catalogue_dir), links(spark, catalogue_dir),
                             raw(spark, catalogue_dir, "evaluation_tables"), raw(spark, catalogue_dir, "methods"))


def leaderboard_paper_links(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.leaderboard_paper_links(raw(spark, catalogue_dir, "evaluation_tables"),
                                                raw(spark, catalogue_dir, "papers_with_abstracts"),
                                                links(spark, catalogue_dir))


def leaderboard_datasets_in_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return leaderboards.leaderboard_datasets_in_catalogue(
        raw(spark, catalogue_dir, "evaluation_tables"), raw(spark, catalogue_dir, "datasets"))


def flatten_method_collections(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return methods.flatten_method_collections(raw(spark, catalogue_dir, "methods"))


def methods_per_area(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return methods.methods_per_area(raw(spark, catalogue_dir, "methods"))


# Estimates.

def approx_authors_per_task(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return sketches.approx_authors_per_task(papers(spark, catalogue_dir), DEFAULT_AS_OF)


def approx_papers_per_framework(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return sketches.approx_papers_per_framework(papers(spark, catalogue_dir),
                                                links(spark, catalogue_dir), DEFAULT_AS_OF)


def approx_links_per_paper_quantiles(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return sketches.approx_links_per_paper_quantiles(links(spark, catalogue_dir))


# Graphs.

def coauthor_components(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return graphs.coauthor_components(papers(spark, catalogue_dir))


def task_graph_components(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return graphs.task_graph_components(papers(spark, catalogue_dir))


def dedupe_papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return graphs.dedupe_papers(papers(spark, catalogue_dir))


# Pipelines. They write under a fresh folder of the shared checkpoint root.

def curate_lake(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Clean the five catalogue tables of the folder into a processed zone."""
    work = new_work_dir(spark, "curate-lake")
    return lake_plan.curate_lake(spark, catalogue_dir, f"{work}/processed", CATALOGUE_TABLES)


def build_warehouse(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Curate the catalogue, then build the five marts from the processed zone."""
    work = new_work_dir(spark, "warehouse")
    lake_plan.curate_lake(spark, catalogue_dir, f"{work}/processed", CATALOGUE_TABLES)
    return warehouse_plan.build_warehouse(spark, f"{work}/processed", f"{work}/warehouse",
                                          DEFAULT_AS_OF)


def weekly_refresh(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "weekly-refresh")
    return warehouse_plan.weekly_refresh(spark, catalogue_dir, work, f"{work}/warehouse",
                                         DEFAULT_AS_OF, CATALOGUE_TABLES)


def versioned_warehouse(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Build the marts of every weekly dump, keep them all and count each version's dashboard."""
    warehouse = f"{new_work_dir(spark, 'versioned-warehouse')}/warehouse"
    warehouse_plan.build_versions(spark, raw(spark, catalogue_dir, "dump_records"), warehouse)
    return warehouse_plan.version_counts(spark, warehouse)


def write_partitioned_marts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "partitioned-marts")
    return warehouse_plan.write_partitioned_marts(spark, papers(spark, catalogue_dir),
                                                  f"{work}/warehouse", DEFAULT_AS_OF)


def ingest_dumps(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Land the staged dump records of the folder into a fresh lake; statuses per record."""
    work = new_work_dir(spark, "ingest")
    return ingest_plan.ingest_dumps(spark, raw(spark, catalogue_dir, "dump_records"), work)


# Streams over the folder's dump records. Each runs until every landed file is
# processed (an available-now trigger) and returns its final state.

def _dump_records_stream(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return dump_streams.dump_record_stream(spark, catalogue_dir)


def stream_ingest_dump_records(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest-stream")
    query = dump_streams.start_ingest_stream(_dump_records_stream(spark, catalogue_dir),
                                             f"{work}/lake", f"{work}/checkpoint")
    query.awaitTermination()
    return dump_streams.read_ingest_statuses(spark, f"{work}/lake")


def stream_weekly_task_counts(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "weekly-task-counts")
    query = dump_streams.start_weekly_task_counts_stream(
        _dump_records_stream(spark, catalogue_dir), f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return dump_streams.read_latest_counts(spark, f"{work}/counts")


def merge_latest_papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "latest-papers")
    query = dump_streams.start_latest_papers_stream(
        _dump_records_stream(spark, catalogue_dir), f"{work}/current_papers", f"{work}/checkpoint")
    query.awaitTermination()
    return dump_streams.read_current_papers(spark, f"{work}/current_papers")


def late_records(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    work = new_work_dir(spark, "late-records")
    query = dump_streams.start_late_records_stream(
        _dump_records_stream(spark, catalogue_dir), f"{work}/late", f"{work}/checkpoint")
    query.awaitTermination()
    return dump_streams.read_sink(
        spark, f"{work}/late", "record_id bigint, dump string, dumped_at timestamp_ntz, "
        "arrived_at timestamp_ntz, delay_hours bigint").drop("batch_id")


def weekly_snapshot_changes(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return snapshots.weekly_snapshot_changes(raw(spark, catalogue_dir, "dump_records"))


def task_tagging_model(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Train on papers dated before 2022 and tag the papers of 2022."""
    return tagging.task_tagging_model(papers(spark, catalogue_dir))


def related_papers(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Ten earlier papers for every paper of 2022."""
    return related.related_papers(papers(spark, catalogue_dir))


def paper_revisions(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return quality.paper_revisions(raw(spark, catalogue_dir, "papers_with_abstracts"))


def methods_by_year(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return methods.methods_by_year(raw(spark, catalogue_dir, "methods"))


# Links and topics from elsewhere.

def match_links_by_title(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """The papers of reported links, and of links whose paper URL is missing or unknown, by their titles."""
    records = raw(spark, catalogue_dir, "papers_with_abstracts")
    lost = titles.untraced_titles(raw(spark, catalogue_dir, "links_between_papers_and_code"), records)
    return titles.match_titles(raw(spark, catalogue_dir, "reported_links").select("paper_title").unionAll(lost), records)


def _reader_topics(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return raw(spark, catalogue_dir, "reader_topics").withColumn("topics", normalize_labels("topics"))


def task_hierarchy(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return hierarchy.task_hierarchy(papers(spark, catalogue_dir), _reader_topics(spark, catalogue_dir))


def read_site_dates(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return reported.read_site_dates(raw(spark, catalogue_dir, "reported_links")).select("report_id", "site", "date")


def _known_tasks(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """(task, n_papers) of the papers' tasks and the readers' topics; those of unnamed papers have no papers."""
    both = (papers(spark, catalogue_dir).select("paper_url", F.explode("tasks").alias("task"))
            .unionAll(reported.labels_of(raw(spark, catalogue_dir, "reader_topics"), "topics", "paper_url")))
    return both.where("task <> ''").groupBy("task").agg(F.count_distinct("paper_url").alias("n_papers"))


def correct_task_spellings(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    labels = reported.report_labels(raw(spark, catalogue_dir, "reported_links"))
    return reported.correct_spellings(labels, _known_tasks(spark, catalogue_dir))


def curate_reported_links(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Write the reports of other sites as a processed table and return it read back."""
    zone = f"{new_work_dir(spark, 'reported-links')}/processed"
    links_table = reported.curate_reports(
        raw(spark, catalogue_dir, "reported_links"), raw(spark, catalogue_dir, "papers_with_abstracts"),
        raw(spark, catalogue_dir, "links_between_papers_and_code"), _known_tasks(spark, catalogue_dir))
    write_lake_table(links_table, zone, "reported_links")
    return read_lake_table(spark, zone, "reported_links")


def sample_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Write a tenth of each year's papers with all their links as a catalogue of its own, and count its rows."""
    zone = f"{new_work_dir(spark, 'sample')}/raw"
    names = ("papers_with_abstracts", "links_between_papers_and_code")
    write_lake_table(sampling.sample_papers(raw(spark, catalogue_dir, names[0])), zone, "sampled_papers")
    sample = read_lake_table(spark, zone, "sampled_papers")
    for name in names:
        write_lake_table(sampling.rows_of(raw(spark, catalogue_dir, name), sample), zone, name)
    return sampling.sample_report(sample, *[read_lake_table(spark, zone, name) for name in names])


# All five weekly dumps.

def _all_dump_records(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return raw(spark, catalogue_dir, "dump_records").unionByName(raw(spark, catalogue_dir, "further_dump_records"))


def catalogue_history(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Keep every record of the dumps with the time it was valid; ``history.catalogue_as_of`` looks up any day."""
    zone = f"{new_work_dir(spark, 'history')}/processed"
    records = _all_dump_records(spark, catalogue_dir)
    write_lake_table(history.with_records(history.catalogue_history(records), records), zone, "catalogue_history")
    return read_lake_table(spark, zone, "catalogue_history").drop("body")


def gate_weekly_dumps(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    return gate.gate_deliveries(spark, _all_dump_records(spark, catalogue_dir), new_work_dir(spark, "gated-lake"))


def stalled_dumps(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Watch all dump records of the folder arrive; the deliveries that stopped early, as of the last record."""
    work = new_work_dir(spark, "stalled-dumps")
    records = dump_streams.dump_record_stream(spark, catalogue_dir, pattern="*dump_records*.parquet")
    stalled.start_stalled_stream(records, work, f"{work}/checkpoint").awaitTermination()
    return stalled.read_stalled(spark, work)


def counts_from_changes(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """The dashboard counts of every weekly dump, kept up to date from what changed since the one before."""
    work = new_work_dir(spark, "changed-counts")
    counts.start_counts_stream(_dump_records_stream(spark, catalogue_dir), work, f"{work}/checkpoint").awaitTermination()
    return counts.read_counts(spark, work)
