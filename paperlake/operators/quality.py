"""Data-quality reports over the raw catalogue tables.

They watch what the weekly dumps deliver before any cleaning: malformed
identifiers, unreadable dates, repeated or revised records, titles shared by
several papers, label and dataset-name spellings that the normalisation
merges, links to papers the catalogue lacks, and link flags that are missing
or contradict each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import (
    arxiv_problem,
    normalize_label,
    parse_catalogue_date,
    pluck_field,
    strip_venue_suffix,
)
from paperlake.functions.labels import SPACE
from paperlake.operators.curate import date_sql, label_sql, venue_sql


def arxiv_id_check(raw_papers: DataFrame) -> DataFrame:
    """Raw paper rows whose preprint identifier is blank or malformed (null ids are ignored)."""
    return (raw_papers.where(F.col("arxiv_id").isNotNull())
            .select("paper_url", "arxiv_id", arxiv_problem("arxiv_id").alias("problem"))
            .where(F.col("problem").isNotNull()))


def date_status(c: str) -> F.Column:
    """'missing' (null or white space only), 'parsed' or 'unparsed' for a raw date."""
    blank = F.regexp_replace(F.col(c), SPACE, "") == ""
    return (F.when(F.col(c).isNull() | blank, F.lit("missing"))
            .when(parse_catalogue_date(c).isNotNull(), F.lit("parsed"))
            .otherwise(F.lit("unparsed")))


def date_quality_report(raw_papers: DataFrame, raw_datasets: DataFrame) -> DataFrame:
    """Rows per table and date status, to watch the quality of each dump."""
    papers = raw_papers.select(F.lit("papers_with_abstracts").alias("table_name"),
                               date_status("date").alias("status"))
    datasets = raw_datasets.select(F.lit("datasets").alias("table_name"),
                                   date_status("introduced_date").alias("status"))
    return (papers.unionByName(datasets).groupBy("table_name", "status")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a whole row as JSON: equal rows (lists element by element) share it.

    Grouping on the fingerprint instead of the row keeps multi-kilobyte
    abstracts out of the shuffle.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def repeated_paper_records(raw_papers: DataFrame) -> DataFrame:
    """Paper URLs held by several raw rows: rows, and distinct versions among them."""
    return (raw_papers.select("paper_url", row_fingerprint(raw_papers).alias("fp"))
            .groupBy("paper_url")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fp").alias("n_versions"))
            .where(F.col("n_rows") > 1))


def paper_revisions(raw_papers: DataFrame) -> DataFrame:
    """Paper URLs with several distinct raw versions, and what differs between them.

    n_versions counts distinct whole rows; n_titles, n_dates and n_task_lists
    count the distinct non-null titles, raw date strings and raw task lists
    among them, so a value above 1 shows which field a revision changed.
    """
    return (raw_papers.select("paper_url", "title", "date", "tasks",
                              row_fingerprint(raw_papers).alias("fp"))
            .groupBy("paper_url")
            .agg(F.count_distinct("fp").alias("n_versions"),
                 F.count_distinct("title").alias("n_titles"),
                 F.count_distinct("date").alias("n_dates"),
                 F.count_distinct("tasks").alias("n_task_lists"))
            .where(F.col("n_versions") > 1))


def shared_titles(raw_papers: DataFrame) -> DataFrame:
    """Titles (exact text) carried by at least two distinct paper URLs."""
    return (raw_papers.groupBy("title").agg(F.count_distinct("paper_url").alias("n_papers"))
            .where(F.col("n_papers") >= 2))


def venue_lookup(raw_papers: DataFrame) -> DataFrame:
    """Each raw venue string, the venue it becomes, and how many rows hold it."""
    return (raw_papers.where(F.col("proceeding").isNotNull())
            .groupBy("proceeding").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("proceeding", strip_venue_suffix("proceeding").alias("venue"), "n_rows"))


def _merged_spellings(raw: DataFrame, label: str) -> DataFrame:
    """Normalised labels reached from two or more distinct raw spellings of column ``raw``.

    Raw spellings are counted first (a map-side partial aggregation folds the
    repeats), and only the distinct spellings are normalised and regrouped.
    """
    spellings = (raw.where(F.col("raw").isNotNull())
                 .groupBy("raw").agg(F.count(F.lit(1)).alias("n")))
    return (spellings.select(normalize_label("raw").alias(label), "n")
            .groupBy(label)
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").cast("bigint").alias("n_occurrences"))
            .where(F.col("n_spellings") >= 2))


def label_variant_report(raw_papers: DataFrame, raw_datasets: DataFrame) -> DataFrame:
    """Normalised task labels reached from two or more raw spellings."""
    paper_labels = raw_papers.select(F.explode("tasks").alias("raw"))
    dataset_labels = raw_datasets.select(F.explode(pluck_field("tasks", "task")).alias("raw"))
    return _merged_spellings(paper_labels.unionByName(dataset_labels), "task")


def dataset_variant_report(raw_datasets: DataFrame, raw_evaluations: DataFrame) -> DataFrame:
    """Dataset names reached from two or more raw spellings under the label normalisation.

    Spellings come from the dataset catalogue (each dataset's name and its listed
    variants) and from the leaderboards (the dataset of every evaluation table),
    so the report shows which names the catalogue and the leaderboards would
    merge if dataset names were normalised like task labels.
    """
    names = raw_datasets.select(F.col("name").alias("raw"))
    variants = raw_datasets.select(F.explode("variants").alias("raw"))
    boards = raw_evaluations.select(F.explode(pluck_field("datasets", "dataset")).alias("raw"))
    return _merged_spellings(names.unionByName(variants).unionByName(boards), "dataset")


def multi_task_papers(raw_papers: DataFrame) -> DataFrame:
    """Raw rows listing more than one task, counting raw elements as they are."""
    return (raw_papers.select("paper_url", "title", F.array_size("tasks").alias("n_tasks"))
            .where(F.col("n_tasks") > 1))


def dangling_links(raw_papers: DataFrame, raw_links: DataFrame) -> DataFrame:
    """Link paper URLs that no catalogue paper has: links and distinct repositories.

    Links are aggregated per paper URL first, so the anti-join sees one row per
    key on both sides whatever the skew of the links.
    """
    per_url = (raw_links.where(F.col("paper_url").isNotNull()).groupBy("paper_url")
               .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("repo_url").alias("n_repos")))
    known = raw_papers.select("paper_url").distinct()
    return per_url.join(known, "paper_url", "left_anti")


def link_flag_consistency(raw_links: DataFrame) -> DataFrame:
    """Per framework (null kept as its own group): links, links missing any of the three
    flags, and official links that neither the paper nor the repository mentions.

    An official repository is one its paper's authors published, so it is
    expected to be mentioned in the paper or to name the paper itself.
    """
    missing = F.lit(False)
    for flag in ("is_official", "mentioned_in_paper", "mentioned_in_github"):
        missing = missing | F.col(flag).isNull()
    unmentioned = (F.col("is_official") & ~F.col("mentioned_in_paper")
                   & ~F.col("mentioned_in_github"))
    return (raw_links.groupBy("framework")
            .agg(F.count(F.lit(1)).alias("n_links"),
                 F.count(F.when(missing, 1)).alias("n_missing_flags"),
                 F.count(F.when(unmentioned, 1)).alias("n_official_unmentioned")))


# DuckDB oracles over the raw tables.
ARXIV_ID_CHECK_SQL = (
    "SELECT paper_url, arxiv_id, CASE "
    r"WHEN regexp_replace(arxiv_id, '[\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g') = '' THEN 'blank' "
    r"WHEN NOT regexp_matches(arxiv_id, '^[0-9]{4}\.[0-9]{4,5}$') THEN 'bad_format' "
    "WHEN CAST(substr(arxiv_id, 3, 2) AS INTEGER) NOT BETWEEN 1 AND 12 THEN 'bad_month' END AS problem "
    "FROM papers_with_abstracts WHERE arxiv_id IS NOT NULL AND problem IS NOT NULL")


def _status_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR regexp_replace({c}, "
            r"'[\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g') = '' THEN 'missing' "
            f"WHEN ({date_sql(c)}) IS NOT NULL THEN 'parsed' ELSE 'unparsed' END")


DATE_QUALITY_REPORT_SQL = (
    "SELECT table_name, status, count(*) AS n_rows FROM ("
    f"SELECT 'papers_with_abstracts' AS table_name, {_status_sql('date')} AS status "
    "FROM papers_with_abstracts UNION ALL "
    f"SELECT 'datasets', {_status_sql('introduced_date')} FROM datasets) GROUP BY ALL")
REPEATED_PAPER_RECORDS_SQL = (
    "SELECT paper_url, count(*) AS n_rows, count(DISTINCT p) AS n_versions "
    "FROM papers_with_abstracts p GROUP BY paper_url HAVING count(*) > 1")
SHARED_TITLES_SQL = (
    "SELECT title, count(DISTINCT paper_url) AS n_papers FROM papers_with_abstracts "
    "GROUP BY title HAVING count(DISTINCT paper_url) >= 2")
VENUE_LOOKUP_SQL = (
    f"SELECT proceeding, {venue_sql('proceeding')} AS venue, count(*) AS n_rows "
    "FROM papers_with_abstracts WHERE proceeding IS NOT NULL GROUP BY proceeding")
LABEL_VARIANT_REPORT_SQL = (
    "WITH raw AS (SELECT unnest(tasks) AS raw FROM papers_with_abstracts UNION ALL "
    "SELECT t.task FROM (SELECT unnest(tasks) AS t FROM datasets)) "
    f"SELECT {label_sql('raw')} AS task, count(DISTINCT raw) AS n_spellings, "
    "count(*) AS n_occurrences FROM raw WHERE raw IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT raw) >= 2")
DATASET_VARIANT_REPORT_SQL = (
    "WITH raw AS (SELECT name AS raw FROM datasets UNION ALL "
    "SELECT unnest(variants) FROM datasets UNION ALL "
    "SELECT d.dataset FROM (SELECT unnest(datasets) AS d FROM evaluation_tables)) "
    f"SELECT {label_sql('raw')} AS dataset, count(DISTINCT raw) AS n_spellings, "
    "count(*) AS n_occurrences FROM raw WHERE raw IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT raw) >= 2")
LINK_FLAG_CONSISTENCY_SQL = (
    "SELECT framework, count(*) AS n_links, "
    "count(*) FILTER (WHERE is_official IS NULL OR mentioned_in_paper IS NULL "
    "OR mentioned_in_github IS NULL) AS n_missing_flags, "
    "count(*) FILTER (WHERE is_official AND NOT mentioned_in_paper AND NOT mentioned_in_github) "
    "AS n_official_unmentioned FROM links_between_papers_and_code GROUP BY framework")
MULTI_TASK_PAPERS_SQL = (
    "SELECT paper_url, title, CAST(len(tasks) AS INTEGER) AS n_tasks FROM papers_with_abstracts "
    "WHERE len(tasks) > 1")
DANGLING_LINKS_SQL = (
    "SELECT paper_url, count(*) AS n_links, count(DISTINCT repo_url) AS n_repos "
    "FROM links_between_papers_and_code l WHERE paper_url IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM papers_with_abstracts p WHERE p.paper_url = l.paper_url) GROUP BY paper_url")
PAPER_REVISIONS_SQL = (
    "SELECT paper_url, count(DISTINCT p) AS n_versions, count(DISTINCT title) AS n_titles, "
    "count(DISTINCT date) AS n_dates, count(DISTINCT tasks) AS n_task_lists "
    "FROM papers_with_abstracts p GROUP BY paper_url HAVING count(DISTINCT p) > 1")
