"""Dashboard counts kept up to date from what changes between the weekly dumps.

Everything is kept as signed changes in time: a row that appears counts ``n``, one that vanishes ``-n``, and a sum
up to some day gives the state of that day. Each micro-batch of dump records appends three sets of changes:

* ``changes``: the rows that papers, links and datasets give to the marts, as one dump replaces the one before;
* ``references``: how many mart rows name each title or dataset under a label;
* ``counts``: the dashboard's rows and distinct titles, which change when a title gets its first reference or loses its last.

A paper dated after its dump is a change on the day after its date. Records that arrive late are further changes to their
own week, taken back at the next one, so the order of arrival doesn't matter. Every row read from a dump is
compared once; after that, only changes and the titles they name are worked on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paperlake.functions import normalize_labels, parse_catalogue_date, pluck_field, strip_venue_suffix
from paperlake.schemas import DUMP_SCHEMAS
from paperlake.sources import dumps
from paperlake.streaming.dumps import _batch_path, _run, read_sink

# ``part`` is an analysis, or "papers" and "links", whose rows meet in papers_per_framework.
CHANGES = "part string, label string, item string, date timestamp_ntz, week timestamp_ntz, n bigint"
REFERENCES = "part string, label string, item string, since timestamp_ntz, n bigint"
COUNTS = "part string, label string, since timestamp_ntz, n_rows bigint, n_items bigint"
WEEKS = "week timestamp_ntz"
ENTRY = "array<struct<part:string,label:string,item:string>>"


def _entries(part: str, labels: Column, item: Column) -> Column:
    """One entry for each label; none for a null list."""
    found = F.transform(labels, lambda x: F.struct(F.lit(part).alias("part"), x.alias("label"), item.alias("item")))
    return F.coalesce(found.cast(ENTRY), F.array().cast(ENTRY))


def mart_entries(records: DataFrame) -> DataFrame:
    """What each week's usable records give to the marts, equal entries of a week as one row with their number ``n``."""
    papers, links, datasets = DUMP_SCHEMAS
    record = F.col("record")

    def text(field: str) -> Column:
        return dumps.record_field(record, field)

    tasks = normalize_labels(dumps.record_field(record, "tasks", "array<string>"))
    venue, title, url = text("proceeding"), text("title"), text("paper_url")
    of_paper = F.concat(
        _entries("papers", F.when(url.isNotNull(), F.array(url)), title),
        _entries("papers_per_task", tasks, title),
        _entries("papers_per_proceeding", F.when(venue.isNotNull(), F.array(strip_venue_suffix(venue))), title))
    of_link = _entries("links", F.when(url.isNotNull() & (text("framework") != "none"), F.array(url)), text("framework"))
    dataset_tasks = normalize_labels(pluck_field(dumps.record_field(record, "tasks", "array<struct<task:string>>"), "task"))
    languages = normalize_labels(dumps.record_field(record, "languages", "array<string>"))
    of_dataset = F.concat(_entries("datasets_per_task", dataset_tasks, text("name")),
                          _entries("datasets_per_language", languages, text("name")))
    date = (F.when(F.col("dump") == papers, parse_catalogue_date(text("date")))
            .when(F.col("dump") == datasets, parse_catalogue_date(text("introduced_date"))))
    entries = (F.when(F.col("dump") == papers, of_paper).when(F.col("dump") == links, of_link)
               .when(F.col("dump") == datasets, of_dataset))
    return (dumps.classify_records(records).where("status = 'landed'")
            .select(F.col("dumped_at").alias("week"), date.alias("date"), F.inline(entries))
            .where("part = 'links' OR date IS NOT NULL")
            .groupBy("part", "label", "item", "date", "week").agg(F.count(F.lit(1)).alias("n")))


def week_spans(known: Iterable[dt.datetime], arrived: Iterable[dt.datetime]) -> tuple[list, list]:
    """Each arrived week with the week after it, and the stretches of new weeks that end an older week's validity.

    Ends are None where no later week is known.
    """
    known, arrived = set(known), set(arrived)
    weeks = sorted(known | arrived)
    following = dict(zip(weeks, [*weeks[1:], None]))
    stretches, start = [], None
    for week in weeks:
        if week in known:
            if start:
                stretches.append((start, week))
            start = None
        else:
            start = start or week
    if start:
        stretches.append((start, None))
    return [(w, following[w]) for w in sorted(arrived)], stretches


def _in_time(entries: DataFrame, starts: str, ends: str, sign: int) -> DataFrame:
    """Entries as changes: ``sign`` times their number where they start, taken back where they end."""
    both = F.array(F.struct(F.col(starts).alias("week"), (sign * F.col("n")).alias("n")),
                   F.struct(F.col(ends).alias("week"), (-sign * F.col("n")).alias("n")))
    return entries.select("part", "label", "item", "date", F.inline(both)).where("week IS NOT NULL")


def entry_changes(entries: DataFrame, earlier: DataFrame, arrived: list, stretches: list) -> DataFrame:
    """The changes that new entries bring to the ``earlier`` ones."""
    spark = entries.sparkSession
    spans = spark.createDataFrame(arrived, "week timestamp_ntz, next timestamp_ntz")
    replaced = spark.createDataFrame(stretches, "start timestamp_ntz, end timestamp_ntz")
    changes = _in_time(entries.join(F.broadcast(spans), "week"), "week", "next", 1).unionByName(
        _in_time(earlier.join(F.broadcast(replaced), F.col("week") < F.col("start")), "start", "end", -1))
    return changes.groupBy("part", "label", "item", "date", "week").agg(F.sum("n").alias("n")).where("n != 0")


def _framework_references(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Changes of papers times changes of links: each pair counts from the later of the two."""
    p = papers.where("part = 'papers'").select(F.col("label").alias("url"), F.col("item").alias("title"), "date", "week", "n")
    k = links.where("part = 'links'").select(F.col("label").alias("url"), "item", F.col("week").alias("linked"), F.col("n").alias("links"))
    return p.join(k, "url").select(
        F.lit("papers_per_framework").alias("part"), F.col("item").alias("label"), F.col("title").alias("item"), "date",
        F.greatest("week", "linked").alias("week"), (F.col("n") * F.col("links")).alias("n"))


def reference_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Changes in how many mart rows name an item under a label, from the day that dashboards show them."""
    visible = F.greatest("week", F.date_add(F.col("date").cast("date"), 1).cast("timestamp_ntz"))
    return (changes.where("part NOT IN ('papers', 'links')")
            .unionByName(_framework_references(changes, changes.unionByName(earlier)))
            .unionByName(_framework_references(earlier, changes))
            .groupBy("part", "label", "item", visible.alias("since")).agg(F.sum("n").alias("n")).where("n != 0"))


def count_changes(references: DataFrame, earlier: DataFrame) -> DataFrame:
    """Changes of the dashboard counts: for each item named, its new course in time less its old one."""
    named = references.select(F.col("part").alias("p"), F.col("label").alias("l"), F.col("item").alias("i")).distinct()
    same = F.col("part").eqNullSafe(F.col("p")) & F.col("label").eqNullSafe(F.col("l")) & F.col("item").eqNullSafe(F.col("i"))
    steps = (references.withColumn("old", F.lit(0)).unionByName(earlier.join(named, same, "left_semi").withColumn("old", F.col("n")))
             .groupBy("part", "label", "item", "since").agg(F.sum("n").alias("new"), F.sum("old").alias("old")))
    by_time = Window.partitionBy("part", "label", "item").orderBy("since")

    def appears(n: str) -> Column:
        """1 where an item gets its first reference, -1 where it loses its last, else 0."""
        now = F.sum(n).over(by_time)
        return (now > 0).cast("int") - (now - F.col(n) > 0).cast("int")

    return (steps.withColumn("items", F.when(F.col("item").isNotNull(), appears("new") - appears("old")).otherwise(0))
            .groupBy("part", "label", "since")
            .agg(F.sum(F.col("new") - F.col("old")).alias("n_rows"), F.sum("items").alias("n_items"))
            .where("n_rows != 0 OR n_items != 0"))


def start_counts_stream(records: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the dashboard counts under ``root`` up to date as dump records arrive.

    A micro-batch that is replayed after a stop rewrites its own changes, from the same earlier ones.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str, schema: str) -> DataFrame:
            return read_sink(spark, f"{root}/{name}", schema).where(F.col("batch_id") < batch_id).drop("batch_id")

        def append(name: str, rows: DataFrame, schema: str) -> DataFrame:
            path = _batch_path(f"{root}/{name}", batch_id)
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(schema).parquet(path)

        weeks = batch.select(F.col("dumped_at").alias("week")).distinct()
        arrived, stretches = week_spans([r.week for r in earlier("weeks", WEEKS).distinct().collect()], [r.week for r in weeks.collect()])
        before = earlier("changes", CHANGES)
        changes = append("changes", entry_changes(mart_entries(batch), before, arrived, stretches), CHANGES)
        named_before = earlier("references", REFERENCES)
        references = append("references", reference_changes(changes, before), REFERENCES)
        append("counts", count_changes(references, named_before), COUNTS)
        append("weeks", weeks, WEEKS)

    return _run(records, checkpoint, update, available_now=available_now)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """(version, analysis, label, n_rows, n_items): the dashboard counts of every week so far."""
    versions = read_sink(spark, f"{root}/weeks", WEEKS).select(F.col("week").alias("version")).distinct()
    changes = (read_sink(spark, f"{root}/counts", COUNTS).groupBy("part", "label", "since")
               .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_items").alias("n_items")))
    return (changes.join(versions, F.col("since") <= F.col("version"))
            .groupBy("version", F.col("part").alias("analysis"), "label")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_items").alias("n_items")).where("n_rows > 0"))
