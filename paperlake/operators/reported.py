"""Code links reported by other sites: their dates, their misspelt tasks, and their papers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.config import new_work_dir
from paperlake.functions import normalize_label, normalize_labels, parse_catalogue_date
from paperlake.operators.curate import date_sql
from paperlake.operators.titles import match_titles


def read_site_dates(reports: DataFrame, site: str = "site", text: str = "reported_on") -> DataFrame:
    """The reports with ``date``, where dates like 3/4/2020 follow their site's habit.

    A value that names a real day in one order only is evidence that its site uses this order. Values
    that name two different days are read in their site's order, and stay null if the site
    gives no evidence or uses both.
    """
    both = (reports.withColumn("_month_first", parse_catalogue_date(text, ("month/day/year",)))
            .withColumn("_day_first", parse_catalogue_date(text, ("day/month/year",))))
    month, day = F.col("_month_first"), F.col("_day_first")
    # One row per site with evidence, and that only if all of it agrees.
    habits = (both.where(month.isNull() != day.isNull()).groupBy(F.col(site).alias("_site"))
              .agg(F.min(month.isNotNull()).alias("_always"), F.max(month.isNotNull()).alias("_ever"))
              .where("_always = _ever").select("_site", F.col("_ever").alias("_is_month_first")))
    date = (F.when(month.isNull() | day.isNull() | (month == day), F.coalesce(month, day))
            .when(F.col("_is_month_first"), month).when(~F.col("_is_month_first"), day))
    return (both.join(habits, F.col(site) == F.col("_site"), "left").withColumn("date", date)
            .drop("_month_first", "_day_first", "_site", "_is_month_first"))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back, so that later steps know its size and don't compute it again."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_one_character(label: str) -> F.Column:
    """(rest, at, char) for a lower-cased label as it is (``at`` 0) and without each of its characters in turn."""
    text = F.lower(label)
    return F.concat(F.array(F.struct(text.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("char"))), F.transform(
        F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda at: at > 0), lambda at: F.struct(
            F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text))).alias("rest"),
            at.alias("at"), F.substring(text, at, F.lit(1)).alias("char"))))


def correct_spellings(labels: DataFrame, tasks: DataFrame) -> DataFrame:
    """(label, task): the task each label means, null if none is near.

    ``labels`` has distinct normalised labels in ``label``, and ``tasks`` the known ones in ``task`` with
    ``n_papers``. A known label means itself. Another one means the task that one slip turns into it: a
    character missing, added or changed, or two neighbours swapped; of several the one with most papers,
    then the smallest.

    Two texts one slip apart become equal when a character is taken from one of them or from both, so an
    equi-join of all such rests finds them without comparing every pair. Both tables are written first: they are
    read several times, and are small next to the lists they are gathered from.
    """
    labels, tasks = _written(labels, "labels"), _written(tasks, "tasks")
    unknown = labels.join(tasks, F.col("label") == F.col("task"), "left_anti").select("label")
    slips = unknown.select("label", F.explode(without_one_character("label")).alias("s")).select(
        "label", "s.rest", F.col("s.at").alias("own_at"), F.col("s.char").alias("own_char"))
    rests = tasks.select("task", "n_papers", F.explode(without_one_character("task")).alias("t")).select(
        "task", "n_papers", "t.rest", "t.at", "t.char")
    one_side = (F.col("own_at") == 0) != (F.col("at") == 0)
    changed = (F.col("own_at") > 0) & (F.col("own_at") == F.col("at")) & (F.col("own_char") != F.col("char"))
    swapped = ((F.col("own_at") > 0) & (F.col("at") > 0) & (F.abs(F.col("own_at") - F.col("at")) == 1)
               & (F.col("own_char") == F.col("char")) & (F.lower("label") != F.lower("task")))
    near = (slips.join(rests, "rest").where(one_side | changed | swapped)
            .groupBy("label").agg(F.min(F.struct((-F.col("n_papers")).alias("less"), "task")).alias("best")))
    return (labels.join(tasks.select(F.col("task").alias("known")), F.col("label") == F.col("known"), "left")
            .join(near, "label", "left").select("label", F.coalesce("known", "best.task").alias("task")))


def labels_of(rows: DataFrame, labels: str, *keep: str) -> DataFrame:
    """(keep, label): a row for each label of the lists in column ``labels``, normalised.

    A few spellings make up very long tables of labels, so each spelling is normalised once and then looked up.
    """
    spelt = rows.select(*keep, F.explode(labels).alias("_spelling"))
    names = _written(spelt.select("_spelling").distinct().withColumn("label", normalize_label("_spelling")), "label-names")
    return spelt.join(names, "_spelling").select(*keep, "label")


def report_labels(reports: DataFrame) -> DataFrame:
    """(label): the distinct non-blank task labels of the reports, normalised."""
    return reports.select(F.explode(normalize_labels("tasks")).alias("label")).where("label <> ''").distinct()


def curate_reports(reports: DataFrame, papers: DataFrame, links: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each report as a link of the catalogue: report_id, paper_url, repo_url, framework, date, tasks, is_new.

    The paper is found by its title, the date is read by the site's habit, and misspelt tasks are corrected; labels
    that mean no known task are dropped. ``is_new`` marks links of known papers that ``links`` lacks.
    ``tasks`` has the known tasks with ``n_papers``.
    """
    found = match_titles(reports, papers).select("paper_title", "paper_url")
    dated = read_site_dates(reports).select("report_id", "paper_title", "repo_url", "framework", "date", "tasks")
    spelt = correct_spellings(report_labels(reports), tasks).where("task IS NOT NULL")
    meant = (reports.select("report_id", F.explode(normalize_labels("tasks")).alias("label")).join(spelt, "label")
             .groupBy("report_id").agg(F.collect_set("task").alias("meant")))
    known = links.select("paper_url", "repo_url").distinct().withColumn("known", F.lit(True))
    tasks_of_report = F.when(F.col("tasks").isNotNull(), F.array_sort(F.coalesce("meant", F.array().cast("array<string>"))))
    is_new = F.col("paper_url").isNotNull() & F.col("repo_url").isNotNull() & F.col("known").isNull()
    return (dated.join(found, "paper_title", "left").join(meant, "report_id", "left").join(known, ["paper_url", "repo_url"], "left")
            .select("report_id", "paper_url", "repo_url", "framework", "date", tasks_of_report.alias("tasks"), is_new.alias("is_new")))


# DuckDB restatement of the dates.
READ_SITE_DATES_SQL = (
    "WITH d AS (SELECT *, " + date_sql("reported_on") + " AS plain, "
    r"CASE WHEN regexp_full_match(reported_on, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(reported_on, '%m/%d/%Y') END AS m, "
    r"CASE WHEN regexp_full_match(reported_on, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(reported_on, '%d/%m/%Y') END AS d "
    "FROM reported_links), h AS (SELECT site, bool_or(d IS NULL) AS month_first, bool_or(m IS NULL) AS day_first "
    "FROM d WHERE (m IS NULL) <> (d IS NULL) GROUP BY site) "
    "SELECT report_id, site, coalesce(plain, CASE WHEN m IS NULL OR d IS NULL OR m = d THEN coalesce(m, d) "
    "WHEN month_first AND NOT day_first THEN m WHEN day_first AND NOT month_first THEN d END) AS date FROM d LEFT JOIN h USING (site)")
