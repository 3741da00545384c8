"""Small catalogues that still join up: a share of the papers of every year with all their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import parse_catalogue_date

ONE_IN = 10


def sample_papers(papers: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """(paper_url, year): one in ``one_in`` of each year's papers, rounded up, chosen by a hash of the URL.

    The year is that of the paper's earliest readable date, and undated papers are a year of their own. The papers
    with the smallest hashes are drawn. They are found from counts by the hash's first 16 bits; only papers that
    share these bits with the last one drawn are put in order, so a large year is not sorted by one task.
    """
    code = F.xxhash64("paper_url")
    years = (papers.select("paper_url", parse_catalogue_date("date").alias("date")).groupBy("paper_url")
             .agg(F.year(F.min("date")).alias("year"))
             .select("paper_url", "year", code.alias("code"), F.shiftrightunsigned(code, 48).alias("bits")))
    counts = years.groupBy("year", "bits").agg(F.count(F.lit(1)).alias("n"))
    one_year = Window.partitionBy("year")
    so_far = F.sum("n").over(one_year.orderBy("bits")).alias("so_far")
    drawn = F.ceil(F.sum("n").over(one_year) / one_in).alias("drawn")
    last = (counts.select(F.col("year").alias("_year"), F.col("bits").alias("last_bits"), "n", so_far, drawn)
            .where("so_far >= drawn AND so_far - n < drawn").select("_year", "last_bits", (F.col("drawn") - F.col("so_far") + F.col("n")).alias("left")))
    near = years.join(last, F.col("year").eqNullSafe(F.col("_year"))).where("bits <= last_bits")
    place = F.row_number().over(Window.partitionBy("year").orderBy("code", "paper_url"))
    tied = near.where("bits = last_bits").withColumn("place", place).where("place <= left")
    return near.where("bits < last_bits").select("paper_url", "year").unionAll(tied.select("paper_url", "year"))


def rows_of(table: DataFrame, sample: DataFrame) -> DataFrame:
    """All rows of a table that belong to the sampled papers, repeats included."""
    return table.join(sample.select("paper_url"), "paper_url", "left_semi")


def sample_report(sample: DataFrame, papers: DataFrame, links: DataFrame) -> DataFrame:
    """(paper_url, year, n_records, n_links) of the sampled papers, counted in the sampled tables."""
    def counts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("paper_url").agg(F.count(F.lit(1)).alias(name))

    return (sample.join(counts(papers, "n_records"), "paper_url").join(counts(links, "n_links"), "paper_url", "left")
            .select("paper_url", "year", "n_records", F.coalesce("n_links", F.lit(0)).alias("n_links")))
