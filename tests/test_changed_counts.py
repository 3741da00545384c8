"""Dashboard counts kept up to date from changes agree with marts built anew for every week."""

import datetime as dt
import os

import pytest

from paperlake import jobs
from paperlake.plans import warehouse
from paperlake.streaming import counts
from paperlake.streaming.dumps import RECORD_SCHEMA
from tests import records as R
from tests.compare import diff, spark_rows

# Made-up changes: a paper dated between two dumps, a title that loses one of its two papers, a repeated record,
# an undated paper, and links that come and go.
MORE = [
    (31, R.PAPERS, R.W1, R.W1, R.paper("q1", title="Soon", date="2022-07-13", proceeding="ACL 2022 5")),
    (32, R.PAPERS, R.W2, R.W2, R.paper("q1", title="Soon", date="2022-07-13", proceeding="ACL 2022 5")),
    (33, R.PAPERS, R.W3, R.W3, R.paper("q1", title="Soon", date="2022-07-13")),
    (34, R.PAPERS, R.W1, R.W1, R.paper("q2", title="Twin")),
    (35, R.PAPERS, R.W1, R.W1, R.paper("q3", title="Twin")),
    (36, R.PAPERS, R.W2, R.W2, R.paper("q3", title="Twin")),
    (37, R.PAPERS, R.W2, R.W2, R.paper("q3", title="Twin")),
    (38, R.PAPERS, R.W3, R.W3, R.paper("q4", title="Undated", date=None)),
    (39, R.PAPERS, R.W3, R.W3, R.paper("q5", title=None)),
    (40, R.LINKS, R.W1, R.W1, R.link("q3", "r1")),
    (41, R.LINKS, R.W2, R.W2, R.link("q3", "r1")),
    (42, R.LINKS, R.W2, R.W2, R.link("q1", "r1")),
    (43, R.LINKS, R.W3, R.W3, R.link("q1", "r1")),
]
ALL = [r[:5] for r in R.RECORDS] + MORE


def day_of_arrival(record):
    return record[3].date()


def newest_first(record):
    return dt.datetime.max - record[2]


def middle_last(record):
    return record[2] == R.W2


@pytest.mark.parametrize("order", [day_of_arrival, newest_first, middle_last])
def test_counts_are_right_after_every_delivery(spark, scratch, order):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "counts")
    so_far = []
    for key in sorted({order(r) for r in ALL}):
        arrived = [r for r in ALL if order(r) == key]
        so_far += arrived
        spark.createDataFrame(arrived, R.SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(landing)
        counts.start_counts_stream(stream, root, os.path.join(scratch, "checkpoint")).awaitTermination()
    built = os.path.join(scratch, "warehouse")
    warehouse.build_versions(spark, spark.createDataFrame(so_far, R.SCHEMA), built)
    got, want = spark_rows(counts.read_counts(spark, root)), spark_rows(warehouse.version_counts(spark, built))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_counts_equal_those_of_kept_versions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got, want = spark_rows(jobs.counts_from_changes(spark, tables)), spark_rows(jobs.versioned_warehouse(spark, tables))
    assert got == want, diff(got, want)


def test_week_spans():
    a, b, c, d = (dt.datetime(2022, 7, n) for n in (4, 11, 18, 25))
    assert counts.week_spans([], [b, a]) == ([(a, b), (b, None)], [(a, None)])
    assert counts.week_spans([a, b], [a]) == ([(a, b)], [])
    assert counts.week_spans([a, d], [b, c]) == ([(b, c), (c, d)], [(b, d)])
