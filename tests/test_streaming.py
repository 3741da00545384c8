"""Streams over landing files: restarts, late records, replays and batch equality."""

import glob
import os

from paperlake.streaming import dumps as S
from tests import records as R


def land(spark, folder, name, rows):
    R.frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp"))
    part = glob.glob(os.path.join(folder, "_tmp", "part-*.parquet"))[0]
    os.replace(part, os.path.join(folder, f"dump_records-{name}.parquet"))


def by_arrival(records):
    return sorted(records, key=lambda r: (r[3], r[0]))


def test_ingest_stream_resumes_without_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = by_arrival(R.RECORDS)
    land(spark, landing, "01", rows[:8])
    land(spark, landing, "02", rows[8:14])
    lake, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")
    stream = S.dump_record_stream(spark, landing, max_files_per_trigger=1)
    S.start_ingest_stream(stream, lake, ckpt).awaitTermination()
    land(spark, landing, "03", rows[14:])
    S.start_ingest_stream(S.dump_record_stream(spark, landing, max_files_per_trigger=1),
                          lake, ckpt).awaitTermination()
    S.start_ingest_stream(S.dump_record_stream(spark, landing), lake, ckpt).awaitTermination()
    got = [(r.record_id, r.status) for r in S.read_ingest_statuses(spark, lake).collect()]
    assert sorted(got) == sorted((r[0], r[5]) for r in R.RECORDS)


def test_weekly_counts_and_latest_papers(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = by_arrival(R.RECORDS)
    for i in range(0, len(rows), 5):
        land(spark, landing, f"{i:02d}", rows[i:i + 5])
    counts, latest = os.path.join(scratch, "counts"), os.path.join(scratch, "latest")
    S.start_weekly_task_counts_stream(S.dump_record_stream(spark, landing, max_files_per_trigger=1),
                                      counts, os.path.join(scratch, "c1")).awaitTermination()
    streamed = sorted(tuple(r) for r in S.read_latest_counts(spark, counts)
                      .select("week", "task", "n_records").collect())
    batch = sorted(tuple(r) for r in S.weekly_task_counts(R.frame(spark)).collect())
    assert streamed == batch
    assert (R.W1, "Ner", 4) in streamed  # the late records count in their own week

    ckpt = os.path.join(scratch, "c2")
    S.start_latest_papers_stream(S.dump_record_stream(spark, landing, max_files_per_trigger=1),
                                 latest, ckpt).awaitTermination()
    current = {r.paper_url: (r.title, r.record_id) for r in S.read_current_papers(spark, latest).collect()}
    assert current["p1"] == ("T3", 17) and current["p9"][1] == 18 and None not in current
    # Replaying the last micro-batch (its commit removed) leaves the table unchanged.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(ckpt, "commits", f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    S.start_latest_papers_stream(S.dump_record_stream(spark, landing, max_files_per_trigger=1),
                                 latest, ckpt).awaitTermination()
    again = {r.paper_url: (r.title, r.record_id) for r in S.read_current_papers(spark, latest).collect()}
    assert again == current


def test_latest_papers_match_the_batch_form(spark, scratch):
    landing, latest = os.path.join(scratch, "landing"), os.path.join(scratch, "latest")
    os.makedirs(landing)
    rows = by_arrival(R.RECORDS)
    for i in range(0, len(rows), 5):
        land(spark, landing, f"{i:02d}", rows[i:i + 5])
    S.start_latest_papers_stream(S.dump_record_stream(spark, landing, max_files_per_trigger=1),
                                 latest, os.path.join(scratch, "c")).awaitTermination()
    got = sorted(tuple(r) for r in S.read_current_papers(spark, latest).collect())
    want = sorted(tuple(r) for r in S.newest_per_paper(S.paper_versions(R.frame(spark))).collect())
    assert got == want and len(glob.glob(os.path.join(latest, "batch_id=*"))) > 1


def test_late_records(spark):
    late = {r.record_id: r.delay_hours for r in S.late_records(R.frame(spark)).collect()}
    assert late == {18: 14 * 24 + 30, 19: 14 * 24 + 31}


def test_streams_over_an_empty_landing_folder(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, "01", [])
    lake, counts, latest = (os.path.join(scratch, n) for n in ("lake", "counts", "latest"))
    S.start_ingest_stream(S.dump_record_stream(spark, landing), lake,
                          os.path.join(scratch, "c0")).awaitTermination()
    S.start_weekly_task_counts_stream(S.dump_record_stream(spark, landing), counts,
                                      os.path.join(scratch, "c1")).awaitTermination()
    S.start_latest_papers_stream(S.dump_record_stream(spark, landing), latest,
                                 os.path.join(scratch, "c2")).awaitTermination()
    assert S.read_ingest_statuses(spark, lake).count() == 0
    assert S.read_latest_counts(spark, counts).count() == 0
    assert S.read_current_papers(spark, latest).count() == 0
