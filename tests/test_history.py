"""Validity of records, the gate for deliveries, stalled deliveries and samples against plain Python."""

import datetime as dt
import glob
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from paperlake import jobs
from paperlake.operators import history
from paperlake.plans import gate
from paperlake.plans.ingest import zones
from paperlake.schemas import FILE_SCHEMAS
from paperlake.sources import dumps
from paperlake.sources.lake import read_lake_table
from paperlake.streaming import dumps as streams
from paperlake.streaming import stalled
from tests import records as R

CATALOGUES = ["sf0.001", "odd"]


def plain(value):
    if isinstance(value, dict):
        return {k: plain(v) for k, v in sorted(value.items()) if v is not None}
    return [plain(v) for v in value] if isinstance(value, list) else value


def landed(spark, folder):
    rows = dumps.classify_records(jobs._all_dump_records(spark, folder), FILE_SCHEMAS)
    return rows.select("record_id", "dump", "dumped_at", "arrived_at", "status", "body").collect()


@pytest.mark.parametrize("catalogue", CATALOGUES)
def test_history_gives_back_every_dump(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    contents, dates, ids = defaultdict(set), defaultdict(set), {}
    for r in landed(spark, folder):
        dates[r.dump].add(r.dumped_at)
        if r.status == "landed":
            ids[r.record_id] = json.dumps(plain(json.loads(r.body)))
            contents[r.dump, r.dumped_at].add(ids[r.record_id])
    got = jobs.catalogue_history(spark, folder).collect()
    assert len({(r.dump, r.record_id) for r in got}) == len(got)
    for dump, days in dates.items():
        mine = [r for r in got if r.dump == dump]
        for day in days:
            valid = Counter(ids[r.record_id] for r in mine if r.valid_from <= day and not (r.valid_to and r.valid_to <= day))
            assert valid == Counter(contents[dump, day])
        # Runs are unbroken: a content that goes on isn't split.
        ends = {(ids[r.record_id], r.valid_to) for r in mine}
        assert not any((ids[r.record_id], r.valid_from) in ends for r in mine)


def test_looking_up_a_day(spark):
    week = [dt.datetime(2022, 7, 4) + dt.timedelta(weeks=i) for i in range(4)]
    rows = [(1, week[0], '{"url": "d", "name": null}'), (2, week[1], '{ "url":"\\u0064"}'), (3, week[2], '{"url": "e"}'),
            (4, week[3], '{"url": "d", "tasks": [{"task": null, "x": 1}]}'), (5, week[3], '{"tasks": [{"x": 1}], "url": "d"}')]
    records = spark.createDataFrame([(i, R.DATASETS, at, at, body) for i, at, body in rows], R.SCHEMA)
    kept = history.with_records(history.catalogue_history(records), records).cache()
    assert sorted((r.record_id, r.valid_from, r.valid_to) for r in kept.collect()) == [
        (1, week[0], week[2]), (3, week[2], week[3]), (4, week[3], None)]
    found = {day: [r.body for r in history.catalogue_as_of(kept, day).collect()] for day in ("2022-07-03", "2022-07-17", "2022-07-18")}
    assert found == {"2022-07-03": [], "2022-07-17": [rows[0][2]], "2022-07-18": [rows[2][2]]}


@pytest.mark.parametrize("catalogue", CATALOGUES)
def test_deliveries_are_judged_in_order(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    deliveries = defaultdict(list)
    for r in landed(spark, folder):
        deliveries[r.dump, r.dumped_at] += [plain(json.loads(r.body))] if r.status == "landed" else []
    want, last = {}, {}
    for (dump, at), rows in sorted(deliveries.items()):
        before = last.get(dump)
        share = lambda rows, f: sum(f in r for r in rows) / len(rows)
        reasons = {"records"} if not rows or before and len(rows) < len(before) / 2 else set()
        if rows and before:
            reasons |= {f for f in FILE_SCHEMAS[dump].fieldNames() if share(rows, f) < share(before, f) / 2}
        want[dump, at] = reasons
        if not reasons:
            last[dump] = rows
    got = {(r.dump, r.dumped_at): r for r in jobs.gate_weekly_dumps(spark, folder).collect()}
    assert {k: set(r.reasons) for k, r in got.items()} == want and all(r.accepted != bool(r.reasons) for r in got.values())


def test_broken_deliveries_replace_nothing(spark, scratch):
    # Made-up deliveries: the third lacks its titles, the fourth most of its records.
    weeks = [R.W1 + dt.timedelta(weeks=i) for i in range(4)]
    rows = [(w * 10 + i, R.PAPERS, at, at, R.paper(f"p{w}{i}", title=None if w == 2 else "T"), None)
            for w, at in enumerate(weeks) for i in range(1 if w == 3 else 6)]
    verdicts = gate.gate_deliveries(spark, R.frame(spark, rows), scratch).collect()
    assert sorted((r.dumped_at, r.reasons) for r in verdicts) == list(zip(weeks, [[], [], ["title"], ["records"]]))
    papers = read_lake_table(spark, zones(scratch)["processed"], "papers_with_abstracts")
    assert sorted(r.paper_url for r in papers.collect()) == [f"p1{i}" for i in range(6)]
    held = read_lake_table(spark, zones(scratch)["quarantine"], "held_back").collect()
    assert Counter(r.reasons[0] for r in held) == {"title": 6, "records": 1}


def expected_stalled(rows):
    deliveries = defaultdict(list)
    for r in rows:
        deliveries[r[1], r[2]].append(r[3])
    on_time = {k: sum(a <= k[1] + dt.timedelta(days=1) for a in v) for k, v in deliveries.items()}
    want, keys = set(), sorted(deliveries)
    for before, now in zip(keys, keys[1:]):
        if before[0] == now[0] and 2 * on_time[now] < on_time[before]:
            times = sorted(deliveries[now])
            need = math.ceil(on_time[before] / 2)
            want.add((*now, on_time[now], times[need - 1] if len(times) >= need else None))
    return want


@pytest.mark.parametrize("catalogue", CATALOGUES)
def test_stalled_dumps(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    rows = [(0, r.dump, r.dumped_at, r.arrived_at) for r in jobs._all_dump_records(spark, folder).collect()]
    got = list(map(tuple, jobs.stalled_dumps(spark, folder).collect()))
    assert len(got) == len(set(got)) and set(got) == expected_stalled(rows)


def test_each_stalled_dump_is_reported_once(spark, scratch):
    # Made-up arrivals: the second week brings one of four records on time, and two more after days.
    day = dt.timedelta(days=1)
    rows = [(i, R.PAPERS, R.W1, R.W1 + R.HOUR, "{}") for i in range(4)] + [(5, R.PAPERS, R.W2, R.W2 + R.HOUR, "{}")]
    rows += [(6, R.LINKS, R.W2, R.W2 + 2 * day, "{}"), (7, R.PAPERS, R.W2, R.W2 + 3 * day, "{}"), (8, R.PAPERS, R.W2, R.W2 + 4 * day, "{}")]
    landing = os.path.join(scratch, "landing")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], R.SCHEMA).coalesce(1).write.parquet(f"{landing}/_new/{i}")
        os.replace(glob.glob(f"{landing}/_new/{i}/part-*.parquet")[0], f"{landing}/dump_records-{i}.parquet")
        if i in (5, 7):  # the job stops and starts again in between
            stream = streams.dump_record_stream(spark, landing, max_files_per_trigger=1)
            stalled.start_stalled_stream(stream, f"{scratch}/watch", f"{scratch}/checkpoint").awaitTermination()
            state = list(map(tuple, stalled.read_stalled(spark, f"{scratch}/watch").collect()))
            assert state == [(R.PAPERS, R.W2, 1, None if i == 5 else R.W2 + 3 * day)]
            assert [tuple(r)[:3] for r in stalled.read_reports(spark, f"{scratch}/watch").collect()] == [(R.PAPERS, R.W2, 1)]


@pytest.mark.parametrize("catalogue", ["sf0.01", "odd"])
def test_sample_draws_a_tenth_of_each_year(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    years, records = {}, Counter()
    for r in jobs.papers(spark, folder).select("paper_url", "date").collect():
        records[r.paper_url] += 1
        years[r.paper_url] = min(filter(None, (years.get(r.paper_url), r.date)), default=None)
    links = Counter(r.paper_url for r in jobs.links(spark, folder).select("paper_url").collect())
    got = jobs.sample_catalogue(spark, folder).collect()
    year = {url: date and date.year for url, date in years.items()}
    assert Counter(r.year for r in got) == {y: math.ceil(n / 10) for y, n in Counter(year.values()).items()}
    assert all((r.year, r.n_records, r.n_links) == (year[r.paper_url], records[r.paper_url], links[r.paper_url]) for r in got)
    share = sum(url in links for url in year) / len(year)
    drawn = sum(r.n_links > 0 for r in got) / len(got)
    assert len({r.paper_url for r in got}) == len(got) and abs(drawn - share) <= 4 * math.sqrt(share * (1 - share) / len(got))
