"""Task spellings and reported links against plain rules on the small and the odd catalogue."""

import os

import pytest

from paperlake import jobs
from paperlake.operators import hierarchy, reported


def slips(text):
    """All texts one slip away from a text, with ``?`` for any character."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b}, {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1},
            [(a, b[1:]) for a, b in cuts if b], cuts)


def one_slip(task, label):
    missing, swapped, changed, added = slips(task)
    framed = lambda frames: any(len(label) == len(a) + len(b) + 1 and label.startswith(a) and label[len(a) + 1:] == b for a, b in frames)
    return task != label and (label in missing or label in swapped or framed(changed) or framed(added))


@pytest.mark.parametrize("catalogue", ["sf0.001", "odd"])
def test_spellings_match_all_pairs(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    tasks = {r.task: r.n_papers for r in jobs._known_tasks(spark, folder).collect()}
    labels = [r.label for r in reported.report_labels(jobs.raw(spark, folder, "reported_links")).collect()]
    want = {}
    for label in labels:
        near = [t for t in tasks if abs(len(t) - len(label)) < 2 and one_slip(t.lower(), label.lower())]
        want[label] = label if label in tasks else min(near, key=lambda t: (-tasks[t], t), default=None)
    assert dict(map(tuple, jobs.correct_task_spellings(spark, folder).collect())) == want
    assert any(t not in (None, w) for w, t in want.items())


def test_kinds_of_slips(spark):
    labels = ["Ab Cd", "Abcd", "Bacde", "Abxde", "Abcdeé", "Bcde", "Bcdea", "Aabcde", "Acbed", "É", "Zz"]
    tasks = spark.createDataFrame([("Abcde", 2), ("Abcdef", 9), ("Abc D", 1), ("Éa", 1)], "task string, n_papers long")
    got = dict(map(tuple, reported.correct_spellings(spark.createDataFrame([(x,) for x in labels], "label string"), tasks).collect()))
    assert got == {"Ab Cd": "Abc D", "Abcd": "Abcde", "Bacde": "Abcde", "Abxde": "Abcde", "Abcdeé": "Abcdef", "Bcde": "Abcde",
                   "Bcdea": None, "Aabcde": "Abcde", "Acbed": None, "É": "Éa", "Zz": None}


@pytest.mark.parametrize("catalogue", ["sf0.001", "odd"])
def test_reports_agree_with_the_single_steps(spark, data_root, catalogue):
    folder = os.path.join(data_root, catalogue)
    reports = {r.report_id: r for r in jobs.raw(spark, folder, "reported_links").collect()}
    urls = {r.paper_title: r.paper_url for r in jobs.match_links_by_title(spark, folder).collect()}
    dates = {r.report_id: r.date for r in jobs.read_site_dates(spark, folder).collect()}
    links = {(r.paper_url, r.repo_url) for r in jobs.raw(spark, folder, "links_between_papers_and_code").collect()}
    got = jobs.curate_reported_links(spark, folder).collect()
    assert sorted(r.report_id for r in got) == sorted(reports)
    for r in got:
        report = reports[r.report_id]
        assert (r.repo_url, r.framework, r.date) == (report.repo_url, report.framework, dates[r.report_id])
        assert r.paper_url == urls.get(report.paper_title)
        assert r.is_new == (None not in (r.paper_url, r.repo_url) and (r.paper_url, r.repo_url) not in links)
        assert (r.tasks is None) == (report.tasks is None) and None not in (r.tasks or [])
    assert any(r.is_new for r in got)


def test_labels_keep_their_rows(spark):
    # Labels made up for the test.
    rows = spark.createDataFrame([(1, ["road  scenes", None, " "]), (2, []), (3, None), (4, ["Road Scenes", "3d maps"])], "n int, topics array<string>")
    got = sorted(map(tuple, reported.labels_of(rows, "topics", "n").collect()))
    assert got == [(1, ""), (1, "Road Scenes"), (4, "3D Maps"), (4, "Road Scenes")]


def test_implied_pairs_go(spark):
    pairs = [(a, b, 1) for a in range(6) for b in range(a + 1, 6)] + [(0, 9, 1), (9, 4, 1)]
    got = hierarchy.without_implied(spark.createDataFrame(pairs, "parent int, child int, n_papers int")).collect()
    assert sorted((r.parent, r.child) for r in got) == [(0, 1), (0, 9), (1, 2), (2, 3), (3, 4), (4, 5), (9, 4)]
