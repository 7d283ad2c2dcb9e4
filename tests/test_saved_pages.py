"""Readers for saved destination pages and commit logs, on invented files."""

import json
import os
import tempfile

from bugferry.operators import snapshot
from bugferry.sources import saved_pages
from bugferry.sources.scans import scan_commits


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_issue_pages_become_issue_rows(spark):
    root = scratch()
    # Invented issue listing pages; issue 2 appears on both overlapping pages.
    pages = {
        0: [{"id": 1, "number": 1, "title": "a", "body": None, "state": "open", "created_at": "2017-01-01T00:00:00Z"},
            {"id": 2, "number": 2, "title": "b", "body": "\n# Bugzilla Bug ID: 9\nDate: x", "state": "open",
             "created_at": "2017-01-01T00:00:00Z"}],
        1: [{"id": 2, "number": 2, "title": "b", "body": "\n# Bugzilla Bug ID: 9\nDate: x", "state": "closed",
             "created_at": "2017-01-01T00:00:00Z"}],
    }
    for n, items in pages.items():
        with open(os.path.join(root, f"issues-page-{n}.json"), "w") as fh:
            json.dump(items, fh)
    df = saved_pages.read_issue_pages(spark, root)
    assert sorted((r.id, r.page, r.pos) for r in df.collect()) == [(1, 0, 0), (2, 0, 1), (2, 1, 0)]
    cur = {r.id: r.state for r in snapshot.current_issues(df).collect()}
    assert cur == {1: "open", 2: "closed"}
    ids = {r.issue_id: r.source_id for r in snapshot.source_ids(snapshot.current_issues(df)).collect()}
    assert ids == {1: None, 2: "9"}


def test_card_pages_take_the_column_from_the_folder(spark):
    root = scratch()
    folder = os.path.join(root, "column-12")
    os.makedirs(folder)
    # Invented card listing page: one issue card and one note card.
    with open(os.path.join(folder, "page-1.json"), "w") as fh:
        json.dump([{"id": 5, "content_url": "https://api.example.invalid/issues/7", "note": None},
                   {"id": 6, "content_url": None, "note": "remember"}], fh)
    rows = sorted(tuple(r) for r in saved_pages.read_card_pages(spark, root).collect())
    assert rows == [(5, 12, "https://api.example.invalid/issues/7", None, 1, 0), (6, 12, None, "remember", 1, 1)]


def test_commit_logs_from_several_refs_keep_each_commit_once(spark):
    root = scratch()
    # Invented commit log records in the NUL / unit-separator layout.
    rec1 = "a" * 40 + "\x1fann@example.invalid\x1f2015-02-06T23:07:50+00:00\x1fFix #12\n\nRefs #4\n"
    rec2 = "b" * 40 + "\x1fbob@example.invalid\x1f2015-02-07T10:00:00+01:00\x1fTidy\n"
    with open(os.path.join(root, "main.log"), "w") as fh:
        fh.write(rec1 + "\x00" + rec2 + "\x00")
    with open(os.path.join(root, "release.log"), "w") as fh:
        fh.write(rec1 + "\x00")
    df = saved_pages.read_commit_log(spark, root)
    assert df.count() == 3
    once = {r.sha: r.message for r in scan_commits(df).collect()}
    assert once == {"a" * 40: "Fix #12\n\nRefs #4", "b" * 40: "Tidy"}
