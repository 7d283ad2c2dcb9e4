"""Scans split off rows that break keys; renumbering and the outbox follow their rules."""

import datetime as dt
import json

from bugferry import jobs
from bugferry.sources import scans


def test_scan_bugs_quarantines_null_and_repeated_ids(spark):
    t = dt.datetime(2020, 1, 1)
    cols = "bug_id bigint, short_desc string, bug_status string, resolution string, bug_severity string, priority string, version string, component_id bigint, reporter bigint, assigned_to bigint, creation_ts timestamp_ntz, delta_ts timestamp_ntz"
    # Invented bug rows: a repeated id, a null id and a clean row.
    rows = [(1, "a", "NEW", "", "normal", "P1", None, 1, 1, None, t, t),
            (5, "b", "NEW", "", "normal", "P1", "1", 1, 1, 2, t, t),
            (5, "c", "NEW", "", "normal", "P1", "1", 1, 1, 2, t, t),
            (None, "d", "NEW", "", "normal", "P1", "1", 1, 1, 2, t, t)]
    good, bad = scans.scan_bugs(spark.createDataFrame(rows, cols))
    assert [r.bug_id for r in good.collect()] == [1]
    assert sorted(((r.bug_id, r.reason) for r in bad.collect()), key=repr) == sorted(
        [(5, "repeated_key"), (5, "repeated_key"), (None, "null_key")], key=repr)


def test_scan_comments_collapses_repeats_and_quarantines_conflicts(spark):
    t = dt.datetime(2020, 1, 1)
    cols = "comment_id bigint, bug_id bigint, who bigint, bug_when timestamp_ntz, thetext string, type int, extra_data string, isprivate int"
    # Invented comment rows: an exact repeat, a conflicting pair, a keyless row and a keyless
    # row sharing its id with a keyed one.
    rows = [(1, 10, 1, t, "x\r\n ", 0, None, 0), (1, 10, 1, t, "x\r\n ", 0, None, 0),
            (2, 10, 1, t, "a", 0, None, 0), (2, 10, 1, t, "b", 0, None, 0),
            (3, None, 1, t, "c", 0, None, 0), (4, None, 1, t, "d", 0, None, 0), (4, 11, 1, t, "d", 0, None, 0)]
    good, bad = scans.scan_comments(spark.createDataFrame(rows, cols))
    assert [(r.comment_id, r.thetext) for r in good.collect()] == [(1, "x\r\n ")]
    assert sorted((r.comment_id, r.reason) for r in bad.collect()) == [
        (2, "conflicting_rows"), (2, "conflicting_rows"), (3, "null_key"), (4, "conflicting_rows"), (4, "null_key")]


def test_renumbering_follows_its_rule(spark, sf001):
    plan = {r.number: r for r in jobs.plan_issue_sync(spark, sf001).collect()}
    ids = [r for r in jobs.extract_source_ids(spark, sf001).collect() if r.source_id is not None]
    numbers = [r.issue_number for r in jobs.scan_issue_snapshot(spark, sf001).select("number").withColumnRenamed("number", "issue_number").collect()]
    last = max(len(plan), max(numbers, default=0))
    want, k = {}, 0
    for n in sorted(n for n, r in plan.items() if r.action == "postpone"):
        same = [i.issue_number for i in ids if i.source_id == plan[n].source_id]
        if same:
            want[n] = (min(same), True)
        else:
            k += 1
            want[n] = (last + k, False)
    got = {r.orig_number: (r.new_number, r.reused) for r in jobs.renumber_postponed(spark, sf001).collect()}
    assert got == want


def test_outbox_orders_issue_requests_before_cards(spark, sf001):
    rows = sorted(jobs.write_action_outbox(spark, sf001).collect(), key=lambda r: r.seq)
    kinds = [r.kind for r in rows]
    first_card = kinds.index("create_card") if "create_card" in kinds else len(kinds)
    assert all(k != "create_card" for k in kinds[:first_card])
    assert all(k == "create_card" for k in kinds[first_card:])
    issue_refs = [(r.ref, r.kind) for r in rows[:first_card]]
    assert issue_refs == sorted(issue_refs, key=lambda x: (x[0], x[1] != "create_issue"))
    for r in rows:
        payload = json.loads(r.payload)
        if r.kind == "create_card":
            assert payload["content_type"] == "Issue" and r.path.endswith("/cards")
        else:
            assert set(payload) >= {"title", "body", "labels", "assignees"}


def test_scan_commits_keeps_one_listed_row_per_sha(spark):
    import os

    from tests.compare import duck, norm

    # Invented commit rows: one commit listed under two refs, one sha listed with two
    # different messages (either is right) and a plain commit.
    t = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    cols = "sha string, author string, committed_at timestamp, message string"
    rows = [("a" * 40, "x", t, "Fix #12\nline two"), ("a" * 40, "x", t, "Fix #12\nline two"),
            ("b" * 40, "y", t, "Refs #1"), ("b" * 40, "y", t, "Refs #2 ü"), ("c" * 40, "z", t, "merge")]
    got = [tuple(norm(x) for x in r) for r in scans.scan_commits(spark.createDataFrame(rows, cols)).collect()]
    assert sorted(r[0] for r in got) == ["a" * 40, "b" * 40, "c" * 40]
    assert all(r in {tuple(norm(x) for x in row) for row in rows} for r in got)

    for folder in ("sf0.01", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        listed = {}
        for r in duck(base).execute("SELECT sha, author, committed_at, message FROM commits").fetchall():
            listed.setdefault(r[0], set()).add(tuple(norm(x) for x in r))
        out = [tuple(norm(x) for x in r) for r in jobs.scan_commits(spark, base).collect()]
        assert sorted(r[0] for r in out) == sorted(listed)
        assert all(r in listed[r[0]] for r in out)
