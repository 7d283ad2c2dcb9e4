"""Jobs that bring a destination in line, checked on the tables and on small made-up rows."""

import datetime
import os
import re
import types

import pytest
from pyspark.sql import functions as F

from bugferry import jobs, workspace
from bugferry.operators import audit, xml_export
from bugferry.plans import repairs, xml_run
from bugferry.plans import xml_migration as xm
from bugferry.sources import schemas
from bugferry.sources.tables import Tables

TIME = datetime.datetime(2015, 3, 4, 5, 6, 7)


def table(spark, name, *records):
    """Rows of a declared table from dicts; what they leave out is null."""
    schema = schemas.DECLARED[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in records], schema)


def issue(number, body, state="open"):
    return {"id": number, "number": number, "title": "t", "body": body, "state": state, "created_at": TIME, "fetched_at": TIME, "page": 0, "pos": number}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_lead_to_issues_and_files(spark, folder):
    """Against a plain search and replacement in every text."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bugs = {str(r.bug_id): r.issue_number for r in jobs.redirect_old_bugs(spark, base).collect()}
    links = {r.comment_id: r.link for r in jobs.attachment_manifest(spark, base).collect()}
    files = {}
    for r in sorted(jobs.write_attachment_files(spark, base).collect(), key=lambda r: -r.comment_id):
        files[str(r.attach_id)] = links[r.comment_id]
    t = Tables(spark, base)
    texts = {("comment", r.id): r.body for r in t.issue_comments.collect()}
    texts |= {("issue", r.id): r.body for r in jobs.scan_issue_snapshot(spark, base).collect()}
    link = re.compile(r"https://tracker\.example\.invalid/(show_bug|attachment)\.cgi\?id=([0-9]+)(?:&[A-Za-z0-9_]+=[A-Za-z0-9_]+)*(?:#c[0-9]+)?")
    expected = {}
    for key, body in texts.items():
        counts = [0, 0]

        def new(m):
            if m[1] == "attachment":
                target = files.get(m[2])
            else:
                number = bugs.get(m[2])
                target = number and f"https://forge.example.invalid/acme/tracker/issues/{number}"
            counts[target is None] += 1
            return target or m[0]

        changed = link.sub(new, body or "")
        if sum(counts):
            expected[key] = (changed, *counts)
    got = jobs.retire_tracker_links(spark, base)
    assert got.columns == ["kind", "id", "body", "replaced", "dead"]
    rows = got.collect()
    assert {(r.kind, r.id): (r.body, r.replaced, r.dead) for r in rows} == expected and len(rows) == len(expected)
    assert any(r.replaced for r in rows) and any(r.dead for r in rows)


def test_repaired_comments_need_no_further_request(spark, sf001):
    """Carries out the requests on the saved comments and runs the job again."""
    t = Tables(spark, sf001)
    out = workspace.run_dir(spark, "test_repairs")
    asked = repairs.repair_issue_comments(spark, t, out)
    sent = spark.read.parquet(os.path.join(out, "outbox"))
    assert sent.count() == asked.count() and sent.select("seq").distinct().count() == asked.count()
    assert {r.kind for r in sent.select("kind").distinct().collect()} == {"add_comment", "delete_comment"}
    left = t.issue_comments.join(asked.select(F.col("copy_id").alias("id")), "id", "left_anti")
    added = asked.filter("copy_id IS NULL").select((F.col("comment_id") + 10**12).alias("id"), "issue_number", "body")
    names = ("issues", "bugs", "longdescs", "attachments", "profiles")
    later = types.SimpleNamespace(issue_comments=left.unionByName(added), **{n: getattr(t, n) for n in names})
    assert repairs.repair_issue_comments(spark, later, workspace.run_dir(spark, "test_repairs")).count() == 0


def test_resumed_import_needs_no_further_request(spark, sf001):
    t = Tables(spark, sf001)
    asked = repairs.resume_xml_import(spark, t, t.restart_issues, workspace.run_dir(spark, "test_resume"))
    assert {r.request for r in asked.select("request").distinct().collect()} == {"create", "create_update", "set_state"}
    later = datetime.datetime(2100, 1, 1)
    states = asked.filter("request = 'set_state'").select("number", F.col("state").alias("new"))
    old = t.restart_issues.join(states, "number", "left").withColumn("state", F.coalesce("new", "state")).drop("new")
    made = asked.filter("request <> 'set_state'").select(
        (F.col("number") + 10**12).alias("id"), "number", F.coalesce("title", F.lit("")).alias("title"), "body",
        F.coalesce("state", F.lit("open")).alias("state"), F.lit(later).alias("created_at"), F.lit(later).alias("fetched_at"),
        F.lit(0).alias("page"), F.lit(0).alias("pos"),
    )
    done = old.unionByName(made)
    assert repairs.resume_xml_import(spark, t, done, workspace.run_dir(spark, "test_resume")).count() == 0


def test_assignments_say_who_is_waited_for(spark):
    # Invented people; bug 5 has no assignee, and person 9 is in no table.
    t = types.SimpleNamespace(
        issues=table(spark, "issues", *[issue(n, f"\n# Bugzilla Bug ID: {n}\n") for n in range(1, 8)]),
        bugs=table(spark, "bugs", *[{"bug_id": n, "assigned_to": p} for n, p in [(1, 1), (2, 2), (3, 3), (4, 9), (5, None), (6, 3)]]),
        profiles=table(spark, "profiles", *[{"userid": n, "login_name": a} for n, a in [(1, "ann@x"), (2, "Bob@x"), (3, "cy@x")]]),
    )
    login_map = spark.createDataFrame([("ann@x", "ann"), ("cy@x", "cy"), ("bob@x", "bob")], "address string, login string")
    out = workspace.run_dir(spark, "test_assign")
    got = repairs.assign_imported_issues(spark, t, login_map, spark.createDataFrame([("ann",), ("bob",)], "login string"), out)
    assert {r.bug_id: (r.login, r.outcome) for r in got.collect()} == {
        1: ("ann", "assign"), 2: (None, "no_login"), 3: ("cy", "no_account"), 4: (None, "unknown_person"), 6: ("cy", "no_account")
    }
    waiting = {(r.person, r.outcome): r.issues for r in spark.read.parquet(os.path.join(out, "waiting")).collect()}
    assert waiting == {(2, "no_login"): 1, (3, "no_account"): 2, (9, "unknown_person"): 1}
    sent = spark.read.parquet(os.path.join(out, "outbox")).collect()
    assert [(r.path, r.payload) for r in sent] == [("/issues/1", '{"assignees":["ann"]}')]


def test_a_migration_run_knows_the_labels_that_exist(spark, sf001):
    out = workspace.run_dir(spark, "test_labels")
    xml_run.run_xml_migration(spark, Tables(spark, sf001), out)
    written = {tuple(r) for r in spark.read.parquet(os.path.join(out, "labels")).collect()}
    assert written == {tuple(r) for r in jobs.reconcile_labels(spark, sf001).collect()}
    assert {exists for _, _, exists in written} == {True, False}


def test_the_greatest_ids(spark):
    """The greatest 64-bit number fills no gap, and a long zero-padded id is still digits."""
    ids = [str(2**63 - 1), "1", " 2", "9" * 30, "x"]
    xml = table(spark, "xml_bugs", *[{"bug_id": i, "export_file": "f", "record_pos": p} for p, i in enumerate(ids)])
    assert tuple(xml_export.first_id_gap(xml).first()) == (5, 3)
    notes = [{"comment_id": n, "bug_id": 4, "type": 5, "extra_data": x} for n, x in enumerate([f"{7:022d}", " 7 ", "7a", None])]
    attachments = table(spark, "attachments", {"attach_id": 7, "bug_id": 4})
    report = audit.attachment_integrity_report(table(spark, "longdescs", *notes), attachments, table(spark, "attach_data", {"id": 7}))
    assert sorted(r.id for r in report.filter("kind = 'comment_no_id'").collect()) == [2, 3]


def test_notes_on_renumbered_issues(spark):
    # Invented notes: the second of issue 3 names another number last, issue 4 has only someone else's.
    moved = spark.createDataFrame([(3, "30", 103), (4, "40", 104), (5, "50", 105)], "orig_number bigint, source_id string, new_number bigint")
    notice = "Renumbered by the migration tool."
    notes = [(9, 3, f"{notice}\nto #103"), (7, 3, f"{notice}\nfrom #5 to #103"), (1, 3, f"{notice}\nto #103, then #7"), (2, 4, "to #104"), (3, 5, f"{notice} #1050"), (4, 5, None)]
    got = xm.plan_renumber_comments(moved, spark.createDataFrame(notes, "id bigint, issue_number bigint, body string"), notice)
    rows = {r.orig_number: r for r in got.collect()}
    assert {n: (r.new_number, r.action, r.comment_id) for n, r in rows.items()} == {
        3: (103, "update_comment", 7), 4: (104, "add_comment", None), 5: (105, "add_comment", None)
    }
    assert rows[4].body == f"{notice}\n\n---\n**Bugzilla bug ID:  40**\n**Renumbered to issue: #104**"
