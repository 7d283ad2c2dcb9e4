"""Table migration: documents agree with their parts, files round-trip, nothing is lost."""

import datetime as dt
import glob
import json
import os
from dataclasses import fields

from pyspark.sql import functions as F

from bugferry import jobs, workspace
from bugferry.operators import comments, render
from bugferry.options import Options
from bugferry.plans import table_migration as tm
from bugferry.sinks import jsonlines
from bugferry.sources.schemas import DECLARED
from bugferry.sources.tables import Tables


def test_documents_are_built_from_rendered_parts(spark, sf001):
    t = Tables(spark, sf001)
    docs = jobs.migrate_tables(spark, sf001)
    schema = "issue struct<title string, body string, created_at string, closed boolean, labels array<string>>, comments array<struct<body string>>"
    parsed = docs.select("bug_id", F.from_json("document", schema).alias("d"))
    bodies = render.render_issue_bodies(t.bugs, t.profiles, t.duplicates).withColumnRenamed("body", "expected")
    mismatched = parsed.join(bodies, "bug_id").filter(F.col("d.issue.body") != F.col("expected"))
    assert mismatched.count() == 0
    rendered = comments.rendered_comments(t.longdescs, t.attachments, t.profiles)
    expected = rendered.groupBy("bug_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bug_when", "comment_id", "body"))), lambda s: s["body"]).alias("exp")
    )
    got = parsed.select("bug_id", F.transform("d.comments", lambda c: c["body"]).alias("got"))
    j = got.join(expected, "bug_id", "left").select(
        "bug_id", "got", F.coalesce("exp", F.array().cast("array<string>")).alias("exp")
    )
    assert j.filter(F.col("got") != F.col("exp")).count() == 0


def test_accepted_plus_rejected_is_every_selected_bug(spark, sf001):
    t = Tables(spark, sf001)
    plan = tm.plan_table_migration(tm.TrackerInput.from_tables(t))
    accepted = {r.bug_id for r in plan.documents.select("bug_id").collect()}
    rejected = {r.bug_id for r in plan.rejects.select("bug_id").collect()}
    selected = {r.bug_id for r in t.bugs.filter("bug_id >= 2").select("bug_id").collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == selected


def test_payload_files_give_documents_in_bug_order(spark, sf001):
    out = workspace.run_dir(spark, "test_payloads")
    docs = tm.run_table_migration(spark, tm.TrackerInput.from_tables(Tables(spark, sf001)), out)
    lines = []
    for path in sorted(glob.glob(os.path.join(out, "payloads", "part-*"))):
        with open(path, encoding="utf-8") as fh:
            lines += [json.loads(x) for x in fh.read().splitlines() if x]
    expected = [json.loads(r.document) for r in docs.orderBy("bug_id").collect()]
    assert lines == expected


def test_documents_are_written_without_gathering_their_comments(spark, sf001):
    """They equal the gathered documents, also where bugs repeat and where a size limit splits them."""
    inp = tm.TrackerInput.from_tables(Tables(spark, sf001))
    inp.bugs = inp.bugs.filter("bug_id < 200").unionByName(inp.bugs.filter("bug_id = 4"))
    lengths = tm.plan_outcomes(inp).filter("document IS NOT NULL").selectExpr("octet_length(document) AS n").orderBy("n")
    middle = lengths.collect()[40].n
    for options in (Options(), Options(max_document_bytes=middle), Options(max_document_bytes=middle - 1)):
        out = workspace.run_dir(spark, "test_written")
        bugs = [r.bug_id for r in tm.write_documents(inp, out, options).orderBy("bug_id").collect()]
        lines = []
        for path in sorted(glob.glob(os.path.join(out, "payloads", "part-*"))):
            with open(path, encoding="utf-8", newline="\n") as fh:
                lines += [line.rstrip("\n") for line in fh]
        want = tm.plan_table_migration(inp, options).documents.select("bug_id", "document").orderBy("bug_id").collect()
        assert (bugs, lines) == ([r.bug_id for r in want], [r.document for r in want])


def _many_comments(spark):
    """Made-up tables: bug 3 has 299 comments, bug 4 one, and the reporter of bug 5 is missing."""
    at = dt.datetime(2020, 1, 1)
    bug = {"component_id": 1, "reporter": 1, "creation_ts": at, "short_desc": "é"}
    tables = {
        "bugs": [{**bug, "bug_id": 2}, {**bug, "bug_id": 3}, {**bug, "bug_id": 4}, {**bug, "bug_id": 5, "reporter": 9}],
        "longdescs": [
            {"comment_id": i, "bug_id": 3 if i else 4, "who": 1, "bug_when": at, "thetext": f"é\n{i}" * 20} for i in range(300)
        ],
        "profiles": [{"userid": 1, "login_name": "a@e.invalid", "realname": "A"}],
        "components": [{"id": 1, "name": "c"}],
    }
    return tm.TrackerInput(*[spark.createDataFrame(tables.get(f.name, []), DECLARED[f.name]) for f in fields(tm.TrackerInput)])


def _check_run(spark, inp, bugs):
    """Documents have all comments in order, yet no row of a stored table holds a whole long one."""
    out = workspace.run_dir(spark, "test_many_comments")
    got = {r.bug_id: json.loads(r.document) for r in tm.run_table_migration(spark, inp, out).collect()}
    texts = {b: [c["body"].split("\n\n", 1)[1].strip() for c in d["comments"]] for b, d in got.items()}
    all_texts = {2: [], 3: [f"é\n{i}" * 20 for i in range(1, 300)], 4: ["é\n0" * 20]}
    assert texts == {b: all_texts[b] for b in bugs}
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == [(5, "reporter_not_found")]
    stored = [t for t in os.listdir(out) if glob.glob(os.path.join(out, t, "*.parquet"))]
    rows = [len(str(r)) for t in stored for r in spark.read.parquet(os.path.join(out, t)).collect()]
    assert rows and max(rows) < 2_000


def test_no_stored_row_holds_a_whole_document(spark, monkeypatch):
    monkeypatch.setattr(jsonlines, "LONG_LINE", 10_000, raising=False)
    _check_run(spark, _many_comments(spark), [2, 3, 4])


def test_a_resumed_run_stores_no_whole_document_either(spark):
    body = "(Original Bugzilla Bug ID: [4](https://tracker.example.invalid/show_bug.cgi?id=4))\n"
    issues = spark.createDataFrame([{"id": 1, "number": 1, "body": body, "page": 0, "pos": 0}], DECLARED["issues"])
    _check_run(spark, tm.restrict_to_unimported(_many_comments(spark), issues), [2, 3])


def test_comment_texts_are_read_once(spark):
    inp = _many_comments(spark)
    read = spark.sparkContext.accumulator(0)

    def text(value):
        read.add(1)
        return value

    inp.longdescs = inp.longdescs.withColumn("thetext", F.udf(text, "string").asNondeterministic()("thetext"))
    written = tm.write_documents(inp, workspace.run_dir(spark, "test_read_once"))
    assert sorted(r.bug_id for r in written.collect()) == [2, 3, 4]
    assert read.value == 300


def test_both_ends_of_documents_come_from_one_scan(spark, monkeypatch):
    """What is written reads the comments once, and the issues once for the join and once for their texts."""
    write, scans = jsonlines.write_pieces, []

    def counted(pieces, *more):
        scans.append(pieces._jdf.queryExecution().analyzed().collectLeaves().size())
        return write(pieces, *more)

    monkeypatch.setattr(jsonlines, "write_pieces", counted)
    tm.write_documents(_many_comments(spark), workspace.run_dir(spark, "test_scans"))
    assert scans == [3]


def test_missing_authors_and_long_texts_are_both_reported(spark):
    """Also for bugs that repeat and comments without any author id; missing authors' texts count as well."""
    inp = _many_comments(spark)
    rows = [(900, 2, 9, "a" * 5000), (901, 2, None, None), (902, 4, None, "b"), (903, None, 9, "c" * 5000)]
    added = spark.createDataFrame(rows, "comment_id bigint, bug_id bigint, who bigint, thetext string")
    inp.longdescs = inp.longdescs.unionByName(added, allowMissingColumns=True)
    inp.bugs = inp.bugs.unionByName(inp.bugs.filter("bug_id = 4"))
    out, options = workspace.run_dir(spark, "test_rejects"), Options(max_document_bytes=4000)
    assert tm.run_table_migration(spark, inp, out, options).count() == 0
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "rejects")).collect())
    author, large = "comment_author_not_found", "document_too_large"
    assert got == [(2, author), (2, large), (3, large), (4, author), (4, author), (5, "reporter_not_found")]
    assert got == sorted(tuple(r) for r in tm.plan_table_migration(inp, options).rejects.collect())


def test_attachment_files_hold_the_blob_bytes(spark, sf001):
    t = Tables(spark, sf001)
    out = workspace.run_dir(spark, "test_files")
    from bugferry.sinks import attachment_files

    m = attachment_files.write_attachment_files(
        spark, t.longdescs, t.attachments, t.attach_data, t.bugs, os.path.join(out, "f"), os.path.join(out, "m")
    )
    blobs = {r.id: bytes(r.thedata) for r in t.attach_data.collect()}
    rows = m.collect()
    assert rows
    for r in rows:
        with open(r.path, "rb") as fh:
            assert fh.read() == blobs[r.attach_id]
        assert r.bytes == len(blobs[r.attach_id])
    leftovers = [p for p in os.listdir(os.path.join(out, "f")) if p.endswith(".tmp")]
    assert leftovers == []


def test_long_stored_names_fit_the_file_system():
    from bugferry.sinks.attachment_files import physical_name

    for name in ("12_34_a.txt", "12_34_" + "é" * 300, "12_34_" + "a" * 249 + "..", "12_34_" + "a" * 248 + "...b"):
        pieces = physical_name(name).split("/")
        assert "".join(pieces) == name
        assert all(0 < len(p.encode()) <= 255 and p not in (".", "..") for p in pieces)
    assert physical_name("12_34_a.txt") == "12_34_a.txt"


def test_resume_skips_every_carried_bug(spark, sf001):
    t = Tables(spark, sf001)
    resumed = {r.bug_id for r in jobs.resume_table_migration(spark, sf001).collect()}
    carried = {r.source_id for r in jobs.extract_source_ids(spark, sf001).collect() if r.source_id}
    assert not {str(b) for b in resumed} & carried
    full = {r.bug_id for r in tm.plan_table_migration(tm.TrackerInput.from_tables(t)).documents.collect()}
    assert resumed == {b for b in full if str(b) not in carried}
