"""Rare inputs that must not lose or change rows. All rows and files here are made up."""

import datetime as dt
import os
import re
from urllib.parse import unquote

from pyspark.sql import functions as F

from bugferry import workspace
from bugferry.functions import text, time
from bugferry.operators import graph, xml_export
from bugferry.options import DEFAULT
from bugferry.plans import table_migration as tm
from bugferry.plans import xml_migration as xm
from bugferry.sinks import attachment_files, issue_store
from bugferry.sources import scans
from bugferry.sources.tables import Tables
from bugferry.streaming import jobs as streams


def test_digits_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12 ",), ("0" * 25 + "7",), ("9" * 19,)], "t string")
    got = df.select(text.digits_to_long(F.col("t")).alias("a"), text.whole_number(F.col("t")).alias("b")).collect()
    assert [tuple(r) for r in got] == [(12, 12), (None, None), (None, None), (None, 7), (None, None)]


def test_clock_times_do_not_depend_on_the_session(spark):
    clock = dt.datetime(2021, 3, 14, 2, 30)
    df = spark.createDataFrame([(clock,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(time.as_text(F.col("t")), time.iso_with_zone(F.col("t"), "Europe/Berlin")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(got) == ("2021-03-14 02:30:00", "2021-03-14T02:30:00+01:00")


def test_every_attachment_link_with_a_stored_blob_has_its_file(spark, sf001):
    t = Tables(spark, sf001)
    out = workspace.run_dir(spark, "test_links")
    docs = tm.run_table_migration(spark, tm.TrackerInput.from_tables(t), out)
    links = set()
    for r in docs.collect():
        links |= {unquote(x) for x in re.findall(re.escape(DEFAULT.files_url) + r"([^)\\]*)\)\\nFile description", r.document)}
    manifest = spark.read.parquet(os.path.join(out, "attachment_manifest"))
    files = {r.stored_name: r for r in manifest.collect()}
    single = {r.id for r in t.attach_data.groupBy("id").count().filter("count = 1").collect()}
    of_comment = {r.comment_id: int(r.extra_data.strip()) for r in t.longdescs.filter("type = 5 AND extra_data RLIKE '^ *[0-9]+ *$'").collect()}
    expected = {name for name in links if of_comment[int(name.split("_")[1])] in single}
    assert len(expected) > 100 and expected <= set(files)
    blobs = {r.id: bytes(r.thedata) for r in t.attach_data.filter(F.col("id").isin([files[n].attach_id for n in expected])).collect()}
    for name in expected:
        with open(files[name].path.removeprefix("file://"), "rb") as fh:
            assert fh.read() == blobs[files[name].attach_id]


def test_attachment_folders_may_be_uris():
    assert attachment_files.file_uri("file:/a/b") == "file:///a/b"
    assert attachment_files.file_uri("store://a/b") == "store://a/b"
    assert attachment_files.file_uri("a") == os.path.abspath("a")


def test_comment_stream_keeps_the_good_version(spark, sf001):
    t = Tables(spark, sf001)
    run = workspace.run_dir(spark, "test_stream_versions")
    known = t.profiles.first().userid
    row = t.longdescs.filter("bug_id > 2 AND isprivate = 0 AND type = 0").first().asDict()
    versions = [
        {**row, "comment_id": 1, "isprivate": 1, "who": known},
        {**row, "comment_id": 1, "who": known},
        {**row, "comment_id": 2, "who": -5},
        {**row, "comment_id": 2, "who": known},
    ]
    for v in versions:
        spark.createDataFrame([tuple(v.values())], t.longdescs.schema).coalesce(1).write.mode("append").parquet(os.path.join(run, "in"))
    paths = [os.path.join(run, p) for p in ("out", "rejects", "progress")]
    got = streams.stream_comment_migration(spark, os.path.join(run, "in"), t.attachments, t.profiles, *paths, files_per_trigger=1)
    assert sorted(r.comment_id for r in got.collect()) == [1, 2]


def _snapshot(spark, places):
    body = "\n# Bugzilla Bug ID: {}\n"
    day = dt.datetime(2020, 1, 1)
    rows = [(100 + n, n, "t", body.format(sid), "open", day, day, 0, n) for sid, n in places]
    schema = "id bigint, number bigint, title string, body string, state string, created_at timestamp, fetched_at timestamp, page int, pos int"
    return spark.createDataFrame(rows, schema)


def _records(spark, numbered):
    rows = [(n, sid, f"\n# Bugzilla Bug ID: {sid}\n", "postpone") for sid, n in numbered]
    return spark.createDataFrame(rows, "number bigint, source_id string, body string, action string")


def test_every_shifted_number_is_reported(spark):
    records = _records(spark, [(str(10 + i), i) for i in range(1, 6)])
    got = xm.check_assigned_numbers(records, _snapshot(spark, [(str(10 + i), i + 1) for i in range(1, 6)]))
    assert sorted((r.predicted_number, r.assigned_number) for r in got.collect()) == [(i, i + 1) for i in range(1, 6)]


def test_repeated_ids_may_take_any_of_their_numbers(spark):
    records = _records(spark, [("7", 1), ("7", 4), ("8", 2)])
    assert xm.check_assigned_numbers(records, _snapshot(spark, [("7", 4), ("7", 1), ("8", 2)])).count() == 0
    got = xm.check_assigned_numbers(records, _snapshot(spark, [("7", 1), ("7", 5), ("8", 2)])).collect()
    assert [(r.predicted_number, r.assigned_number) for r in got] == [(4, 5)]


def test_label_assignee_and_note_plans(spark):
    records = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"])], "number bigint, labels array<string>")
    labels = xm.reconcile_labels(records, spark.createDataFrame([("a", None), ("B", None)], "name string, color string"))
    assert {tuple(r) for r in labels.collect()} == {("a", 1, True), ("b", 2, False)}
    people = spark.createDataFrame([(("x@e.invalid", "X"),), (("y@e.invalid", "Y"),), (None,)], "assigned_to struct<_VALUE: string, _name: string>")
    logins = spark.createDataFrame([("x@e.invalid", "x"), ("y@e.invalid", "y")], "address string, login string")
    unknown = xm.unknown_assignees(people, logins, spark.createDataFrame([("x",)], "login string"))
    assert [tuple(r) for r in unknown.collect()] == [("y", 1)]
    answers = [(1, 202, "imported"), (2, 202, "failed"), (3, 202, None), (4, 422, "imported"), (5, None, None), (6, 202, "pending")]
    results = spark.createDataFrame(answers, "bug_id bigint, http_status int, status string")
    got = {r.bug_id: r.outcome for r in xm.classify_import_results(results).collect()}
    assert got == {1: "accepted", 2: "failed", 3: "pending", 4: "rejected", 5: "rejected", 6: "pending"}


def test_repeat_after_compaction_changes_nothing(spark):
    day = _snapshot(spark, [("1", 1), ("2", 2)])
    run = workspace.run_dir(spark, "test_compaction")
    first, kept = os.path.join(run, "a"), os.path.join(run, "b")
    issue_store.merge_batch(day, first, "x")
    issue_store.merge_batch(day.filter("number = 1"), first, "y")
    issue_store.compact(spark, first, kept)
    assert spark.read.parquet(kept).count() == 2
    issue_store.merge_batch(day, kept, "x")
    assert {r.number: r.pages for r in issue_store.read_store(spark, kept).collect()} == {1: 2, 2: 1}


def test_long_and_padded_ids_in_the_closure(spark, sf001):
    rows = [("0" * 25 + "1", ["2"]), ("2", [" 3 "]), ("3", ["1", "x"])]
    xml = spark.createDataFrame(rows, "bug_id string, dependson array<string>")
    got = {tuple(r) for r in graph.dependency_closure(xml).collect()}
    assert got == {(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 2), (2, 1, 2), (3, 2, 2), (1, 1, 3), (2, 2, 3), (3, 3, 3)}


def test_exports_keep_undeclared_tags_and_document_order(spark, tmp_path):
    for i in range(12):
        bugs = "".join(
            f"<bug><bug_id>{i * 10 + k}</bug_id><whiteboard>note {k}</whiteboard><long_desc><thetext>t</thetext><mood>m</mood></long_desc></bug>"
            for k in range(i % 3 + 1)
        )
        (tmp_path / f"export{i}.xml").write_text(f"<bugzilla>{bugs}</bugzilla>")
    df = scans.read_xml_export(spark, str(tmp_path))
    for r in df.collect():
        assert r.record_pos == int(r.bug_id) % 10 and r.whiteboard == f"note {r.record_pos}"
    kept = xml_export.drop_ignored_fields(df)
    assert "whiteboard" in kept.columns and "mood" in kept.schema["long_desc"].dataType.elementType.fieldNames()
    report = " ".join(str(tuple(r)) for r in xml_export.unconverted_fields_report(df).collect())
    assert "whiteboard" in report and "mood" in report


def test_old_bugs_lead_to_the_next_issue_in_their_chain(spark):
    bugs = spark.createDataFrame([(i,) for i in range(1, 9)], "bug_id bigint")
    links = spark.createDataFrame([(2, 1), (3, 2), (99, 3), (1, 99), (6, 5), (5, 6), (8, 7)], "dupe_of bigint, dupe bigint")
    issues = _snapshot(spark, [("3", 30), ("3", 31), ("4", 40)])
    got = {r.bug_id: (r.issue_number, r.hops) for r in graph.redirect_old_bugs(bugs, links, issues).collect()}
    nowhere = (None, None)
    assert got == {1: (30, 2), 2: (30, 1), 3: (30, 0), 4: (40, 0), 5: nowhere, 6: nowhere, 7: nowhere, 8: nowhere}
