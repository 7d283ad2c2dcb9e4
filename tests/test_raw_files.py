"""Jobs that start from raw files, on small files written by the tests."""

import json
import os
import tempfile

from bugferry.plans import raw_files
from bugferry.sources.schemas import COMPONENTS


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_commit_messages_name_the_new_issues(spark):
    logs, pages = scratch(), scratch()
    # Invented messages; bug 12 became issues 40 and 30, and bug 30 became issue 7.
    messages = {
        "a" * 40: "Fix #12, #012, #120 and #30\r\n\r\nbug 12 ##12x\n\n",
        "b" * 40: "",
        "c" * 40: "Ünïcode #30#12 #99999999999999999999999",
    }
    records = [f"{sha}\x1fann\x1f2015-02-06T23:07:50+00:00\x1f{text}\n" for sha, text in messages.items()]
    write(logs, "main.log", "\0".join(records))
    write(logs, "other.log", records[0] + "\0")
    bodies = {40: "\n# Bugzilla Bug ID: 12\n", 30: "\n# Bugzilla Bug ID: 12", 7: "\n# Bugzilla Bug ID: 30", 8: None}
    write(pages, "issues-page-0.json", json.dumps([{"id": n, "number": n, "body": b} for n, b in bodies.items()]))
    got = {r.sha[0]: (r.message, r.replaced) for r in raw_files.rewrite_commit_references(spark, logs, pages, scratch()).collect()}
    assert got == {
        "a": ("Fix #30, #012, #120 and #7\r\n\r\nbug 12 ##30x\n\n", 3),
        "b": ("", 0),
        "c": ("Ünïcode #7#30 #99999999999999999999999", 2),
    }


def test_export_files_are_numbered_over_all_files(spark):
    folder, out = scratch(), scratch()
    # Invented exports: white space and line ends in titles, an undeclared tag, an ignored one.
    write(folder, "b.xml", "<bugzilla><bug><bug_id>3</bug_id><short_desc>last</short_desc></bug></bugzilla>")
    write(
        folder,
        "a.xml",
        "<bugzilla><bug><bug_id>x</bug_id><short_desc>  &#13;&#10; a &lt;b&gt; &amp;amp; </short_desc><new_tag>v</new_tag>"
        "<token>t</token></bug><bug><bug_id> 2</bug_id><short_desc>   </short_desc><keywords></keywords></bug></bugzilla>",
    )
    components = spark.createDataFrame([], COMPONENTS)
    got = raw_files.migrate_export_files(spark, folder, components, out).orderBy("number").collect()
    assert [(r.number, r.source_id, r.title, r.leftovers) for r in got] == [
        (1, "x", "  \r\n a <b> &amp; ", ["new_tag"]),
        (2, " 2", "   ", []),
        (3, "3", "last", []),
    ]
    assert got[0].body is None and got[1].body.startswith("\n# Bugzilla Bug ID: 2\n")
    report = spark.read.parquet(os.path.join(out, "leftovers")).collect()
    assert [(r.field, r.value) for r in report] == [("new_tag", "v")]


def test_board_backfill_from_saved_responses(spark):
    """An invented board: overlapping pages, a refused response, and two projects of one name."""
    pages, out = scratch(), scratch()
    files = {
        "projects/page-0.json": [{"id": 8, "name": "Cleanup"}, {"id": 3, "name": "Cleanup"}],
        "projects/page-1.json": {"message": "slow down"},
        "columns/project-8/page-0.json": [{"id": 70, "name": "Done"}, {"id": 90, "name": "To do"}, {"id": 60, "name": "To do"}],
        "columns/project-3/page-0.json": [{"id": 50, "name": "To do"}],
        "cards/column-70/page-0.json": [{"id": 1, "content_url": "https://x/issues/1"}, {"id": 2, "note": "n"}],
        "cards/column-70/page-1.json": [{"id": 1, "content_url": "https://x/issues/1"}],
        "cards/column-50/page-0.json": [{"id": 3, "content_url": "https://x/issues/2"}],
        "issues/page-0.json": [{"id": 10 + n, "number": n, "state": s, "fetched_at": f"2015-01-0{n}T00:00:00Z"} for n, s in enumerate(["open"] * 3 + ["closed"], 1)],
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(pages, name)), exist_ok=True)
        write(pages, name, json.dumps(content))
    got = raw_files.backfill_saved_board(spark, pages, out)
    assert {tuple(r) for r in got.collect()} == {(11, 1, True, None), (12, 2, False, 90), (13, 3, False, 90)}
    assert [r.message for r in spark.read.parquet(os.path.join(out, "refused")).collect()] == ["slow down"]
    assert sorted(r.path for r in spark.read.parquet(os.path.join(out, "outbox")).collect()) == ["/projects/columns/90/cards"] * 2
    log = spark.read.parquet(os.path.join(out, "audit_log")).collect()
    assert sorted((r.kind, r.issue_number) for r in log) == [("card_request", 2), ("card_request", 3), ("issue_seen", 1), ("issue_seen", 2), ("issue_seen", 3)]
