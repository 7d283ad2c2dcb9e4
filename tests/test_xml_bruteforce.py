"""XML rendering and audits against a plain-Python rendering of the same Parquet rows."""

import os
import re

import pyarrow.parquet as pq
import pytest

from bugferry import jobs
from tests.compare import rows_of_spark

WS = "[ \t\n\r\f\v]"


def rewrite(s):
    return re.sub(f"([bB][uU][gG]){WS}+([0-9]+)", r"\1 #\2", s)


def person(p, use_name=True):
    if p is None or p.get("_VALUE") is None:
        return None
    name = p.get("_name")
    if use_name and name and "@" not in name:
        return f"{name} &lt;<{p['_VALUE']}>&gt;"
    return p["_VALUE"]


def nz(x):
    return "" if x is None else x


def comment_bodies(rec):
    out = []
    atts = rec["attachment"] or []
    for pos, c in enumerate(rec["long_desc"] or []):
        if c["_isprivate"] == "1":
            continue
        body = (
            "## Bugzilla Comment ID: " + rewrite(nz(c["commentid"])) + "\nDate: " + rewrite(nz(c["bug_when"]))
            + "\nFrom: " + rewrite(nz(person(c["who"]))) + "\n\n" + rewrite(nz(c["thetext"])) + "\n\n"
        )
        match = [a for a in atts if c["attachid"] is not None and a["attachid"] == c["attachid"] and a["_isprivate"] != "1"]
        if match:
            a = match[0]
            summary = ("> Attached file: " + nz(a["filename"]) + " (" + nz(a["type"]) + ", " + nz(a["size"])
                       + " bytes)\n> Description:   " + nz(a["desc"]))
            body += rewrite(summary) + "\n\n"
        out.append((pos, body))
    return out


def hash_list(ids):
    return ", ".join("#" + i for i in ids if i is not None) if ids else None


def xml_body(rec):
    bid = (rec["bug_id"] or "").strip(" \t\n\r\f\v")
    if not re.fullmatch("[0-9]+", bid):
        return None
    bid = bid.lstrip("0") or "0"
    lines = "\n# Bugzilla Bug ID: " + bid + "\nDate: " + nz(rec["creation_ts"]) + "\nFrom: " + nz(person(rec["reporter"]))
    lines += "\nTo:   " + nz(person(rec["assigned_to"])) + "\nVersion: " + nz(rec["version"]) + "\n"
    if rec["cc"]:
        lines += "CC:   " + ", ".join(x for x in (person({"_VALUE": c}, False) for c in rec["cc"]) if x is not None) + "\n"
    lines += "\n"
    for label, value in (("Duplicates:   ", hash_list(rec["dup_id"])), ("Depends on:   ", hash_list(rec["dependson"])),
                         ("Blocker for:  ", hash_list(rec["blocked"])),
                         ("See also:     ", ", ".join(x for x in rec["see_also"] if x is not None) if rec["see_also"] else None)):
        if value is not None:
            lines += label + value + "\n"
    lines += "Last updated: " + nz(rec["delta_ts"]) + "\n\n\n"
    return lines + "\n".join(b for _, b in comment_bodies(rec))


def records(base):
    return pq.read_table(os.path.join(base, "xml_bugs.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xml_comments_and_bodies(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    recs = records(base)
    want_c = sorted((r["export_file"], r["record_pos"], pos, b) for r in recs for pos, b in comment_bodies(r))
    got_c = sorted(rows_of_spark(jobs.render_xml_comments(spark, base)))
    assert got_c == want_c
    want_b = sorted((r["export_file"], r["record_pos"], xml_body(r)) for r in recs if xml_body(r) is not None)
    got_b = sorted(rows_of_spark(jobs.render_xml_bodies(spark, base)))
    assert got_b == want_b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for r in records(base):
        ccs = None if r["cc"] is None else tuple(person({"_VALUE": c}, False) for c in r["cc"])
        authors = None if r["long_desc"] is None else tuple(person(c["who"]) for c in r["long_desc"])
        want.append((r["export_file"], r["record_pos"], person(r["reporter"]), person(r["assigned_to"]), ccs, authors, ()))
    got = rows_of_spark(jobs.map_identities(spark, base))
    assert sorted(got, key=repr) == sorted(want, key=repr)


CONVERTED = {"bug_id", "short_desc", "creation_ts", "delta_ts", "version", "reporter", "assigned_to", "component",
             "bug_status", "priority", "bug_severity", "resolution", "cc", "dup_id", "dependson", "blocked",
             "see_also", "long_desc", "attachment"}
IGNORED = {"op_sys", "product", "rep_platform", "target_milestone", "classification", "everconfirmed"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unconverted_fields(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = []
    for r in records(base):
        key = (r["export_file"], r["record_pos"])
        for k, v in r.items():
            if k in CONVERTED or k in IGNORED or k in ("export_file", "record_pos"):
                continue
            if v not in (None, ""):
                want.append((*key, k, None, len(v), v))
        for pos, c in enumerate(r["long_desc"] or []):
            for k, v in c.items():
                if k not in {"commentid", "attachid", "who", "bug_when", "thetext", "_isprivate"} and v not in (None, ""):
                    want.append((*key, "long_desc." + k, pos, len(v), v))
        for pos, a in enumerate(r["attachment"] or []):
            for k, v in a.items():
                if k not in {"attachid", "desc", "filename", "type", "size", "_isprivate", "isobsolete", "ispatch", "date"} and v not in (None, ""):
                    want.append((*key, "attachment." + k, pos, len(v), v))
    got = rows_of_spark(jobs.unconverted_fields_report(spark, base))
    assert sorted(got, key=repr) == sorted(want, key=repr)
