"""Jobs that follow a first import, on made-up records with expected results."""

import datetime
import glob
import os
import re
import tempfile
from types import SimpleNamespace

from bugferry import jobs
from bugferry.sources.schemas import DEST_LABELS, ISSUES, XML_BUGS
from bugferry.sources.tables import Tables


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def made_up_tables(spark, sf001, records, issues):
    """Tables with a few invented XML records (bug_id, status, comment, depends on) and issues
    (number, body)."""
    when = datetime.datetime(2024, 1, 1)
    rows = []
    for pos, (bug_id, status, comment, dependson) in enumerate(records):
        row = dict.fromkeys(XML_BUGS.fieldNames())
        row |= {"bug_id": bug_id, "bug_status": status, "short_desc": f"t{pos}", "dependson": dependson,
                "priority": "P5", "export_file": "a.xml", "record_pos": pos,
                "long_desc": [{"commentid": "1", "thetext": comment}]}
        rows.append(row)
    saved = [(900 + i, n, "t", body, "open", when, when, 0, i) for i, (n, body) in enumerate(issues)]
    return SimpleNamespace(
        xml_bugs=spark.createDataFrame(rows, XML_BUGS),
        issues=spark.createDataFrame(saved, ISSUES),
        components=Tables(spark, sf001).components,
        dest_labels=spark.createDataFrame([], DEST_LABELS),
    )


def test_relinking_changes_only_numbers(spark, sf001):
    new = {(r.export_file, r.record_pos): r for r in jobs.relink_migrated_references(spark, sf001).collect()}
    old = {(r.export_file, r.record_pos): r.body for r in jobs.render_xml_bodies(spark, sf001).collect()}
    assert new.keys() == old.keys() and sum(r.relinked for r in new.values()) > 0
    for key, row in new.items():
        assert re.sub("#[0-9]+", "#", row.body) == re.sub("#[0-9]+", "#", old[key])
        if not row.relinked:
            assert row.body == old[key]
