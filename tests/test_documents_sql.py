"""Import documents, parsed from their JSON text, equal the reference SQL's payloads: the same
bugs, exactly the issue and comment fields, the same values and comment order."""

import json
import os

import pytest

from bugferry import jobs
from bugferry.operators.snapshot import SOURCE_IDS_CTE
from bugferry.plans.table_migration import BUILD_IMPORT_PAYLOADS_SQL
from tests.compare import duck

ISSUE_FIELDS = ["title", "body", "created_at", "closed", "labels"]

RESUME_SQL = f"""
WITH {SOURCE_IDS_CTE}
SELECT * FROM ({BUILD_IMPORT_PAYLOADS_SQL})
WHERE CAST(bug_id AS VARCHAR) NOT IN (SELECT source_id FROM src WHERE source_id IS NOT NULL)"""


def parsed(df) -> dict:
    out = {}
    for r in df.collect():
        d = json.loads(r.document)
        assert list(d) == ["issue", "comments"]
        assert list(d["issue"]) == ISSUE_FIELDS
        assert all(list(c) == ["body"] for c in d["comments"])
        issue = tuple(d["issue"][k] if k != "labels" else tuple(d["issue"][k]) for k in ISSUE_FIELDS)
        out[r.bug_id] = (issue, tuple(c["body"] for c in d["comments"]))
    return out


def expected(con, sql: str) -> dict:
    out = {}
    for bug_id, issue, comments in con.execute(sql).fetchall():
        vals = tuple(issue[k] if k != "labels" else tuple(issue[k]) for k in ISSUE_FIELDS)
        out[bug_id] = (vals, tuple(c["body"] for c in comments))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [("migrate_tables", BUILD_IMPORT_PAYLOADS_SQL), ("resume_table_migration", RESUME_SQL)])
def test_documents_match_reference_sql(spark, folder, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = parsed(getattr(jobs, job)(spark, base))
    want = expected(duck(base), sql)
    assert set(got) == set(want)
    bad = [b for b in got if got[b] != want[b]]
    assert not bad, f"{job}: {len(bad)} documents differ, e.g. bug {bad[0]}"
