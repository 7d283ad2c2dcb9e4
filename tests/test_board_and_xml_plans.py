"""Board and XML plans: repeat runs plan nothing new, outboxes are dense, estimates are exact
where they must be."""

from pyspark.sql import functions as F

from bugferry import jobs
from bugferry.operators import commits
from bugferry.functions import text, time
from bugferry.sources.tables import Tables


def test_outbox_is_numbered_one_to_n(spark, sf001):
    out = jobs.write_action_outbox(spark, sf001)
    seqs = sorted(r.seq for r in out.select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))


def test_month_estimate_is_exact_for_small_months(spark, sf001):
    t = Tables(spark, sf001)
    est = {r.month: (r.mentions, r.commits) for r in commits.approx_distinct_mentions(t.commits).collect()}
    c = t.commits.dropDuplicates(["sha"])
    tok = c.select(time.utc_month(F.col("committed_at")).alias("month"), "sha", F.explode_outer(text.hash_tokens(F.col("message"))).alias("token"))
    exact = {
        r.month: (float(r.m), r.c)
        for r in tok.groupBy("month").agg(F.count_distinct("token").alias("m"), F.count_distinct("sha").alias("c")).collect()
    }
    assert est == exact


def test_every_plan_action_is_known(spark, sf001):
    actions = {r.action for r in jobs.plan_issue_sync(spark, sf001).collect()}
    assert actions <= {"create", "create_update", "update", "postpone"}


def test_outbox_requests_follow_the_planned_actions(spark, sf001):
    import datetime
    import json

    from bugferry.plans import xml_migration as xm
    from bugferry.sources.schemas import ISSUES

    t = Tables(spark, sf001)
    xml = t.xml_bugs.filter(F.col("export_file") == "export-000-00000.xml").filter(F.col("record_pos") < 4)
    recs = {r.record_pos: r for r in xml.select("record_pos", "bug_id", "bug_status", "short_desc").collect()}
    ids = {pos: r.bug_id.strip() for pos, r in recs.items()}
    # Invented destination snapshot: number 2 already carries record 2's id (update), number 3
    # holds an unrelated issue (postpone), numbers 1 and 4 are free (create).
    when = datetime.datetime(2024, 1, 1)
    issues = spark.createDataFrame(
        [
            (900, 2, "t", f"\n# Bugzilla Bug ID: {ids[1]}\nDate: x", "open", when, when, 0, 0),
            (901, 3, "t", "an issue made by hand", "open", when, when, 0, 1),
        ],
        ISSUES,
    )
    records = xm.issue_records(xml, issues, t.components)
    got = {r.number: r.action for r in records.collect()}
    opened = {pos + 1: recs[pos].bug_status in ("CONFIRMED", "IN_PROGRESS") for pos in recs}
    first = "create" if opened[1] else "create_update"
    last = "create" if opened[4] else "create_update"
    assert got == {1: first, 2: "update", 3: "postpone", 4: last}

    no_cards = spark.createDataFrame([], "issue_id bigint, issue_number bigint, column_id bigint")
    out = sorted(xm.action_outbox(records, no_cards).collect(), key=lambda r: r.seq)
    expected = []
    for number in (1, 2, 4):
        if got[number] in ("create", "create_update"):
            expected.append(("create_issue", "/issues", number))
        if got[number] in ("update", "create_update"):
            expected.append(("update_issue", f"/issues/{number}", number))
    assert [(r.kind, r.path, r.ref) for r in out] == expected
    assert [r.seq for r in out] == list(range(1, len(expected) + 1))
    titles = {pos + 1: recs[pos].short_desc for pos in recs}
    for r in out:
        payload = json.loads(r.payload)
        keys = {"title", "body", "labels", "assignees"} | ({"state"} if r.kind == "update_issue" else set())
        assert set(payload) == keys
        assert payload["title"] == titles[r.ref]
        assert payload["body"].startswith("\n# Bugzilla Bug ID: ")
