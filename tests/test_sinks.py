"""Written outputs: the audit log keeps other runs and a retried run replaces its own rows;
the outbox is partitioned by kind."""

import os

from bugferry import workspace
from bugferry.plans import board_run
from bugferry.sources.tables import Tables


def test_audit_log_runs_are_kept_and_retries_do_not_double(spark, sf001):
    t = Tables(spark, sf001)
    log = os.path.join(workspace.run_dir(spark, "test_audit"), "log")
    board_run.append_audit_log(spark, t.issues, t.board_columns, t.cards, log, "run-a")
    first = board_run.read_audit_log(spark, log, "run-a").count()
    board_run.append_audit_log(spark, t.issues, t.board_columns, t.cards, log, "run-b")
    board_run.append_audit_log(spark, t.issues, t.board_columns, t.cards, log, "run-b")
    assert board_run.read_audit_log(spark, log, "run-a").count() == first
    assert board_run.read_audit_log(spark, log, "run-b").count() == first
    kinds = {r.kind for r in board_run.read_audit_log(spark, log).select("kind").distinct().collect()}
    assert kinds == {"issue_seen", "card_request"}


def test_backfill_run_writes_its_outputs(spark, sf001):
    t = Tables(spark, sf001)
    out = workspace.run_dir(spark, "test_backfill")
    planned = board_run.run_backfill(spark, t, out, run_id="r1")
    assert planned.count() > 0
    assert os.path.isdir(os.path.join(out, "outbox", "kind=card"))
    assert os.path.isdir(os.path.join(out, "audit_log", "run_id=r1"))
    summary = {r.metric: r.value for r in spark.read.parquet(os.path.join(out, "summary")).collect()}
    assert summary["cards_planned"] == planned.count()
