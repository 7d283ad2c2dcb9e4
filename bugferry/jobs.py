"""Named jobs: each takes a session and the folder holding the input tables, and returns the
job's result as a DataFrame. Jobs that write (documents, files, outboxes, logs, streams)
write under a new folder in the shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bugferry import workspace
from bugferry.operators import audit, boards, bugs, commits, comments, graph, render, snapshot
from bugferry.operators import xml_export as xe
from bugferry.options import DEFAULT
from bugferry.plans import after_import, board_run, repairs, xml_run
from bugferry.plans import table_migration as tm
from bugferry.plans import xml_migration as xm
from bugferry.sinks import attachment_files
from bugferry.sources import scans
from bugferry.sources.tables import Tables, table_path
from bugferry.streaming import jobs as streams


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# ---- bugs and people -------------------------------------------------------------------


def select_bugs(spark: SparkSession, base: str) -> DataFrame:
    return bugs.select_bugs(_t(spark, base).bugs).select("bug_id", "short_desc", "bug_status")


def derive_state(spark: SparkSession, base: str) -> DataFrame:
    return bugs.derive_state(_t(spark, base).bugs)


def format_people(spark: SparkSession, base: str) -> DataFrame:
    return bugs.format_people(_t(spark, base).profiles)


def resolve_people(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return bugs.resolve_people(t.bugs, t.profiles)


def resolve_components(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return bugs.resolve_components(t.bugs, t.components)


def flag_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return bugs.flag_duplicates(t.bugs, t.duplicates)


def group_duplicates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return bugs.group_duplicates(t.bugs, t.duplicates)


def derive_labels(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return bugs.derive_labels(t.bugs, t.components, t.duplicates)


def format_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return bugs.format_timestamps(_t(spark, base).bugs)


def order_for_import(spark: SparkSession, base: str) -> DataFrame:
    return bugs.order_for_import(_t(spark, base).bugs)


def render_issue_bodies(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return render.render_issue_bodies(t.bugs, t.profiles, t.duplicates)


# ---- comments and attachments ------------------------------------------------------------


def attachment_comments(spark: SparkSession, base: str) -> DataFrame:
    return comments.attachment_comments(_t(spark, base).longdescs)


def join_comment_attachments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return comments.join_comment_attachments(t.longdescs, t.attachments)


def attachment_manifest(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return comments.attachment_manifest(t.longdescs, t.attachments)


def render_comments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return comments.render_comments(t.longdescs, t.attachments, t.profiles)


def nest_comments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return comments.nest_comments(t.bugs, t.longdescs)


def attachment_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return audit.attachment_integrity_report(t.longdescs, t.attachments, t.attach_data)


def dangling_references_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return audit.dangling_references_report(t.bugs, t.longdescs, t.profiles, t.components)


# ---- table migration -------------------------------------------------------------------


def build_import_payloads(spark: SparkSession, base: str) -> DataFrame:
    return tm.build_import_payloads(tm.TrackerInput.from_tables(_t(spark, base)))


def migrate_tables(spark: SparkSession, base: str) -> DataFrame:
    out = workspace.run_dir(spark, "migrate_tables")
    return tm.run_table_migration(spark, tm.TrackerInput.from_tables(_t(spark, base)), out)


def resume_table_migration(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    inp = tm.restrict_to_unimported(tm.TrackerInput.from_tables(t), t.issues)
    out = workspace.run_dir(spark, "resume_table_migration")
    return tm.run_table_migration(spark, inp, out)


def write_import_payloads(spark: SparkSession, base: str) -> DataFrame:
    out = workspace.run_dir(spark, "write_import_payloads")
    inp = tm.TrackerInput.from_tables(_t(spark, base))
    return tm.with_seq(tm.write_documents(inp, out))


def write_attachment_files(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = workspace.run_dir(spark, "write_attachment_files")
    m = attachment_files.write_attachment_files(
        spark,
        t.longdescs,
        t.attachments,
        t.attach_data,
        t.bugs,
        os.path.join(out, "files"),
        os.path.join(out, "manifest"),
        DEFAULT,
    )
    return m.select("comment_id", "bug_id", "attach_id", "stored_name", "bytes")


# ---- destination snapshot ----------------------------------------------------------------


def scan_issue_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.scan_issue_snapshot(_t(spark, base).issues)


def extract_source_ids(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.extract_source_ids(_t(spark, base).issues)


def page_slice(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.page_slice(_t(spark, base).issues)


# ---- scans -----------------------------------------------------------------------------


def _with_quarantine(spark: SparkSession, job: str, pair) -> DataFrame:
    """Write a scan's quarantine under a new run folder and return its rows."""
    good, bad = pair
    bad.write.mode("errorifexists").parquet(os.path.join(workspace.run_dir(spark, job), "quarantine"))
    return good


def scan_bugs(spark: SparkSession, base: str) -> DataFrame:
    return _with_quarantine(spark, "scan_bugs", scans.scan_bugs(_t(spark, base).bugs))


def scan_comments(spark: SparkSession, base: str) -> DataFrame:
    return _with_quarantine(spark, "scan_comments", scans.scan_comments(_t(spark, base).longdescs))


def scan_attachments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return scans.scan_attachments(t.attachments, t.attach_data)


def scan_dimensions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return _with_quarantine(
        spark, "scan_dimensions", scans.scan_dimensions(t.profiles, t.components, t.duplicates)
    )


def scan_xml_export(spark: SparkSession, base: str) -> DataFrame:
    return _with_quarantine(spark, "scan_xml_export", scans.scan_xml_export(_t(spark, base).xml_bugs))


def scan_board_snapshot(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return scans.scan_board_snapshot(t.board_columns, t.cards)


def scan_commits(spark: SparkSession, base: str) -> DataFrame:
    return scans.scan_commits(_t(spark, base).commits)


# ---- boards and commits ------------------------------------------------------------------


def resolve_board_column(spark: SparkSession, base: str) -> DataFrame:
    return boards.resolve_board_column(_t(spark, base).board_columns)


def card_issue_refs(spark: SparkSession, base: str) -> DataFrame:
    return boards.card_issue_refs(_t(spark, base).cards)


def card_index(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return boards.card_index(t.board_columns, t.cards)


def issues_missing_cards(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return boards.issues_missing_cards(t.issues, t.board_columns, t.cards)


def join_cards_to_issues(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return boards.join_cards_to_issues(t.cards, t.board_columns, t.issues)


def match_commit_mentions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return commits.match_commit_mentions(t.issues, t.commits)


def find_fix_commits(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return commits.find_fix_commits(t.issues, t.board_columns, t.cards, t.commits)


def fixed_but_open_issues(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return commits.fixed_but_open_issues(t.issues, t.commits)


def approx_distinct_mentions(spark: SparkSession, base: str) -> DataFrame:
    return commits.approx_distinct_mentions(_t(spark, base).commits)


# ---- XML export --------------------------------------------------------------------------


def drop_ignored_fields(spark: SparkSession, base: str) -> DataFrame:
    return xe.drop_ignored_fields(_t(spark, base).xml_bugs)


def validate_required_fields(spark: SparkSession, base: str) -> DataFrame:
    rejects = xe.validate_required_fields(_t(spark, base).xml_bugs)
    path = os.path.join(workspace.run_dir(spark, "validate_required_fields"), "rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def match_xml_attachments(spark: SparkSession, base: str) -> DataFrame:
    return xe.match_xml_attachments(_t(spark, base).xml_bugs)


def map_values(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xe.map_values(t.xml_bugs, t.components)


def map_labels(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xe.map_labels(t.xml_bugs, t.components)


def unmapped_values_report(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xe.unmapped_values_report(t.xml_bugs, t.components)


def unconverted_fields_report(spark: SparkSession, base: str) -> DataFrame:
    return xe.unconverted_fields_report(_t(spark, base).xml_bugs)


def map_identities(spark: SparkSession, base: str) -> DataFrame:
    return xe.map_identities(_t(spark, base).xml_bugs)


def render_relations(spark: SparkSession, base: str) -> DataFrame:
    return xe.render_relations(_t(spark, base).xml_bugs)


def rewrite_bug_references(spark: SparkSession, base: str) -> DataFrame:
    return xe.rewrite_bug_references(_t(spark, base).xml_bugs)


def render_xml_comments(spark: SparkSession, base: str) -> DataFrame:
    return xe.render_xml_comments(_t(spark, base).xml_bugs)


def render_xml_bodies(spark: SparkSession, base: str) -> DataFrame:
    return xe.render_xml_bodies(_t(spark, base).xml_bugs)


def assign_issue_numbers(spark: SparkSession, base: str) -> DataFrame:
    path = os.path.join(workspace.run_dir(spark, "assign_issue_numbers"), "numbers")
    return xe.saved_issue_numbers(spark, _t(spark, base).xml_bugs, path)


def first_id_gap(spark: SparkSession, base: str) -> DataFrame:
    return xe.first_id_gap(_t(spark, base).xml_bugs)


def distinct_field_values(spark: SparkSession, base: str) -> DataFrame:
    return xe.distinct_field_values(_t(spark, base).xml_bugs)


def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    return graph.dependency_closure(_t(spark, base).xml_bugs)


def duplicate_chain_roots(spark: SparkSession, base: str) -> DataFrame:
    return graph.duplicate_chain_roots(_t(spark, base).duplicates)


# ---- XML migration and reconciliation ------------------------------------------------------


def _numbers(spark: SparkSession, t: Tables, job: str) -> DataFrame:
    path = os.path.join(workspace.run_dir(spark, job), "numbers")
    return xe.saved_issue_numbers(spark, t.xml_bugs, path)


def plan_issue_sync(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xm.plan_issue_sync(t.xml_bugs, t.issues, _numbers(spark, t, "plan_issue_sync"))


def renumber_postponed(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xm.renumber_postponed(t.xml_bugs, t.issues, _numbers(spark, t, "renumber_postponed"))


def migrate_xml(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = workspace.run_dir(spark, "migrate_xml")
    return xml_run.run_xml_migration(spark, t, out)


def write_action_outbox(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = workspace.run_dir(spark, "write_action_outbox")
    return xml_run.write_outbox(spark, t, out)


def migration_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xm.migration_reconciliation(t.bugs, t.issues)


def check_assigned_numbers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    records = xm.issue_records(t.xml_bugs, t.issues, t.components, _numbers(spark, t, "check_assigned_numbers"))
    return xm.check_assigned_numbers(records, t.issues)


# ---- boards: backfill, audit log, summary --------------------------------------------------


def backfill_board(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    out = workspace.run_dir(spark, "backfill_board")
    return board_run.run_backfill(spark, t, out, run_id="backfill")


def append_audit_log(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    log = os.path.join(workspace.run_dir(spark, "append_audit_log"), "audit_log")
    board_run.append_audit_log(spark, t.issues, t.board_columns, t.cards, log, "earlier-run")
    board_run.append_audit_log(spark, t.issues, t.board_columns, t.cards, log, "board-run")
    return board_run.read_audit_log(spark, log, "board-run")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return board_run.run_summary(t, _numbers(spark, t, "run_summary"))


# ---- streams and the kept issue table ------------------------------------------------------


def stream_fix_commits(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    run = workspace.run_dir(spark, "stream_fix_commits")
    return streams.stream_fix_commits(
        spark,
        table_path(base, "commits"),
        t.issues,
        t.board_columns,
        t.cards,
        os.path.join(run, "fix_commits"),
        os.path.join(run, "checkpoint"),
    )


def stream_comment_migration(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    run = workspace.run_dir(spark, "stream_comment_migration")
    return streams.stream_comment_migration(
        spark,
        table_path(base, "longdescs"),
        t.attachments,
        t.profiles,
        os.path.join(run, "comments"),
        os.path.join(run, "rejects"),
        os.path.join(run, "checkpoint"),
    )


# ---- after an import -------------------------------------------------------------------------


def classify_import_results(spark: SparkSession, base: str) -> DataFrame:
    return xm.classify_import_results(_t(spark, base).import_results)


def reconcile_labels(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return xm.reconcile_labels(xm.issue_records(t.xml_bugs, t.issues, t.components), t.dest_labels)


def redirect_old_bugs(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return graph.redirect_old_bugs(t.bugs, t.duplicates, t.issues)


def import_postponed_issues(spark: SparkSession, base: str) -> DataFrame:
    out = workspace.run_dir(spark, "import_postponed_issues")
    return after_import.import_postponed_issues(spark, _t(spark, base), out)


def relink_migrated_references(spark: SparkSession, base: str) -> DataFrame:
    out = workspace.run_dir(spark, "relink_migrated_references")
    return after_import.relink_migrated_references(spark, _t(spark, base), out)


def follow_up_import_run(spark: SparkSession, base: str) -> DataFrame:
    return after_import.follow_up_import_run(spark, _t(spark, base), workspace.run_dir(spark, "follow_up_import_run"))


def catch_up_migration(spark: SparkSession, base: str) -> DataFrame:
    return after_import.catch_up_migration(spark, _t(spark, base), workspace.run_dir(spark, "catch_up_migration"))


def repair_issue_comments(spark: SparkSession, base: str) -> DataFrame:
    return repairs.repair_issue_comments(spark, _t(spark, base), workspace.run_dir(spark, "repair_issue_comments"))


def resume_xml_import(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return repairs.resume_xml_import(spark, t, t.restart_issues, workspace.run_dir(spark, "resume_xml_import"))


def retire_tracker_links(spark: SparkSession, base: str) -> DataFrame:
    return repairs.retire_tracker_links(spark, _t(spark, base), workspace.run_dir(spark, "retire_tracker_links"))


def triage_board(spark: SparkSession, base: str) -> DataFrame:
    return repairs.triage_board(spark, _t(spark, base), workspace.run_dir(spark, "triage_board"))
