"""Jobs that start from raw files: XML exports, exported commit logs and saved listing pages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.functions import text
from bugferry.operators import boards, references
from bugferry.operators import xml_export as xe
from bugferry.operators.snapshot import open_issues
from bugferry.options import DEFAULT, Options
from bugferry.plans import board_run
from bugferry.plans import xml_migration as xm
from bugferry.plans.after_import import carrying_issues
from bugferry.plans.xml_run import write_outbox_table, write_table
from bugferry.sources import saved_pages, scans

KEY = xe.KEY


def rewrite_commit_references(spark: SparkSession, commit_logs: str, issue_pages: str, out: str) -> DataFrame:
    """Each commit's message with '#<old bug id>' pointing at the issue that carries the bug, and
    how many references changed. Where several issues carry it, the least number counts."""
    mark = f"<{uuid.uuid4().hex}>"
    commits = scans.scan_commits(saved_pages.read_commit_log(spark, commit_logs))
    split = commits.select("sha", F.split(text.mark_hash_numbers(F.col("message"), mark), mark, -1).alias("parts"))
    issues = saved_pages.read_issue_pages(spark, issue_pages)
    targets = carrying_issues(issues).groupBy("source_id").agg(F.min("issue_number").alias("target"))
    found = references.relinked(
        write_table(split, os.path.join(out, "messages")),
        ["sha"],
        write_table(targets.withColumnRenamed("source_id", "source"), os.path.join(out, "targets")),
    )
    return found.select("sha", F.col("text").alias("message"), F.col("changed").alias("replaced"))


def backfill_saved_board(
    spark: SparkSession, pages: str, out: str, run_id: str = "saved-board", options: Options = DEFAULT
) -> DataFrame:
    """For each open issue whether the project has a card for it, and else the column to get one in.

    Reads saved listing responses below the folders projects, columns, cards and issues of ``pages``.
    Writes refused responses to ``out``/refused, the card requests to ``out``/outbox, and the issues
    seen and the requests to ``out``/audit_log. A board without the chosen column gives no rows.
    """
    folders = [os.path.join(pages, name) for name in ("projects", "columns", "cards", "issues")]
    write_table(saved_pages.refused_responses(spark, *folders), os.path.join(out, "refused"))
    board_columns = write_table(saved_pages.read_board_columns(spark, *folders[:2]), os.path.join(out, "board_columns"))
    cards = write_table(saved_pages.read_card_pages(spark, folders[2]), os.path.join(out, "cards"))
    issues = write_table(saved_pages.read_issue_pages(spark, folders[3]), os.path.join(out, "issues"))
    column = boards.resolve_board_column(board_columns, options.project, options.column).select("column_id").scalar()
    have = boards.card_index(board_columns, cards, options.project).select("card_number")
    seen = write_table(
        open_issues(issues)
        .join(have, F.col("number").cast("string") == F.col("card_number"), "left")
        .select(
            F.col("id").alias("issue_id"),
            F.col("number").alias("issue_number"),
            F.col("card_number").isNotNull().alias("has_card"),
            column.alias("chosen"),
        )
        .filter("chosen IS NOT NULL"),
        os.path.join(out, "seen"),
    )
    planned = seen.filter("NOT has_card").select("issue_id", "issue_number", F.col("chosen").alias("column_id"))
    write_outbox_table(xm.action_outbox(board_run.no_records(spark), planned, "card"), os.path.join(out, "outbox"))
    log = os.path.join(out, "audit_log")
    board_run.append_audit_log(spark, issues, board_columns, cards, log, run_id, options, planned)
    return seen.select("issue_id", "issue_number", "has_card", F.when(~F.col("has_card"), F.col("chosen")).alias("column_id"))


def migrate_export_files(
    spark: SparkSession, export_files: str, components: DataFrame, out: str, options: Options = DEFAULT
) -> DataFrame:
    """One issue record per ``<bug>`` of the XML files, numbered over all files in order of their
    paths, with the names of its fields that the conversion does not know. Writes these fields and
    their values to ``out``/leftovers."""
    xml = write_table(scans.read_xml_export(spark, export_files), os.path.join(out, "export"))
    numbers = xe.saved_issue_numbers(spark, xml, os.path.join(out, "numbers")).select(*KEY, "number")
    leftovers = write_table(xe.unconverted_fields_report(xml), os.path.join(out, "leftovers"))
    names = leftovers.groupBy(*KEY).agg(F.sort_array(F.collect_set("field")).alias("leftovers"))
    # Both tables have a row for each record. They compress so well that Spark might take them for small ones
    # and collect them to broadcast them.
    planned = numbers.join(names.hint("merge"), KEY, "left").withColumn(
        "leftovers", F.coalesce("leftovers", F.array().cast("array<string>"))
    )
    return xm.converted(xml, components, planned.hint("merge"), ["leftovers"], options.login_map).select(
        "number", "source_id", "title", "body", "state", "labels", "leftovers"
    )
