"""Running a board backfill: planned cards, their outbox requests, the audit log and the
run summary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.operators import boards
from bugferry.operators.snapshot import open_issues
from bugferry.options import DEFAULT, Options
from bugferry.plans import xml_migration as xm
from bugferry.plans.xml_run import write_outbox_table

AUDIT_SCHEMA = "kind string, issue_id bigint, issue_number bigint, run_id string"


def _planned_cards(
    issues: DataFrame, board_columns: DataFrame, cards: DataFrame, options: Options, planned: DataFrame | None
) -> DataFrame:
    """The run's planned cards: ``planned`` when the run already wrote them, else the plan."""
    if planned is not None:
        return planned
    return boards.backfill_board(issues, board_columns, cards, options.project, options.column)


def audit_rows(
    issues: DataFrame,
    board_columns: DataFrame,
    cards: DataFrame,
    options: Options = DEFAULT,
    planned: DataFrame | None = None,
) -> DataFrame:
    seen = open_issues(issues).select(
        F.lit("issue_seen").alias("kind"), F.col("id").alias("issue_id"), F.col("number").alias("issue_number")
    )
    requests = _planned_cards(issues, board_columns, cards, options, planned).select(
        F.lit("card_request").alias("kind"), "issue_id", "issue_number"
    )
    return seen.unionByName(requests)


def append_audit_log(
    spark: SparkSession,
    issues: DataFrame,
    board_columns: DataFrame,
    cards: DataFrame,
    log_path: str,
    run_id: str,
    options: Options = DEFAULT,
    planned: DataFrame | None = None,
) -> None:
    """Add one run's rows to the log partitioned by run_id.

    Only the run's own partition is (re)written, so other runs stay as they are and a
    retried run replaces its partial rows instead of doubling them. ``planned`` is the
    run's card plan when it has been written already, so it is read rather than recomputed.
    """
    rows = audit_rows(issues, board_columns, cards, options, planned).withColumn("run_id", F.lit(run_id))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(log_path)
    )


def read_audit_log(spark: SparkSession, log_path: str, run_id: str | None = None) -> DataFrame:
    log = spark.read.schema(AUDIT_SCHEMA).parquet(log_path)
    if run_id is not None:
        log = log.filter(F.col("run_id") == run_id)
    return log.select("run_id", "kind", "issue_id", "issue_number")


def run_summary(
    t, numbers: DataFrame | None = None, options: Options = DEFAULT, planned: DataFrame | None = None
) -> DataFrame:
    """One row per metric of one set of board and XML runs; zero counts are kept.

    ``numbers`` and ``planned`` are the saved record numbers and card plan, when a run has
    written them; otherwise they are computed here."""
    bc, cards = t.board_columns, t.cards

    def metric(name: str, df: DataFrame, expr=None) -> DataFrame:
        value = F.count(F.lit(1)) if expr is None else expr
        return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")

    col = boards.resolve_board_column(bc, options.project, options.column).select(F.col("column_id").alias("_c"))
    in_column = cards.join(F.broadcast(col), F.col("column_id") == F.col("_c"), "left_semi")
    plan = xm.plan_issue_sync(t.xml_bugs, t.issues, numbers)
    a = F.col("action")
    outcomes = {"postponed": ["postpone"], "created": ["create", "create_update"], "updated": ["update", "create_update"]}
    parts = [
        metric("issues_seen", open_issues(t.issues)),
        metric("cards_indexed", boards.card_index(bc, cards, options.project)),
        metric("cards_checked", in_column.select("card_id").distinct()),
        metric("cards_planned", _planned_cards(t.issues, bc, cards, options, planned)),
        plan.agg(*[F.count_if(a.isin(*actions)).alias(name) for name, actions in outcomes.items()]).unpivot(
            [], list(outcomes), "metric", "value"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def no_records(spark: SparkSession) -> DataFrame:
    """The issue records of a run that only plans cards."""
    return spark.createDataFrame(
        [], "number bigint, title string, body string, labels array<string>, assignees array<string>, "
        "state string, action string"
    )


def run_backfill(
    spark: SparkSession, t, out: str, run_id: str, options: Options = DEFAULT
) -> DataFrame:
    """Plan the cards, write their outbox requests, append the audit log and the summary.
    Returns the planned cards (issue_id, issue_number, column_id)."""
    planned_path = os.path.join(out, "cards")
    boards.backfill_board(t.issues, t.board_columns, t.cards, options.project, options.column).write.mode(
        "errorifexists"
    ).parquet(planned_path)
    planned = spark.read.parquet(planned_path)
    write_outbox_table(xm.action_outbox(no_records(spark), planned, "card"), os.path.join(out, "outbox"))
    append_audit_log(
        spark, t.issues, t.board_columns, t.cards, os.path.join(out, "audit_log"), run_id, options, planned
    )
    run_summary(t, None, options, planned).write.mode("errorifexists").parquet(os.path.join(out, "summary"))
    return planned.select("issue_id", "issue_number", "column_id")


# ---- reference SQL (DuckDB) over the same tables, default board 'Cleanup' / 'To do' ----------


def _summary_sql() -> str:
    from bugferry.operators.snapshot import CURRENT_ISSUES_CTE

    plan = f"({xm.PLAN_ISSUE_SYNC_SQL})"
    metrics = [
        ("issues_seen", f"(WITH {CURRENT_ISSUES_CTE} SELECT count(*) FROM cur WHERE state = 'open')"),
        ("cards_indexed", f"(SELECT count(*) FROM ({boards.CARD_INDEX_SQL}))"),
        (
            "cards_checked",
            f"(SELECT count(DISTINCT card_id) FROM cards WHERE column_id IN "
            f"(SELECT column_id FROM ({boards.RESOLVE_BOARD_COLUMN_SQL})))",
        ),
        ("cards_planned", f"(SELECT count(*) FROM ({boards.BACKFILL_BOARD_SQL}))"),
        ("postponed", f"(SELECT count(*) FILTER (WHERE action = 'postpone') FROM {plan})"),
        ("created", f"(SELECT count(*) FILTER (WHERE action IN ('create', 'create_update')) FROM {plan})"),
        ("updated", f"(SELECT count(*) FILTER (WHERE action IN ('update', 'create_update')) FROM {plan})"),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{m}' AS metric, CAST({v} AS BIGINT) AS value" for m, v in metrics)


RUN_SUMMARY_SQL = _summary_sql()


def _audit_sql(run_id: str) -> str:
    from bugferry.operators.snapshot import CURRENT_ISSUES_CTE

    return f"""
WITH {CURRENT_ISSUES_CTE}
SELECT '{run_id}' AS run_id, 'issue_seen' AS kind, id AS issue_id, number AS issue_number
FROM cur WHERE state = 'open'
UNION ALL
SELECT '{run_id}', 'card_request', issue_id, issue_number FROM ({boards.BACKFILL_BOARD_SQL})"""


# The rows of the run 'board-run', appended after another run to the same log.
APPEND_AUDIT_LOG_SQL = _audit_sql("board-run")
