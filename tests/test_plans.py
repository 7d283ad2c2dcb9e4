"""Plan checks: no nested-loop joins or Python evaluation where the work is relational, and
filters and column pruning reach the Parquet scan."""

import pytest

from bugferry import jobs

PURE = [
    "select_bugs", "resolve_people", "derive_labels", "render_issue_bodies", "render_comments",
    "nest_comments", "build_import_payloads", "extract_source_ids", "issues_missing_cards",
    "match_commit_mentions", "find_fix_commits", "fixed_but_open_issues", "approx_distinct_mentions",
    "render_xml_bodies", "map_labels", "unmapped_values_report", "attachment_integrity_report",
    "first_id_gap", "order_for_import", "migration_reconciliation",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_nested_loops_or_python(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_selection_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(jobs.select_bugs(spark, sf001))
    assert "PushedFilters: [IsNotNull(bug_id), GreaterThanOrEqual(bug_id,2)]" in plan
    assert "ReadSchema: struct<bug_id:bigint,short_desc:string,bug_status:string>" in plan


def test_comment_scan_reads_only_used_columns(spark, sf001):
    plan = plan_of(jobs.nest_comments(spark, sf001))
    assert "ReadSchema: struct<comment_id:bigint,bug_id:bigint,bug_when:timestamp_ntz,isprivate:int>" in plan
