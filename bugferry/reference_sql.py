"""Reference SQL for the jobs, written independently in DuckDB's dialect over the same tables
(each table a view under its own name). A job ``name`` has reference SQL when a module below
defines ``NAME_SQL``; the tests compare each job with it."""

from __future__ import annotations

from bugferry import jobs
from bugferry.operators import audit, boards, bugs, comments, commits, graph, render, snapshot, xml_export
from bugferry.plans import after_import, board_run, repairs, table_migration, xml_migration
from bugferry.sinks import attachment_files
from bugferry.sources import scans
from bugferry.streaming import jobs as streams

MODULES = [
    bugs, render, comments, snapshot, boards, commits, graph, xml_export, audit,
    xml_migration, after_import, repairs, board_run, table_migration, attachment_files, scans, streams,
]


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the job's rows (row order is not part of a result)."""
    out: dict[str, str] = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out[name] = value
    return dict(sorted(out.items()))
