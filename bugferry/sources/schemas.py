"""Declared schemas of the input tables: only the columns the jobs use.

Reading with a declared schema prunes every other column at the scan and fails fast when
a column's type drifts. Source times are wall-clock TIMESTAMP_NTZ; destination and commit
times are TIMESTAMP.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, I, S = LongType(), IntegerType(), StringType()
NTZ, TS = TimestampNTZType(), TimestampType()

BUGS = _s(
    ("bug_id", L), ("short_desc", S), ("bug_status", S), ("resolution", S), ("bug_severity", S),
    ("priority", S), ("version", S), ("component_id", L), ("reporter", L), ("assigned_to", L),
    ("creation_ts", NTZ), ("delta_ts", NTZ),
)

LONGDESCS = _s(
    ("comment_id", L), ("bug_id", L), ("who", L), ("bug_when", NTZ), ("thetext", S),
    ("type", I), ("extra_data", S), ("isprivate", I),
)

ATTACHMENTS = _s(
    ("attach_id", L), ("bug_id", L), ("filename", S), ("description", S), ("mimetype", S),
    ("isprivate", I),
)

ATTACH_DATA = _s(("id", L), ("thedata", BinaryType()))

PROFILES = _s(("userid", L), ("login_name", S), ("realname", S), ("disabledtext", S))

COMPONENTS = _s(("id", L), ("name", S))

DUPLICATES = _s(("dupe_of", L), ("dupe", L))

PERSON = _s(("_VALUE", S), ("_name", S))

LONG_DESC = _s(
    ("_isprivate", S), ("commentid", S), ("attachid", S), ("who", PERSON), ("bug_when", S),
    ("thetext", S),
)

ATTACHMENT = _s(
    ("_isprivate", S), ("attachid", S), ("desc", S), ("filename", S), ("type", S), ("size", S),
    ("isobsolete", S), ("ispatch", S), ("isurl", S), ("date", S),
)

# One row per <bug> record; every leaf is text, repeatable tags are lists.
XML_BUGS = _s(
    ("bug_id", S), ("creation_ts", S), ("delta_ts", S), ("short_desc", S), ("component", S),
    ("version", S), ("bug_status", S), ("resolution", S), ("priority", S), ("bug_severity", S),
    ("reporter", PERSON), ("assigned_to", PERSON),
    ("cc", ArrayType(S)), ("dup_id", ArrayType(S)), ("dependson", ArrayType(S)),
    ("blocked", ArrayType(S)), ("see_also", ArrayType(S)),
    ("long_desc", ArrayType(LONG_DESC)), ("attachment", ArrayType(ATTACHMENT)),
    ("product", S), ("classification", S), ("op_sys", S), ("rep_platform", S),
    ("target_milestone", S), ("everconfirmed", S), ("cf_browser", S), ("keywords", S),
    ("export_file", S), ("record_pos", L),
)

ISSUES = _s(
    ("id", L), ("number", L), ("title", S), ("body", S), ("state", S), ("created_at", TS),
    ("fetched_at", TS), ("page", I), ("pos", I),
)

BOARD_COLUMNS = _s(
    ("column_id", L), ("column_name", S), ("column_pos", I), ("project_id", L),
    ("project_name", S), ("project_pos", I),
)

CARDS = _s(
    ("card_id", L), ("column_id", L), ("content_url", S), ("note", S), ("page", I), ("pos", I),
)

COMMITS = _s(("sha", S), ("author", S), ("committed_at", TS), ("message", S))

DEST_LABELS = _s(("name", S), ("color", S))

IMPORT_RESULTS = _s(
    ("bug_id", L), ("http_status", I), ("import_id", L), ("status", S), ("assigned_number", L),
)

ISSUE_COMMENTS = _s(("id", L), ("issue_number", L), ("body", S))

DECLARED = {
    "bugs": BUGS,
    "longdescs": LONGDESCS,
    "attachments": ATTACHMENTS,
    "attach_data": ATTACH_DATA,
    "profiles": PROFILES,
    "components": COMPONENTS,
    "duplicates": DUPLICATES,
    "xml_bugs": XML_BUGS,
    "issues": ISSUES,
    "board_columns": BOARD_COLUMNS,
    "cards": CARDS,
    "commits": COMMITS,
    "dest_labels": DEST_LABELS,
    "import_results": IMPORT_RESULTS,
    "issue_comments": ISSUE_COMMENTS,
    "restart_issues": ISSUES,
}
