"""XML-profile migration: numbered issue records, the create / update / postpone plan against
the destination snapshot, renumbering of postponed records and the request outbox.

The plan never calls the destination; it writes requests as rows. Numbers come from one
saved assignment, so every output of a run agrees on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugferry.functions import people, rows, text
from bugferry.operators import xml_export as xe
from bugferry.operators.bugs import xml_state
from bugferry.operators.snapshot import current_issues, source_ids
from bugferry.options import DEFAULT

KEY = xe.KEY


def numbered_records(xml: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """What planning needs of each record (its key, bug_id and bug_status) with its ordinal;
    ``numbers`` is a saved assignment (else it is computed)."""
    narrow = xe.xml_records(xml).select(*KEY, "bug_id", "bug_status")
    if numbers is None:
        return xe.number_records(narrow)
    n = numbers.select(*[F.col(k).alias(f"_{k}") for k in KEY], "number")
    cond = (F.col("export_file") == F.col("_export_file")) & (F.col("record_pos") == F.col("_record_pos"))
    return narrow.join(n, cond, "inner").drop("_export_file", "_record_pos")


def _snapshot_ids(issues: DataFrame) -> DataFrame:
    return source_ids(current_issues(issues)).select("issue_id", "issue_number", "source_id", "profile", "state")


def plan_actions(numbered: DataFrame, issues: DataFrame) -> DataFrame:
    """Numbered records with ``state`` and ``action`` added."""
    snap = _snapshot_ids(issues)
    taken = snap.select(F.col("issue_number").alias("_taken")).distinct()
    own = (
        snap.filter(F.col("source_id").isNotNull())
        .select(F.col("issue_number").alias("_own_n"), F.col("source_id").alias("_own_s"))
        .distinct()
    )
    j = numbered.join(taken, F.col("number") == F.col("_taken"), "left").join(
        own, (F.col("number") == F.col("_own_n")) & (F.col("bug_id") == F.col("_own_s")), "left"
    )
    state = xml_state(F.col("bug_status"))
    action = (
        F.when(
            F.col("_taken").isNull(),
            F.when(F.coalesce(state == "open", F.lit(False)), F.lit("create")).otherwise(F.lit("create_update")),
        )
        .when(F.col("_own_n").isNotNull(), F.lit("update"))
        .otherwise(F.lit("postpone"))
    )
    return j.withColumn("state", state).withColumn("action", action).drop("_taken", "_own_n", "_own_s")


def plan_issue_sync(xml: DataFrame, issues: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    p = plan_actions(numbered_records(xml, numbers), issues)
    return p.select("number", F.col("bug_id").alias("source_id"), "state", "action")


def with_new_numbers(postponed: DataFrame, issues: DataFrame, records: Column) -> DataFrame:
    """``postponed`` records (number, bug_id and any other columns) with ``new_number`` and
    ``reused``: an earlier import's number when a current issue carries the source id, else
    appended after the greater of ``records``, the number of all records, and the last issue."""
    snap = _snapshot_ids(issues)
    reuse = (
        snap.filter(F.col("source_id").isNotNull())
        .groupBy(F.col("source_id").alias("_sid"))
        .agg(F.min("issue_number").alias("new_number"))
    )
    j = postponed.join(reuse, F.col("bug_id") == F.col("_sid"), "left").drop("_sid")
    reused = j.filter(F.col("new_number").isNotNull()).withColumn("reused", F.lit(True))
    fresh = j.filter(F.col("new_number").isNull()).drop("new_number")
    last = F.greatest(records, F.coalesce(current_issues(issues).agg(F.max("number")).scalar(), F.lit(0)))
    ranked = rows.number_rows(fresh, ["number"], rows.id_block(F.col("number")), "_k")
    appended = ranked.withColumn("new_number", (last + F.col("_k")).cast("bigint")).withColumn("reused", F.lit(False))
    return reused.unionByName(appended.drop("_k"))


def renumber_postponed(xml: DataFrame, issues: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Postponed records with a destination number."""
    numbered = numbered_records(xml, numbers)
    post = plan_actions(numbered, issues).filter(F.col("action") == "postpone").select("number", "bug_id")
    return with_new_numbers(post, issues, numbered.agg(F.count(F.lit(1))).scalar()).select(
        F.col("number").alias("orig_number"), F.col("bug_id").alias("source_id"), "new_number", "reused"
    )


def final_numbers(xml: DataFrame, issues: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Where each record with a numeric id ends up, on narrow rows: its key, ordinal (``number``),
    ``source`` (the id in decimal), state, action, ``new_number`` and ``reused``. Records that are
    not postponed keep their ordinal."""
    numbered = numbered_records(xml, numbers)
    planned = plan_actions(numbered, issues).withColumn("source", xe.numeric_text_id()).filter("source IS NOT NULL")
    moved = with_new_numbers(
        planned.filter("action = 'postpone'"), issues, numbered.agg(F.count(F.lit(1))).scalar()
    )
    stays = planned.filter("action <> 'postpone'").withColumn("new_number", F.col("number"))
    return moved.unionByName(stays.withColumn("reused", F.lit(False))).select(
        *KEY, "number", "source", "state", "action", "new_number", "reused"
    )


def issue_records(
    xml: DataFrame,
    issues: DataFrame,
    components: DataFrame,
    numbers: DataFrame | None = None,
    login_map: Mapping[str, str] = DEFAULT.login_map,
) -> DataFrame:
    """One converted issue record per XML record, with its planned action."""
    planned = plan_actions(numbered_records(xml, numbers), issues).select(*KEY, "number", "action")
    return converted(xml, components, planned, ["action"], login_map)


def converted(
    xml: DataFrame,
    components: DataFrame,
    planned: DataFrame,
    plan_columns: Sequence[str],
    login_map: Mapping[str, str] = DEFAULT.login_map,
) -> DataFrame:
    """The converted issue record of each row of ``planned`` (the record's key, number and
    ``plan_columns``)."""
    comps = xe.component_names(components)
    # The full records meet their plan once; everything before works on narrow rows.
    mapped = xe.xml_records(xml).join(planned, KEY).join(comps, F.col("component") == F.col("_cname"), "left")
    resolution = F.when(
        F.col("resolution").isNotNull() & (F.col("resolution") != ""),
        xe.mapped_list(xe.RESOLUTION_MAP, F.col("resolution")),
    ).otherwise(xe._empty_strings())
    labels = F.concat(
        F.when(F.col("_cname").isNotNull(), F.array(F.col("component"))).otherwise(xe._empty_strings()),
        xe.mapped_list(xe.PRIORITY_MAP, F.col("priority")),
        xe.mapped_list(xe.SEVERITY_MAP, F.col("bug_severity")),
        resolution,
    )
    assignee = people.xml_struct_person(F.col("assigned_to"), login_map)
    return mapped.select(
        "number",
        F.col("bug_id").alias("source_id"),
        F.col("short_desc").alias("title"),
        xe.body_expr(login_map).alias("body"),
        xml_state(F.col("bug_status")).alias("state"),
        labels.alias("labels"),
        xe.assignees_expr(assignee).alias("assignees"),
        F.col("creation_ts").alias("created_at"),
        F.col("delta_ts").alias("updated_at"),
        F.col("version").alias("version"),
        people.xml_struct_person(F.col("reporter"), login_map).alias("author"),
        *plan_columns,
    )


def issue_requests(records: DataFrame) -> DataFrame:
    """Create and update requests of the issue records: (number, step, kind, path, payload)."""
    create = F.to_json(F.struct("title", "body", "labels", "assignees"), {"ignoreNullFields": "false"})
    update = F.to_json(F.struct("title", "body", "labels", "assignees", "state"), {"ignoreNullFields": "false"})
    steps = F.array(
        F.when(
            F.col("action").isin("create", "create_update"),
            F.struct(F.lit(0).alias("step"), F.lit("create_issue").alias("kind"), F.lit("/issues").alias("path"),
                     create.alias("payload")),
        ),
        F.when(
            F.col("action").isin("update", "create_update"),
            F.struct(F.lit(1).alias("step"), F.lit("update_issue").alias("kind"),
                     F.concat(F.lit("/issues/"), F.col("number").cast("string")).alias("path"),
                     update.alias("payload")),
        ),
    )
    return records.select("number", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("r")).select(
        "number", "r.step", "r.kind", "r.path", "r.payload"
    )


def action_outbox(records: DataFrame, cards: DataFrame, card_kind: str = "create_card") -> DataFrame:
    """All destination requests, numbered 1..N: issue requests by number (create before
    update), then one card request per planned card."""
    req = issue_requests(records)
    req = rows.number_rows(req, ["number", "step"], rows.id_block(F.col("number")), "seq").select(
        "seq", "kind", "path", F.col("number").alias("ref"), "payload"
    )
    total = req.agg(F.count(F.lit(1))).scalar()
    c = rows.number_rows(cards, ["issue_id"], rows.id_block(F.col("issue_id"), 20), "_k")
    c = c.select(
        (F.col("_k") + total).cast("bigint").alias("seq"),
        F.lit(card_kind).alias("kind"),
        F.concat(F.lit("/projects/columns/"), F.col("column_id").cast("string"), F.lit("/cards")).alias("path"),
        F.col("issue_number").alias("ref"),
        F.to_json(F.struct(F.col("issue_id").alias("content_id"), F.lit("Issue").alias("content_type"))).alias(
            "payload"
        ),
    )
    return req.unionByName(c)


def check_assigned_numbers(records: DataFrame, issues: DataFrame) -> DataFrame:
    """Imported issues, found in a later snapshot by the id their body carries, that have another
    number than predicted.

    Where an id occurs in several records, any of their numbers is right. Its wrong issues are
    paired in ascending order with the numbers that no issue has; one issue too many is
    compared with the first record.
    """
    planned = records.select(
        "number", "source_id", F.regexp_extract(F.col("body"), r"^\n# Bugzilla Bug ID: ([^\n]*)", 1).alias("_sid")
    )
    snap = _snapshot_ids(issues).filter((F.col("profile") == "xml") & F.col("source_id").isNotNull())
    snap = snap.select(F.col("source_id").alias("_s"), "issue_id", F.col("issue_number").alias("assigned_number"))
    met = (F.col("_sid") == F.col("_s")) & (F.col("number") == F.col("assigned_number"))
    wrong = snap.join(planned, met, "left_anti").withColumn(
        "_k", F.row_number().over(Window.partitionBy("_s").orderBy("assigned_number", "issue_id"))
    )
    free = planned.join(snap, met, "left_anti").select(
        F.col("_sid").alias("_free"),
        F.col("number").alias("_next"),
        F.row_number().over(Window.partitionBy("_sid").orderBy("number")).alias("_j"),
    )
    first = planned.groupBy("_sid").agg(F.min("number").alias("_first"), F.first("source_id").alias("source_id"))
    j = wrong.join(first, F.col("_s") == F.col("_sid")).join(
        free, (F.col("_s") == F.col("_free")) & (F.col("_k") == F.col("_j")), "left"
    )
    return j.select(
        F.coalesce("_next", "_first").alias("predicted_number"), "source_id", "issue_id", "assigned_number"
    )


def migration_reconciliation(bugs: DataFrame, issues: DataFrame, min_bug_id: int = DEFAULT.min_bug_id) -> DataFrame:
    """Per source bug: how many current issues carry it, and whether the state agrees."""
    snap = _snapshot_ids(issues).filter(F.col("source_id").isNotNull())
    per = snap.groupBy(F.col("source_id").alias("_sid")).agg(
        F.count_distinct("issue_id").alias("_n"),
        F.min("issue_number").alias("_num"),
        F.min("state").alias("_state"),
    )
    b = bugs.filter(F.col("bug_id") >= F.lit(min_bug_id)).select("bug_id", "bug_status")
    j = b.join(per, F.col("bug_id").cast("string") == F.col("_sid"), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    closed_src = F.coalesce(F.col("bug_status") == "RESOLVED", F.lit(False))
    closed_dst = F.coalesce(F.col("_state") == "closed", F.lit(False))
    outcome = (
        F.when(n == 0, F.lit("missing"))
        .when(n > 1, F.lit("repeated"))
        .when(closed_src != closed_dst, F.lit("state_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("bug_id", n.alias("issues"), F.when(n == 1, F.col("_num")).alias("issue_number"), outcome.alias("outcome"))


def reconcile_labels(records: DataFrame, dest_labels: DataFrame) -> DataFrame:
    """Labels the converted issues use, split into those the destination has and those to
    create: (label, issues, exists)."""
    used = records.select(F.explode("labels").alias("label"), "number").groupBy("label").agg(
        F.count_distinct("number").alias("issues")
    )
    have = dest_labels.select(F.col("name").alias("_name")).distinct()
    return used.join(have, F.col("label") == F.col("_name"), "left").select(
        "label", "issues", F.col("_name").isNotNull().alias("exists")
    )


def unknown_assignees(xml: DataFrame, login_map: DataFrame, dest_users: DataFrame) -> DataFrame:
    """Destination logins that converted issues would be assigned to but that have no account.

    ``login_map`` (address, login) may be large, so it is joined, not inlined.
    """
    r = xe.xml_records(xml).select(F.col("assigned_to._VALUE").alias("address"))
    logins = r.join(login_map.select("address", "login"), "address", "inner")
    users = dest_users.select(F.col("login").alias("_login")).distinct()
    return (
        logins.join(users, F.col("login") == F.col("_login"), "left_anti")
        .groupBy("login")
        .agg(F.count(F.lit(1)).alias("issues"))
    )


def classify_import_results(results: DataFrame) -> DataFrame:
    """Import responses sorted into accepted, rejected, failed and pending.

    A status other than 202 is a rejection; an accepted request whose import then failed is
    failed; one not yet finished ('pending', or no status) is pending, not passed.
    """
    status = F.lower(text.strip_ws(F.col("status")))
    outcome = (
        F.when(F.coalesce(F.col("http_status") != 202, F.lit(True)), F.lit("rejected"))
        .when(status == "failed", F.lit("failed"))
        .when(status == "imported", F.lit("accepted"))
        .otherwise(F.lit("pending"))
    )
    return results.withColumn("outcome", outcome)


def plan_renumber_comments(
    renumbered: DataFrame, issue_comments: DataFrame, notice: str = "Renumbered by the migration tool."
) -> DataFrame:
    """Notes on each original issue pointing at its renumbered copy: update the first note of
    the tool whose last '#n' already names the new number, else add a note."""
    body = F.concat(
        F.lit(notice + "\n\n---\n**Bugzilla bug ID:  "),
        F.col("source_id"),
        F.lit("**\n**Renumbered to issue: #"),
        F.col("new_number").cast("string"),
        F.lit("**"),
    )
    notes = issue_comments.filter(F.col("body").contains(notice)).select(
        F.col("id").alias("_cid"),
        F.col("issue_number").alias("_on"),
        F.regexp_extract(F.col("body"), r"^[\s\S]*#([0-9]+)", 1).alias("_last"),
    )
    firsts = notes.groupBy("_on", "_last").agg(F.min("_cid").alias("comment_id"))
    r = renumbered.select("orig_number", "source_id", "new_number")
    j = r.join(
        firsts,
        (F.col("orig_number") == F.col("_on")) & (F.col("new_number").cast("string") == F.col("_last")),
        "left",
    )
    return j.select(
        "orig_number",
        "new_number",
        F.when(F.col("comment_id").isNotNull(), F.lit("update_comment")).otherwise(F.lit("add_comment")).alias(
            "action"
        ),
        "comment_id",
        body.alias("body"),
    )


# ---- reference SQL (DuckDB) over the same tables, used to test the plans above ---------------


def _with_sources(body: str) -> str:
    from bugferry.operators.snapshot import SOURCE_IDS_CTE

    return f"WITH {SOURCE_IDS_CTE}, {body}"


PLAN_ISSUE_SYNC_SQL = _with_sources("""r AS (
  SELECT bug_id, row_number() OVER (ORDER BY export_file, record_pos) AS number,
         CASE WHEN bug_status IN ('CONFIRMED', 'IN_PROGRESS') THEN 'open'
              WHEN bug_status = 'RESOLVED' THEN 'closed' END AS state
  FROM xml_bugs
)
SELECT number, bug_id AS source_id, state,
  CASE WHEN NOT EXISTS (SELECT 1 FROM src WHERE src.issue_number = r.number)
         THEN CASE WHEN state = 'open' THEN 'create' ELSE 'create_update' END
       WHEN EXISTS (SELECT 1 FROM src WHERE src.issue_number = r.number AND src.source_id = r.bug_id)
         THEN 'update'
       ELSE 'postpone' END AS action
FROM r""")

MIGRATION_RECONCILIATION_SQL = _with_sources("""per AS (
  SELECT source_id, count(DISTINCT issue_id) AS n, min(issue_number) AS num, min(state) AS state
  FROM src WHERE source_id IS NOT NULL GROUP BY source_id
)
SELECT b.bug_id, coalesce(per.n, 0) AS issues, CASE WHEN per.n = 1 THEN per.num END AS issue_number,
  CASE WHEN coalesce(per.n, 0) = 0 THEN 'missing' WHEN per.n > 1 THEN 'repeated'
       WHEN coalesce(b.bug_status = 'RESOLVED', false) <> coalesce(per.state = 'closed', false) THEN 'state_mismatch'
       ELSE 'ok' END AS outcome
FROM bugs b LEFT JOIN per ON per.source_id = CAST(b.bug_id AS VARCHAR)
WHERE b.bug_id >= 2""")

RENUMBER_POSTPONED_SQL = _with_sources(f"""p AS (
  SELECT number, source_id FROM ({PLAN_ISSUE_SYNC_SQL}) WHERE action = 'postpone'
), reuse AS (
  SELECT source_id, min(issue_number) AS num FROM src WHERE source_id IS NOT NULL GROUP BY source_id
), top AS (
  SELECT greatest((SELECT count(*) FROM xml_bugs), (SELECT coalesce(max(number), 0) FROM cur)) AS last
)
SELECT p.number AS orig_number, p.source_id,
  CASE WHEN reuse.num IS NOT NULL THEN reuse.num
       ELSE top.last + row_number() OVER (PARTITION BY reuse.num IS NULL ORDER BY p.number) END AS new_number,
  reuse.num IS NOT NULL AS reused
FROM p LEFT JOIN reuse ON reuse.source_id = p.source_id CROSS JOIN top""")


def _records_sql() -> str:
    return f"""
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY export_file, record_pos) AS number FROM xml_bugs
), body AS ({xe.RENDER_XML_BODIES_SQL}),
vals AS ({xe.MAP_VALUES_SQL}),
lab AS ({xe.MAP_LABELS_SQL}),
ppl AS ({xe.MAP_IDENTITIES_SQL}),
plan AS ({PLAN_ISSUE_SYNC_SQL})
SELECT n.number, n.bug_id AS source_id, n.short_desc AS title, body.body, vals.state, lab.labels,
       ppl.assignees, n.creation_ts AS created_at, n.delta_ts AS updated_at, n.version,
       ppl.reporter AS author, plan.action
FROM n
LEFT JOIN body ON body.export_file = n.export_file AND body.record_pos = n.record_pos
JOIN vals ON vals.export_file = n.export_file AND vals.record_pos = n.record_pos
JOIN lab ON lab.export_file = n.export_file AND lab.record_pos = n.record_pos
JOIN ppl ON ppl.export_file = n.export_file AND ppl.record_pos = n.record_pos
JOIN plan ON plan.number = n.number"""


MIGRATE_XML_SQL = _records_sql()
