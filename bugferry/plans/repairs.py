"""Bringing a destination in line with the old tracker: assignees, comments, links, an import that
stopped part way, and cards in the wrong column.

Each job decides on whole tables, writes its requests under a run folder, and calls no live service.
With the requests carried out, a second run asks for nothing more.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.functions import rows, text
from bugferry.operators import boards, comments, graph, references
from bugferry.operators import xml_export as xe
from bugferry.operators.snapshot import SOURCE_IDS_CTE, current_issues, source_ids
from bugferry.options import DEFAULT, STATUS_MAP, Options
from bugferry.plans import xml_migration as xm
from bugferry.plans.after_import import carrying_issues
from bugferry.plans.xml_run import write_outbox_table, write_table
from bugferry.sinks import attachment_files

COPY_MARK = "Bugzilla Comment ID: "


def write_requests(
    decided: DataFrame, order: str, kind: Column | str, path: Column, ref: Column, payload: Column, out: str
) -> DataFrame:
    """Writes one request for each row to ``out``/outbox, numbered by the id in column ``order``."""
    numbered = rows.number_rows(decided, [order], rows.id_block(F.col(order)))
    kind = F.lit(kind) if isinstance(kind, str) else kind
    requests = numbered.select("seq", kind.alias("kind"), path.alias("path"), ref.cast("bigint").alias("ref"), payload.alias("payload"))
    return write_outbox_table(requests, os.path.join(out, "outbox"))


def _path(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


# ---- assignees -------------------------------------------------------------------------------


def assign_imported_issues(
    spark: SparkSession, t, login_map: DataFrame, accounts: DataFrame, out: str
) -> DataFrame:
    """Whom to assign each imported issue to: the account of the person who held its bug.

    ``login_map`` (address, login) names a person's login at the destination, ``accounts`` (login) the
    logins that exist there. ``outcome`` tells why an issue has to wait. Writes the assignments to
    ``out``/outbox, and to ``out``/waiting each person without a login or account, with the number
    of issues that wait for them.
    """
    held = t.bugs.filter("assigned_to IS NOT NULL").groupBy("bug_id").agg(F.min("assigned_to").alias("person"))
    issues = source_ids(current_issues(t.issues)).filter("source_id IS NOT NULL")
    people = t.profiles.groupBy(F.col("userid").alias("_u")).agg(F.min("login_name").alias("address"))
    logins = login_map.groupBy(F.col("address").alias("_a")).agg(F.min("login").alias("login"))
    have = accounts.select(F.col("login").alias("_l")).distinct()
    outcome = (
        F.when(F.col("address").isNull(), "unknown_person")
        .when(F.coalesce("login", F.lit("")) == "", "no_login")
        .when(F.col("_l").isNull(), "no_account")
        .otherwise("assign")
    )
    found = (
        issues.join(held, F.col("source_id") == F.col("bug_id").cast("string"))
        .join(people, F.col("person") == F.col("_u"), "left")
        .join(logins, F.col("address") == F.col("_a"), "left")
        .join(have, F.col("login") == F.col("_l"), "left")
        .select("issue_id", "issue_number", "bug_id", "person", "address", "login", outcome.alias("outcome"))
    )
    decided = write_table(found, os.path.join(out, "assignments"))
    waiting = decided.filter("outcome <> 'assign'").groupBy("person", "address", "login", "outcome")
    write_table(waiting.agg(F.count(F.lit(1)).alias("issues")), os.path.join(out, "waiting"))
    payload = F.to_json(F.struct(F.array("login").alias("assignees")))
    path = _path("/issues/", F.col("issue_number"))
    write_requests(decided.filter("outcome = 'assign'"), "issue_id", "assign_issue", path, F.col("issue_number"), payload, out)
    return decided.drop("person")


# ---- comments --------------------------------------------------------------------------------


def comment_copies(issue_comments: DataFrame) -> DataFrame:
    """Destination comments whose first line names an old comment: copy_id, number (of the issue) and
    copied, the comment's id."""
    first = F.substring_index("body", "\n", 1)
    named = F.regexp_extract(first, f"^{COPY_MARK}(0|[1-9][0-9]*)\\z", 1).try_cast("bigint")
    copies = issue_comments.select(F.col("id").alias("copy_id"), F.col("issue_number").alias("number"), named.alias("copied"))
    return copies.filter("copied IS NOT NULL").distinct()


def repair_issue_comments(spark: SparkSession, t, out: str, options: Options = DEFAULT) -> DataFrame:
    """The requests that make the comments of migrated issues those of the old tracker: copies that are
    private, on another bug's issue or repeated go, and lost comments come back. Comments that copy
    none stay. Writes the requests to ``out``/outbox."""
    bug_ids = t.bugs.select("bug_id").distinct()
    carried = write_table(
        carrying_issues(t.issues).join(bug_ids, F.col("source_id") == F.col("bug_id").cast("string"))
        .select("bug_id", "issue_number").distinct(),
        os.path.join(out, "carried"),
    )
    old = t.longdescs.groupBy("comment_id").agg(
        F.min("bug_id").alias("bug"), F.max(~text.not_one(F.col("isprivate"))).alias("private")
    )
    copies = write_table(
        comment_copies(t.issue_comments).join(old, F.col("copied") == F.col("comment_id")).drop("copied"),
        os.path.join(out, "copies"),
    )
    taken = carried.select(F.col("issue_number").alias("_taken")).distinct()
    right = carried.select(F.col("issue_number").alias("_right"), F.col("bug_id").alias("_bug"))
    firsts = copies.groupBy(F.col("comment_id").alias("_c"), F.col("number").alias("_n")).agg(F.min("copy_id").alias("_first"))
    reason = (
        F.when(F.col("private"), "private")
        .when(F.col("_taken").isNotNull() & F.col("_right").isNull(), "misplaced")
        .when(F.col("copy_id") > F.col("_first"), "repeated")
    )
    deleted = (
        copies.join(taken, F.col("number") == F.col("_taken"), "left")
        .join(right, (F.col("number") == F.col("_right")) & (F.col("bug") == F.col("_bug")), "left")
        .join(firsts, (F.col("comment_id") == F.col("_c")) & (F.col("number") == F.col("_n")))
        .select(reason.alias("reason"), "comment_id", F.col("number").alias("issue_number"), "copy_id", F.lit(None).cast("string").alias("body"))
        .filter("reason IS NOT NULL")
    )
    home = carried.groupBy("bug_id").agg(F.min("issue_number").alias("home"))
    # Only the ids of comments are compared; the texts of lost ones alone are rendered.
    there = copies.select(F.col("comment_id").alias("_c"), F.col("number").alias("_n"))
    published = t.longdescs.filter(comments.published(F.col("isprivate"), options)).select("comment_id", "bug_id")
    lost = write_table(
        published.join(home, "bug_id")
        .join(there, (F.col("comment_id") == F.col("_c")) & (F.col("home") == F.col("_n")), "left_anti")
        .select(F.col("comment_id").alias("_lost"), "home").distinct(),
        os.path.join(out, "lost"),
    )
    texts = t.longdescs.join(lost, F.col("comment_id") == F.col("_lost"), "left_semi")
    added = comments.rendered_comments(texts, t.attachments, t.profiles, options).join(lost, F.col("comment_id") == F.col("_lost"))
    added = added.dropDuplicates(["comment_id"]).select(
        F.lit("lost").alias("reason"), "comment_id", F.col("home").alias("issue_number"), F.lit(None).cast("bigint").alias("copy_id"), "body"
    )
    requests = write_table(deleted.unionByName(added), os.path.join(out, "requests"))
    add = F.col("copy_id").isNull()
    path = F.when(add, _path("/issues/", F.col("issue_number"), "/comments")).otherwise(_path("/issues/comments/", F.col("copy_id")))
    kind = F.when(add, "add_comment").otherwise("delete_comment")
    write_requests(requests, "comment_id", kind, path, F.col("issue_number"), F.when(add, F.to_json(F.struct("body"))), out)
    return requests


# ---- an XML import that stopped part way -------------------------------------------------------


def resume_xml_import(spark: SparkSession, t, issues: DataFrame, out: str, options: Options = DEFAULT) -> DataFrame:
    """The requests that an XML import still lacks, given the ``issues`` of the destination where it
    stopped: records whose number is free are created, and issues that carry their record get the
    state that they lack. Writes the requests to ``out``/outbox."""
    numbers = xe.saved_issue_numbers(spark, t.xml_bugs, os.path.join(out, "numbers"))
    records = xm.numbered_records(t.xml_bugs, numbers).withColumn("own", xe.numeric_text_id()).filter("own IS NOT NULL")
    now = source_ids(current_issues(issues))
    taken = now.select(F.col("issue_number").alias("_taken")).distinct()
    carried = now.groupBy(F.col("issue_number").alias("_n"), F.col("source_id").alias("_s")).agg(F.collect_set("state").alias("_states"))
    state = xm.xml_state(F.col("bug_status"))
    request = (
        F.when(F.col("_taken").isNull(), F.when(state == "open", "create").otherwise("create_update"))
        .when(F.col("_n").isNotNull() & state.isNotNull() & ~F.array_contains("_states", state), "set_state")
    )
    planned = write_table(
        records.join(taken, F.col("number") == F.col("_taken"), "left")
        .join(carried, (F.col("number") == F.col("_n")) & (F.col("own") == F.col("_s")), "left")
        .select(*xe.KEY, "number", request.alias("request"))
        .filter("request IS NOT NULL"),
        os.path.join(out, "planned"),
    )
    full = xm.converted(t.xml_bugs, t.components, planned, ["request"], options.login_map)
    new = F.col("request") != "set_state"
    columns = [F.when(new, F.col(c)).alias(c) for c in ("title", "body", "labels", "assignees")]
    requests = write_table(full.select("number", "source_id", "request", "state", *columns), os.path.join(out, "requests"))
    created = xm.issue_requests(requests.filter(new).withColumn("action", F.col("request")))
    states = requests.filter(~new).select(
        "number",
        F.lit(0).alias("step"),
        F.lit("update_issue").alias("kind"),
        _path("/issues/", F.col("number")).alias("path"),
        F.to_json(F.struct("state")).alias("payload"),
    )
    every = rows.number_rows(created.unionByName(states), ["number", "step"], rows.id_block(F.col("number")))
    write_outbox_table(every.withColumn("ref", F.col("number")), os.path.join(out, "outbox"))
    return requests.drop("assignees")


# ---- links to the old tracker ------------------------------------------------------------------


def retire_tracker_links(spark: SparkSession, t, out: str, options: Options = DEFAULT) -> DataFrame:
    """Issue and comment texts whose links to the old tracker lead to the new issues and to the
    published attachment files, with the number of links replaced and left dead.

    Each different link is looked up once, however many texts hold it. Writes an update request for
    each changed text to ``out``/outbox and the dead links, with the number of texts, to ``out``/dead.
    """
    mark = f"<{uuid.uuid4().hex}>"
    start = re.escape(options.tracker_url) + r"(?:show_bug|attachment)\.cgi\?id="
    link = rf"({start}[0-9]+(?:&[A-Za-z0-9_]+=[A-Za-z0-9_]+)*(?:#c[0-9]+)?)"
    issues = current_issues(t.issues).select(F.lit("issue").alias("kind"), "id", F.col("number").alias("ref"), "body")
    notes = t.issue_comments.select(F.lit("comment").alias("kind"), "id", F.col("issue_number").alias("ref"), "body")
    linked = issues.unionByName(notes).filter(F.col("body").rlike(start + "[0-9]")).dropDuplicates(["kind", "id"])
    split = F.split(F.regexp_replace("body", link, f"{mark}$1{mark}"), mark, -1)
    texts = write_table(linked.select("kind", "id", "ref", split.alias("parts")), os.path.join(out, "texts"))

    links = texts.select(F.explode(F.array_distinct(F.filter("parts", lambda p, i: i % 2 == 1))).alias("source"))
    links = links.groupBy("source").agg(F.count(F.lit(1)).alias("texts"))
    named = F.regexp_extract("source", r"/(show_bug|attachment)\.cgi\?id=([0-9]+)", 1), F.regexp_extract("source", r"\?id=([0-9]+)", 1)
    bugs = graph.redirect_old_bugs(t.bugs, t.duplicates, t.issues).filter("issue_number IS NOT NULL").select(
        F.lit("show_bug").alias("page"), F.col("bug_id").cast("string").alias("old"), _path(options.issues_url, F.col("issue_number")).alias("target")
    )
    files = attachment_files.file_manifest(t.longdescs, t.attachments, t.attach_data, t.bugs, options)
    files = files.groupBy("attach_id").agg(F.min_by("stored_name", "comment_id").alias("name")).select(
        F.lit("attachment").alias("page"), F.col("attach_id").cast("string").alias("old"), comments.file_link(F.col("name"), options).alias("target")
    )
    known = links.select("source", "texts", named[0].alias("page"), named[1].alias("old")).join(
        bugs.unionByName(files), ["page", "old"], "left"
    )
    targets = write_table(known.select("source", "target", "texts"), os.path.join(out, "links"))
    write_table(targets.filter("target IS NULL").select(F.col("source").alias("link"), "texts"), os.path.join(out, "dead"))

    found = references.relinked(texts, ["kind", "id", "ref"], targets.filter("target IS NOT NULL").select("source", "target"))
    count = texts.select("kind", "id", F.floor(F.size("parts") / 2).alias("links"))
    result = write_table(
        found.join(count, ["kind", "id"]).select(
            "kind", "id", "ref", F.col("text").alias("body"), F.col("changed").alias("replaced"), (F.col("links") - F.col("changed")).alias("dead")
        ),
        os.path.join(out, "retired"),
    )
    issue = F.col("kind") == "issue"
    path = F.when(issue, _path("/issues/", F.col("ref"))).otherwise(_path("/issues/comments/", F.col("id")))
    kind = F.when(issue, "update_issue").otherwise("update_comment")
    write_requests(result.filter("replaced > 0"), "id", kind, path, F.col("ref"), F.to_json(F.struct("body")), out)
    return result.drop("ref")


# ---- cards -------------------------------------------------------------------------------------


def triage_board(spark: SparkSession, t, out: str, options: Options = DEFAULT) -> DataFrame:
    """The cards of the board's column for new work that belong elsewhere (``boards.triage_board``).
    Writes the moves to ``out``/outbox."""
    moves = write_table(
        boards.triage_board(t.board_columns, t.cards, t.issues, t.commits, options.project, options.column),
        os.path.join(out, "moves"),
    )
    path = _path("/projects/columns/cards/", F.col("card_id"), "/moves")
    payload = F.to_json(F.struct(F.lit("bottom").alias("position"), "column_id"))
    write_requests(moves, "card_id", "move_card", path, F.col("issue_number"), payload, out)
    return moves


# ---- reference SQL (DuckDB) over the same tables, used to test the jobs above ----------------

REPAIR_ISSUE_COMMENTS_SQL = f"""
WITH {SOURCE_IDS_CTE}, car AS (
  SELECT DISTINCT b.bug_id, src.issue_number AS num FROM src JOIN bugs b ON CAST(b.bug_id AS VARCHAR) = src.source_id
), cp AS (
  SELECT DISTINCT i.id, i.issue_number AS num, l.comment_id, l.bug_id, l.isprivate
  FROM issue_comments i JOIN longdescs l ON split_part(i.body, chr(10), 1) = 'Bugzilla Comment ID: ' || l.comment_id
), del AS (
  SELECT CASE WHEN isprivate = 1 THEN 'private'
              WHEN num IN (SELECT num FROM car) AND (num, bug_id) NOT IN (SELECT (num, bug_id) FROM car) THEN 'misplaced'
              WHEN id > min(id) OVER (PARTITION BY comment_id, num) THEN 'repeated' END AS reason, *
  FROM cp
), home AS (SELECT bug_id, min(num) AS num FROM car GROUP BY bug_id)
SELECT reason, comment_id, num AS issue_number, id AS copy_id, CAST(NULL AS VARCHAR) AS body FROM del WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'lost', r.comment_id, home.num, NULL, r.body FROM ({comments.RENDER_COMMENTS_SQL}) r JOIN home ON home.bug_id = r.bug_id
WHERE NOT EXISTS (SELECT 1 FROM cp WHERE cp.comment_id = r.comment_id AND cp.num = home.num)"""

_STATES = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in STATUS_MAP.items())

RESUME_XML_IMPORT_SQL = f"""
WITH {SOURCE_IDS_CTE.replace("FROM issues", "FROM restart_issues")}, r AS (
  SELECT x.export_file, x.record_pos, x.bug_id, x.short_desc, row_number() OVER (ORDER BY x.export_file, x.record_pos) AS number,
         CASE x.bug_status {_STATES} END AS state
  FROM xml_bugs x
), q AS (
  SELECT r.*, b.body, CASE
    WHEN number NOT IN (SELECT issue_number FROM src) THEN CASE WHEN state = 'open' THEN 'create' ELSE 'create_update' END
    WHEN state IS NOT NULL AND EXISTS (
        SELECT 1 FROM src WHERE issue_number = number AND source_id = split_part(split_part(b.body, chr(10), 2), ': ', 2))
      AND NOT EXISTS (SELECT 1 FROM src WHERE issue_number = number AND src.state = r.state
        AND source_id = split_part(split_part(b.body, chr(10), 2), ': ', 2)) THEN 'set_state' END AS request
  FROM r JOIN ({xe.RENDER_XML_BODIES_SQL}) b ON b.export_file = r.export_file AND b.record_pos = r.record_pos
)
SELECT number, bug_id AS source_id, request, state, CASE WHEN request <> 'set_state' THEN short_desc END AS title,
       CASE WHEN request <> 'set_state' THEN body END AS body, CASE WHEN request <> 'set_state' THEN l.labels END AS labels
FROM q JOIN ({xe.MAP_LABELS_SQL}) l ON l.export_file = q.export_file AND l.record_pos = q.record_pos WHERE request IS NOT NULL"""
