"""Table-profile migration: tracker tables -> one JSON import document per bug, attachment
files and a rejects table.

Plan shape: dimension joins on the bug side; comments are rendered, pre-aggregated by
bug and then joined to the bugs; blobs take a separate branch that only the file writer
reads. Bugs whose comments alone exceed the document size limit are found from a cheap
per-bug byte sum first, so their comments are never gathered into one row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.functions import rows, time
from bugferry.operators.bugs import closed_flag, component_names, dupe_ids, label_array
from bugferry.operators.comments import published, rendered_comments
from bugferry.operators.render import bugs_with_people, issue_body
from bugferry.operators.snapshot import current_issues, source_ids
from bugferry.options import DEFAULT, Options
from bugferry.sinks import attachment_files, jsonlines


@dataclass
class TrackerInput:
    bugs: DataFrame
    longdescs: DataFrame
    attachments: DataFrame
    attach_data: DataFrame
    profiles: DataFrame
    components: DataFrame
    duplicates: DataFrame

    @classmethod
    def from_tables(cls, t) -> "TrackerInput":
        return cls(
            t.bugs, t.longdescs, t.attachments, t.attach_data, t.profiles, t.components, t.duplicates
        )


@dataclass
class TableMigration:
    """The outputs of one table migration, all lazy DataFrames."""

    documents: DataFrame  # bug_id, issue, comments, document
    rejects: DataFrame  # bug_id, reason


def _bug_level(inp: TrackerInput, options: Options) -> DataFrame:
    b = bugs_with_people(inp.bugs, inp.profiles, inp.duplicates, options)
    b = b.join(component_names(inp.components), F.col("component_id") == F.col("_cid"), "left")
    return b.join(dupe_ids(inp.duplicates), F.col("bug_id") == F.col("_dupe"), "left")


def _kept_comments(inp: TrackerInput, options: Options) -> DataFrame:
    return inp.longdescs.filter(
        (F.col("bug_id") >= F.lit(options.min_bug_id)) & published(F.col("isprivate"), options)
    )


def _bad_authors(comments: DataFrame) -> DataFrame:
    """The bugs with a comment whose author is missing, that is, whose ``_uid`` is null."""
    return comments.filter(F.col("_uid").isNull()).select(F.col("bug_id").alias("_bad")).distinct()


def _reasons(*more: Column) -> Column:
    """Why a bug is rejected; empty if it is not."""
    return F.filter(
        F.array(
            F.when(F.col("creation_ts").isNull(), F.lit("no_creation_ts")),
            F.when(F.col("_r").isNull(), F.lit("reporter_not_found")),
            F.when(F.col("assigned_to").isNotNull() & F.col("_a").isNull(), F.lit("assignee_not_found")),
            F.when(F.col("_cid").isNull(), F.lit("component_not_found")),
            F.when(F.col("_bad").isNotNull(), F.lit("comment_author_not_found")),
            *more,
        ),
        lambda x: x.isNotNull(),
    )


def _issue(options: Options) -> Column:
    return F.struct(
        F.col("short_desc").alias("title"),
        issue_body(options).alias("body"),
        time.iso_with_zone(F.col("creation_ts"), options.source_tz).alias("created_at"),
        closed_flag(F.col("bug_status")).alias("closed"),
        label_array().alias("labels"),
    )


def plan_outcomes(inp: TrackerInput, options: Options = DEFAULT) -> DataFrame:
    """One row per selected bug: its import document, or the reasons it is rejected.

    Columns: bug_id, issue, comments, document (null when rejected), reasons (empty when
    accepted). Everything is computed in one plan, so a run writes it once.
    """
    bugs = _bug_level(inp, options)

    kept = _kept_comments(inp, options)
    users = inp.profiles.select(F.col("userid").alias("_uid")).distinct()
    bad_authors = _bad_authors(kept.join(users, F.col("who") == F.col("_uid"), "left"))

    comments = rendered_comments(inp.longdescs, inp.attachments, inp.profiles, options)
    # Every document holds all its comment texts, so a bug whose texts alone pass the limit
    # is rejected before its comments are gathered. The sum reads two columns and needs no
    # join; at most total_bytes / max_document_bytes bugs pass it, so the set is small.
    sizes = kept.groupBy("bug_id").agg(F.sum(F.octet_length("thetext")).alias("_bytes"))
    too_big = sizes.filter(F.col("_bytes") > F.lit(options.max_document_bytes)).select(
        F.col("bug_id").alias("_big")
    )
    gathered = (
        comments.join(F.broadcast(too_big), F.col("bug_id") == F.col("_big"), "left_anti")
        .groupBy(F.col("bug_id").alias("_cbug"))
        .agg(F.sort_array(F.collect_list(F.struct("bug_when", "comment_id", "body"))).alias("_cs"))
    )

    j = (
        bugs.join(bad_authors, F.col("bug_id") == F.col("_bad"), "left")
        .join(F.broadcast(too_big), F.col("bug_id") == F.col("_big"), "left")
        .join(gathered, F.col("bug_id") == F.col("_cbug"), "left")
    )
    reasons = _reasons(F.when(F.col("_big").isNotNull(), F.lit("document_too_large")))
    comment_list = F.transform(
        F.coalesce(F.col("_cs"), F.array()),
        lambda c: F.struct(c["body"].alias("body")),
    )
    staged = j.select(
        "bug_id", reasons.alias("_reasons"), _issue(options).alias("issue"), comment_list.alias("comments")
    )
    document = F.to_json(F.struct("issue", "comments"), {"ignoreNullFields": "false"})
    limit = F.lit(options.max_document_bytes)
    # The text of a document is built to measure it only if its parts could be too long.
    sound = F.size("_reasons") == 0
    oversize = sound & (_most_bytes() > limit) & (F.octet_length(document) > limit)
    return staged.select(
        "bug_id",
        "issue",
        "comments",
        F.when(sound & ~oversize, document).alias("document"),
        F.when(oversize, F.array_append("_reasons", F.lit("document_too_large")))
        .otherwise(F.col("_reasons"))
        .alias("reasons"),
    )


def _most_bytes() -> Column:
    """The length that the JSON text of ``issue`` and ``comments`` cannot pass: a byte takes at
    most six, as in \\u0000, and each text less than 64 more for its name and signs."""

    def total(texts: Column) -> Column:
        return F.aggregate(texts, F.lit(256).cast("bigint"), lambda a, x: a + 64 + 6 * F.coalesce(F.octet_length(x), F.lit(0)))

    issue = F.array("issue.title", "issue.body", "issue.created_at")
    return total(issue) + total(F.coalesce("issue.labels", F.array().cast("array<string>"))) + total(F.col("comments.body"))


def split_outcomes(outcomes: DataFrame) -> TableMigration:
    docs = outcomes.filter(F.size("reasons") == 0)
    rejects = outcomes.select("bug_id", F.explode("reasons").alias("reason"))
    return TableMigration(docs, rejects)


def plan_table_migration(inp: TrackerInput, options: Options = DEFAULT) -> TableMigration:
    """Documents and rejects of a table migration, as DataFrames (nothing is written)."""
    return split_outcomes(plan_outcomes(inp, options))


def restrict_to_unimported(inp: TrackerInput, issues: DataFrame) -> TrackerInput:
    """Keep only bugs that no current destination issue carries as its source id."""
    carried = (
        source_ids(current_issues(issues))
        .filter(F.col("source_id").isNotNull())
        .select(F.col("source_id").alias("_carried"))
        .distinct()
    )
    return restrict_to(inp, inp.bugs.join(carried, F.col("bug_id").cast("string") == F.col("_carried"), "left_anti"))


def restrict_to(inp: TrackerInput, bugs: DataFrame) -> TrackerInput:
    """The input with only ``bugs``, some of its bug rows, and their comments."""
    keep = bugs.select(F.col("bug_id").alias("_keep"))
    longdescs = inp.longdescs.join(keep, F.col("bug_id") == F.col("_keep"), "left_semi")
    return TrackerInput(
        bugs, longdescs, inp.attachments, inp.attach_data, inp.profiles, inp.components, inp.duplicates
    )


def with_seq(docs: DataFrame) -> DataFrame:
    return rows.number_rows(docs, ["bug_id"], rows.id_block(F.col("bug_id"), 16), "seq")


def write_outcomes(inp: TrackerInput, path: str, options: Options = DEFAULT) -> DataFrame:
    """Compute the per-bug outcomes once and keep them as a table; later steps read it."""
    plan_outcomes(inp, options).select("bug_id", "document", "reasons").write.mode("errorifexists").parquet(path)
    return inp.bugs.sparkSession.read.parquet(path)


def _json(value: Column | str) -> Column:
    """An issue, or a comment given by the column of its body, as JSON text."""
    return F.to_json(F.struct(value) if isinstance(value, str) else value, {"ignoreNullFields": "false"})


def _write_parts(inp: TrackerInput, out_dir: str, options: Options) -> tuple[DataFrame, DataFrame]:
    """Keep what import documents are made of as tables, one for bugs and one for comments.

    ``issues``: bug_id, copy (tells bugs apart whose bug_id is the same), start (the document up to its
    comments, null if rejected), reasons (as in ``plan_outcomes``). ``comments``: as ``rendered_comments``, with
    the bytes of their JSON text and of their source text; those whose author is missing are there without a body.
    The source comments are read once.
    """
    spark = inp.bugs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    more = [F.col("_uid"), F.octet_length("thetext").alias("text_bytes")]
    rendered = rendered_comments(
        _kept_comments(inp, options), inp.attachments, inp.profiles, options, authorless=True, more=more
    )
    comments = kept(rendered.withColumn("bytes", F.octet_length(_json("body"))), "comments")
    sizes = comments.groupBy(F.col("bug_id").alias("_cbug")).agg(
        F.sum(F.col("bytes") + 1).alias("_bytes"), F.sum("text_bytes").alias("_texts")
    )
    start = F.concat(F.lit('{"issue":'), _json(_issue(options)), F.lit(',"comments":['))
    # The last comment has no comma after it.
    size = F.octet_length("start") + F.coalesce(F.col("_bytes") - 1, F.lit(0)) + 2
    limit = F.lit(options.max_document_bytes)
    sound = F.size("reasons") == 0
    too_large = F.coalesce(F.col("_texts") > limit, F.lit(False)) | (sound & (size > limit))
    bugs = (
        _bug_level(inp, options)
        .join(_bad_authors(comments), F.col("bug_id") == F.col("_bad"), "left")
        .select("bug_id", F.monotonically_increasing_id().alias("copy"), start.alias("start"), _reasons().alias("reasons"))
        .join(sizes, F.col("bug_id") == F.col("_cbug"), "left")
        .withColumn("reasons", F.when(too_large, F.array_append("reasons", F.lit("document_too_large"))).otherwise(F.col("reasons")))
    )
    issues = kept(bugs.select("bug_id", "copy", F.when(sound, F.col("start")).alias("start"), "reasons"), "issues")
    return issues, comments


def _write_lines(issues: DataFrame, comments: DataFrame, out_dir: str) -> DataFrame:
    """Write the documents of ``issues`` to ``out_dir``/payloads and return where each one lies."""
    # Both tables grow with the bugs, but their files may look small enough to broadcast.
    own = comments.join(issues.select("bug_id", "copy").hint("merge"), "bug_id")
    ends = [F.struct(F.lit(k).alias("place"), body.alias("body")) for k, body in ((0, F.col("start")), (2, F.lit("]}\n")))]
    pieces = (
        own.select("bug_id", "copy", F.lit(1).alias("place"), "bug_when", "comment_id", "body")
        .unionByName(issues.select("bug_id", "copy", F.inline(F.array(*ends))), True)
        .withColumn("item", F.col("place") == 1)
    )
    return jsonlines.write_pieces(
        pieces, ["bug_id", "copy"], ["place", "bug_when", "comment_id", "body"],
        F.when(F.col("item"), _json("body")).otherwise(F.col("body")),
        os.path.join(out_dir, "payloads"), os.path.join(out_dir, "payload_lines"),
    )


def _accepted(issues: DataFrame) -> DataFrame:
    return issues.filter(F.size("reasons") == 0)


def write_documents(inp: TrackerInput, out_dir: str, options: Options = DEFAULT) -> DataFrame:
    """Write the import documents to ``out_dir``/payloads, as JSON Lines in ascending bug_id order, and
    return their bug_ids.

    A bug's comments stay rows of their own until they are written, so that no task holds a whole
    document, however many comments it has.
    """
    issues, comments = _write_parts(inp, out_dir, options)
    _write_lines(_accepted(issues), comments, out_dir)
    return _accepted(issues).select("bug_id")


def run_table_migration(
    spark: SparkSession, inp: TrackerInput, out_dir: str, options: Options = DEFAULT
) -> DataFrame:
    """Run a table migration into ``out_dir`` and return its documents (bug_id, document).

    Writes ``payloads/`` (JSON Lines in ascending bug_id order, from which the returned documents are
    read), ``rejects/`` (bug_id, reason), ``attachments/`` (one file for each attachment link of a
    document whose attachment has exactly one stored blob, whichever bug it belongs to) and
    ``attachment_manifest/``. The tables ``issues/``, ``comments/`` and ``payload_lines/`` hold the parts
    of the documents and their places in the files.
    """
    issues, comments = _write_parts(inp, out_dir, options)
    lines = _write_lines(_accepted(issues), comments, out_dir)
    rejects = issues.select("bug_id", F.explode("reasons").alias("reason"))
    rejects.write.mode("errorifexists").parquet(os.path.join(out_dir, "rejects"))
    accepted = _accepted(issues).select(F.col("bug_id").alias("_d"))
    attachment_files.write_attachment_files(
        spark,
        inp.longdescs.join(accepted, F.col("bug_id") == F.col("_d"), "left_semi"),
        inp.attachments,
        inp.attach_data,
        inp.bugs,
        os.path.join(out_dir, "attachments"),
        os.path.join(out_dir, "attachment_manifest"),
        options,
        same_bug=False,
    )
    return jsonlines.read_lines(lines, os.path.join(out_dir, "payloads"), "bug_id", "document")


def build_import_payloads(inp: TrackerInput, options: Options = DEFAULT) -> DataFrame:
    """The nested import document of each accepted bug, as columns."""
    return plan_table_migration(inp, options).documents.select("bug_id", "issue", "comments")



# ---- reference SQL (DuckDB) over the same tables, with the default options ------------------


def _payloads_sql() -> str:
    from bugferry.operators.audit import DANGLING_REFERENCES_REPORT_SQL
    from bugferry.operators.bugs import DERIVE_LABELS_SQL, FORMAT_TIMESTAMPS_SQL
    from bugferry.operators.comments import TIMED_COMMENTS_QUERY
    from bugferry.operators.render import RENDER_ISSUE_BODIES_SQL

    return f"""
WITH bodies AS ({RENDER_ISSUE_BODIES_SQL}),
ts AS ({FORMAT_TIMESTAMPS_SQL}),
lab AS ({DERIVE_LABELS_SQL}),
cs AS (
  SELECT bug_id, list({{'body': body}} ORDER BY bug_when NULLS FIRST, comment_id, body) AS comments
  FROM ({TIMED_COMMENTS_QUERY}) GROUP BY bug_id),
bad AS (
  SELECT bug_id FROM ({DANGLING_REFERENCES_REPORT_SQL})
  UNION SELECT bug_id FROM bugs WHERE creation_ts IS NULL)
SELECT b.bug_id,
  {{'title': b.short_desc, 'body': bodies.body, 'created_at': ts.created_at,
    'closed': coalesce(b.bug_status = 'RESOLVED', false), 'labels': lab.labels}} AS issue,
  coalesce(cs.comments, CAST([] AS STRUCT(body VARCHAR)[])) AS comments
FROM bugs b
JOIN bodies ON bodies.bug_id = b.bug_id
JOIN ts ON ts.bug_id = b.bug_id
JOIN lab ON lab.bug_id = b.bug_id
LEFT JOIN cs ON cs.bug_id = b.bug_id
WHERE b.bug_id >= 2 AND b.bug_id NOT IN (SELECT bug_id FROM bad)"""


BUILD_IMPORT_PAYLOADS_SQL = _payloads_sql()

WRITE_IMPORT_PAYLOADS_SQL = f"""
SELECT bug_id, row_number() OVER (ORDER BY bug_id) AS seq FROM ({BUILD_IMPORT_PAYLOADS_SQL})"""
