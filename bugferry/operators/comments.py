"""Comments and attachments of the table profile: attachment announcements, attachment
records, stored names, rendered comment bodies and per-bug comment lists.

Blobs never enter these plans; only the file writer joins them, late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry.functions import rows, text, time
from bugferry.operators.bugs import people_display
from bugferry.options import DEFAULT, Options


def published(col: Column, options: Options) -> Column:
    """Rows a run publishes: everything with ``include_private``, else isprivate not 1."""
    return F.lit(True) if options.include_private else text.not_one(col)


def attachment_comments(longdescs: DataFrame) -> DataFrame:
    """Comments that announce an attachment (type 5) and the attachment id each names."""
    aid = text.trimmed_id(F.col("extra_data"))
    # comment_id is the comments' key (checked by scan_comments), so no regrouping is needed.
    return longdescs.filter((F.col("type") == 5) & aid.isNotNull()).select(
        "comment_id", "bug_id", aid.alias("attach_id")
    )


def attachment_records(attachments: DataFrame) -> DataFrame:
    return attachments.dropDuplicates(["attach_id"]).select(
        F.col("attach_id").alias("_aid"),
        F.col("bug_id").alias("attachment_bug_id"),
        "filename",
        "description",
        "isprivate",
    )


def join_comment_attachments(longdescs: DataFrame, attachments: DataFrame) -> DataFrame:
    """Each attachment comment with the attachment record of the id it names (id alone)."""
    ac = attachment_comments(longdescs)
    j = ac.join(attachment_records(attachments), F.col("attach_id") == F.col("_aid"), "left")
    found = F.col("_aid").isNotNull()
    return j.select(
        "comment_id",
        "bug_id",
        "attach_id",
        found.alias("found"),
        "attachment_bug_id",
        "filename",
        "description",
        "isprivate",
        F.when(found, F.col("attachment_bug_id") == F.col("bug_id")).alias("same_bug"),
    )


def safe_name(filename: Column) -> Column:
    """The file name with path separators replaced, so it cannot leave the target folder."""
    return F.translate(text.nz(filename), "/\\", "__")


def stored_name(bug_id: Column, comment_id: Column, filename: Column) -> Column:
    return F.concat_ws("_", bug_id.cast("string"), comment_id.cast("string"), safe_name(filename))


def file_link(name: Column, options: Options) -> Column:
    return F.concat(F.lit(options.files_url), text.percent_encode(name))


def attachment_manifest(
    longdescs: DataFrame, attachments: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    """Stored file name and public link of each announced attachment that exists."""
    j = join_comment_attachments(longdescs, attachments).filter("found")
    name = stored_name(F.col("bug_id"), F.col("comment_id"), F.col("filename"))
    return j.select(
        "comment_id", "bug_id", "attach_id", name.alias("stored_name")
    ).withColumn("link", file_link(F.col("stored_name"), options))


def comment_body(options: Options) -> Column:
    """Table-profile comment body; expects comment, author and attachment columns."""
    block = F.concat(
        F.lit("\n---\nAttached file: ["),
        text.nz(F.col("filename")),
        F.lit("]("),
        file_link(stored_name(F.col("bug_id"), F.col("comment_id"), F.col("filename")), options),
        F.lit(")\nFile description: "),
        text.nz(F.col("description")),
        F.lit("\n"),
    )
    show_block = F.col("_aid").isNotNull() & published(F.col("att_private"), options)
    return F.concat(
        F.lit("Bugzilla Comment ID: "),
        F.col("comment_id").cast("string"),
        F.lit("\nDate: "),
        text.nz(time.as_text(F.col("bug_when"))),
        F.lit("\nFrom: "),
        F.col("author"),
        F.lit("\n\n"),
        text.nz(F.col("thetext")),
        F.lit("\n\n"),
        F.when(show_block, block).otherwise(F.lit("")),
    )


def attach_and_render(
    with_author: DataFrame, attachments: DataFrame, options: Options = DEFAULT, more: Sequence[Column] = ()
) -> DataFrame:
    """Comments that already carry their ``author`` display, rendered with their attachment
    block: comment_id, bug_id, bug_when, body and the columns ``more``."""
    aid = F.when(F.col("type") == 5, text.trimmed_id(F.col("extra_data")))
    att = attachment_records(attachments).withColumnRenamed("isprivate", "att_private")
    # Most comments announce nothing (null _ref); they are spread by comment_id.
    j = rows.left_join_spread(with_author.withColumn("_ref", aid), att, "_ref", "_aid", F.col("comment_id"))
    return j.select("comment_id", "bug_id", "bug_when", comment_body(options).alias("body"), *more)


def author_displays(profiles: DataFrame) -> DataFrame:
    return people_display(profiles).select(F.col("userid").alias("_uid"), F.col("display").alias("author"))


def rendered_comments(
    longdescs: DataFrame,
    attachments: DataFrame,
    profiles: DataFrame,
    options: Options = DEFAULT,
    authorless: bool = False,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Published comments of selected bugs whose author is found, with their bodies.

    With ``authorless``, comments whose author is missing stay too, without a body. ``more`` are further
    columns, made from those of ``longdescs`` and ``_uid``, the author found.
    Keeps bug_when for ordering. comment_id is the comments' key (scan_comments checks it),
    so rows are not regrouped by it.
    """
    c = longdescs.filter(
        (F.col("bug_id") >= F.lit(options.min_bug_id)) & published(F.col("isprivate"), options)
    )
    # A few shared accounts write many comments: adaptive execution splits their rows.
    with_author = c.join(author_displays(profiles), F.col("who") == F.col("_uid"), "left" if authorless else "inner")
    return attach_and_render(with_author, attachments, options, more)


def render_comments(
    longdescs: DataFrame, attachments: DataFrame, profiles: DataFrame, options: Options = DEFAULT
) -> DataFrame:
    return rendered_comments(longdescs, attachments, profiles, options).select(
        "comment_id", "bug_id", "body"
    )


def nest_comments(bugs: DataFrame, longdescs: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Each bug's published comment ids in (bug_when, comment_id) order; [] if none.

    Comments are pre-aggregated per bug before the join, so a bug without comments gets an
    empty list, never a list holding null.
    """
    c = longdescs.filter(published(F.col("isprivate"), options)).select(
        "bug_id", "bug_when", "comment_id"
    )
    lists = c.groupBy(F.col("bug_id").alias("_bid")).agg(
        F.array_distinct(
            F.transform(
                F.sort_array(F.collect_list(F.struct("bug_when", "comment_id"))),
                lambda s: s["comment_id"],
            )
        ).alias("_ids")
    )
    b = bugs.filter(F.col("bug_id") >= F.lit(options.min_bug_id)).select("bug_id")
    ids = F.coalesce(F.col("_ids"), F.array().cast("array<bigint>"))
    return (
        b.join(lists, F.col("bug_id") == F.col("_bid"), "left")
        .select("bug_id", ids.alias("comment_ids"))
        .withColumn("n", F.size("comment_ids").cast("bigint"))
    )


# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------

ATTACHMENT_COMMENTS_CTE = r"""ac AS (
  SELECT comment_id, bug_id, CAST(x AS BIGINT) AS attach_id
  FROM (SELECT comment_id, bug_id, type,
               regexp_replace(extra_data, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS x
        FROM longdescs)
  WHERE type = 5 AND regexp_matches(x, '^[0-9]{1,18}$')
)"""

ATTACHMENT_COMMENTS_SQL = f"WITH {ATTACHMENT_COMMENTS_CTE} SELECT comment_id, bug_id, attach_id FROM ac"

JOIN_COMMENT_ATTACHMENTS_SQL = f"""
WITH {ATTACHMENT_COMMENTS_CTE}
SELECT ac.comment_id, ac.bug_id, ac.attach_id, a.attach_id IS NOT NULL AS found,
       a.bug_id AS attachment_bug_id, a.filename, a.description, a.isprivate,
       CASE WHEN a.attach_id IS NOT NULL THEN a.bug_id = ac.bug_id END AS same_bug
FROM ac LEFT JOIN attachments a ON a.attach_id = ac.attach_id"""

ATTACHMENT_MANIFEST_SQL = f"""
WITH {ATTACHMENT_COMMENTS_CTE}, m AS (
  SELECT ac.comment_id, ac.bug_id, ac.attach_id,
         ac.bug_id || '_' || ac.comment_id || '_'
           || replace(replace(coalesce(a.filename, ''), '/', '_'), chr(92), '_') AS stored_name
  FROM ac JOIN attachments a ON a.attach_id = ac.attach_id
)
SELECT comment_id, bug_id, attach_id, stored_name,
       'https://files.example.invalid/att/' || url_encode(stored_name) AS link
FROM m"""


def _rendered_comments_sql(extra: str = "") -> str:
    """Rendered comments, with ``extra`` columns of ``longdescs c`` after bug_id."""
    return rf"""
WITH {ATTACHMENT_COMMENTS_CTE}, p AS (
  SELECT userid, coalesce(realname, '') || ' \<<' || login_name || '>\>' AS display FROM profiles
)
SELECT c.comment_id, c.bug_id,{extra}
  'Bugzilla Comment ID: ' || c.comment_id || chr(10)
  || 'Date: ' || coalesce(strftime(c.bug_when, '%Y-%m-%d %H:%M:%S'), '') || chr(10)
  || 'From: ' || p.display || chr(10) || chr(10)
  || coalesce(c.thetext, '') || chr(10) || chr(10)
  || CASE WHEN a.attach_id IS NOT NULL AND coalesce(a.isprivate, 0) <> 1 THEN
       chr(10) || '---' || chr(10) || 'Attached file: [' || coalesce(a.filename, '') || ']('
       || 'https://files.example.invalid/att/'
       || url_encode(c.bug_id || '_' || c.comment_id || '_'
                     || replace(replace(coalesce(a.filename, ''), '/', '_'), chr(92), '_'))
       || ')' || chr(10) || 'File description: ' || coalesce(a.description, '') || chr(10)
     ELSE '' END AS body
FROM longdescs c
JOIN p ON p.userid = c.who
LEFT JOIN ac ON ac.comment_id = c.comment_id
LEFT JOIN attachments a ON a.attach_id = ac.attach_id
WHERE c.bug_id >= 2 AND coalesce(c.isprivate, 0) <> 1"""


RENDER_COMMENTS_SQL = _rendered_comments_sql()
# The same rows with each comment's time, for ordering a bug's comments.
TIMED_COMMENTS_QUERY = _rendered_comments_sql(" c.bug_when,")

NEST_COMMENTS_SQL = """
SELECT b.bug_id, coalesce(l.ids, []::BIGINT[]) AS comment_ids, len(coalesce(l.ids, []::BIGINT[])) AS n
FROM bugs b LEFT JOIN (
  SELECT bug_id, list(comment_id ORDER BY bug_when NULLS FIRST, comment_id) AS ids
  FROM (SELECT DISTINCT bug_id, comment_id, bug_when FROM longdescs WHERE coalesce(isprivate, 0) <> 1)
  GROUP BY bug_id
) l ON l.bug_id = b.bug_id
WHERE b.bug_id >= 2"""
