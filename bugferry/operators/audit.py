"""Integrity reports over the relational tables: what a table migration would reject or skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.functions import text
from bugferry.operators.bugs import select_bugs
from bugferry.operators.comments import attachment_comments
from bugferry.options import DEFAULT, Options

_REPORT_COLS = ["kind", "id", "bug_id"]


def _kind(df: DataFrame, kind: str, id_col: str, bug_col: str | None) -> DataFrame:
    bug = F.col(bug_col) if bug_col else F.lit(None).cast("bigint")
    return df.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), bug.alias("bug_id"))


def attachment_integrity_report(
    longdescs: DataFrame, attachments: DataFrame, attach_data: DataFrame
) -> DataFrame:
    """Every broken link between attachment comments, attachment records and stored blobs."""
    c = longdescs.select("comment_id", "bug_id", "type", "extra_data")
    is_announce = F.coalesce(F.col("type") == 5, F.lit(False))
    valid_id = text.is_digits(text.strip_ws(F.col("extra_data")), None)
    no_id = c.filter(is_announce & ~valid_id)
    other = c.filter(~is_announce & F.col("extra_data").isNotNull())

    ac = attachment_comments(longdescs)
    att = attachments.select(F.col("attach_id").alias("_aid"), F.col("bug_id").alias("_abug")).dropDuplicates(
        ["_aid"]
    )
    ac_att = ac.join(att, F.col("attach_id") == F.col("_aid"), "left")
    unknown = ac_att.filter(F.col("_aid").isNull())
    other_bug = ac_att.filter(F.col("_aid").isNotNull() & (F.col("_abug") != F.col("bug_id")))

    blob_counts = attach_data.groupBy(F.col("id").alias("_bid")).agg(F.count(F.lit(1)).alias("_n"))
    conflict = blob_counts.filter("_n > 1")
    att_ids = attachments.select("attach_id", "bug_id")
    no_blob = att_ids.join(blob_counts, F.col("attach_id") == F.col("_bid"), "left_anti")
    orphan = blob_counts.join(att_ids, F.col("_bid") == F.col("attach_id"), "left_anti")
    announced = ac.select(F.col("attach_id").alias("_named")).distinct()
    unannounced = att_ids.join(announced, F.col("attach_id") == F.col("_named"), "left_anti")

    parts = [
        _kind(no_id, "comment_no_id", "comment_id", "bug_id"),
        _kind(other, "id_on_other_type", "comment_id", "bug_id"),
        _kind(unknown, "unknown_attachment", "comment_id", "bug_id"),
        _kind(other_bug, "other_bug", "comment_id", "bug_id"),
        _kind(no_blob, "no_blob", "attach_id", "bug_id"),
        _kind(conflict, "blob_conflict", "_bid", None),
        _kind(orphan, "orphan_blob", "_bid", None),
        _kind(unannounced, "unannounced", "attach_id", "bug_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["kind", "id"])


def dangling_references_report(
    bugs: DataFrame,
    longdescs: DataFrame,
    profiles: DataFrame,
    components: DataFrame,
    options: Options = DEFAULT,
) -> DataFrame:
    """Bugs whose people or component references point at nothing."""
    b = select_bugs(bugs, options.min_bug_id).select("bug_id", "reporter", "assigned_to", "component_id")
    users = profiles.select(F.col("userid").alias("_uid")).distinct()
    comps = components.select(F.col("id").alias("_cid")).distinct()

    def missing(col: str, dim: DataFrame, key: str, keep_null: bool) -> DataFrame:
        d = b.select("bug_id", F.col(col).alias("ref_id"))
        if not keep_null:
            d = d.filter(F.col("ref_id").isNotNull())
        return d.join(dim, F.col("ref_id") == F.col(key), "left_anti").select(
            "bug_id", F.lit(col).alias("field"), "ref_id"
        )

    published = longdescs.filter(text.not_one(F.col("isprivate"))).select(
        "bug_id", F.col("who").alias("ref_id")
    )
    who = (
        published.join(b.select(F.col("bug_id").alias("_b")), F.col("bug_id") == F.col("_b"), "left_semi")
        .join(users, F.col("ref_id") == F.col("_uid"), "left_anti")
        .select("bug_id", F.lit("who").alias("field"), "ref_id")
    )
    return (
        missing("reporter", users, "_uid", True)
        .unionByName(missing("assigned_to", users, "_uid", False))
        .unionByName(missing("component_id", comps, "_cid", True))
        .unionByName(who)
        .distinct()
    )


# ---- reference SQL (DuckDB) over the same tables, used to test the reports above -------------

DANGLING_REFERENCES_REPORT_SQL = """
WITH b AS (SELECT * FROM bugs WHERE bug_id >= 2)
SELECT DISTINCT * FROM (
  SELECT bug_id, 'reporter' AS field, reporter AS ref_id FROM b
  WHERE reporter IS NULL OR reporter NOT IN (SELECT userid FROM profiles)
  UNION ALL
  SELECT bug_id, 'assigned_to', assigned_to FROM b
  WHERE assigned_to IS NOT NULL AND assigned_to NOT IN (SELECT userid FROM profiles)
  UNION ALL
  SELECT bug_id, 'component_id', component_id FROM b
  WHERE component_id IS NULL OR component_id NOT IN (SELECT id FROM components)
  UNION ALL
  SELECT c.bug_id, 'who', c.who FROM longdescs c
  WHERE c.bug_id IN (SELECT bug_id FROM b) AND coalesce(c.isprivate, 0) <> 1
    AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.userid = c.who)
)"""

ATTACHMENT_INTEGRITY_REPORT_SQL = r"""
WITH c AS (
  SELECT comment_id, bug_id, type, extra_data,
         regexp_replace(extra_data, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS x
  FROM longdescs
), ac AS (
  SELECT comment_id, bug_id, CAST(x AS BIGINT) AS attach_id FROM c
  WHERE type = 5 AND regexp_matches(x, '^[0-9]{1,18}$')
), blobs AS (SELECT id, count(*) AS n FROM attach_data GROUP BY id)
SELECT DISTINCT ON (kind, id) kind, id, bug_id FROM (
  SELECT 'comment_no_id' AS kind, comment_id AS id, bug_id FROM c
  WHERE type = 5 AND (extra_data IS NULL OR NOT regexp_matches(x, '^[0-9]{1,18}$'))
  UNION ALL
  SELECT 'id_on_other_type', comment_id, bug_id FROM c
  WHERE coalesce(type <> 5, true) AND extra_data IS NOT NULL
  UNION ALL
  SELECT 'unknown_attachment', comment_id, bug_id FROM ac
  WHERE attach_id NOT IN (SELECT attach_id FROM attachments)
  UNION ALL
  SELECT 'other_bug', ac.comment_id, ac.bug_id FROM ac JOIN attachments a ON a.attach_id = ac.attach_id
  WHERE a.bug_id <> ac.bug_id
  UNION ALL
  SELECT 'no_blob', attach_id, bug_id FROM attachments WHERE attach_id NOT IN (SELECT id FROM blobs)
  UNION ALL
  SELECT 'blob_conflict', id, NULL FROM blobs WHERE n > 1
  UNION ALL
  SELECT 'orphan_blob', id, NULL FROM blobs WHERE id NOT IN (SELECT attach_id FROM attachments)
  UNION ALL
  SELECT 'unannounced', attach_id, bug_id FROM attachments WHERE attach_id NOT IN (SELECT attach_id FROM ac)
)"""
