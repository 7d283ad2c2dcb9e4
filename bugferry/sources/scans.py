"""Scans: read each table with its declared schema, check its key, and split off the rows
that break it into a quarantine with a reason.

Every scan returns ``(rows, quarantine)``; callers decide where the quarantine is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from bugferry import workspace
from bugferry.functions import rows as rowfn
from bugferry.functions import text
from bugferry.sources.schemas import BUGS, LONGDESCS, XML_BUGS

CARD_ORDER = ["page", "pos"]


def _reason(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason if not isinstance(reason, str) else F.lit(reason))


def scan_bugs(bugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bugs whose id is present and unique; null or repeated ids go to the quarantine."""
    b = bugs.select(*BUGS.fieldNames())
    n = F.count(F.lit(1)).over(Window.partitionBy("bug_id"))
    counted = b.withColumn("_n", n)
    good = counted.filter(F.col("bug_id").isNotNull() & (F.col("_n") == 1)).drop("_n")
    bad = counted.filter(F.col("bug_id").isNull() | (F.col("_n") > 1))
    bad = _reason(
        bad, F.when(F.col("bug_id").isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key"))
    ).drop("_n")
    return good, bad


def scan_comments(longdescs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per comment id whose rows agree; keyless and conflicting rows are quarantined.

    One partially aggregated shuffle by comment_id compares each id's least and greatest row;
    only the ids that disagree are joined back to collect their rows.
    """
    cols = LONGDESCS.fieldNames()
    c = longdescs.select(*cols)
    keyless = c.filter(F.col("comment_id").isNull() | F.col("bug_id").isNull())
    keyed = c.filter(F.col("comment_id").isNotNull())
    row = F.struct(*[F.col(x) for x in cols if x != "comment_id"])
    agg = keyed.groupBy("comment_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    good = agg.filter(same & F.col("_lo.bug_id").isNotNull()).select("comment_id", "_lo.*")
    conflict_ids = agg.filter(~same).select(F.col("comment_id").alias("_cid"))
    # A keyless row of a conflicting id is quarantined once, as keyless.
    conflicting = keyed.filter(F.col("bug_id").isNotNull()).join(
        conflict_ids, F.col("comment_id") == F.col("_cid"), "left_semi"
    )
    quarantine = _reason(keyless, "null_key").unionByName(_reason(conflicting, "conflicting_rows"))
    return good.select(*cols), quarantine


def scan_attachments(attachments: DataFrame, attach_data: DataFrame) -> DataFrame:
    """Attachment metadata with the size of its single stored blob (null when absent or
    stored more than once) and a conflict flag."""
    blobs = attach_data.groupBy(F.col("id").alias("_bid")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.octet_length("thedata")).alias("_len")
    )
    a = attachments.dropDuplicates(["attach_id"]).select(
        "attach_id", "bug_id", "filename", "description", "mimetype", "isprivate"
    )
    j = a.join(blobs, F.col("attach_id") == F.col("_bid"), "left")
    conflict = F.coalesce(F.col("_n") > 1, F.lit(False))
    return j.select(
        "attach_id",
        "bug_id",
        "filename",
        "description",
        "mimetype",
        "isprivate",
        F.when(~conflict, F.col("_len")).cast("bigint").alias("blob_bytes"),
        conflict.alias("has_conflict"),
    )


def scan_dimensions(
    profiles: DataFrame, components: DataFrame, duplicates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """People, components and duplicate edges as one small dimension table.

    An id repeated with differing values is quarantined, not guessed.
    """
    people = profiles.select(
        F.lit("person").alias("kind"),
        F.col("userid").alias("id"),
        F.lit(None).cast("bigint").alias("ref"),
        F.col("realname").alias("name"),
        F.col("login_name").alias("detail"),
    )
    comps = components.select(
        F.lit("component").alias("kind"),
        F.col("id"),
        F.lit(None).cast("bigint").alias("ref"),
        F.col("name"),
        F.lit(None).cast("string").alias("detail"),
    )
    dups = duplicates.select(
        F.lit("duplicate").alias("kind"),
        F.col("dupe").alias("id"),
        F.col("dupe_of").alias("ref"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("detail"),
    )
    allrows = people.unionByName(comps).unionByName(dups).distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy("kind", "id", "ref"))
    counted = allrows.withColumn("_n", n)
    good = counted.filter("_n = 1").drop("_n")
    bad = _reason(counted.filter("_n > 1").drop("_n"), "differing_values")
    return good, bad


def xml_numeric_id(col) -> "F.Column":
    return text.trimmed_id(col)


def xml_records(xml_bugs: DataFrame) -> DataFrame:
    """XML records, one per (export_file, record_pos).

    A record has exactly one position in its export file, so the pair is a key already and
    per-record jobs need no shuffle; only numbering and counting regroup records.
    """
    return xml_bugs


def scan_xml_export(xml_bugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each record's id check and list sizes; records without a numeric id are quarantined."""
    r = xml_records(xml_bugs)
    nid = xml_numeric_id(F.col("bug_id"))
    out = r.select(
        "export_file",
        "record_pos",
        "bug_id",
        nid.alias("numeric_id"),
        F.coalesce(F.size("long_desc"), F.lit(0)).cast("int").alias("comments"),
        F.coalesce(F.size("attachment"), F.lit(0)).cast("int").alias("attachments"),
    )
    out = out.withColumn("comments", F.when(F.col("comments") < 0, 0).otherwise(F.col("comments")))
    out = out.withColumn(
        "attachments", F.when(F.col("attachments") < 0, 0).otherwise(F.col("attachments"))
    ).withColumn("valid", F.col("numeric_id").isNotNull())
    quarantine = _reason(r.filter(nid.isNull()), "invalid_bug_id")
    return out, quarantine


def _recut_export(spark: SparkSession, paths: list[str] | str) -> str:
    """Writes the records of XML export files anew, each with its place, into files that tasks wrote, and
    returns their folder.

    The files are read as text that ends at every ``</bug>``, so a large file is cut at record ends and
    read by several tasks. A record's place is its row in its stretch of the file, after the rows
    of the stretches before.
    """
    texts = (
        spark.read.option("lineSep", "</bug>").option("recursiveFileLookup", "true").text(paths)
        .select(
            "value",
            F.input_file_name().alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # One row for each stretch.
    stretches = texts.groupBy(F.col("_file").alias("_f"), F.col("_start").alias("_s")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_f").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    opening = r"<bug(\s[^>]*)?>"
    name = F.replace(F.replace("_file", F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
    record = F.concat(
        F.lit("<bug"),
        F.regexp_extract("value", opening, 1),
        F.lit("><export_file>"),
        name,
        F.lit("</export_file><record_pos>"),
        (F.col("_row") - F.col("_first") + F.col("_before")).cast("string"),
        F.lit("</record_pos>"),
        F.regexp_replace("value", f"(?s)^.*?{opening}", ""),
        F.lit("</bug>"),
    )
    placed = texts.filter(F.col("value").rlike(opening)).join(
        stretches, (F.col("_file") == F.col("_f")) & (F.col("_start") == F.col("_s"))
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The records of a task between the tags that make one XML document of them."""
        yield pa.RecordBatch.from_pydict({"value": ["<bugzilla>"]})
        yield from batches
        yield pa.RecordBatch.from_pydict({"value": ["</bugzilla>"]})

    folder = workspace.scratch_dir(spark, "xml_records")
    placed.select(record.alias("value")).mapInArrow(documents, "value string").write.text(folder)
    return folder


def read_xml_export(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read XML export files (one ``<bug>`` per record) with the explicit all-text schema.

    Surrounding spaces are kept and no types are inferred. Tags that the schema does not declare
    are kept too; a first pass over the records finds them. ``export_file`` is a record's file
    and ``record_pos`` its place there, from 0. Several tasks share a large file, unless it is
    compressed. A record that a broken file ends in the middle of has no id.
    """
    folder = _recut_export(spark, paths)
    reader = (
        spark.read.format("xml")
        .option("rowTag", "bug")
        .option("ignoreSurroundingSpaces", "false")
        .option("inferSchema", "false")
    )
    return reader.schema(_widened(XML_BUGS, reader.load(folder).schema)).load(folder)


def _widened(declared: DataType, found: DataType) -> DataType:
    """``declared`` with the fields, at any depth, that only ``found`` has."""
    if isinstance(declared, ArrayType):
        inner = found.elementType if isinstance(found, ArrayType) else found
        return ArrayType(_widened(declared.elementType, inner))
    if not isinstance(declared, StructType) or not isinstance(found, StructType):
        return declared
    there = {f.name: f.dataType for f in found.fields}
    own = [StructField(f.name, _widened(f.dataType, there.get(f.name, f.dataType))) for f in declared.fields]
    return StructType(own + [f for f in found.fields if f.name not in declared.fieldNames()])


def scan_board_snapshot(board_columns: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per card (first listing), with its column's project and the issue number text."""
    first = rowfn.earliest(cards, ["card_id"], CARD_ORDER)
    cols = board_columns.dropDuplicates(["column_id"]).select(
        F.col("column_id").alias("_col"), "project_id", "project_name"
    )
    j = first.join(cols, F.col("column_id") == F.col("_col"), "left")
    return j.select(
        "card_id",
        "column_id",
        "project_id",
        "project_name",
        "content_url",
        F.when(F.col("content_url").isNotNull(), text.after_last_slash(F.col("content_url"))).alias(
            "card_number"
        ),
    )


def scan_commits(commits: DataFrame) -> DataFrame:
    """Each commit once, however many refs listed it."""
    return commits.select("sha", "author", "committed_at", "message").dropDuplicates(["sha"])


# ---- reference SQL (DuckDB) over the same tables, used to test the scans above ---------------

SCAN_BUGS_SQL = """
SELECT bug_id, short_desc, bug_status, resolution, bug_severity, priority, version, component_id,
       reporter, assigned_to, creation_ts, delta_ts
FROM bugs WHERE bug_id IN (SELECT bug_id FROM bugs WHERE bug_id IS NOT NULL GROUP BY bug_id HAVING count(*) = 1)"""

SCAN_ATTACHMENTS_SQL = """
WITH blobs AS (SELECT id, count(*) AS n, max(octet_length(thedata)) AS len FROM attach_data GROUP BY id)
SELECT a.attach_id, a.bug_id, a.filename, a.description, a.mimetype, a.isprivate,
       CASE WHEN coalesce(b.n, 0) <= 1 THEN b.len END AS blob_bytes, coalesce(b.n > 1, false) AS has_conflict
FROM attachments a LEFT JOIN blobs b ON b.id = a.attach_id"""

SCAN_BOARD_SNAPSHOT_SQL = """
SELECT c.card_id, c.column_id, b.project_id, b.project_name, c.content_url,
       regexp_extract(c.content_url, '[^/]*$') AS card_number
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY page, pos) AS rn FROM cards) c
LEFT JOIN board_columns b ON b.column_id = c.column_id
WHERE c.rn = 1"""

SCAN_XML_EXPORT_SQL = r"""
SELECT export_file, record_pos, bug_id,
       CASE WHEN regexp_matches(t, '^[0-9]{1,18}$') THEN CAST(t AS BIGINT) END AS numeric_id,
       CAST(coalesce(len(long_desc), 0) AS INTEGER) AS comments,
       CAST(coalesce(len(attachment), 0) AS INTEGER) AS attachments,
       coalesce(regexp_matches(t, '^[0-9]{1,18}$'), false) AS valid
FROM (SELECT *, regexp_replace(bug_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM xml_bugs)"""

SCAN_COMMENTS_SQL = """
SELECT DISTINCT comment_id, bug_id, who, bug_when, thetext, type, extra_data, isprivate
FROM longdescs
WHERE bug_id IS NOT NULL AND comment_id IN (
  SELECT comment_id FROM (
    SELECT DISTINCT comment_id, bug_id, who, bug_when, thetext, type, extra_data, isprivate
    FROM longdescs WHERE comment_id IS NOT NULL)
  GROUP BY comment_id HAVING count(*) = 1)"""

SCAN_DIMENSIONS_SQL = """
WITH entries AS (
  SELECT 'person' AS kind, userid AS id, CAST(NULL AS BIGINT) AS ref, realname AS name, login_name AS detail FROM profiles
  UNION
  SELECT 'component', id, NULL, name, NULL FROM components
  UNION
  SELECT 'duplicate', dupe, dupe_of, NULL, NULL FROM duplicates)
SELECT kind, id, ref, name, detail
FROM (SELECT *, count(*) OVER (PARTITION BY kind, id, ref) AS n FROM entries)
WHERE n = 1"""
