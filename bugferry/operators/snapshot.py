"""Saved destination issue pages: current rows, source ids carried in bodies, page slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugferry.functions import rows

ISSUE_ORDER = ["fetched_at", "page", "pos"]
DB_MARKER = "Original Bugzilla Bug ID"
XML_MARKER = "# Bugzilla Bug ID: "


def current_issues(issues: DataFrame) -> DataFrame:
    """Per issue id, the row saved last: greatest (fetched_at, page, pos)."""
    return rows.latest(issues, ["id"], ISSUE_ORDER)


def scan_issue_snapshot(issues: DataFrame) -> DataFrame:
    """One current row per issue id, with the number of saved rows it had."""
    cols = ["id", "number", "title", "body", "state", "created_at", *ISSUE_ORDER]
    cur = rows.latest_with_count(issues.select(*cols), "id", ISSUE_ORDER, "pages")
    return cur.select("id", "number", "title", "body", "state", "created_at", "pages")


def source_id_of(body: Column) -> tuple[Column, Column]:
    """(source_id, profile) recovered from an issue body; both null when there is no marker.

    Table profile: the first line holds the marker; the id is between that line's first '['
    and the next ']'. XML profile: the body starts with a line feed and the second line
    starts with the XML marker; the id is the rest of that line.
    """
    first = F.substring_index(body, "\n", 1)
    db = F.coalesce(first.contains(DB_MARKER), F.lit(False))
    pair = r"^[^\[]*\[([^\]]*)\]"
    db_id = F.when(first.rlike(pair), F.regexp_extract(first, pair, 1))
    second = F.substring_index(F.substring(body, 2, 2147483647), "\n", 1)
    xml = F.coalesce(body.startswith("\n") & second.startswith(XML_MARKER), F.lit(False))
    xml_id = F.substring(second, len(XML_MARKER) + 1, 2147483647)
    sid = F.when(db, db_id).when(xml, xml_id)
    profile = F.when(db, F.lit("db")).when(xml, F.lit("xml"))
    return sid, profile


def source_ids(current: DataFrame) -> DataFrame:
    """Current issues with their carried source id and the profile that wrote it."""
    sid, profile = source_id_of(F.col("body"))
    return current.select(
        F.col("id").alias("issue_id"),
        F.col("number").alias("issue_number"),
        "state",
        sid.alias("source_id"),
        profile.alias("profile"),
    )


def extract_source_ids(issues: DataFrame) -> DataFrame:
    return source_ids(current_issues(issues)).select("issue_id", "issue_number", "source_id", "profile")


def open_issues(issues: DataFrame) -> DataFrame:
    return current_issues(issues).filter(F.col("state") == "open")


def page_slice(
    issues: DataFrame, page_size: int = 100, first_page: int = 0, pages: int = 6
) -> DataFrame:
    """Fixed-size pages [first_page, first_page + pages) of the current open issues by
    (number, id). Only the first (first_page + pages) * page_size rows are ever ranked: a
    per-partition top-k, merged in one small task."""
    end = (first_page + pages) * page_size
    if end <= 0 or pages <= 0:
        return open_issues(issues).select(
            F.col("id").alias("issue_id"),
            F.col("number").alias("issue_number"),
            F.lit(0).alias("page"),
            F.lit(0).alias("pos"),
        ).filter(F.lit(False))
    top = open_issues(issues).select("id", "number").orderBy("number", "id").limit(end)
    rank = F.row_number().over(Window.orderBy("number", "id")) - 1
    ranked = top.withColumn("_r", rank)
    return ranked.select(
        F.col("id").alias("issue_id"),
        F.col("number").alias("issue_number"),
        F.floor(F.col("_r") / page_size).cast("int").alias("page"),
        (F.col("_r") % page_size).cast("int").alias("pos"),
    ).filter(F.col("page") >= first_page)


# ---- reference SQL (DuckDB) over the same tables, used to test the operators above ----------

CURRENT_ISSUES_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
    FROM issues) WHERE rn = 1
)"""

SOURCE_IDS_CTE = CURRENT_ISSUES_CTE + r""", src AS (
  SELECT id AS issue_id, number AS issue_number, state,
    CASE WHEN strpos(split_part(body, chr(10), 1), 'Original Bugzilla Bug ID') > 0 THEN
           CASE WHEN regexp_matches(split_part(body, chr(10), 1), '^[^\[]*\[[^\]]*\]')
                THEN regexp_extract(split_part(body, chr(10), 1), '^[^\[]*\[([^\]]*)\]', 1) END
         WHEN starts_with(body, chr(10) || '# Bugzilla Bug ID: ')
           THEN substr(split_part(body, chr(10), 2), 20) END AS source_id,
    CASE WHEN strpos(split_part(body, chr(10), 1), 'Original Bugzilla Bug ID') > 0 THEN 'db'
         WHEN starts_with(body, chr(10) || '# Bugzilla Bug ID: ') THEN 'xml' END AS profile
  FROM cur
)"""

SCAN_ISSUE_SNAPSHOT_SQL = """
SELECT id, number, title, body, state, created_at, pages FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS pages
  FROM issues) WHERE rn = 1"""

EXTRACT_SOURCE_IDS_SQL = f"WITH {SOURCE_IDS_CTE} SELECT issue_id, issue_number, source_id, profile FROM src"

PAGE_SLICE_SQL = f"""
WITH {CURRENT_ISSUES_CTE}, o AS (
  SELECT id, number, row_number() OVER (ORDER BY number, id) - 1 AS r FROM cur WHERE state = 'open'
)
SELECT id AS issue_id, number AS issue_number, CAST(r // 100 AS INTEGER) AS page,
       CAST(r % 100 AS INTEGER) AS pos
FROM o WHERE r // 100 < 6"""
