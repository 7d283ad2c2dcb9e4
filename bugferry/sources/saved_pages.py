"""Readers for saved destination responses and exported commit logs.

- Issue pages: each file is one saved response of the issue listing, a JSON array of issue
  objects. The page number comes from the name of the file (``...page-<n>.json``) or folder
  (``page=<n>``), the listing place from the array position, and the fetch time from the
  object's ``fetched_at`` where whoever saved the page added one, else from the file's
  modification time.
- Card pages: the same for a board column's card listing; the column id comes from the
  folder name (``column-<id>`` or ``column=<id>``).
- Project and column pages: listings of a destination's projects, and of each project's columns
  below a folder named after the project's id.
- A response that is no array is a refusal, such as ``{"message": "..."}``; it holds no entries.
- Commit logs: the output of ``git log -z --format=%H%x1f%ae%x1f%cI%x1f%B`` per ref: records
  separated by NUL, fields by the unit separator. A commit reachable from several refs
  appears in several logs; ``scan_commits`` keeps it once.

Each file is read whole and split into rows with ``from_json`` / ``posexplode``, so pages
are parsed in parallel across files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

ISSUE_OBJECT = StructType(
    [
        StructField("id", LongType()),
        StructField("number", LongType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
        StructField("state", StringType()),
        StructField("created_at", TimestampType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Times in saved pages; fractions of a second are optional.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

CARD_OBJECT = StructType(
    [
        StructField("id", LongType()),
        StructField("content_url", StringType()),
        StructField("note", StringType()),
    ]
)


NAMED_OBJECT = StructType([StructField("id", LongType()), StructField("name", StringType())])

#: Entries of one listing page at most, for places across pages.
PAGE_SIZE = 10_000


def _responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)


def _is_listing() -> Column:
    return F.col("value").rlike(r"^\s*\[")


def refused_responses(spark: SparkSession, *paths: str) -> DataFrame:
    """path and message of each saved response that is no listing."""
    found = [
        _responses(spark, path)
        .filter(~_is_listing())
        .select(F.col("_metadata.file_path").alias("path"), F.get_json_object("value", "$.message").alias("message"))
        for path in paths
    ]
    return reduce(DataFrame.unionByName, found)


def _pages(spark: SparkSession, path: str, item: StructType) -> DataFrame:
    raw = _responses(spark, path).filter(_is_listing())
    raw = raw.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    parsed = raw.select(
        "_path",
        "fetched_at",
        F.posexplode(F.from_json("value", ArrayType(item), {"timestampFormat": TIME_FORMAT})).alias(
            "pos", "o"
        ),
    )
    return parsed.withColumn(
        "page", F.regexp_extract("_path", r"page[-=]([0-9]+)(\.json$|/)", 1).try_cast("int")
    )


def read_issue_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved issue listing pages as rows of the issues table."""
    p = _pages(spark, path, ISSUE_OBJECT)
    return p.select(
        F.col("o.id").alias("id"),
        F.col("o.number").alias("number"),
        F.col("o.title").alias("title"),
        F.col("o.body").alias("body"),
        F.col("o.state").alias("state"),
        F.col("o.created_at").alias("created_at"),
        F.coalesce("o.fetched_at", "fetched_at").alias("fetched_at"),
        "page",
        F.col("pos").cast("int").alias("pos"),
    )


def read_card_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved card listing pages as rows of the cards table."""
    p = _pages(spark, path, CARD_OBJECT)
    return p.select(
        F.col("o.id").alias("card_id"),
        F.regexp_extract("_path", r"column[-=]([0-9]+)/", 1).try_cast("bigint").alias("column_id"),
        F.col("o.content_url").alias("content_url"),
        F.col("o.note").alias("note"),
        "page",
        F.col("pos").cast("int").alias("pos"),
    )


def read_board_columns(spark: SparkSession, projects: str, columns: str) -> DataFrame:
    """Saved project and column listings as rows of the board_columns table. Entries that overlapping pages
    repeat count where they come first."""
    place = (F.coalesce("page", F.lit(0)) * PAGE_SIZE + F.col("pos")).cast("int")
    project = _pages(spark, projects, NAMED_OBJECT).groupBy(F.col("o.id").alias("project_id")).agg(
        F.min_by("o.name", place).alias("project_name"), F.min(place).alias("project_pos")
    )
    owner = F.regexp_extract("_path", r"project[-=]([0-9]+)/", 1).try_cast("bigint")
    column = _pages(spark, columns, NAMED_OBJECT).groupBy(F.col("o.id").alias("column_id"), owner.alias("project_id")).agg(
        F.min_by("o.name", place).alias("column_name"), F.min(place).alias("column_pos")
    )
    return column.join(project, "project_id").select(
        "column_id", "column_name", "column_pos", "project_id", "project_name", "project_pos"
    )


def read_commit_log(spark: SparkSession, path: str) -> DataFrame:
    """Exported commit logs as rows of the commits table (sha, author, committed_at, message)."""
    records = spark.read.option("lineSep", "\u0000").text(path)
    fields = F.split(F.col("value"), "\u001f", 4)
    rows = records.select(fields.alias("f")).filter(F.size("f") == 4)
    return rows.select(
        F.regexp_replace(F.col("f")[0], r"^\s+|\s+$", "").alias("sha"),
        F.col("f")[1].alias("author"),
        F.to_timestamp(F.col("f")[2], "yyyy-MM-dd'T'HH:mm:ssXXX").alias("committed_at"),
        F.regexp_replace(F.col("f")[3], r"\n\z", "").alias("message"),
    )
