"""Attachment files: one file per published attachment comment, holding the stored bytes.

Blobs join the manifest late, after every filter, and go straight to the writers. Each
task writes a file under a temporary name and renames it, so a retried or killed task
never leaves a partial file under the final name. A failed write raises, which fails
the task and, after Spark's retries, the job.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.functions import text
from bugferry.operators.comments import published, stored_name
from bugferry.options import DEFAULT, Options

# Longest file name (in UTF-8 bytes) that common file systems accept.
NAME_MAX = 255

MANIFEST_SCHEMA = (
    "comment_id bigint, bug_id bigint, attach_id bigint, stored_name string, bytes bigint, path string"
)


def physical_name(name: str) -> str:
    """The path below the output folder: ``name``, with '/' put in where it is too long for one
    file name. Removing every '/' gives ``name`` back."""
    return _name_rule(NAME_MAX)(name)


def _name_rule(limit: int):
    # Built as a closure so executors receive it by value, without importing this package.
    def rule(name: str) -> str:
        pieces, size = [""], 0
        for letter in name:
            width = len(letter.encode())
            # A piece of dots alone would name a folder, so dots stay with what follows them.
            if size + width > limit:
                kept = pieces[-1].rstrip(".")
                dots = pieces[-1][len(kept) :]
                pieces[-1:] = [kept, dots] if kept else [dots]
                size = len(dots)
            pieces[-1] += letter
            size += width
        if len(pieces) > 1 and not pieces[-1].strip("."):
            pieces[-1], pieces[-2] = pieces[-2][-1] + pieces[-1], pieces[-2][:-1]
        return "/".join(pieces)

    return rule


def file_manifest(
    longdescs: DataFrame,
    attachments: DataFrame,
    attach_data: DataFrame,
    bugs: DataFrame,
    options: Options = DEFAULT,
    same_bug: bool = True,
) -> DataFrame:
    """Published attachment comments naming a published attachment that has exactly one stored
    blob: comment_id, bug_id, attach_id, stored_name (no bytes yet). With ``same_bug`` the
    attachment must belong to the comment's bug."""
    aid = text.whole_number(text.strip_ws(F.col("extra_data")))
    c = (
        longdescs.filter(
            (F.col("bug_id") >= F.lit(options.min_bug_id))
            & (F.col("type") == 5)
            & published(F.col("isprivate"), options)
            & aid.isNotNull()
        )
        .select("comment_id", "bug_id", aid.alias("attach_id"))
        .join(
            bugs.select(F.col("bug_id").alias("_b")).distinct(),
            F.col("bug_id") == F.col("_b"),
            "left_semi",
        )
    )
    att = (
        attachments.filter(published(F.col("isprivate"), options))
        .dropDuplicates(["attach_id"])
        .select(F.col("attach_id").alias("_aid"), F.col("bug_id").alias("_abug"), "filename")
    )
    single = (
        attach_data.groupBy(F.col("id").alias("_bid"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter("_n = 1")
        .select("_bid")
    )
    named = F.col("attach_id") == F.col("_aid")
    j = c.join(att, named & (F.col("bug_id") == F.col("_abug")) if same_bug else named, "inner")
    j = j.join(single, F.col("attach_id") == F.col("_bid"), "left_semi")
    return j.select(
        "comment_id",
        "bug_id",
        "attach_id",
        stored_name(F.col("bug_id"), F.col("comment_id"), F.col("filename")).alias("stored_name"),
    )


def file_uri(path: str) -> str:
    """``path`` as an absolute path or a URI; 'file:/a', as Hadoop writes it, becomes 'file:///a'."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return re.sub(r"^file:/(?!/)", "file:///", path)
    return os.path.abspath(path)


def _writer(files_dir: str):
    name_of = _name_rule(NAME_MAX)

    def write(batches):
        import uuid

        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(files_dir)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                data = bytes(row.thedata) if row.thedata is not None else b""
                name = name_of(row.stored_name)
                final = f"{root}/{name}"
                tmp = f"{root}/.{uuid.uuid4().hex}.tmp"
                if "/" in name:
                    filesystem.create_dir(final.rpartition("/")[0], recursive=True)
                with filesystem.open_output_stream(tmp) as fh:
                    fh.write(data)
                filesystem.move(tmp, final)
                out.append(
                    (row.comment_id, row.bug_id, row.attach_id, row.stored_name, len(data), final)
                )
            yield pd.DataFrame(
                out, columns=["comment_id", "bug_id", "attach_id", "stored_name", "bytes", "path"]
            )

    return write


def write_attachment_files(
    spark: SparkSession,
    longdescs: DataFrame,
    attachments: DataFrame,
    attach_data: DataFrame,
    bugs: DataFrame,
    files_dir: str,
    manifest_dir: str,
    options: Options = DEFAULT,
    same_bug: bool = True,
) -> DataFrame:
    """Write the files into ``files_dir`` and the manifest table into ``manifest_dir``; return
    the manifest (comment_id, bug_id, attach_id, stored_name, bytes, path)."""
    manifest = file_manifest(longdescs, attachments, attach_data, bugs, options, same_bug)
    blobs = attach_data.select(F.col("id").alias("_bid"), "thedata")
    with_bytes = manifest.join(blobs, F.col("attach_id") == F.col("_bid"), "inner").drop("_bid")
    written = with_bytes.mapInPandas(_writer(file_uri(files_dir)), MANIFEST_SCHEMA)
    written.write.mode("errorifexists").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)


# ---- reference SQL (DuckDB) over the same tables: the manifest the writer returns ----------

WRITE_ATTACHMENT_FILES_SQL = r"""
WITH c AS (
  SELECT DISTINCT comment_id, bug_id,
         regexp_replace(extra_data, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS x
  FROM longdescs WHERE bug_id >= 2 AND type = 5 AND coalesce(isprivate, 0) <> 1
), blob AS (
  SELECT id, octet_length(any_value(thedata)) AS n FROM attach_data GROUP BY id HAVING count(*) = 1
), a AS (
  SELECT DISTINCT attach_id, bug_id, filename FROM attachments WHERE coalesce(isprivate, 0) <> 1
)
SELECT c.comment_id, c.bug_id, a.attach_id,
       c.bug_id || '_' || c.comment_id || '_' || replace(replace(coalesce(a.filename, ''), '/', '_'), chr(92), '_') AS stored_name,
       blob.n AS bytes
FROM c JOIN a ON a.attach_id = TRY_CAST(c.x AS BIGINT) AND a.bug_id = c.bug_id
JOIN blob ON blob.id = a.attach_id
WHERE regexp_full_match(c.x, '[0-9]+')"""
