"""Structured Streaming jobs: fix commits and comment rendering kept current as rows arrive.

Both read their fact table as a file stream, drop repeated keys with streaming state, join
static dimensions and write to a table with a checkpoint, so a stop and restart resumes
from the saved progress without losing or repeating rows. Deduplication state grows with
the distinct keys seen (no watermark: late rows, such as commits dated years back, must
still count); the RocksDB state store keeps it on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry import workspace
from bugferry.functions import text
from bugferry.operators.comments import attach_and_render, author_displays, published
from bugferry.operators.commits import FIND_FIX_COMMITS_SQL, board_issue_ids
from bugferry.options import DEFAULT, Options
from bugferry.sources.schemas import COMMITS, LONGDESCS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIX_SCHEMA = "issue_number bigint, source_id string, sha string"
COMMENT_SCHEMA = "comment_id bigint, bug_id bigint, body string"


def source_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single local file as a glob that
    matches only it (file streams list folders)."""
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _prepared(df: DataFrame) -> DataFrame:
    """A static side, computed once before a stream starts instead of once per batch."""
    path = workspace.run_dir(df.sparkSession, "stream_static")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_fix_commits(
    spark: SparkSession,
    commits_path: str,
    issues: DataFrame,
    board_columns: DataFrame,
    cards: DataFrame,
    out_path: str,
    checkpoint: str,
    options: Options = DEFAULT,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Run the fix-commit search over every commit file available now and return the table.

    Each commit is handled once (state keyed by sha); its #tokens meet the static board
    issues in a stream-static join; results go to a Parquet table whose commit log makes
    the output exactly-once across restarts.
    """
    _use_rocksdb(spark)
    board = _prepared(board_issue_ids(issues, board_columns, cards, options.project, options.column))
    stream = (
        spark.readStream.schema(COMMITS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_path(commits_path))
        .dropDuplicates(["sha"])
    )
    tokens = stream.select("sha", F.explode(F.array_distinct(text.hash_tokens(F.col("message")))).alias("token"))
    found = tokens.join(board, F.col("token") == F.col("source_id"), "inner").select(
        "issue_number", "source_id", "sha"
    )
    q = (
        found.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    q.awaitTermination()
    return spark.read.schema(FIX_SCHEMA).parquet(out_path)


def stream_comment_migration(
    spark: SparkSession,
    longdescs_path: str,
    attachments: DataFrame,
    profiles: DataFrame,
    out_path: str,
    rejects_path: str,
    checkpoint: str,
    options: Options = DEFAULT,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Render comments as they arrive; comments whose author is unknown go to the rejects.

    Of a comment's versions, only published ones with a known author count as one another's
    repeats, so a private or authorless version never hides a later good one.

    Each micro-batch writes its rows into its own ``batch_id`` partition of both tables,
    replacing only that partition, so a batch replayed after a failure rewrites the same
    rows instead of adding them again.
    """
    _use_rocksdb(spark)
    authors = _prepared(author_displays(profiles))
    attachments = _prepared(attachments)
    stream = (
        spark.readStream.schema(LONGDESCS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_path(longdescs_path))
        .filter((F.col("bug_id") >= F.lit(options.min_bug_id)) & published(F.col("isprivate"), options))
        .join(authors, F.col("who") == F.col("_uid"), "left")
        .withColumn("_known", F.col("_uid").isNotNull())
        .dropDuplicates(["comment_id", "_known"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = attach_and_render(batch.filter("_known"), attachments, options)
        bad = batch.filter("NOT _known").select(
            "comment_id", "bug_id", "who", F.lit("author_not_found").alias("reason")
        )
        for df, path in ((good.select("comment_id", "bug_id", "body"), out_path), (bad, rejects_path)):
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
        batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(COMMENT_SCHEMA + ", batch_id bigint").parquet(out_path).select(
        "comment_id", "bug_id", "body"
    )


# ---- reference SQL (DuckDB) over the same tables, used to test the jobs above ---------------

# Once the whole commit table has been consumed, the stream's output equals the batch job's.
STREAM_FIX_COMMITS_SQL = FIND_FIX_COMMITS_SQL
