"""A kept table of destination issues, merged batch by batch from newly saved pages.

Each batch is reduced to one row per issue id (its latest saved row and its row count) and
written as the batch's own partition, ``issues/batch_id=<id>``. Writing a batch replaces only its
own partition, so merging it again, or retrying a failed merge, changes nothing. Reading resolves
each id across the batches: the row with the greatest (fetched_at, page, pos) wins whatever order
batches came in, and row counts add up. ``compact`` folds all batches into one when there are many,
and lists them in ``_folded_batches``, so that a repeat of one of them is still known; readers of the
whole folder skip that list.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry import workspace

ORDER = ["fetched_at", "page", "pos"]
ROW_COLUMNS = ["id", "number", "title", "body", "state", "created_at", *ORDER]
FOLDED = "_folded_batches"
#: Rows of folded batches have no batch_id.
STORE_SCHEMA = (
    "id bigint, number bigint, title string, body string, state string, created_at timestamp, "
    "fetched_at timestamp, page int, pos int, pages bigint, batch_id string"
)


def _latest(df: DataFrame, pages: Column) -> DataFrame:
    others = [c for c in ROW_COLUMNS if c != "id"]
    agg = df.groupBy("id").agg(F.max_by(F.struct(*others), F.struct(*ORDER)).alias("_row"), pages.alias("pages"))
    return agg.select("id", *[F.col("_row")[c].alias(c) for c in others], "pages")


def _rows(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(os.path.join(store_path, "issues"))


def _folded(spark: SparkSession, store_path: str) -> DataFrame:
    """The ids of the batches that were folded into one."""
    path = os.path.join(store_path, FOLDED)
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], "batch_id string")
    return spark.read.schema("batch_id string").parquet(path)


def merge_batch(batch: DataFrame, store_path: str, batch_id: str) -> None:
    """Merge one batch of saved issue rows into the store; repeating a batch is a no-op."""
    own = F.lit(str(batch_id))
    if not _folded(batch.sparkSession, store_path).filter(F.col("batch_id") == own).isEmpty():
        return
    reduced = _latest(batch.select(*ROW_COLUMNS), F.count(F.lit(1))).withColumn("batch_id", own)
    (
        reduced.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(os.path.join(store_path, "issues"))
    )


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """One current row per issue id, with the number of saved rows merged for it."""
    return _latest(_rows(spark, store_path), F.sum("pages")).drop(*ORDER)


def compact(spark: SparkSession, store_path: str, into: str) -> None:
    """Fold every merged batch into a new store at ``into``, with one row per issue id."""
    rows = _rows(spark, store_path)
    merged = rows.select("batch_id").filter("batch_id IS NOT NULL").union(_folded(spark, store_path)).distinct()
    merged.write.mode("errorifexists").parquet(os.path.join(into, FOLDED))
    folded = _latest(rows, F.sum("pages")).withColumn("batch_id", F.lit(None).cast("string"))
    folded.write.mode("errorifexists").partitionBy("batch_id").parquet(os.path.join(into, "issues"))
