"""Row-selection helpers: latest row per key and dense global numbering.

Neither moves all rows to one task: the latest row is a per-key window that Spark limits
before the shuffle, and numbering ranks within bounded blocks and adds block offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` tuple (ties: any one of them)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row with the least ``order`` tuple (ties: any one of them)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_with_count(
    df: DataFrame, key: str, order: Sequence[str], count_name: str
) -> DataFrame:
    """``latest`` plus the number of input rows per key, in one partially aggregated shuffle."""
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row"),
        F.count(F.lit(1)).alias(count_name),
    )
    return agg.select(key, *[F.col("_row")[c].alias(c) for c in others], count_name)


def number_rows(
    df: DataFrame, order: Sequence[str], block: Column, name: str = "seq"
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order`` over the whole DataFrame.

    ``block`` must never decrease along ``order`` (for example ``floor(id / 2**16)`` for a
    unique id). Rows are ranked inside their block; each block's offset is the number of
    rows in earlier blocks, taken from a table with one row per block.
    """
    d = df.withColumn("_blk", block)
    counts = d.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_blk").orderBy(*order)
    return (
        d.join(offsets, "_blk")
        .withColumn(name, (F.row_number().over(w) + F.col("_off")).cast("bigint"))
        .drop("_blk", "_off")
    )


def id_block(col: Column, bits: int = 16) -> Column:
    """A block of at most 2**bits consecutive integer ids."""
    return F.shiftright(col, bits)


def left_join_spread(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread: Column
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, for a left key that is often null.

    A shuffle sends every null key to the same task. Here a null-key row joins on its own
    ``spread`` value (a unique column of the row, of the key's type) plus a flag that no
    right row carries, so it still matches nothing but lands in a task of its own share.
    """
    lk = F.col(left_key)
    l2 = left.withColumn("_jk", F.coalesce(lk, spread)).withColumn("_jm", lk.isNotNull())
    r2 = right.withColumn("_jm_r", F.lit(True))
    cond = (F.col("_jk") == F.col(right_key)) & (F.col("_jm") == F.col("_jm_r"))
    return l2.join(r2, cond, "left").drop("_jk", "_jm", "_jm_r")
