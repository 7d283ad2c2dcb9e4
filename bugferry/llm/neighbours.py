"""Pairs each row with the next one by key, in blocks that hold about equally many rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of keys at most, parts of a range at most, and the rows that a block is meant to hold.
RANGES, PARTS, ROWS = 1000, 100, 4096


def _blocks(rows: DataFrame, key: str):
    """A number for each row that rises with its key: that of a range between two quantiles of the keys,
    and in large tables of a part of this range. One far-away key widens only the range that it ends."""
    steps = [i / RANGES for i in range(RANGES)]
    n, low, high, found = rows.agg(F.count(key), F.min(key), F.max(key), F.percentile_approx(key, steps)).first()
    if not n:
        return F.lit(0).cast("bigint")
    ranges = min(RANGES, math.ceil(n / ROWS))
    parts = min(PARTS, math.ceil(n / ranges / ROWS))
    edges = sorted({low, *found[:: math.ceil(RANGES / ranges)], high})
    widths = [max(1.0, (b - a) / parts) for a, b in zip(edges, edges[1:])] + [1.0]
    at = F.size(F.filter(F.lit(edges).cast("array<bigint>"), lambda edge: edge <= F.col(key)))
    # Doubles cannot overflow, and rounding them keeps their order.
    start = F.element_at(F.lit([float(e) for e in edges]), at)
    part = F.floor((F.col(key).cast("double") - start) / F.element_at(F.lit(widths), at))
    return at * (PARTS + 1) + F.least(part, F.lit(PARTS))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with a column ``next_<name>`` for each of ``columns``: its value in the next row by
    descending ``key``, a whole number. The first row follows the last, so a single row follows itself.

    Rows with equal keys come in the order of ``columns``. Rows without a key follow no row and have
    null in the new columns. The first row of each block also goes, as a guest, to the block before it.
    """
    placed = rows.filter(F.col(key).isNotNull()).withColumn("_block", _blocks(rows, key))
    heads = placed.groupBy("_block").agg(F.max(key).alias("_head"))
    # One row for each block, of which there are at most RANGES * (PARTS + 1) or so.
    hosts = heads.select(
        "_head",
        F.coalesce(
            F.lag("_block").over(Window.orderBy(F.desc("_block"))), F.min("_block").over(Window.partitionBy())
        ).alias("_host"),
    )
    own = F.struct(F.lit(False).alias("guest"), F.col("_block").alias("block"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_host").alias("block"))
    visits = F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, guest))
    hosted = placed.join(F.broadcast(hosts), F.col(key) == F.col("_head"), "left").select(*rows.columns, F.explode(visits).alias("_at"))
    order = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc(key), *columns)
    paired = hosted.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).filter("NOT _at.guest").drop("_at")
    return paired.unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True)
