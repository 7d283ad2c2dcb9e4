"""Small DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry import workspace


def stored(df: DataFrame, job: str, **options: int) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it. ``options`` go to the writer. The table stays, unless
    ``workspace.scratch_removed`` is in use."""
    path = workspace.scratch_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it,
    also from inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def running_total(numbers: Column, block: int = 256) -> Column:
    """The sum of each element and all before it, for an array of longs. Sums of whole blocks
    come first, so that an array of n numbers costs about n * block / 2 additions, not n * n / 2."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda a, x: a + x)

    def from_blocks(a: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), F.lit(block))
        sums = F.transform(starts, lambda s: total(F.slice(a, s + 1, F.lit(block))))
        before = let(sums, lambda b: F.transform(b, lambda x, i: total(F.slice(b, F.lit(1), i))))
        return let(
            before,
            lambda b: F.transform(
                a,
                lambda x, i: b[F.floor(i / block).cast("int")]
                + total(F.slice(a, i - i % block + 1, i % block + 1)),
            ),
        )

    return let(numbers.cast("array<bigint>"), from_blocks)


def text_key() -> Column:
    """With ``doc_id``, names a document even where ids are missing or repeated: rows that agree
    in both are the same document and get the same result."""
    return F.xxhash64("text")
