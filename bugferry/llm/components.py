"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """For the undirected ``edges`` (a, b: longs), each node with an edge to another one and the
    smallest node it can reach: node, root.

    Two steps alternate until nothing changes. In the first, every node links its larger
    neighbours to its smallest one; in the second, its smaller neighbours. Components shrink to
    stars in a number of rounds that grows with the logarithm of their size. Each round works on
    one row per edge, takes minima before it shuffles, and writes its result to shared storage.
    The minima are written too: joins with a stored table can split a node with very many edges.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.filter("a > b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = tuple(state)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        least = stored(least, "least")
        large = (
            both.filter("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        ).distinct()
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), F.col("m")))).alias("e")
        )
        edges = stored(small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).filter("a > b").distinct(), "edges")
