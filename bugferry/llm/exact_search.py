"""Exact search for the vectors with the highest inner products.

Vectors are dealt to blocks, and all queries pass by each block in a stream. Every block has an index of postings in the order of their impact, the size of a
component. A search adds up the largest impacts first. What the postings still to come can add
to a score has a bound, so at some point most vectors provably miss the top k; only those that
may belong to it are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugferry.llm.frames import stored

#: Vectors in one block, about, as long as there are fewer than so many blocks.
VECTORS, BLOCKS = 4096, 256
#: Vectors in one block of larger tables, since every query is sent to every block, and queries that
#: are looked up together.
MOST_VECTORS, QUERIES = 32_768, 128
#: The smallest impact of each segment of postings, relative to the largest one of the block.
SEGMENTS = (1 / 2, 1 / 4, 1 / 8, 1 / 16, 0)


class ImpactIndex:
    """Postings of one block of integer vectors, in segments of descending impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        #: The components of each segment, all others zero.
        self.segments: list[np.ndarray] = []
        #: After each segment, the length of what is left of each vector.
        self.rest: list[np.ndarray] = []
        impact, left = np.abs(vectors), vectors.copy()
        above = np.inf
        for share in SEGMENTS:
            least = share * impact.max(initial=0)
            part = np.where((impact >= least) & (impact < above), vectors, 0)
            left -= part
            self.segments.append(part)
            self.rest.append(np.sqrt((left**2).sum(axis=1)))
            above = least

    def top(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows that may be among the ``k`` best, at least all that are, with
        their exact scores."""
        n = len(self.vectors)
        scores, lengths = np.zeros((len(queries), n)), np.sqrt((queries**2).sum(axis=1))
        possible = np.ones((len(queries), n), bool)
        for part, rest in zip(self.segments, self.rest):
            scores += queries @ part.T
            # The product of two vectors is at most that of their lengths; 1 covers rounding.
            slack = lengths[:, None] * rest[None, :] + (1 if rest.any() else 0)
            if n > k:
                sure = np.partition(scores - slack, n - k, axis=1)[:, n - k]
                possible = scores + slack >= sure[:, None]
            if possible.sum() <= 4 * k * len(queries):
                break
        found = [np.flatnonzero(p) for p in possible]
        return [(rows, self.vectors[rows] @ query) for rows, query in zip(found, queries)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """The sorted rows in runs of one size, index and role (asking or not), each with its ids and vectors.
    A run ends with its batch, so that one of many queries is never held whole."""
    for batch in batches:
        keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("size", "index", "asking")], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                ids, vectors = (batch[c].slice(start, end - start) for c in ("id", "vector"))
                size = int(keys[start, 0])
                yield tuple(keys[start]), ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), size)


def _best(index: ImpactIndex, ids: np.ndarray, queries: np.ndarray, asked: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of one block for each of the queries, whose own rows do not count."""
    out = []
    for query, (at, scores) in zip(asked, index.top(queries, k + 1)):
        other = ids[at] != query
        at, scores = at[other], scores[other]
        best = np.lexsort((ids[at], -scores))[:k]
        out.append((np.full(len(best), query), ids[at][best], scores[best].astype(np.int64)))
    return pa.record_batch([np.concatenate(c) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best matches of each query among all other rows: query_id, rank (from 1), vec_id
    and score, the inner product.

    ``vectors`` has vec_id and vector, an array of whole numbers whose products stay below 2**53.
    Equal scores rank by vec_id. Rows take no part if the vector or the id is null, or if a
    component is null or not finite. Only vectors of one length have a product, so each length is searched
    by itself. Rows that repeat a vec_id count once, with the smallest of their vectors. Fewer than
    ``k`` other rows give fewer matches.
    """
    whole = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.filter(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).filter(whole)
    ids = valid.select(F.col("vec_id").cast("bigint").alias("id"), F.col("vector").cast("array<double>"), is_query.alias("query"))
    rows = stored(ids.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")), "vectors")
    n = F.count(F.lit(1))
    blocks = F.ceil(F.greatest(n / MOST_VECTORS, F.least(n / VECTORS, F.lit(float(BLOCKS)))))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(blocks.alias("indexes"), F.max("query").alias("asking"))
    rows = rows.withColumn("size", F.size("vector")).join(sizes.filter("asking"), "size")
    block = F.pmod(F.xxhash64("id"), "indexes").cast("int")
    held = rows.select("size", block.alias("index"), F.lit(False).alias("asking"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.col("indexes").cast("int") - 1))
    asked = rows.filter("query").select("size", every.alias("index"), F.lit(True).alias("asking"), "id", "vector")
    # Every block's own rows come first, then all queries. Blocks are few and heavy, so tasks are not merged.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = held.union(asked).repartition(tasks, "size", "index").sortWithinPartitions("size", "index", "asking")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own, index, ids = None, [], None, None
        for (*at, asking), found, rows in _runs(batches):
            if at != block:
                block, own, index = at, [], None
            if not asking:
                own.append((found, rows))
                continue
            if not own:
                continue
            if index is None:
                ids, index = np.concatenate([i for i, _ in own]), ImpactIndex(np.concatenate([v for _, v in own]))
            for start in range(0, len(found), QUERIES):
                part = slice(start, start + QUERIES)
                yield _best(index, ids, rows[part], found[part], k)

    found = work.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
