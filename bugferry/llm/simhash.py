"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, by exclusive-or and bit counts. Two
fingerprints that differ in at most r bits agree in at least two of r + 2 bit ranges, so only
fingerprints that share two ranges meet; tiles whose numbers of set bits lie more than r apart
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.llm.components import components
from bugferry.llm.frames import stored, text_key

TILE = 512
#: Fingerprints with the same two bit ranges that are compared in one go; more are split.
BUCKET = 16_384
#: Groups of at most so many fingerprints are too small for tiles and are compared all at once.
FEW = 16


def simhash(text: str | None, words: int) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if it is set in over half the hashes of all
    runs of ``words`` words, repeats included. Words are what ASCII white space separates, with
    A-Z in lower case. A shorter text is one run; one without words has fingerprint zero."""
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    count, ones = max(1, len(own) - words + 1), np.zeros(64, np.int64)
    for at in range(0, count, 1 << 15):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(own[i : i + words]), 42) for i in range(at, min(at + (1 << 15), count))], ">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, key (hash of the text) and fingerprint (a long with the 64 bits) of each document."""

    @F.pandas_udf("bigint")
    def own(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", text_key().alias("key"), own("text").alias("fingerprint"))


def joined_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the trees of each pair of nodes ``a``, ``b``; ``roots`` names each node's root
    before and after."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def tile_links(prints: np.ndarray, left: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between different ``prints`` (uint64) at most ``radius`` bits apart, as few as keep
    together what belongs together. ``left`` marks one of two buckets; if it is neither all true
    nor all false, only pairs across count."""
    bits = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(bits, kind="stable")
    prints, bits, left = prints[order], bits[order], left[order]
    across = left.any() and not left.all()
    rows, columns = (np.flatnonzero(left), np.flatnonzero(~left)) if across else (np.arange(len(prints)),) * 2
    roots = np.arange(len(prints))
    for i in range(0, len(rows), TILE):
        own = rows[i : i + TILE]
        low, high = bits[own[0]] - radius, bits[own[-1]] + radius
        first, last = np.searchsorted(bits[columns], [low, high + 1])
        for j in range(first if across else max(first, i), last, TILE):
            other = columns[j : min(j + TILE, last)]
            a, b = np.nonzero(np.bitwise_count(prints[own][:, None] ^ prints[other][None, :]) <= radius)
            joined_roots(roots, own[a], other[b])
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[tied], prints[roots[tied]]


def _links_in_groups(groups: np.ndarray, prints: np.ndarray, left: np.ndarray, radius: int) -> pa.RecordBatch:
    """The links inside each run of equal ``groups``."""
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(starts, len(groups)))
    few, roots = np.repeat(sizes <= FEW, sizes), np.arange(len(groups))
    for step in range(1, FEW):
        at = np.flatnonzero(few[step:] & (groups[step:] == groups[:-step]))
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        joined_roots(roots, at, at + step)
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    found = [(prints[tied], prints[roots[tied]])]
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        found.append(tile_links(prints[start : start + size], left[start : start + size], radius))
    return pa.record_batch([np.concatenate(side).view(np.int64) for side in zip(*found)], names=["a", "b"])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Enough pairs a, b of the distinct longs in column ``fingerprint`` that differ in at most
    ``radius`` bits to connect all that such pairs connect."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    ranges = [
        F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])
    ]
    # Different ranges with equal hashes only cost comparisons.
    keys = [F.xxhash64(F.lit(i), F.lit(j), ranges[i], ranges[j]) for i, j in combinations(range(radius + 2), 2)]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shared"))
    sizes = placed.groupBy("shared").agg(F.ceil(F.count(F.lit(1)) / BUCKET).alias("buckets"))
    # Stored, so that Spark knows its size; it is nearly always empty.
    crowded = stored(sizes.filter("buckets > 1"), "crowded_ranges")
    last = F.coalesce("buckets", F.lit(1)) - 1
    tasks = (
        placed.join(crowded, "shared", "left")
        .withColumn("bucket", F.pmod(F.xxhash64("fingerprint"), last + 1))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .select(
            # Each two buckets of a crowded group are a group of their own.
            F.when(last == 0, F.col("shared"))
            .otherwise(F.xxhash64("shared", F.least("bucket", "other"), F.greatest("bucket", "other")))
            .alias("group"),
            "fingerprint",
            (F.col("bucket") <= F.col("other")).alias("left"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.array([], t) for t in (np.int64, np.uint64, bool)]
        for batch in batches:
            group, own, left = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held = [np.concatenate(c) for c in zip(held, (group, own.view(np.uint64), left))]
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole >= TILE:
                yield _links_in_groups(*(c[:whole] for c in held), radius)
                held = [c[whole:] for c in held]
        if len(held[0]):
            yield _links_in_groups(*held, radius)

    return tasks.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``fingerprints`` with ``root``, a fingerprint that names the group of near duplicates, and
    component_id."""
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    # Stored, so that the join can split a very large group.
    names = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "groups")
    named = grouped.join(names, "root").select("fingerprint", "root", "component_id")
    return prints.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id
    that links of at most ``radius`` differing bits lead to.

    A null text has no words, hence fingerprint zero, which links like any other. Rows with equal
    or repeated ids keep one row each. A null doc_id gives no component its name, unless there is
    no other: then component_id is null too.
    """
    return _grouped(docs, words, radius).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest doc_id,
    and among texts that share it the one of the smallest hash. One without a doc_id stays only if
    its group has no other. Rows that agree in doc_id and text are one document."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = _grouped(docs, words, radius).groupBy("root").agg(F.min(place).alias("kept")).select("kept")
    own = docs.select("doc_id", text_key().alias("key"), F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & F.col("key").eqNullSafe(F.col("kept.key"))
    return own.join(kept, same).groupBy("doc_id", "key").agg(F.first("row").alias("row")).select("row.*")
