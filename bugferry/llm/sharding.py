"""Deals documents to shards of nearly equal size in bytes.

Documents are ordered by a key that mixes them but keeps equal texts together. The borders between
shards are keys, found by counting: each round counts the exact bytes below many candidate keys and
looks closer where a border must lie. Only then do documents move, once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugferry.llm.frames import stored

#: Bytes that a row takes besides its text.
ROW = 16
#: Candidate keys for each border and round.
PROBES = 64
#: A text above this share of a shard is placed by itself; there can be only so many.
LONG = 1 / 16
#: Bytes of texts that one task numbers, about.
PART = 128 << 20
#: Bits of a key that tell equal texts apart.
OWN = (1 << 24) - 1


def size_in_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW


def order_key(doc_id: Column, text: Column) -> Column:
    """Equal texts agree in the upper bits, so they are neighbours; the lower ones deal them out."""
    return F.xxhash64(text).bitwiseAND(~OWN).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(OWN))


def bytes_below(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """The bytes of all ``rows`` (key, size) whose key is less than each of the sorted ``probes``."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch["key"].to_numpy(), "right")
            total += np.bincount(place, batch["size"].to_numpy(), len(total)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "bytes": total})

    total = np.zeros(len(probes) + 1, np.int64)
    for place, size in rows.mapInArrow(own, "place bigint, bytes bigint").groupBy("place").agg(F.sum("bytes")).collect():
        total[place] = size
    return np.cumsum(total)[:-1]


def splitters(rows: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """For each of ``targets`` the key below which ``rows`` (key, size) have that many bytes, within
    ``tolerance`` or as near as the sizes of rows allow."""
    low, high = -(2**63), 2**63 - 1
    # For each border: keys on either side of it, the nearest key so far and how far off it is.
    ranges = [(low, high)] * len(targets)
    best = [(float("inf"), low)] * len(targets)
    while True:
        probes = {
            a + (b - a) * i // (PROBES + 1) for (a, b), (off, _) in zip(ranges, best) if off > tolerance and b - a > 1 for i in range(1, PROBES + 1)
        }
        probes |= {low, high} if best and best[0][0] == float("inf") else set()
        if not probes:
            return [key for _, key in best]
        keys = np.array(sorted(probes), np.int64)
        below = bytes_below(rows, keys)
        for i, target in enumerate(targets):
            at = int(np.searchsorted(below, target, "right"))
            for j in (at - 1, at):
                if 0 <= j < len(keys):
                    best[i] = min(best[i], (abs(float(below[j]) - target), int(keys[j])))
            a, b = ranges[i]
            ranges[i] = (max(a, int(keys[at - 1])) if at else a, min(b, int(keys[at])) if at < len(keys) else b)


def place_long(sizes: dict[int, int], total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """Places the long texts, named by key, largest first, each in the emptiest shard. Also gives the
    room that is left in each shard if all are to end up as equal as can be."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        placed[key] = shard
        heapq.heapreplace(loads, (load + size, shard))
    held = np.array([load for load, _ in sorted(loads, key=lambda x: x[1])], float)
    rest, order = total - held.sum(), np.sort(held)
    # Fill the emptiest shards up to one level.
    levels = (rest + np.cumsum(order)) / np.arange(1, shards + 1)
    level = levels[np.flatnonzero(levels >= order)[-1]]
    return placed, np.maximum(level - held, 0).tolist()


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with size (bytes of the text and ``ROW`` more), shard
    (from 0) and slot, its place in the shard, without gaps from 0.

    Shards differ in bytes by about ``tolerance`` of their size, or by as much as single texts make
    necessary: a text longer than a shard fills one by itself. Equal texts share a shard unless
    a border falls among them. The result does not depend on the order of rows. A null text counts as
    no bytes. Rows that agree in doc_id and text, and no others, always share a shard.
    """
    key, size = order_key(F.col("doc_id"), F.col("text")), size_in_bytes(F.col("text"))
    rows = stored(docs.select(key.alias("key"), size.alias("size")), "document_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    is_long = F.col("size") > total * LONG / shards
    # At most shards / LONG rows, since together they are no larger than everything.
    long = dict(rows.filter(is_long).groupBy("key").agg(F.sum("size")).collect())
    placed, room = place_long(long, total, shards)
    borders = splitters(rows.filter(~is_long), np.cumsum(room)[:-1].tolist(), tolerance * total / shards)

    def shard(key: Column, size: Column) -> Column:
        dealt = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in borders]), lambda b: b <= key))
        if not placed:
            return dealt
        own = F.create_map(*[x for k, s in placed.items() for x in (F.lit(k).cast("bigint"), F.lit(s))])
        return F.when(size > total * LONG / shards, F.element_at(own, key)).otherwise(dealt)

    parts = total // shards // PART + 8
    part = F.pmod(F.xxhash64("key"), F.lit(parts))
    counts = rows.groupBy(shard(F.col("key"), F.col("size")).alias("shard"), part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "shard_parts")
    own = docs.select(F.struct("*").alias("row"), key.alias("key"), size.alias("size"))
    own = own.select("row", "key", "size", shard(F.col("key"), F.col("size")).alias("shard"), part.alias("part"))
    order = Window.partitionBy("shard", "part").orderBy("key")
    numbered = own.withColumn("at", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return numbered.select(*kept, "size", "shard", (F.col("start") + F.col("at")).cast("bigint").alias("slot"))
