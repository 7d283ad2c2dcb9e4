"""Packing of tokenised documents into sequences of a fixed length.

Best-fit decreasing packs each partition of the pieces. A lower bound from dual-feasible
functions tells whether a partition could do with fewer sequences. Sequences with room left
give their pieces back; the partitions exchange these and pack them again, in ever fewer
partitions, until the bound proves the rest.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that one task packs.
PER_TASK = 100_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``: doc_id, piece (from 0), start
    (the document's ids before it), length and ids (little-endian 32-bit numbers).

    ``ranks_file`` is a byte-pair vocabulary as ranks, read where this is called. ``end_id``
    follows each document. Only longer documents are cut; all their pieces but the first are
    full. A null text is empty: its one piece holds ``end_id`` alone.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encode(text or "", allowed_special="all"), end_id], "<u4")
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    own = docs.select(F.col("doc_id").cast("bigint"), "text")
    return own.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below. Each dual-feasible
    function maps lengths so that what fits together still does; the sum of the mapped lengths,
    in units of the capacity, is then a bound."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for least in range(1, capacity // 2 + 1):  # large ones count as full, small ones as nothing
        mapped = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(counts @ mapped) // capacity))
    for k in range(1, 21):  # lengths are rounded to multiples of capacity / k
        steps = (k + 1) * size
        mapped = np.where(steps % capacity == 0, size * k, steps // capacity * capacity)
        best = max(best, -(-int(counts @ mapped) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of each length, and each bin's free room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i], free[b] = b, capacity - room, room - size
        if room > size:
            by_room[room - size].append(b)
            open_rooms |= 1 << (room - size)
    return bins, offsets, np.array(free, np.int64)


def _packer(turn: int, last: bool, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one partition in one round and marks the pieces whose place is final."""

    def place(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_numpy()
        bins, offsets, free = best_fit(sizes, capacity)
        final = np.full(len(free), last) | (free == 0)
        if not last and len(free) == least_bins(sizes, capacity):
            final[:] = True
            final[np.argmax(free)] = free.max() == 0
        ids = (turn << 56) + (rows["part"][0].as_py() << 24) + bins
        columns = [rows["row"], rows["size"], rows["n"], pa.array(ids), pa.array(offsets), pa.array(final[bins])]
        return pa.table(columns, names=["row", "size", "n", "id", "at", "final"])

    return place


def pack(pieces: DataFrame, capacity: int = 1024, per_task: int = PER_TASK) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``, and any other columns) with their place:
    sequence_id and offset. The pieces of a sequence follow each other without gaps.

    Every round packs partitions of about ``per_task`` pieces. A partition's full sequences are
    final. If its number of sequences meets the lower bound, all but its emptiest one are final
    too; other sequences give their pieces back for the next round. The last round has one
    partition's worth of pieces, or as many as no longer shrink, and keeps all of its sequences.
    Against one packing of all pieces together, a partition can cost one sequence more.
    An empty input gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    own = pieces.select(F.struct(*names).alias("row"), F.col("length").cast("bigint").alias("size"))
    left = stored(own.withColumn("n", F.monotonically_increasing_id()), "pieces")
    kind = left.schema["row"].dataType.simpleString()
    done: list[DataFrame] = []
    before = None
    while True:
        count = left.count()
        parts = max(1, -(-count // per_task))
        last = parts == 1 or (before is not None and count > 0.9 * before)
        turn = len(done)

        dealt = left.withColumn("part", F.pmod(F.xxhash64("n", F.lit(turn)), F.lit(parts)))
        schema = f"row {kind}, size bigint, n bigint, id bigint, at bigint, final boolean"
        placed = stored(dealt.groupBy("part").applyInArrow(_packer(turn, last, capacity), schema), "packed")
        done.append(placed.filter("final"))
        if last:
            break
        before, left = count, placed.filter("NOT final").select("row", "size", "n")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("row.*", F.col("id").alias("sequence_id"), F.col("at").alias("offset"))


def default_ranks() -> str:
    """The byte-pair ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
