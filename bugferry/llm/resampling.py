"""Draws the documents of a corpus that look most like a target collection.

Texts are bags of hashed runs of one to three words. How much more frequent each hash bucket is in the
target than in the corpus gives a table of gains; a document's weight is the sum of its runs' gains.
Random noise on the weights makes the best ones a sample without replacement in proportion to
likeness. The last place that is drawn is found by selection, so only drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.functions.rows import number_rows
from bugferry.llm.frames import stored

BUCKETS, RUN = 10_000, 3
#: A-Z become lower case; what is neither a digit, a letter nor beyond ASCII separates words.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Words whose runs are hashed at a time; pivots of one round; drawn documents that one task ranks, about.
PART, PIVOTS, BAND = 1 << 16, 16, 4096
LAST_ID = 2**63 - 1


def run_buckets(words: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all runs of up to ``RUN`` words, joined by spaces: their CRC-32, which grows
    word by word, modulo ``BUCKETS``."""
    for start in range(0, len(words), PART):
        sums = list(map(crc32, words[start : start + PART]))
        yield np.array(sums) % BUCKETS
        for n in range(1, RUN):
            sums = list(map(crc32, [b" " + w for w in words[start + n : start + n + PART]], sums))
            yield np.array(sums, np.int64) % BUCKETS


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                for buckets in run_buckets(_words(text)):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(own, "bucket bigint, n bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, with one
    run more in every bucket."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus, target)])


def weighted(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (weight with noise that follows from ``seed`` and
    doc_id) of every document."""

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def own(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = _words(text)
            parts = [(len(b), int(gain[b].sum())) for b in run_buckets(words)]
            rows.append((len(words), sum(n for n, _ in parts), sum(w for _, w in parts)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    rows = docs.select("doc_id", own(F.col("text").cast("binary")).alias("own"), noise.alias("noise"))
    return rows.select("doc_id", "own.*", (F.col("own.weight") + F.col("noise")).alias("score"))


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th smallest of the pairs (a, b: longs without nulls) in ``keys``, counted from 1.

    Each round draws random pairs of the range that still holds it and counts, over all rows, those below
    and those equal to each. So no round sorts, and none moves more than a few rows.
    """
    key, inside = F.struct("a", "b"), F.lit(True)

    def pair(p: tuple[int, int]):
        return F.struct(F.lit(p[0]).cast("bigint").alias("a"), F.lit(p[1]).cast("bigint").alias("b"))

    for turn in count():
        drawn = keys.filter(inside).orderBy(F.xxhash64("a", "b", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({tuple(r) for r in drawn})
        sums = keys.agg(*[F.count_if(c) for p in pivots for c in (key < pair(p), key <= pair(p))]).first()
        low = high = None
        for pivot, below, upto in zip(pivots, sums[::2], sums[1::2]):
            if below < k <= upto:
                return pivot
            if upto < k:
                low = pivot
            elif high is None:
                high = pivot
        if low:
            inside &= key > pair(low)
        if high:
            inside &= key < pair(high)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of those documents that have at least ``min_words`` words, by likeness to the
    texts of ``target``: one row per document with doc_id, n_features (runs of words), weight, score and rank.

    ``rank`` counts from 1, by falling score and then by doc_id; it is null for documents not drawn. A
    null or empty text has no runs and weight 0. Documents without a doc_id come after others of
    the same score. Repeated rows count and are drawn one by one.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weighted(docs, gain, seed), "document_weights")
    place = [(-F.col("score")).alias("a"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("b")]
    able = F.col("n_words") >= min_words
    drawn = scored.filter(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    a, b = kth_key(scored.filter(able).select(*place), drawn)
    rows = scored.select(*columns, able.alias("able"), *place)
    best = F.col("able") & (F.struct("a", "b") <= F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")))
    bands = min(1000, drawn // BAND + 1)
    winners = rows.filter(best).repartitionByRange(bands, "a", "b").withColumn("band", F.spark_partition_id())
    # Stored, so that all later steps see the same bands.
    ranked = number_rows(stored(winners, "drawn_documents"), ["a", "b"], F.col("band"), "rank")
    # Rows that repeat the last one drawn can be more than there is room for.
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    others = rows.filter(~best).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, rank).unionByName(others)
