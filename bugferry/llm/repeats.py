"""Passages that occur in more than one place of a corpus, found with a sparse suffix array.

Only suffixes that start at minimisers stay: words whose run of ``GRAM`` hashes is the smallest
of some window. Equal passages have equal minimisers, so every long enough repeat holds a
suffix that starts at the same word in both copies. Suffixes are sorted by their first words; those that
agree in these are compared and extended to both sides, by every way in which a shortest passage
can lie around them. So no text that shares only part of a passage can keep two copies apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugferry.llm.frames import stored

GRAM = 4
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Suffixes with equal first words that meet in one task, about; more are dealt to several parts.
HELD = 16_384
SUFFIX = "head bigint, part int, split boolean, after binary, before binary, doc_id bigint, key int, at int"
PASSAGE = "doc_id bigint, key int, start int, end int, other_id bigint, other_start int, least_id bigint"


@dataclass(frozen=True)
class Sizes:
    """``words``: length of the shortest passage to find. ``window``: runs from which one
    minimiser is taken."""

    words: int = 50
    window: int = 20

    @property
    def common(self) -> int:
        """Words that follow a passage's first minimiser at least, whatever the passage."""
        return self.words - self.window - GRAM + 2

    @property
    def before(self) -> int:
        """Words that can come before a passage's first minimiser."""
        return self.window - 1

    @property
    def after(self) -> int:
        """Words that can be left of a shortest passage after the common ones."""
        return self.words - self.common


def _slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``most`` bytes of text, so that arrays with an entry for each word stay small."""
    for batch in batches:
        reached = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(reached // most, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, one text after the other, and how many words each text has. A text
    without words has an empty one. A word that comes often is hashed once."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    every = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in every.dictionary.to_numpy(zero_copy_only=False)], np.uint64)
    return hashes[every.indices.to_numpy()], pc.list_value_length(words).to_numpy()


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, by differences of running sums."""
    power = np.cumprod(np.full(len(words), BASE, np.uint64))
    back = np.cumprod(np.full(len(words), INVERSE, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * power)])
    return (total[length:] - total[:-length]) * back[: len(words) - length + 1]


def _extreme(values: np.ndarray, width: int, take: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = take(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return take(values[: len(values) - rest], values[rest:]) if rest else values


def minimisers(words: np.ndarray, lengths: np.ndarray, sizes: Sizes) -> np.ndarray:
    """The places in ``words`` (hashes, one text of ``lengths`` after the other) at which suffixes are kept."""
    if len(words) < sizes.words:
        return np.array([], np.int64)
    grams = _runs(words, GRAM)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    least = _extreme(grams, sizes.window, np.minimum)
    # From each word to the end of its text; a window that reaches into the next text chooses nothing.
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    least[left[: len(least)] < sizes.window + GRAM - 1] = 0
    edge = np.zeros(sizes.window - 1, np.uint64)
    chosen = _extreme(np.concatenate([edge, least, edge]), sizes.window, np.maximum) == grams
    long = np.repeat(lengths >= sizes.words, lengths)
    return np.flatnonzero(chosen & (left >= sizes.common)[: len(grams)] & long[: len(grams)])


def _suffixes(docs: DataFrame, sizes: Sizes) -> DataFrame:
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            words, lengths = _word_hashes(rows["text"])
            places = minimisers(words, lengths, sizes)
            if len(places):
                heads = _runs(words, sizes.common)[places].view(np.int64)
                ends = np.cumsum(lengths)
                row = np.searchsorted(ends, places, "right")
                at = (places - (ends - lengths)[row]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads), rows["doc_id"].take(pa.array(row)), rows["key"].take(pa.array(row)), pa.array(at)],
                    names=["head", "doc_id", "key", "at"],
                )

    return docs.mapInArrow(own, "head bigint, doc_id bigint, key int, at int")


def _with_context(docs: DataFrame, places: DataFrame, sizes: Sizes) -> DataFrame:
    """The suffixes at ``places`` with the words before them (nearest first) and those after the
    words they are known to share, as 32-bit hashes. Past an end of the text stand hashes of the
    document's own, which equal no other's."""
    border = sizes.before + sizes.after

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            words, lengths = _word_hashes(rows["text"])
            ids = zip(rows["doc_id"].to_pylist(), rows["key"].to_pylist())
            names = np.array([xxhash.xxh64_intdigest(f"{doc_id} {key}") for doc_id, key in ids], np.uint64)
            ends = np.cumsum(lengths)
            edges = np.repeat(np.stack([ends - lengths, ends], axis=1), [sizes.before, sizes.after], axis=1)
            outside = names[:, None] + np.arange(border, dtype=np.uint64)
            padded = np.insert(words, edges.ravel(), outside.ravel()).astype(">u4")
            row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["at"]).to_numpy())
            at = rows["at"].flatten()
            # In ``padded``, these are the places of the first word before the suffix.
            first = (at.to_numpy() + (ends - lengths)[row] + border * row + sizes.before - 1)[:, None]
            before = padded[first - np.arange(sizes.before)]
            after = padded[first + 1 + sizes.common + np.arange(sizes.after)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows["head"].flatten(),
                    rows["part"].flatten(),
                    rows["split"].flatten(),
                    pa.array(after.view(f"V{4 * sizes.after}").ravel().tolist(), pa.binary()),
                    pa.array(before.view(f"V{4 * sizes.before}").ravel().tolist(), pa.binary()),
                    rows["doc_id"].take(pa.array(row)),
                    rows["key"].take(pa.array(row)),
                    at,
                ],
                names=["head", "part", "split", "after", "before", "doc_id", "key", "at"],
            )

    place = F.collect_set(F.struct("at", "head", "part", "split")).alias("p")
    wanted = places.groupBy(F.col("doc_id").alias("id"), F.col("key").alias("k")).agg(place)
    joined = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k"))).dropDuplicates(["doc_id", "key"])
    return joined.select("doc_id", "key", "text", "p.at", "p.head", "p.part", "p.split").mapInArrow(own, SUFFIX)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their heads and parts, in the order of places; the rows
    come sorted by head and part. A row that is there twice, as a guest too, stays once."""

    def whole(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "key", "at", "guest")])
        name, at = rows["doc_id"].fill_null(-1).to_numpy(), rows["at"].to_numpy()
        key, unnamed = rows["key"].to_numpy(), rows["doc_id"].is_null().to_numpy()
        same = np.all([x[1:] == x[:-1] for x in (name, unnamed, key, at)], axis=0)
        return rows.filter(pa.array(np.concatenate([[True], ~same])))

    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        heads, parts = held["head"].to_numpy(), held["part"].to_numpy()
        last = int(np.argmax((heads == heads[-1]) & (parts == parts[-1])))
        if last >= HELD:
            yield whole(held.slice(0, last))
            held = held.slice(last)
    if held:
        yield whole(held)


def _passages(rows: pa.Table, sizes: Sizes) -> Iterator[np.ndarray]:
    """A hash of the shortest passage around each suffix, for every number of words that can come before its
    shared first words. Running sums of weighted words give all of them."""
    before, after = (
        np.frombuffer(b"".join(rows[side].to_numpy()), np.uint32).reshape(len(rows), width)
        for side, width in (("before", sizes.before), ("after", sizes.after))
    )
    around = np.concatenate([before[:, ::-1], after], axis=1).T
    weights = np.random.default_rng(1).integers(2**63, size=len(around) + 1, dtype=np.uint64) * 2 + 1
    total = np.zeros((len(around) + 1, len(rows)), np.uint64)
    for k, words in enumerate(around):
        total[k + 1] = total[k] + words * weights[k + 1]
    heads = rows["head"].to_numpy().view(np.uint64) * weights[0]
    for left in range(sizes.before + 1):
        start = sizes.before - left
        yield heads + total[start + sizes.after] - total[start]


def _compare(rows: pa.Table, sizes: Sizes) -> pa.Table:
    """The passages around suffixes, of which all with equal first words are here, or at least the
    first two copies of every passage: one row for each suffix that has any, with the place of another
    copy of its first part. Guests are there to be found; they have no rows of their own."""
    own = np.arange(len(rows))
    low, high, other = (np.full(len(rows), -1) for _ in range(3))
    least = np.full(len(rows), len(rows))
    for left, passage in enumerate(_passages(rows, sizes)):
        found = pa.array(passage).dictionary_encode()
        group = found.indices.to_numpy()
        first = np.empty(len(found.dictionary), np.int64)
        first[group[::-1]] = own[::-1]
        rest = np.flatnonzero(first[group] != own)
        second = np.full(len(first), -1)
        second[group[rest][::-1]] = rest[::-1]
        copy = np.where(first[group] == own, second[group], first[group])
        hit = copy >= 0
        low[hit & (low < 0)] = left
        high[hit], other[hit] = left, copy[hit]
        least[hit] = np.minimum(least, copy)[hit]
    hit = np.flatnonzero((low >= 0) & ~rows["guest"].to_numpy())
    at, low, high, other = rows["at"].to_numpy(), low[hit], high[hit], other[hit]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(hit),
            "key": rows["key"].take(hit),
            "start": (at[hit] - high).astype(np.int32),
            "end": (at[hit] - low + sizes.words).astype(np.int32),
            "other_id": rows["doc_id"].take(other),
            "other_start": (at[other] - high).astype(np.int32),
            "least_id": rows["doc_id"].take(least[hit]),
        }
    )


def _guests(suffixes: DataFrame, sizes: Sizes) -> DataFrame:
    """Suffixes with very common first words lie in several parts. For each passage that stands in more than
    one part, its first two copies in the corpus visit all these parts, so that each part finds what
    it would find if all were together."""

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first two copies of each shortest passage in each part."""
        for rows in _groups(batches):
            for passage in _passages(rows, sizes):
                order = np.lexsort((passage, rows["part"].to_numpy()))
                apart = np.diff(passage[order]).astype(bool) | np.diff(rows["part"].to_numpy()[order]).astype(bool)
                first = np.concatenate([[True], apart])
                two = order[first | np.concatenate([[False], first[:-1]])]
                found = rows.select(["head", "part", "doc_id", "key", "at"]).take(two)
                yield from found.append_column("passage", pa.array(passage[two].view(np.int64))).to_batches()

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "at")
    spread = suffixes.withColumn("guest", F.lit(False)).repartition("head", "part").sortWithinPartitions("head", "part")
    each = stored(spread.mapInArrow(firsts, "head bigint, part int, doc_id bigint, key int, at int, passage bigint"), "first_copies")
    common = each.groupBy("head", "passage").agg(
        F.slice(F.array_sort(F.collect_set(place)), 1, 2).alias("copies"), F.collect_set("part").alias("parts")
    )
    common = common.filter(F.size("parts") > 1).select("head", "parts", F.explode("copies").alias("copy"))
    visits = common.select("head", "copy", F.explode("parts").alias("visited")).distinct()
    visits = visits.select(F.col("head").alias("h"), "copy", "visited")
    same = (F.col("head") == F.col("h")) & place.eqNullSafe(F.col("copy"))
    return suffixes.join(visits, same).select(
        *[F.col("visited" if c == "part" else c).alias(c) for c in suffixes.columns], F.lit(True).alias("guest")
    )


def repeated_passages(docs: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """Every passage of at least ``sizes.words`` words that stands in the corpus more than once:
    doc_id, start and end (words from 0, end exclusive), other_id and other_start (one further
    place of its first part) and first (whether no earlier doc_id was found to hold it).

    Words are what ASCII white space separates. Passages of a text that touch or overlap are one
    row. Repeats within one text count. A null or short text has none. Rows that agree in doc_id
    and text are one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.hash("text").alias("key"), "text")
    suffixes = stored(_suffixes(docs, sizes), "suffixes")
    # Stored, so that the join deals out both sides anew and can split a frequent head.
    heads = suffixes.groupBy(F.col("head").alias("h")).agg(F.ceil(F.count(F.lit(1)) / HELD).alias("parts"), F.count(F.lit(1)).alias("n"))
    shared = stored(heads.filter("n > 1").select("h", "parts"), "shared_heads")
    part = F.pmod(F.xxhash64("doc_id", "key", "at"), "parts").cast("int").alias("part")
    places = suffixes.join(shared, F.col("head") == F.col("h")).select("*", part, (F.col("parts") > 1).alias("split"))
    suffixes = stored(_with_context(docs, places, sizes), "shared_suffixes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            yield from _compare(rows, sizes).to_batches()

    every = suffixes.withColumn("guest", F.lit(False)).unionByName(_guests(suffixes.filter("split"), sizes))
    ordered = every.repartition("head", "part").sortWithinPartitions("head", "part")
    pairs = stored(ordered.mapInArrow(compare, PASSAGE), "passages")
    one = Window.partitionBy("doc_id", "key").orderBy("start", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    islands = pairs.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("new").over(one.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc_id", "key", "island").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min_by(F.struct("other_id", "other_start"), F.struct("start", "other_id", "other_start")).alias("other"),
        F.coalesce(F.min("least_id") >= F.col("doc_id"), F.lit(False)).alias("first"),
    ).select("doc_id", "start", "end", "other.other_id", "other.other_start", "first")
