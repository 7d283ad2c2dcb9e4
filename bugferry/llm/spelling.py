"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Every word's possible edits are looked up in Bloom filters of the vocabulary, one filter for each word
length. Few edits pass; these are joined with the vocabulary itself, which drops the false ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import stored

WORD = "[A-Za-zÀ-ÿ]+"
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 2**64))
#: Words for each 64-bit block of a filter, and bits that each of them sets there.
CROWD, BITS = 4, 4
#: Blocks collected in one row, and edits hashed at a time.
SLICE, TILE = 8192, 1 << 20


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least ``min_length`` letters and
    ``min_count`` occurrences. A word is a longest run of Latin letters; only A-Z lose their case.
    Null texts have none."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    counted = runs.filter(F.length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """For each length: the places of its words, and the words."""
    own = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in own])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, own[at].tolist()


def _terms(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of words of one length, the factor of each place, and their products. The sum of
    a word's products is its hash, so an edit changes it by simple arithmetic."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.uint64)
    factors = np.cumprod(np.full(length, BASE, np.uint64))
    return letters, factors, letters * factors


def _spread(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block that each hash belongs to, and a mixed hash whose lowest bits choose bits there."""
    mixed = hashes ^ (hashes >> np.uint64(29))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), mixed


def _mask(mixed: np.ndarray) -> np.ndarray:
    mask = np.zeros_like(mixed)
    for i in range(BITS):
        mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return mask


def _passing(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The places of the hashes that the filter ``blocks`` may hold: all it does, and a few others."""
    block, mixed = _spread(hashes, len(blocks))
    some = np.flatnonzero((blocks[block] >> (mixed & np.uint64(63))) & np.uint64(1))
    mask = _mask(mixed[some])
    return some[(blocks[block[some]] & mask) == mask]


def bloom_filters(words: DataFrame, max_bytes: int) -> dict[int, np.ndarray]:
    """A filter of 64-bit blocks for the words of each length. Together they take at most about
    ``max_bytes``; a larger vocabulary fills them more, so that more false edits pass."""
    counts = dict(words.groupBy(F.length("word")).count().collect())
    shrink = max(1.0, sum(counts.values()) * 8 / CROWD / max_bytes)
    sizes = {length: int(n / CROWD / shrink) + 64 for length, n in counts.items()}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, own in _by_length(batch["word"]):
                block, mixed = _spread(_terms(own, length)[2].sum(axis=1, dtype=np.uint64), sizes[length])
                yield pa.RecordBatch.from_pydict(
                    {
                        "length": np.full(len(own), length, np.int32),
                        "slice": (block // np.uint64(SLICE)).astype(np.int32),
                        "block": block.astype(np.int64),
                        "mask": _mask(mixed).view(np.int64),
                    }
                )

    def joined(rows: pa.Table) -> pa.Table:
        length, part = rows["length"][0].as_py(), rows["slice"][0].as_py()
        blocks = np.zeros(min(SLICE, sizes[length] - part * SLICE), np.int64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy() - part * SLICE, rows["mask"].to_numpy())
        return pa.table({"length": [length], "slice": [part], "blocks": [blocks.tobytes()]}, schema=slices)

    slices = pa.schema({"length": pa.int32(), "slice": pa.int32(), "blocks": pa.binary()})
    set_bits = words.select("word").mapInArrow(places, "length int, slice int, block bigint, mask bigint")
    blocks = set_bits.groupBy("length", "slice", "block").agg(F.bit_or("mask").alias("mask"))
    parts = blocks.groupBy("length", "slice").applyInArrow(joined, "length int, slice int, blocks binary").collect()
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for part in parts:
        bits = np.frombuffer(part["blocks"], np.uint64)
        filters[part["length"]][part["slice"] * SLICE :][: len(bits)] = bits
    return filters


def passing_edits(words: list[str], length: int, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """The place of a word in ``words``, all of one length, and an edit of it that passes: a letter
    left out, or replaced by one of ``letters`` that is greater. What inserts a letter or lowers one is
    the same edit seen from the other word."""
    if not length:
        return
    own, factors, terms = _terms(words, length)
    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = upto[:, -1:]
    if length - 1 in filters:
        # Of equal neighbours, only the last is left out: the others give the same word.
        last = np.concatenate([own[:, 1:] != own[:, :-1], np.ones((len(words), 1), bool)], axis=1)
        row, at = np.nonzero(last)
        shorter = (upto - terms + (whole - upto) * INVERSE)[row, at]
        for i in _passing(shorter, filters[length - 1]):
            word, k = words[row[i]], at[i]
            yield int(row[i]), word[:k] + word[k + 1 :]
    rest = whole - terms
    many = max(1, TILE // (len(words) * len(letters)))
    for start in range(0, length, many):
        part = slice(start, start + many)
        row, at, letter = np.nonzero(letters > own[:, part, None])
        at += start
        for i in _passing(rest[row, at] + letters[letter] * factors[at], filters[length]):
            word, k = words[row[i]], at[i]
            yield int(row[i]), word[:k] + chr(letters[letter[i]]) + word[k + 1 :]


def near_words(words: DataFrame, max_bytes: int = 128 << 20) -> DataFrame:
    """Every pair of near words of the table ``words`` (word, n; stored and without repeats), in both
    directions: word, near and near_n."""
    filters = bloom_filters(words, max_bytes)
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    letters = np.array(sorted(ord(r[0]) for r in used.filter("letter != ''").collect()), np.uint64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, own in _by_length(batch["word"]):
                found = list(passing_edits(own, length, letters, filters))
                origin = batch.take(pa.array(at[[row for row, _ in found]].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([edit for _, edit in found], pa.string()), origin["word"], origin["n"]], names=["edit", "word", "n"]
                )

    edits = words.select("word", "n").mapInArrow(probe, "edit string, word string, n bigint")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    both = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following ``forms`` (word, form) from word ends. Each round doubles the
    steps taken. No form may lead back to its word."""
    steps, moved = stored(forms.select("word", F.col("form").alias("root")), "forms"), True
    while moved:
        ahead = steps.select(F.col("word").alias("from"), F.col("root").alias("next"))
        further = steps.join(ahead, F.col("root") == F.col("from"), "left")
        steps = stored(
            further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms"
        )
        moved = bool(steps.filter("moved").head(1))
        steps = steps.drop("moved")
    return steps


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word of ``words`` (word, n: how often it occurs): form, root, n, n_near and form_n.

    ``form`` is its most frequent near word (of equal ones the first in code-point order), if that is at
    least ``ratio`` (over 1) times as frequent, and form_n how often that occurs; both are null if there is none.
    ``root`` is where forms lead in the end, the word itself if it has none, and n_near the number
    of near words. Rows that repeat a word add up; null words and null counts are left out.
    """
    if ratio <= 1:
        raise ValueError("forms could lead in circles unless they are more frequent")
    known = words.filter("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    known = stored(known, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    more = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = stored(
        known.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(more, F.col("best.form")).alias("form"),
            F.when(more, -F.col("best.minus_n")).alias("form_n"),
        ),
        "near_words",
    )
    roots = last_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
