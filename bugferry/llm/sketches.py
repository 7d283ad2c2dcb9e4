"""Bottom-k fingerprints of texts: the k smallest hashes of a text's word shingles.

Two fingerprints estimate how alike their texts are, how much of one the other contains, and how
many different shingles there are. Fingerprints of parts merge into that of the whole.
A fingerprint is a sorted array of longs; all functions are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bugferry.llm.frames import let

#: Hashes kept: the standard error of a likeness is at most 0.5 / sqrt(K), here 0.044.
K = 128


def fingerprint(text: Column, words: int = 5, k: int = K) -> Column:
    """The ``k`` smallest hashes of the runs of ``words`` lower-case words in ``text``. A shorter
    text has one run, of all its words; a text that is null or has no words has none."""
    own = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(own, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        starts = F.when(F.size(h) > 0, F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)])
        )

    return F.slice(F.sort_array(F.array_distinct(let(hashes, runs))), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1. Two texts without
    words are alike."""

    def shared(m: Column) -> Column:
        both = F.size(F.array_intersect(m, F.array_intersect(a, b)))
        return F.when(F.size(m) == 0, F.lit(1.0)).otherwise(both / F.size(m))

    return let(merged(a, b, k), shared)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of different shingles; exact below ``k``. The k-th smallest of n hashes
    lies near k / n of their range."""
    share = (F.element_at(a, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has as well, 0 to 1; 1 if ``a`` has none."""
    both = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
