"""Pairing rows with the next one, against a sorted list."""

import random
from collections import Counter

import pytest

from bugferry.llm import neighbours


def plain(rows):
    """(key, text, next text) by descending key, equal keys by text, the first after the last."""
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: (-r[0], r[1]))
    after = [(k, t, order[(i + 1) % len(order)][1]) for i, (k, t) in enumerate(order)]
    return Counter(after + [(k, t, None) for k, t in rows if k is None])


@pytest.mark.parametrize("size, ranges, parts", [(4096, 1000, 100), (16, 1000, 100), (8, 5, 7)])
def test_rows_meet_the_next_one(spark, monkeypatch, size, ranges, parts):
    for name, value in (("ROWS", size), ("RANGES", ranges), ("PARTS", parts)):
        monkeypatch.setattr(neighbours, name, value)
    rng = random.Random(5)
    keys = [*rng.sample(range(10_000), 400), 7, 7, -(2**63), 2**63 - 1, None, None]
    rows = [(k, f"t{i:04}") for i, k in enumerate(keys)]
    for some in (rows, rows[:1], rows[-2:], rows[:2]):
        got = neighbours.with_next(spark.createDataFrame(some, "key bigint, text string"), "key", ["text"])
        assert Counter(map(tuple, got.collect())) == plain(some)
    assert neighbours.with_next(spark.createDataFrame([], "key bigint, text string"), "key", ["text"]).count() == 0


def test_a_far_away_key_leaves_blocks_even(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS", 100)
    rows = spark.range(1999).union(spark.createDataFrame([(2**60,)], "id bigint"))
    sizes = [r["count"] for r in rows.groupBy(neighbours._blocks(rows, "id").alias("block")).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 220 and len(sizes) >= 10
