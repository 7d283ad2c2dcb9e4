"""Spelling variants, resampling and shards against brute-force versions on small rows, odd ones included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bugferry.llm import queries, resampling, sharding, spelling

DOCS = "doc_id bigint, text string, key string, size string, shard string, word string, n string, a string, row string"
ODD = [None, "", " ", "\n\n", "x" * 100_000, "é ß 日本 𝒳 ÀÉÿ", "same text here now ok", "same text here now ok", "﻿bom \x00 nul"]


def documents(spark, rows):
    """Rows with more columns than an operator needs, under names that it might use itself."""
    return spark.createDataFrame([(i, t, "k", "s", "h", "w", "n", "a", "r") for i, t in rows], DOCS)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("max_bytes", [1 << 20, 64])
def test_variants_match_all_pairs(spark, max_bytes):
    """With filters of a few bytes nearly every edit passes, which changes nothing in the result."""
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6))): rng.randrange(1, 60) for _ in range(150)}
    words |= {"z" * 30_000: 9, "z" * 29_999: 2, "𝒳日本": 4, "𝒳日": 1}
    rows = [*words.items(), (None, 5), ("null", None)]
    table = spelling.stored(spark.createDataFrame(rows, "word string, n bigint"), "test_words")
    pairs = {(a, b) for a in words for b in words if near(a, b)}
    found = [tuple(r) for r in spelling.near_words(table.filter("n IS NOT NULL AND word IS NOT NULL"), max_bytes).select("word", "near").collect()]
    assert len(found) == len(set(found)) and set(found) == pairs


def test_variants_lead_to_the_last_form(spark):
    counts = {"colour": 100, "color": 40, "colr": 12, "clr": 3, "colours": 51, "cat": 7, "cot": 7, "": 1}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts]  # counts of one word add up
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert got == {
        "colour": (None, "colour", 100, 2, None),
        "color": ("colour", "colour", 40, 2, 100),
        "colr": ("color", "colour", 12, 2, 40),
        "clr": ("colr", "colour", 3, 1, 12),
        "colours": (None, "colours", 51, 1, None),
        "cat": (None, "cat", 7, 1, None),
        "cot": (None, "cot", 7, 1, None),
        "": (None, "", 1, 0, None),
    }
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame(rows, "word string, n int"), ratio=1)


def test_words_are_counted_in_whole_texts(spark):
    texts = [*ODD, "Word wORD, word-word Été éTÉ été ÉTÉ"] * 2
    got = {r.word: r.n for r in spelling.word_counts(documents(spark, enumerate(texts)), 3, 1).collect()}
    own = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == {w: n for w, n in own.items() if len(w) >= 3}


def runs(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return own, [zlib.crc32(" ".join(own[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def test_resampling_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PART", 7)
    monkeypatch.setattr(resampling, "BAND", 5)
    rng = random.Random(2)
    texts = [*ODD, *[" ".join(f"W{rng.randrange(300)}é" for _ in range(rng.randrange(60))) for _ in range(400)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[50])]
    target = [" ".join(f"w{rng.randrange(20)}é" for _ in range(30)) for _ in range(20)] + [None]
    got = resampling.resample(documents(spark, rows), documents(spark, [(None, t) for t in target]), percent=20).collect()
    s, t = (np.bincount([b for x in own for b in runs(x)[1]], minlength=10_000) for own in ([t for _, t in rows], target))
    gain = [math.floor(1000 * math.log((y + 1) * (s.sum() + 10_000) / ((x + 1) * (t.sum() + 10_000)))) for x, y in zip(s, t)]
    expected, able = {}, []
    for i, text in rows:
        words, own = runs(text)
        draw = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        expected[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
        if len(words) >= 20:
            able.append(i)
    able.sort(key=lambda i: (-expected[i][2], i is None, i))
    for rank, i in enumerate(able[: len(able) // 5]):
        expected[i][3] = rank + 1
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == expected and len(got) == len(rows)


def test_repeated_documents_are_drawn_up_to_the_share(spark):
    text = " ".join(f"w{i}" for i in range(30))
    got = resampling.resample(documents(spark, [(7, text)] * 100 + [(8, "short")]), documents(spark, [(1, text)]), percent=10)
    assert sorted(r.rank for r in got.collect() if r.rank) == list(range(1, 11)) and got.count() == 101


def test_selection_finds_every_place(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(-9, 9), rng.randrange(30)) for _ in range(500)]
    table = spelling.stored(spark.createDataFrame(rows, "a bigint, b bigint"), "test_keys")
    for k in (1, 2, 250, 499, 500):
        assert resampling.kth_key(table, k) == sorted(rows)[k - 1]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_have_equal_bytes(spark, shards):
    rng = random.Random(4)
    copied = "a copied text " * 20
    texts = [*ODD, *["b" * rng.randrange(2000) for _ in range(1500)], *[copied] * 800]
    docs = documents(spark, [*enumerate(texts), (None, "no id"), (5, texts[5])])
    rows = sharding.shard_documents(docs, shards).collect()
    assert Counter((r.doc_id, r.text, r.key) for r in rows) == Counter((r.doc_id, r.text, r.key) for r in docs.collect())
    held = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 16
        held[r.shard].append(r)
    assert sorted(held) == list(range(shards))
    for own in held.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    # The one long text fills its shard beyond the others if there are many of them.
    loads = sorted(sum(r.size for r in own) for own in held.values())[: shards - (shards == 40)]
    assert loads[-1] - loads[0] <= 0.1 * loads[-1]
    if shards == 7:
        assert len({r.shard for r in rows if r.text == copied}) <= 2


def test_long_texts_leave_equal_room():
    placed, room = sharding.place_long({1: 50, 2: 30, 3: 30}, 200, 4)
    assert len(set(placed.values())) == 3 and sorted(room) == [0, 20, 20, 50]


@pytest.mark.parametrize("run", [queries.resample_documents, queries.deal_to_shards])
def test_queries_take_odd_and_empty_tables(spark, tmp_path, run):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert run(spark, odd).count() == queries.table(spark, odd, "documents").count()
    for name in ("documents", "benchmark"):
        queries.table(spark, odd, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
    assert spelling.group_variants(spelling.word_counts(queries.table(spark, str(tmp_path), "documents"))).count() == 0
