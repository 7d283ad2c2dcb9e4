"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A URL's keys are all rules that could fit it. The first filter holds the listed keys. The
second holds those other keys of the corpus that the first one lets through by mistake, the third
the listed keys that the second one holds by mistake, and so on until no mistake is left. For
every key of the corpus the cascade then answers exactly, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import let, stored


@dataclass(frozen=True)
class Rule:
    """Fits the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


#: Places of all filters together that tasks receive, at most, at one byte each.
MAX_BITS = 2**28


def _places(hashes: np.ndarray, level: int, bits: int, count: int) -> np.ndarray:
    """The ``count`` places of each hash in a filter of ``bits`` bits; they differ by level."""
    x = hashes.astype(np.uint64)[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level << 32)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) % np.uint64(bits)


class Level:
    """One Bloom filter for about ``size`` hashes with a given share of mistakes."""

    def __init__(self, level: int, size: int, mistakes: float) -> None:
        self.level, self.count = level, max(1, round(-np.log2(mistakes)))
        self.size = max(64, int(np.ceil(1.45 * size * -np.log2(mistakes))))
        self.bits = np.zeros(self.size, bool)

    def add(self, hashes: np.ndarray) -> None:
        self.bits[_places(hashes, self.level, self.size, self.count)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.bits[_places(hashes, self.level, self.size, self.count)].all(axis=1)


def listed(levels: Sequence[Level], hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is a listed one: the first filter that lacks it decides."""
    out, open_ = np.full(len(hashes), len(levels) % 2 == 1), np.ones(len(hashes), bool)
    for depth, level in enumerate(levels):
        missing = open_ & ~level.holds(hashes)
        out[missing] = depth % 2 == 1
        open_ &= ~missing
    return out


def cascade(keys: np.ndarray, universe: DataFrame) -> list[Level]:
    """Filters that tell ``keys`` (hashes) from all other hashes in column ``hash`` of
    ``universe``. The first one's share of mistakes leaves about as many other hashes as there
    are keys, so what comes back from the tasks does not grow with the corpus."""
    others = universe.count()
    first = Level(0, len(keys), min(0.5, max(1, len(keys)) / max(2, others)))
    first.add(keys)

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            hashes = rows["hash"].to_numpy()
            yield rows[first.holds(hashes) & ~np.isin(hashes, keys)]

    wrong = universe.mapInPandas(passing, "hash bigint").distinct().toPandas()["hash"].to_numpy()
    levels, inside, outside = [first], keys, wrong
    while len(outside):
        level = Level(len(levels), len(outside), 0.5)
        level.add(outside)
        levels.append(level)
        inside, outside = outside, inside[level.holds(inside)]
    if sum(level.size for level in levels) > MAX_BITS:
        raise ValueError("the list is too long for one cascade: judge it in parts")
    return levels


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host and path of each ``url``: the host in lower case (A-Z), the path without
    query and fragment. Both are empty if the url is null or has no ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.substring("url", F.instr("url", "://") + 3, F.length("url")))
    host = F.translate(F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def candidate_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every rule that could fit: the host and each domain above it, with the start of the path
    in each of the ``lengths`` that rules have; the longest first."""
    names = F.split(host, r"\.")
    hosts = let(names, lambda n: F.transform(F.sequence(F.lit(1), F.size(n)), lambda i: F.array_join(F.slice(n, i, F.size(n)), ".")))
    starts = F.filter(F.array(*[F.struct(F.lit(n).alias("n"), F.left(path, F.lit(n)).alias("start")) for n in lengths]), lambda s: F.length(s["start"]) == s["n"])
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(h, s["start"]))))
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))))


def judge(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each page's ``url``. Of the rules that fit, the
    longest decides. Keys count as equal if their 64-bit hashes are. A url that no rule fits has a null rule and the verdict ``otherwise``, as
    the filter blocks only what is listed. Repeated pages get one row each."""
    found = with_host_and_path(pages)
    verdicts = {r.key: r.verdict for r in rules}
    if not rules:
        return found.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    session = pages.sparkSession
    lengths = sorted({len(r.path) for r in rules})
    keys = F.transform(candidate_keys(F.col("host"), F.col("path"), lengths), lambda k: k["key"])
    found = stored(found.withColumn("keys", keys).withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k))), "url_keys")
    named = session.createDataFrame([(k, v) for k, v in verdicts.items()], "key string, verdict string")
    hashed = named.select(F.xxhash64("key").alias("hash"), "verdict").toPandas()
    own, blocked = hashed["hash"].to_numpy(), hashed.loc[hashed["verdict"] == "block", "hash"].to_numpy()
    any_rule = cascade(own, found.select(F.explode("hashes").alias("hash")).distinct())
    block = cascade(blocked, session.createDataFrame([(int(h),) for h in own], "hash bigint"))

    @F.pandas_udf("place int, blocked boolean")
    def decide(hashes: pd.Series) -> pd.DataFrame:
        flat = np.concatenate([*hashes, np.array([], np.int64)]).astype(np.int64)
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.array([], np.int64)])
        hit = np.flatnonzero(listed(any_rule, flat))
        rows, at = np.unique(owner[hit], return_index=True)
        places, stops = np.full(len(hashes), -1), np.zeros(len(hashes), bool)
        places[rows], stops[rows] = place[hit][at], listed(block, flat[hit][at])
        return pd.DataFrame({"place": places, "blocked": stops})

    judged = found.withColumn("hit", decide("hashes"))
    rule = F.when(F.col("hit.place") >= 0, F.get("keys", F.col("hit.place")))
    verdict = F.when(F.col("hit.place") < 0, otherwise).when(F.col("hit.blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
