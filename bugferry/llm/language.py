"""The language of texts by cross-parsing.

Each language has a suffix automaton over passages of its texts. A text is cut into the longest
phrases that the automaton knows, across words; a language in which it falls into few phrases explains
it well. Phrases cost more in a language with more material, which offers more of them.
"""

from __future__ import annotations

import sys
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_LANGUAGES = 1000
#: Letters that the automata tell apart, with a place for word gaps, for other letters and for padding.
CODES = 64
GAP, OTHER, PAD = 0, CODES - 2, CODES - 1
#: Letters that the automata of all languages may be made from.
MAX_LETTERS = 1 << 18
#: Letters that are parsed one after the other, and letters held at a time.
PIECE, HELD = 256, 1 << 19
#: Texts from this many letters on are in no known language if even the best one gives phrases of
#: fewer letters than this on average.
LONG, SHORTEST = 100, 1.5


def learn(labelled: DataFrame, passages: int = 256, letters: int = 256) -> dict[str, list[str]]:
    """For every value of ``lang``, passages of ``letters`` letters from ``passages`` of its texts (all, if there
    are fewer), each from another place. Rows without text or lang teach nothing. The result is
    small at any input size."""
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.floor(F.count(F.lit(1)) / (4 * passages)).alias("n")).limit(MAX_LANGUAGES + 1)
    one_in = {lang: max(1, n) for lang, n in sizes.collect()}
    if len(one_in) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} languages: is this column a language?")
    if not one_in:
        return {}
    # About four times as many texts as needed take part in the draw, however many there are.
    shares = F.broadcast(labelled.sparkSession.createDataFrame(list(one_in.items()), "lang string, one_in bigint"))
    places = F.greatest(F.length("text") - letters, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", F.lit("place")), places).cast("int") + 1
    parts = (
        known.select("lang", "text", F.xxhash64("doc_id", F.lit("sample")).alias("draw"))
        .join(shares, "lang")
        .filter(F.pmod("draw", "one_in") == 0)
        .select("lang", "draw", F.substring("text", start, F.lit(letters)).alias("part"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("draw"), "part"))
    drawn = parts.withColumn("rank", rank).filter(F.col("rank") <= passages)
    table: dict[str, list[str]] = {}
    for lang, part in drawn.orderBy("lang", "rank").select("lang", "part").collect():
        table.setdefault(lang, []).append(part)
    return table


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that reads every part of ``text`` from state 0."""
    moves: list[dict[str, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = links[at]
        if at >= 0:
            target = moves[at][letter]
            if lengths[target] != lengths[at] + 1:  # the state stands for longer parts too: split it
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = links[at]
                links[target] = copy
                target = copy
            links[new] = target
        last = new
    return moves


def spaced(text: str) -> str:
    """``text`` in lower case with one space for each run of what are no letters, and one at each end."""
    return f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "


def parse_table(text: str, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton of ``text`` as arrays ``owner``, ``following`` and ``start``.

    A state is named by a number of its own. If ``owner`` holds this number at it plus a letter's code, ``following`` has
    the next state there; if not, the phrase ends and the letter begins another one, in the state that ``start`` has for
    its code. Most states have one move, so their moves are fitted into each other's gaps. State 0 is where no phrase is open.
    """
    # Letters without a code of their own belong to no phrase.
    known = {letter: code for letter in set(text) if (code := int(codes[ord(letter)])) != OTHER}
    moves = [{known[c]: to for c, to in own.items() if c in known} for own in suffix_automaton(text)]
    taken, named = bytearray(CODES * (len(moves) + 2)), bytearray(CODES * (len(moves) + 2))
    names, place, before = [0] * len(moves), CODES, 0
    for state in sorted(range(1, len(moves)), key=lambda s: -len(moves[s])):
        first, *others = moves[state] or [GAP]
        if not others and before:
            place = CODES  # single moves fit into the gaps that others left
        before = len(others)
        place = taken.find(0, place)
        while named[place - first] or others and any([taken[place - first + code] for code in others]):
            place = taken.find(0, place + 1)
        name = names[state] = place - first
        named[name] = taken[place] = 1
        for code in others:
            taken[name + code] = 1
    rows = np.array([(name, code, names[to]) for name, own in zip(names, moves) for code, to in own.items()], np.int32).reshape(-1, 3)
    name, code, to = rows.T
    owner = np.full(max(names) + CODES, -1, np.int32)
    following, start = np.zeros(len(owner), np.int32), np.zeros(CODES, np.int32)
    own = name > 0
    owner[(name + code)[own]], following[(name + code)[own]] = name[own], to[own]
    start[code[~own]] = to[~own]
    return owner, following, start


class Classifier:
    def __init__(self, learned: tuple[tuple[str, tuple[str, ...]], ...]) -> None:
        self.langs = [lang for lang, _ in learned]
        texts = ["".join(map(spaced, parts)) for _, parts in learned]
        most = [letter for letter, _ in Counter("".join(texts).replace(" ", "")).most_common(OTHER - 1)]
        #: The code of every character.
        self.codes = np.array([OTHER if chr(c).isalpha() else GAP for c in range(sys.maxunicode + 1)], np.uint8)
        self.codes[[ord(letter) for letter in most]] = np.arange(1, len(most) + 1)
        room = MAX_LETTERS // max(1, len(texts))
        texts = [text[:room] for text in texts]
        self.tables = [parse_table(text, self.codes) for text in texts]
        self.bits = np.log2([len(text) + 1 for text in texts])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """For each text its letters, then the number of its phrases in each language. Long texts are parsed
        in pieces side by side, so a phrase ends where a piece does."""
        lengths = np.array([len(t) + 1 for t in texts])
        codes = self.codes[np.frombuffer("".join([f" {t}" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        # One gap stays before each word.
        kept = (codes != GAP) | np.concatenate([codes[1:] != GAP, [False]])
        own = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        letters = np.bincount(own[codes != GAP], minlength=len(texts))
        codes, own = codes[kept], own[kept]
        sizes = np.bincount(own, minlength=len(texts))
        pieces = -(-sizes // PIECE)
        # Where each text's letters begin, in the stream and among the pieces.
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        piece = np.repeat(np.cumsum(pieces) - pieces, sizes) + place // PIECE
        side_by_side = np.full((PIECE, pieces.sum()), PAD, np.uint8)
        side_by_side[place % PIECE, piece] = codes
        text_of = np.repeat(np.arange(len(texts)), pieces)
        counts = [letters]
        for owner, following, start in self.tables:
            state, count = np.zeros(len(text_of), np.int32), np.zeros(len(text_of), np.int32)
            for row in side_by_side:
                at = state + row
                begins = owner.take(at) != state
                state = np.where(begins, start.take(row), following.take(at))
                count += begins
            # Padding is in no phrase, so each place of it has counted as one.
            counts.append(np.bincount(text_of, count, len(texts)) - (pieces * PIECE - sizes))
        return np.array(counts, np.int64).T

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        own = [(t or "").lower() for t in texts]
        if not self.langs:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "explained": False}, index=range(len(own)))
        ends = np.cumsum([len(t) + 1 for t in own])
        cuts = np.flatnonzero(np.diff(ends // HELD, prepend=0, append=-1))
        sums = np.concatenate([np.zeros((0, 1 + len(self.langs)), np.int64), *[self.phrases(own[a:b]) for a, b in zip([0, *cuts], cuts) if b > a]])
        letters, known = sums[:, 0], sums[:, 0] > 0
        bits = sums[:, 1:] * self.bits / np.maximum(letters, 1)[:, None]
        best = bits.argmin(axis=1)
        order = np.sort(bits, axis=1)
        # Where one language is known, it is measured against phrases of one letter.
        second = order[:, 1] if len(self.langs) > 1 else self.bits[0]
        score = np.clip(1 - order[:, 0] / np.maximum(second, 1e-9), 0, 1)
        fewest = sums[np.arange(len(sums)), 1 + best]
        return pd.DataFrame(
            {
                "lang": np.where(known, np.array(self.langs, object)[best], UNKNOWN),
                "score": np.where(known, score, 0.0),
                "explained": known & ((letters < LONG) | (letters >= SHORTEST * fewest)),
            }
        )


@lru_cache(maxsize=1)
def classifier(learned: tuple[tuple[str, tuple[str, ...]], ...]) -> Classifier:
    return Classifier(learned)


def language(text: Column, learned: dict[str, list[str]]) -> Column:
    """A struct for each text: ``lang``, the learned language that needs the fewest bits per
    letter (``und`` if the text is null or has no letter), ``score``, 0 to 1, by how much the
    second-best one needs more, and ``explained``, false for texts without letters and for long ones that fall
    into scraps in every language. Of equal languages the first by name wins."""
    table = tuple((lang, tuple(parts)) for lang, parts in sorted(learned.items()))

    @F.pandas_udf("lang string, score double, explained boolean")
    def own(texts: pd.Series) -> pd.DataFrame:
        return classifier(table).predict(texts)

    return own(text)


def keep_known_languages(docs: DataFrame, learned: dict[str, list[str]]) -> DataFrame:
    """``docs`` without those in no known language: texts that are null or hold no letter, those of at least
    ``LONG`` letters that no learned language explains, such as random letters, and all texts if nothing
    was learned. Repeated rows share their fate."""
    own = docs.select(F.struct("*").alias("row"), language(F.col("text"), learned)["explained"].alias("explained"))
    return own.filter("explained").select("row.*")
