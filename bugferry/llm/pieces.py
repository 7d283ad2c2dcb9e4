"""Encoding texts into the pieces of a SentencePiece model, and decoding them, as a stream.

For every place in a text there is exactly one last piece with which the byte-pair encoding of
the text so far can end: one that byte-pair merging would also leave apart from the piece before
it. The encoder keeps these last pieces for a window as long as the longest piece. Wherever all
paths back from the window meet, the ids before that place are final.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
LETTER = r"[^\W\d_]"
#: Documents whose ids a task holds at a time.
SLICE = 500
#: Encoded words, and answers on neighbouring pieces, that a task remembers.
REMEMBERED = 1_000_000
#: What is known of a text after a certain piece, as bits: it is the next piece; longer ones may be.
NEXT, LONGER = 1, 2


class Codec:
    """Encodes and decodes with the pieces of a model that merges pairs by score, keeps texts as
    they are, puts a space before them and spells unknown characters as bytes."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(len(self.names)) if own.is_control(i) or own.is_unknown(i) or own.is_byte(i)}
        self.scores = {p: own.get_score(i) for i, p in enumerate(self.names) if i not in special}
        self.ids = {p: i for i, p in enumerate(self.names) if i not in special}
        self.longest = max(map(len, self.ids))
        #: The first characters of pieces, so that a search can stop early.
        self.heads = {p[:n] for p in self.ids for n in range(1, len(p))}
        self.spelled = [p.replace(SPACE, " ").encode() for p in self.names]
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        #: By piece, what is known of each text after it.
        self.following: defaultdict[str, dict[str, int]] = defaultdict(dict)
        self.answers = 0
        self.words: dict[str, tuple[int, ...]] = {}
        self.parts = self._cuts()

    def _cuts(self) -> re.Pattern[str]:
        """Cuts a text where no piece can lie across: before the spaces of a word, and, if no
        piece says otherwise, after a run of letters and around line ends."""
        pairs = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        joined = {p[1] for p in pairs if re.match(LETTER, p[0]) and not re.match(LETTER, p[1])}
        letters = f"{SPACE}*{LETTER}++" + (f"(?![{re.escape(''.join(sorted(joined)))}])" if joined else "")
        if any("\n" in p for p in self.ids):
            return re.compile(f"{letters}|{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        return re.compile(f"{letters}|[^{SPACE}\n]*\n+|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging by its definition, for texts of two pieces."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def after(self, before: str, text: str) -> int:
        """Whether ``text`` is a piece, or an unknown character, that merging leaves apart from
        ``before``, and whether longer pieces start with it."""
        whole = len(text) == 1 or text in self.ids
        fits = whole and (not before or self.merged(before + text) == [before, text])
        self.answers += 1
        if self.answers > REMEMBERED:
            self.following.clear()
            self.answers = 0
        answer = self.following[before][text] = NEXT * fits | LONGER * (text in self.heads)
        return answer

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each as soon as no later character can change it."""
        done, last = 0, {0: ""}  # the last piece of the text up to each place in the window
        following, longest, n = self.following, self.longest, len(text)
        for at in range(n):
            known = following[last[at]].get
            for end in range(at + 1, min(at + longest, n) + 1):
                piece = text[at:end]
                answer = known(piece)
                if answer is None:
                    answer = self.after(last[at], piece)
                if answer & NEXT:
                    last[end] = piece
                if not answer & LONGER:
                    break
            if at - done >= 2 * longest:
                # Follow the paths back from all places that later pieces can start from.
                ends = {e for e in last if e > at}
                while len(ends) > 1:
                    furthest = max(ends)
                    ends.remove(furthest)
                    ends.add(furthest - len(last[furthest]))
                meeting = ends.pop()
                if meeting > done:
                    yield from self._path(last, done, meeting)
                    last = {e: p for e, p in last.items() if e >= meeting}
                    done = meeting
        yield from self._path(last, done, n)

    @staticmethod
    def _path(last: dict[int, str], start: int, end: int) -> list[str]:
        path = []
        while end > start:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``. All paths meet where no piece can lie across, so the parts between
        such places, mostly words, are encoded one by one and remembered."""
        if not text:
            return []
        out: list[int] = []
        words = self.words
        for word in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = words.get(word)
            if ids is None:
                ids = []
                for piece in self.stream(word):
                    known = self.ids.get(piece)
                    ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
                if len(word) <= 64:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    words[word] = tuple(ids)
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, the ids of each text, and the text decoded from these ids. ``model_file`` is read
    where this is called. A null text gives nulls; an empty one no ids and an empty text. The
    model does not tell U+2581 from a space, so it comes back as a space."""
    with open(model_file, "rb") as file:
        model = file.read()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = [None if t is None else c.encode(t) for t in part.column(1).to_pylist()]
                texts = [None if i is None else c.decode(i) for i in ids]
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    own_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(own, f"doc_id {own_id}, ids array<int>, decoded string")


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
