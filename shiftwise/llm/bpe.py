"""Byte-level BPE encoding and decoding with a token automaton.

The merge rules compile into a deterministic automaton over tokens: it accepts
exactly the token sequences that applying the merges in order would leave.
Rules are added one after another.  The rule ``u v -> w`` adds a gadget: the
state after ``u`` loses its arc ``v``; every state that has an arc ``u`` gets
an arc ``w``, which leads to where ``v`` led.  So an arc ``a -> b`` exists or
not by the gadgets alone: it was copied from the arc between the parts of the
newer of the two tokens, and is cut if a rule joins such a pair first.  The
whole table of a 50,000-token vocabulary would have 2.5 billion arcs, so arcs
are worked out from the gadgets when a text first asks for them and kept.

A word is encoded by walking the automaton over its bytes to the word's end;
every word has exactly one accepted path.
Decoding joins the labels (bytes) of the tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: The byte-level split pattern: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: No word of that pattern crosses the place before a blank that a visible sign follows.
CUTS = re.compile(r"(?= \S)")
LOOSE_BLANK = re.compile(r" (?:\s|$)")
#: The state before the first token, as the upper half of a key of the transition table.
START = 1 << 62
#: Pieces of text whose token counts a Python worker keeps, in each of two generations.
KEPT_PIECES = 300_000
#: The same for pieces with ids; and arcs of the automaton kept at a time.
KEPT_IDS, KEPT_ARCS = 100_000, 500_000


def byte_symbols() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Arcs(dict):
    """The part of the transition table that texts have used lately, by ``state << 32 | token``."""

    def __init__(self, has_arc: Callable[[int, int], bool]):
        super().__init__()
        self.has_arc = has_arc

    def __missing__(self, key: int) -> bool:
        if len(self) >= KEPT_ARCS:
            self.clear()
        value = self[key] = key >= START or self.has_arc(key >> 32, key & 0xFFFFFFFF)
        return value


class Memo(dict):
    """``make(key)`` for each key asked for, kept while the key stays in use.

    A full generation becomes the old one, from which keys in use move back;
    what stayed unused for a whole generation is forgotten.
    """

    def __init__(self, make: Callable[[str], bytes], size: int = KEPT_IDS):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


def pieces(text: str) -> tuple[str, list[str]]:
    """A text cut before each blank that a visible character follows.

    No word of the split pattern crosses such a place, so each piece can be
    tokenised alone.  Returns what stands before the first cut, and the later
    pieces without their leading blank.
    """
    if not LOOSE_BLANK.search(text):
        head, *rest = text.split(" ")
        return head, rest
    head, *rest = CUTS.split(text)
    return head, [piece[1:] for piece in rest]


def raw_token(token: str, symbols: dict[str, int] = byte_symbols()) -> bytes:
    """The bytes that a token of a byte-level vocabulary file stands for."""
    return bytes(symbols[c] for c in token)


def token_labels(vocabulary: str) -> list[bytes]:
    """The bytes of every token id; special tokens stand for their own names."""
    spec = json.loads(vocabulary)
    tokens = {i: raw_token(t) for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", ())}
    return [tokens.get(i, b"") for i in range(1 + max(tokens))]


def decode(ids: bytes, labels: list[bytes]) -> str:
    """The text of packed ids: the arcs' labels one after another."""
    return b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class TokenAutomaton:
    """The automaton of one byte-level BPE vocabulary file (JSON text)."""

    def __init__(self, vocabulary: str):
        spec, raw = json.loads(vocabulary), raw_token
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.labels = token_labels(vocabulary)
        size = len(self.labels)
        #: Gadgets: parts of each token, when it was made, and when a pair's arc was cut.
        self.first, self.second, self.made = list(range(size)), list(range(size)), [-1] * size
        self.cut: dict[int, int] = {}
        for when, merge in enumerate(spec["model"]["merges"]):
            u, v = (self.ids[raw(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            w = self.ids[self.labels[u] + self.labels[v]]
            self.cut.setdefault(u << 32 | v, when)
            if self.made[w] < 0:
                self.first[w], self.second[w], self.made[w] = u, v, when
        #: Longest token by its first four bytes, and each token's next shorter prefix.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            if len(token) > 3:
                self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 4))
        self.sizes = list(map(len, self.labels))
        self.prefix = [next((t for n in range(len(label) - 1, 0, -1) if (t := self.ids.get(label[:n])) is not None), -1) for label in self.labels]
        self.arcs = Arcs(self.has_arc)
        self.split = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))) if self.specials else None
        self.words = Memo(self._pack)
        self.after_blank = Memo(lambda piece: self._piece(" " + piece))

    def forget(self) -> None:
        """Free what was worked out for the texts so far; later texts work it out again."""
        self.arcs.clear()
        for memo in (self.words, self.after_blank):
            memo.clear()
            memo.old = {}

    def has_arc(self, a: int, b: int) -> bool:
        """Whether ``b`` may follow ``a``, traced through the gadgets that made the two."""
        cut, made, before = self.cut, self.made, len(self.cut) + 1
        while True:
            when = cut.get(a << 32 | b)
            if when is not None and when < before:
                return False
            if made[a] < 0 and made[b] < 0:
                return True
            if a == b:
                before = made[a]
                a, b = self.second[a], self.first[a]
            elif made[a] > made[b]:
                before = made[a]
                a = self.second[a]
            else:
                before = made[b] + 1
                b = self.first[b]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word.

        The walk tries the longest token first.  A prefix has only one accepted
        path, so a place from which the walk had to turn back stays closed.
        """
        ids, reach, arcs, sizes, prefix = self.ids, self.reach, self.arcs, self.sizes, self.prefix
        end = len(word)
        path: list[int] = []
        closed: list[int] = []
        at, last, token = 0, START, ids.get(word)
        while True:
            if token is None:  # the longest token that the word holds here
                stop = min(end, at + reach.get(word[at : at + 4], 3))
                while (token := ids.get(word[at:stop])) is None:
                    stop -= 1
            else:
                stop = at + sizes[token]
            if arcs[last | token] and stop not in closed:
                path.append(token)
                if stop == end:
                    return path
                at, last, token = stop, token << 32, None
                continue
            token = prefix[token]
            while token < 0:
                closed.append(at)
                token = path.pop()
                at -= sizes[token]
                token = prefix[token]
                last = path[-1] << 32 if path else START

    def _pack(self, word: str) -> bytes:
        tokens = self.encode_word(word.encode())
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _piece(self, piece: str) -> bytes:
        """Packed ids of a piece that begins and ends where words do."""
        if piece[1:].isalpha() and piece[0] == " ":
            return self._pack(piece)
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text without special tokens, piece by piece."""
        head, rest = pieces(text)
        yield self._piece(head) if head else b""
        yield from map(self.after_blank.__getitem__, rest)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.split or not self.split.search(text):
            return b"".join(self._plain(text))
        out, at = [], 0
        for m in self.split.finditer(text):
            out += self._plain(text[at : m.start()])
            out.append(self.specials[m[0]].to_bytes(4, "little"))
            at = m.end()
        return b"".join([*out, *self._plain(text[at:])])


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file of any kind; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _automaton(digest: str, held) -> TokenAutomaton:
    return TokenAutomaton(held.value)


@lru_cache(maxsize=2)
def _labels(digest: str, held) -> list[bytes]:
    return token_labels(held.value)


class _Held:
    """A broadcast value that compares by content digest, so workers build it once."""

    def __init__(self, spark: SparkSession, text: str):
        self.digest, self.shared = hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Held) and other.digest == self.digest

    @property
    def value(self) -> str:
        return self.shared.value


@contextmanager
def _coding(held: _Held) -> Iterator[TokenAutomaton]:
    """A worker's automaton for one task; workers outlive the task, so they keep none of its texts' pieces."""
    automaton = _automaton(held.digest, held)
    try:
        yield automaton
    finally:
        automaton.forget()


def encoder(spark: SparkSession, vocabulary: str):
    """A function of a text column giving its token ids, packed as little-endian uint32.

    NULL and empty texts give no ids.  Special tokens' strings inside a text
    become those tokens; none are added.
    """
    held = _Held(spark, vocabulary)

    @F.pandas_udf(BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with _coding(held) as automaton:
            for texts in batches:
                yield pd.Series([automaton.encode(t) if t else b"" for t in texts], dtype=object)

    return encode.asNondeterministic()  # else Spark encodes again for each use of the ids


def decoder(spark: SparkSession, vocabulary: str):
    """A function of a packed id column giving the text; NULL gives an empty text."""
    held = _Held(spark, vocabulary)

    @F.pandas_udf(StringType())
    def spell(ids: pd.Series) -> pd.Series:
        labels = _labels(held.digest, held)
        return pd.Series([decode(i, labels) if i else "" for i in ids], dtype=object)

    return spell


def coder(spark: SparkSession, vocabulary: str):
    """A function of a text column giving its ``ids``, as ``encoder`` does, and the ``text`` decoded from them.

    One worker does both, so the ids do not travel in between.
    """
    held = _Held(spark, vocabulary)

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with _coding(held) as automaton:
            for texts in batches:
                ids = [automaton.encode(t) if t else b"" for t in texts]
                yield pd.DataFrame({"ids": ids, "text": [decode(i, automaton.labels) for i in ids]}, dtype=object)

    return both.asNondeterministic()


def id_count(ids: Column) -> Column:
    """How many tokens a packed id column holds."""
    return (F.length(ids) / 4).cast("long")
