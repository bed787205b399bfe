"""Alignment of the tokens that two tokenizers make of the same text.

The tokens of both are laid over the bytes of a blank plus the text.  Where
tokens of both end at one byte, a group closes; a token pair whose bytes
overlap is linked.  How often the corpus links a pair of ids says which tokens
stand for each other.

A blank between two visible characters always ends a token of both, so texts can
be cut there.  A long text is cut into byte ranges first, wherever they end.  A range yields a
fragment: the open text before its first safe cut, the closed groups between
its cuts, and the open text after its last one.  Joining two fragments closes
the text between them and is associative, so the ranges of one document are
aligned in different tasks and joined pairwise up a tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import byte_symbols
from .columns import put, with_row_id, write_once

#: A blank between visible characters: no token of either vocabulary reaches across the place before it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: How a byte-level vocabulary splits text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fragments that one join of the tree takes.
BRANCHES = 8
#: Distinct pieces a Python worker keeps, in each of two generations; bytes of packed ids laid out at a time.
KEPT_PIECES, PORTION = 200_000, 2_000_000
#: Linked pairs whose counts go to the tasks at a time.
BLOCK_PAIRS = 2_000_000
FRAGMENT = "head string, tail string, cut boolean, valid boolean, first binary, second binary"


@dataclass
class Closed:
    """Text between two safe cuts as packed ids of both tokenizers, if both can spell it."""

    valid: bool = True
    first: bytes = b""
    second: bytes = b""

    def __add__(self, other: Closed) -> Closed:
        return Closed(self.valid and other.valid, self.first + other.first, self.second + other.second)


@dataclass
class Fragment:
    """A byte range: open text, closed groups, open text; without a cut in it all text is in ``head``."""

    head: str
    tail: str = ""
    closed: Closed | None = None

    def join(self, other: Fragment, pair: TokenizerPair) -> Fragment:
        if self.closed is None:
            return Fragment(self.head + other.head, other.tail, other.closed)
        if other.closed is None:
            return Fragment(self.head, self.tail + other.head, self.closed)
        return Fragment(self.head, other.tail, self.closed + pair.encode(self.tail + other.head) + other.closed)

    def close(self, pair: TokenizerPair) -> Closed:
        """The whole text, once nothing can follow."""
        return pair.encode(self.head) + (self.closed + pair.encode(self.tail) if self.closed else Closed())


class TokenizerPair:
    """A byte-level vocabulary (JSON text) and a sentencepiece model (bytes)."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        symbols, model = byte_symbols(), json.loads(first)["model"]
        raw = lambda token: bytes(symbols[c] for c in token)
        specials = {t["id"] for t in json.loads(first).get("added_tokens", ())}
        ranks = {raw(t): i for t, i in model["vocab"].items() if i not in specials}
        merged = [ranks[b"".join(map(raw, m.split(" ") if isinstance(m, str) else m))] for m in model["merges"]]
        if merged != sorted(set(merged)):
            raise ValueError("ids of the byte-level vocabulary must follow the order of its merges")
        self.one = Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.other = SentencePieceProcessor(model_proto=second)
        labels = [b""] * (1 + max(model["vocab"].values()))
        for token, i in ranks.items():
            labels[i] = token
        pieces = map(self.other.id_to_piece, range(self.other.get_piece_size()))
        self.labels = labels, [bytes([int(p[3:5], 16)]) if self.other.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.kinds = [id_type(len(side)) for side in self.labels]
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _learn(self, wanted: set[str]) -> None:
        """Make ``known`` hold the second tokenizer's ids of every piece; pieces unused for a generation go.

        A piece that its tokens do not spell gets None.
        """
        if len(self.known) > KEPT_PIECES:
            self.older, self.known = self.known, {}
        missing = [p for p in wanted if p not in self.known]
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        new, labels = [p for p in missing if p not in self.known], self.labels[1]
        for piece, ids in zip(new, self.other.encode(new, num_threads=1)):
            spelled = b"".join([labels[i] for i in ids]) == b" " + piece.encode()
            self.known[piece] = np.array(ids, self.kinds[1]).tobytes() if spelled else None

    def encode(self, text: str) -> Closed:
        """Tokens of a blank and the text; none for an empty text."""
        if not text:
            return Closed()
        pieces = CUT.split(text)
        self._learn(set(pieces))
        ids = [self.known[p] for p in pieces]
        if None in ids:
            return Closed(valid=False)
        return Closed(True, np.array(self.one.encode_ordinary(" " + text), self.kinds[0]).tobytes(), b"".join(ids))

    def fragment(self, text: str) -> Fragment:
        """A byte range of a text, without what stands around it."""
        cuts = [m.start() for m in CUT.finditer(text)]
        if not cuts:
            return Fragment(text)
        return Fragment(text[: cuts[0]], text[cuts[-1] + 1 :], self.encode(text[cuts[0] + 1 : cuts[-1]]))


def id_type(size: int) -> str:
    """The narrowest number type for ids of a vocabulary of that size."""
    return "<u2" if size <= 1 << 16 else "<u4"


@lru_cache(maxsize=4)
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    texts = np.arange(size).astype("S")
    return np.pad(texts.view(np.uint8).reshape(size, -1), ((0, 0), (0, 1))), np.char.str_len(texts)


def decimals(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers up to ``most`` as rows of digits with a free last place, padded with zero bytes, and their lengths."""
    return _decimals(1 << (most + 1).bit_length())


class Layout:
    """The tokens of several texts over one line of bytes, for both tokenizers."""

    def __init__(self, first: list[bytes], second: list[bytes], sizes: tuple[np.ndarray, np.ndarray]):
        self.ids, self.starts, self.tokens, marks = [], [], [], []
        for column, size in zip((first, second), sizes):
            kind = np.dtype(id_type(len(size)))
            ids = np.frombuffer(b"".join(column), kind)
            stops = np.concatenate([[0], np.cumsum(size[ids])])
            self.ids.append(ids)
            self.starts.append(stops[:-1])
            self.tokens.append(np.concatenate([[0], np.cumsum([len(p) // kind.itemsize for p in column], dtype=np.int64)]))
            marks.append(np.zeros(stops[-1], bool))
            marks[-1][stops[:-1]] = True
            self.texts = stops[self.tokens[-1]]
        self.marks = marks

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """All links as ``first id << 32 | second id``, and where each text's links start and end.

        Where a token of either tokenizer starts, one link starts: that of the two tokens over this byte.
        """
        at = np.flatnonzero(self.marks[0] | self.marks[1])
        one, other = (ids[np.cumsum(mark)[at] - 1].astype(np.int64) for ids, mark in zip(self.ids, self.marks))
        return one << 32 | other, np.searchsorted(at, self.texts)

    def groups(self) -> tuple[np.ndarray, list[bytes]]:
        """How many groups each text has, and the groups as text."""
        opens = [self.marks[1][self.starts[0]], self.marks[0][self.starts[1]]]
        counts = np.diff(np.concatenate([[0], np.cumsum(opens[0])])[self.tokens[0]])
        group = [np.cumsum(o) - 1 for o in opens]
        last = [np.concatenate([o[1:], [True]])[: len(o)] for o in opens]
        until = [np.concatenate([[0], np.flatnonzero(end) + 1]) for end in last]
        place = np.arange(len(group[0])) + until[1][group[0]], np.arange(len(group[1])) + until[0][group[1] + 1]
        ids, signs = np.zeros(sum(map(len, place)), np.int64), np.full(sum(map(len, place)), ord(","), np.uint8)
        for where, own, end, sign in zip(place, self.ids, last, b"|;"):
            ids[where] = own
            signs[where[end]] = sign
        numbers, lengths = decimals(int(ids.max(initial=0)))
        shown = numbers[ids]
        shown[:, -1] = signs
        stops = np.concatenate([[0], np.cumsum(lengths[ids] + 1)])[self.tokens[0] + self.tokens[1]]
        line = shown.tobytes().translate(None, b"\0")
        return counts, [line[a : max(a, b - 1)] for a, b in zip(stops, stops[1:])]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose last column holds packed ids, in parts of bounded size."""
    for batch in batches:
        ends = np.cumsum([len(p) for p in batch.column(batch.num_columns - 1).to_pylist()])
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PORTION, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def laid_out(part: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Layout:
    return Layout(*(part.column(part.num_columns - i).to_pylist() for i in (2, 1)), sizes)


def summed(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal codes as one, with the sum of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return codes[first], np.add.reduceat(times[order], first) if len(first) else times


def pair_counts(aligned: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How many links of the corpus hold each pair: ``pair``, ``times`` and whether its second id has no better one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, more = (np.zeros(0, np.int64),) * 2, []
        emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["pair", "times"])
        for part in portions(batches):
            more.append(np.unique(laid_out(part, sizes).links()[0], return_counts=True))
            if sum(len(m[0]) for m in more) > 2_000_000:
                held, more = summed(*map(np.concatenate, zip(held, *more))), []
                if len(held[0]) > 4_000_000:
                    yield emit(held)
                    held = (np.zeros(0, np.int64),) * 2
        yield emit(summed(*map(np.concatenate, zip(held, *more))))

    pairs = aligned.select("first", "second").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    pairs = write_once(pairs.withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    best = pairs.groupBy("second").agg(F.max("times").alias("most"))
    return write_once(pairs.join(best, "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best")))


def weighed(aligned: DataFrame, pairs: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key``, ``n_best`` and ``count_sum`` of each text.

    The number of pairs is bounded by the vocabularies, not by the corpus.
    Their counts go to the tasks in blocks of bounded size, whose sums add up.
    """
    spark, blocks = aligned.sparkSession, 1 + pairs.count() // BLOCK_PAIRS
    parts = []
    for block in range(blocks):
        table = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        held = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "times", "best")))

        def weigh(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            pair, times, best = held.value
            for part in portions(batches):
                codes, stops = laid_out(part, sizes).links()
                at = np.minimum(np.searchsorted(pair, codes), max(len(pair) - 1, 0))
                hit = pair[at] == codes if len(pair) else np.zeros(len(codes), bool)
                sums = [np.concatenate([[0], np.cumsum(np.where(hit, values[at], 0) if len(pair) else codes * 0, dtype=np.int64)]) for values in (best, times)]
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(np.diff(s[stops])) for s in sums]], names=["key", "n_best", "count_sum"])

        parts.append(aligned.select("key", "first", "second").mapInArrow(weigh, "key long, n_best long, count_sum long"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")) if blocks > 1 else whole


_PAIRS: dict[int, TokenizerPair] = {}


def align_tokens(docs: DataFrame, first: str, second: bytes, text: str = "text", chunk: int = 1 << 16, digest: bool = False) -> DataFrame:
    """``docs`` without the text column, with the alignment of its tokens under two vocabularies.

    ``first`` is the text of a byte-level vocabulary file, ``second`` the bytes
    of a sentencepiece model.  New columns: ``n_first`` and ``n_second``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent one of its second id, ties included), ``count_sum`` (over all
    links, how often the corpus links their pair) and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` in ids, or with ``digest`` the SHA-256 of that.

    Special tokens inside a text are plain text.  NULL and empty texts, and
    texts that either vocabulary cannot spell, have no tokens: zeros and an
    empty ``groups``.  Repeated rows stay and count each time.  Existing
    columns of those names are replaced.  Texts of more than ``chunk``
    characters are aligned in ranges of that length, by different tasks.
    """
    held = docs.sparkSession.sparkContext.broadcast((first, second))
    sizes = tuple(np.array([len(t) for t in labels]) for labels in TokenizerPair(first, second).labels)

    def pair() -> TokenizerPair:
        found = _PAIRS.get(key := hash(held.value))
        if found is None:
            _PAIRS.clear()
            found = _PAIRS[key] = TokenizerPair(*held.value)
        return found

    def as_row(f: Fragment) -> tuple:
        c = f.closed or Closed()
        return f.head, f.tail, f.closed is not None, c.valid, c.first, c.second

    def as_fragment(r: dict) -> Fragment:
        return Fragment(r["head"], r["tail"], Closed(r["valid"], r["first"], r["second"]) if r["cut"] else None)

    def ids(rows: Iterable[Closed]) -> pd.DataFrame:
        return pd.DataFrame([(r.first, r.second) if r.valid else (b"", b"") for r in rows], columns=["first", "second"])

    names = [part.split()[0] for part in FRAGMENT.split(", ")]

    @F.pandas_udf("first binary, second binary")
    def whole(texts: pd.Series) -> pd.DataFrame:
        return ids(pair().encode(t or "") for t in texts)

    @F.pandas_udf("array<string>")
    def ranges(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[at : at + chunk] for at in range(0, len(t), chunk)] for t in texts], dtype=object)

    @F.pandas_udf(FRAGMENT)
    def opened(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([as_row(pair().fragment(t)) for t in texts], columns=names)

    @F.pandas_udf(FRAGMENT)
    def joined(lists: pd.Series) -> pd.DataFrame:
        out = []
        for rows in lists:
            total, *rest = (as_fragment(r["fragment"]) for r in rows)
            for fragment in rest:
                total = total.join(fragment, pair())
            out.append(as_row(total))
        return pd.DataFrame(out, columns=names)

    @F.pandas_udf("first binary, second binary")
    def closed(fragments: pd.DataFrame) -> pd.DataFrame:
        return ids(as_fragment(r).close(pair()) for r in fragments.to_dict("records"))

    @F.pandas_udf("n_groups long, groups string")
    def grouped(one: pd.Series, other: pd.Series) -> pd.DataFrame:
        counts, texts = [], []
        for part in portions([pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in (one, other)], names=["first", "second"])]):
            own, groups = laid_out(part, sizes).groups()
            counts.append(own)
            texts += [sha256(g).hexdigest() if digest and g else g.decode() for g in groups]
        return pd.DataFrame({"n_groups": np.concatenate(counts) if counts else np.zeros(0, np.int64), "groups": pd.Series(texts, dtype=object)})

    column, row = F.col(f"`{text}`"), with_row_id(docs)
    others = F.struct(F.lit(0).alias(row), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    is_long = F.coalesce(F.length(column), F.lit(0)) > chunk
    short = docs.filter(~is_long).select(others, whole(column).alias("found"))
    # written, so that the keys of the ranges stay the same if a task runs again
    long = write_once(docs.filter(is_long).select(others, F.monotonically_increasing_id().alias("key"), ranges(column).alias("ranges")))
    most = long.agg(F.max(F.size("ranges"))).first()[0] or 0
    tree = long.select("key", F.posexplode("ranges").alias("part", "text")).repartition("key", "part").select("key", "part", opened("text").alias("fragment"))
    while most > 1:
        listed = tree.groupBy("key", F.floor(F.col("part") / BRANCHES).alias("part")).agg(F.array_sort(F.collect_list(F.struct(F.col("part").alias("place"), "fragment"))).alias("list"))
        tree, most = listed.select("key", "part", joined("list").alias("fragment")), -(-most // BRANCHES)
    longer = long.select("row", "key").join(tree.select("key", closed("fragment").alias("found")), "key").select("row", "found")

    aligned = write_once(short.union(longer).select("row", F.monotonically_increasing_id().alias("key"), "found.*"))
    count = lambda name, size: (F.octet_length(name) / np.dtype(id_type(len(size))).itemsize).cast("long").alias(f"n_{name}")
    counts = aligned.select("row", "key", count("first", sizes[0]), count("second", sizes[1]), grouped("first", "second").alias("g"))
    result = counts.join(weighed(aligned, pair_counts(aligned, sizes), sizes), "key")
    found = F.struct("n_first", "n_second", "g.n_groups", (F.col("n_first") + F.col("n_second") - F.col("g.n_groups")).alias("n_links"), "n_best", "count_sum", "g.groups")
    flat = result.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != text], found.alias(row))
    fields = [f.name for f in flat.schema[row].dataType.fields]
    return put(flat, **{name: F.col(row)[name] for name in fields}).drop(row)
