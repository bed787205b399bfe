"""Removal of passages that repeat across documents, by runs of sentences and of words.

Every run of consecutive sentences that just reaches a number of words is
hashed, from each sentence onwards and backwards, so the runs cover every
longer repeated passage of whole sentences to its ends.  The runs are counted
over all documents; sentences in any run that is not the first of its kind go.

Longer passages may begin and end inside sentences.  Each run of that many words
is known by one of the half as long runs inside it, the one of smallest hash.
Where that one stands nowhere else, the whole run does not either; the others
are hashed from every word onwards and counted like runs of sentences.

The texts are read twice.  The first time only the hashes are counted.  Those
that stand more than once fill a filter of fixed size, and the second time only
the runs that pass it are written with their places.  A crowded filter lets
more runs through and loses none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import with_row_id, write_once
from .decontaminate import FOLD, WORD

#: A sentence ends at a line end or at white space after . ! or ?, which stay with it.
SENTENCES = re.compile(rb"[.!?\n](?:(?<=\n)\s*|\s+)")
#: Odd multipliers of the run hashes and their inverses modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Signs and white space after a word, which go with it.
TAIL = re.compile(r"[^\w\s]*\s*")
RUNS = "doc long, run long, again int, first int, stop int, inside boolean, id "
#: Bits of the filter of repeated runs.
FILTER_BITS = 1 << 26


def sentences(text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The folded words of a text, where each sentence starts (and the text's end), and running word counts.

    Signs without words belong to the sentence before them.
    """
    folded = text.translate(FOLD)
    data = np.frombuffer(folded, np.uint8) != 0x20
    begins = np.flatnonzero(data & ~np.concatenate([[False], data[:-1]])[: len(data)])
    cuts = np.array([0, *(m.end() for m in SENTENCES.finditer(text)), len(text)])
    before = np.searchsorted(begins, cuts)
    last = np.flatnonzero(np.concatenate([before[1:] != before[:-1], [True]]))
    starts = cuts[last]
    starts[0] = 0
    return folded.split(), starts, before[last]


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.array([1] + [base] * (size - 1), np.uint64), dtype=np.uint64)


class WordHashes:
    """Hashes of any runs of a text's words: sums of hash * base^position, shifted back to position 0."""

    def __init__(self, words: list[bytes]):
        from xxhash import xxh3_64_intdigest

        self.hashes, self.size = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), 1 << max(14, len(words).bit_length())
        self.sums: dict[int, np.ndarray] = {}

    def runs(self, begin: np.ndarray, end: np.ndarray, base: int = BASES[0]) -> np.ndarray:
        if base not in self.sums:
            self.sums[base] = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * powers(base, self.size)[: len(self.hashes)], dtype=np.uint64)])
        sums = self.sums[base]
        mixed = (sums[end] - sums[begin]) * powers(pow(base, -1, 1 << 64), self.size)[begin]
        return mixed ^ (mixed >> np.uint64(32))


def runs(counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one sentence of each run that just reaches so many words."""
    if counts[-1] < words:
        return np.zeros(0, int), np.zeros(0, int)
    stop = np.searchsorted(counts, counts + words, "left")
    first = np.searchsorted(counts, counts - words, "right") - 1
    ahead, back = np.flatnonzero(stop < len(counts)), np.flatnonzero(first >= 0)
    pairs = np.unique(np.concatenate([ahead * len(counts) + stop[ahead], first[back] * len(counts) + back]))
    return pairs // len(counts), pairs % len(counts)


def known_by(hashes: WordHashes, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``passage`` words: the place and hash of the half as long run inside it that it is known by."""
    half = passage // 2
    if len(hashes.hashes) < passage:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    at = np.arange(len(hashes.hashes) - half + 1)
    halves = hashes.runs(at, at + half)
    chosen = np.lib.stride_tricks.sliding_window_view(halves, passage - half + 1).argmin(1)
    chosen += np.arange(len(chosen))
    return chosen, halves[chosen]


def passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes the filter holds."""
    at = (hashes.view(np.int64) & (FILTER_BITS - 1))
    return bits[at >> 6] >> (at & 63) & 1 > 0


def repeated_runs(text: str, words: int, passage: int, bits: np.ndarray) -> list[tuple[bool, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Runs of sentences, then runs of words, that may stand elsewhere: first, last plus one, and hashes.

    Runs of words that lie wholly in such sentences are left out, as these go by themselves.
    """
    every, _, counts = sentences(text.encode())
    hashes = WordHashes(every)
    begin, end = runs(counts, words)
    hit = passes(hashes.runs(counts[begin], counts[end]), bits)
    begin, end = begin[hit], end[hit]
    found = np.flatnonzero(passes(known_by(hashes, passage)[1], bits))
    covered = np.zeros(len(every) + 1, np.int64)
    np.add.at(covered, counts[begin], 1)
    np.add.at(covered, counts[end], -1)
    outside = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] == 0)])
    found = found[outside[found + passage] > outside[found]]
    both = lambda first, stop: [hashes.runs(first, stop, base) for base in BASES]
    return [(False, begin, end, both(counts[begin], counts[end])), (True, found, found + passage, both(found, found + passage))]


def _hashes(words: int, passage: int):
    """A mapInArrow function from texts to the hashes of their runs of sentences, and of those that runs of words are known by."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            found = [np.zeros(0, np.uint64)]
            for text in part.column(0).to_pylist():
                every, _, counts = sentences((text or "").encode())
                own = WordHashes(every)
                begin, end = runs(counts, words)
                found.append(own.runs(counts[begin], counts[end]))
                places, hashes = known_by(own, passage)
                found.append(hashes[np.unique(places, return_index=True)[1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["run"])

    return scan


def _places(words: int, passage: int, held):
    """A mapInArrow function from (doc, text, id) to the runs that may stand elsewhere, with their places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value
        for part in portions(batches):
            parts = []
            for row, text in enumerate(part.column(1).to_pylist()):
                for inside, begin, end, (run, again) in repeated_runs(text or "", words, passage, bits):
                    parts.append((np.full(len(begin), row), run.view(np.int64), (again >> np.uint64(32)).astype(np.uint32).view(np.int32), begin, end, np.full(len(begin), inside)))
            if not parts:
                continue
            row, run, again, begin, end, inside = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(run), pa.array(again), pa.array(begin.astype(np.int32)),
                 pa.array(end.astype(np.int32)), pa.array(inside), part.column(2).take(pa.array(row))],
                names=["doc", "run", "again", "first", "stop", "inside", "id"])

    return scan


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def keep_first(text: str | None, marks, passages=None) -> str | None:
    """The text without the marked sentences and words; a mark packs the first and the last plus one."""
    marks, passages = [[] if m is None else m for m in (marks, passages)]
    if not text or not len(marks) and not len(passages):
        return text
    cuts = []
    if len(marks):
        raw = text.encode()
        starts = sentences(raw)[1].tolist()
        if len(raw) != len(text):  # from bytes to characters
            starts = [len(raw[:at].decode()) for at in starts]
        cuts += [(starts[m >> 32], starts[m & 0xFFFFFFFF]) for m in marks]
    if len(passages):
        places = [m.span() for m in WORD.finditer(text)]
        cuts += [(places[m >> 32][0], TAIL.match(text, places[(m & 0xFFFFFFFF) - 1][1]).end()) for m in passages]
    kept, at = [], 0
    for begin, end in sorted(cuts):
        kept.append(text[at:begin])
        at = max(at, end)
    return "".join([*kept, text[at:]]).rstrip()


def shared_bits(hashes: DataFrame) -> np.ndarray:
    """The filter of the hashes that stand more than once."""
    shared = hashes.groupBy("run").agg(F.count("*").alias("times")).filter("times > 1")
    at = F.col("run").bitwiseAND(FILTER_BITS - 1)
    words = shared.select(F.shiftright(at, 6).alias("word"), F.expr("shiftleft(1L, CAST(run & 63 AS INT))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def later_places(found: DataFrame) -> DataFrame:
    """``doc`` with the places of runs that stand earlier too: ``marks`` of sentences and ``passages`` of words.

    What a run shares with its own first occurrence stays.
    """
    place = F.struct("id", "doc", "first")
    # written, so that the join below stands alone and Spark can split the partition of a frequent run
    original = write_once(found.groupBy("run", "again").agg(F.count("*").alias("times"), F.min(place).alias("original")).filter("times > 1").drop("times"))
    later = found.join(original, ["run", "again"]).filter(~place.eqNullSafe(F.col("original")))
    own_end = F.when(F.col("original.doc") == F.col("doc"), F.col("original.first") + F.col("stop") - F.col("first"))
    later = later.withColumn("first", F.greatest("first", own_end)).filter("first < stop")
    mark = F.shiftleft(F.col("first").cast("long"), 32) + F.col("stop")
    return later.groupBy("doc").agg(F.collect_set(F.when(~F.col("inside"), mark)).alias("marks"), F.collect_set(F.when(F.col("inside"), mark)).alias("passages"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 25, passage: int = 50) -> DataFrame:
    """``docs`` without what repeats an earlier passage.

    Whole sentences go from ``words`` repeated words on; a passage that begins
    or ends inside a sentence goes from ``passage`` words on, to the word.

    Only the text column changes.  Case and signs do not count when passages
    are compared.  The first occurrence, by document id and then by place,
    stays; a later one goes also within the same document.  Texts without
    repeats, shorter ones and NULL stay as they are.  Rows that agree in id
    and text count as one document and are treated alike.
    """
    key = with_row_id(docs)
    marks, passages = key + "marks", key + "passages"
    columns = docs.columns
    identity, column = F.col(f"`{doc_id}`"), F.col(f"`{text}`")
    keyed = docs.withColumn(key, F.xxhash64(identity, column))
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = keyed.select(F.col(key).alias("doc"), column.alias("text"), identity.alias("id"))
    bits = docs.sparkSession.sparkContext.broadcast(shared_bits(texts.select("text").mapInArrow(_hashes(words, passage), "run long")))
    later = later_places(write_once(texts.mapInArrow(_places(words, passage, bits), RUNS + kind)))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, marked: pd.Series, words_marked: pd.Series) -> pd.Series:
        return pd.Series([keep_first(*row) for row in zip(texts, marked, words_marked)], dtype=object)

    joined = keyed.join(later.toDF(key, marks, passages), key, "left")
    cleaned = F.when(F.col(marks).isNull(), column).otherwise(cut(column, F.col(marks), F.col(passages)))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in columns])
