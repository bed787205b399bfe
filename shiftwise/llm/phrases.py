"""Mining of fixed phrases by how tightly their words hold together.

Each task counts the word sequences of its texts and compiles the sorted
sequences into a weighted acyclic automaton: sequences share the states of
their common prefixes, and each path carries its count.  Automata of the same
range of prefixes meet in one task, which unites them and sums their weights.
Two passes keep them small: the first counts words and pairs, the second only
runs of three and four words whose pairs are all frequent.

The score of a phrase needs the counts of its parts.  Each range compiles the
parts that it asks for into an automaton too, and composing that with the
counts of another range answers all of its questions at once.  A common word
is asked for once a range, however many phrases hold it.

Words are labelled by 64-bit hashes that include the language, so that no
dictionary has to be shared; two of ten million words share one in about one of
100,000 corpora.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import write_once

LONGEST = 4
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: What a byte is: part of a word, a blank between words, or the end of a piece that phrases do not cross.
KIND = np.array([2 if b in b".,;:!?\n\v\f\r" else 1 if b in b" \t" else 0 for b in range(256)], np.uint8)
BREAK = re.compile(rb"[.,;:!?\n-\r]")
#: Bytes of text worked on at a time, and labels held before a task passes its automata on.
BLOCK, HELD = 1 << 20, 2_000_000
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
#: Bits of the filter of frequent pairs: its size is fixed, and a crowded one only prunes less.
FILTER_BITS = 1 << 26
ROWS = "range int, source int, lang string, number long, data binary"
TOTALS, WORDS = -1, -2


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, ...]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.array([1] + [b] * (size - 1), np.uint64), dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))


BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    return keys ^ (keys >> np.uint64(29))


def blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts joined to blocks of bounded size; longer texts are cut where a piece ends."""
    held, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > BLOCK and (end := BREAK.search(text, at + BLOCK)):
            yield text[at : end.start()]
            at = end.end()
        held.append(text[at:])
        size += len(held[-1])
        if size > BLOCK:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


def labelled(block: bytes, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a folded block: labels, the number of their piece, first byte and end."""
    data = np.frombuffer(block, np.uint8)
    kind = KIND[data]
    edges = np.diff(np.concatenate([[0], (kind == 0).view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    ahead, back = _powers(1 << max(20, len(data).bit_length()))
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * ahead[: len(data)], dtype=np.uint64)])
        labels = mixed(mixed((sums[ends] - sums[starts]) * back[starts]) ^ np.uint64(salt))
    return np.maximum(labels, np.uint64(1)), np.cumsum(kind == 2)[starts], starts, ends


class Counts:
    """A weighted acyclic automaton: each row is a path of labels, 0 after its end; rows are sorted."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, ready: bool = False):
        if not ready and len(rows):
            order = np.lexsort(rows.T[::-1])
            rows, weights = rows[order], weights[order]
            first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)]))
            rows, weights = rows[first], np.add.reduceat(weights, first)
        self.rows, self.weights = rows, weights

    def fresh(self, depth: int) -> np.ndarray:
        """The rows that need a new state at a depth: their prefix differs from that of the row before."""
        return np.flatnonzero(np.concatenate([[True], (self.rows[1:, : depth + 1] != self.rows[:-1, : depth + 1]).any(1)])[: len(self.rows)])

    def pack(self) -> bytes:
        """The states level by level, each with its label and the number of rows behind it."""
        parts = [np.array([len(self.rows), self.rows.shape[1]], np.uint32)]
        for depth in range(self.rows.shape[1]):
            fresh = self.fresh(depth)
            parts += [np.array([len(fresh)], np.uint32), np.diff(fresh, append=len(self.rows)).astype(np.uint32), self.rows[fresh, depth]]
        return b"".join(p.tobytes() for p in [*parts, self.weights.astype(np.int64)])

    @staticmethod
    def unpack(data: bytes) -> Counts:
        count, width = np.frombuffer(data, np.uint32, 2)
        columns, at = [], 8
        for _ in range(width):
            states = int(np.frombuffer(data, np.uint32, 1, at)[0])
            behind = np.frombuffer(data, np.uint32, states, at + 4)
            columns.append(np.repeat(np.frombuffer(data, np.uint64, states, at + 4 + 4 * states), behind))
            at += 4 + 12 * states
        return Counts(np.stack(columns, 1), np.frombuffer(data, np.int64, count, at), ready=True)

    @staticmethod
    def union(parts: list[bytes], width: int = LONGEST) -> Counts:
        """One automaton of all, with the weights of equal paths summed."""
        every = [Counts.unpack(p) for p in parts]
        rows = [np.pad(c.rows, ((0, 0), (0, width - c.rows.shape[1]))) for c in every]
        return Counts(np.concatenate([np.zeros((0, width), np.uint64), *rows]), np.concatenate([np.zeros(0, np.int64), *[c.weights for c in every]]))

    def prefixes(self, depth: int) -> Counts:
        """The paths cut to their first labels, with the weights behind them summed."""
        fresh = self.fresh(depth - 1)
        rows = np.where(np.arange(self.rows.shape[1]) < depth, self.rows[fresh], np.uint64(0))
        return Counts(rows, np.add.reduceat(self.weights, fresh) if len(fresh) else self.weights, ready=True)

    def compose(self, asked: np.ndarray) -> np.ndarray:
        """The weight of each asked path, 0 without one."""
        marks = np.concatenate([np.zeros(len(self.rows), np.int64), np.arange(1, len(asked) + 1)])
        rows = np.concatenate([self.rows, asked])
        order = np.lexsort([marks, *rows.T[::-1]]) if len(rows) else marks
        first = np.concatenate([[True], (rows[order][1:] != rows[order][:-1]).any(1)])[: len(order)]
        head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else order
        answers = np.zeros(len(asked), np.int64)
        known = (marks[order] > 0) & (head < len(self.rows))
        answers[marks[order][known] - 1] = self.weights[head[known]]
        return answers

    def only(self, chosen: np.ndarray) -> Counts:
        return Counts(self.rows[chosen], self.weights[chosen], ready=True)


def range_of(rows: np.ndarray, ranges: int) -> np.ndarray:
    """The range of a path, by its first three labels: a common word or pair is spread by what follows."""
    total = np.zeros(len(rows), np.uint64)
    with np.errstate(over="ignore"):
        for column in rows.T[:3]:
            total = mixed(total + column)
        for _ in range(rows.shape[1], 3):  # as if zeros followed, so that narrow and wide rows agree
            total = mixed(total)
    return (total % np.uint64(ranges)).astype(np.int64)


def filter_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mixed(mixed(left) + right) % np.uint64(FILTER_BITS)).astype(np.int64)


def batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["range", "source", "lang", "number", "data"])


def by_range(counts: Counts, ranges: int, source: int | None = None) -> list[tuple]:
    """The automaton in one part for each range of prefixes."""
    own = range_of(counts.rows, ranges)
    order = np.argsort(own, kind="stable")
    cuts = np.flatnonzero(np.diff(own[order])) + 1
    return [(int(own[part[0]]), source, None, None, counts.only(part).pack()) for part in np.split(order, cuts) if len(part)]


def _counted(ranges: int, frequent=None):
    """A mapInArrow function from (lang, text) to automata by range.

    Without ``frequent``, of words and pairs, and the words of each language;
    with that filter, of longer runs, and the text of their words.
    """

    def pairs(labels: np.ndarray, follows: np.ndarray) -> Counts:
        """Words and pairs; ``follows`` marks the words that stand in the piece of the word before."""
        known, ids = np.unique(labels, return_inverse=True)
        second = np.flatnonzero(follows)
        codes = np.concatenate([ids << 32, ids[second - 1] << 32 | ids[second] + 1])
        codes.sort()
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        times, codes = np.diff(first, append=len(codes)), codes[first]
        return Counts(np.stack([known[codes >> 32], np.concatenate([[np.uint64(0)], known])[codes & 0xFFFFFFFF]], 1), times, ready=True)

    def runs(labels: np.ndarray, piece: np.ndarray, bits: np.ndarray) -> tuple[Counts, np.ndarray]:
        at = filter_bits(labels[:-1], labels[1:])
        good = np.concatenate([(piece[1:] == piece[:-1]) & (bits[at >> 6] >> (at & 63) & 1 > 0), [False, False, False]])
        begin = np.flatnonzero(good[:-2] & good[1:-1])
        fourth = np.where(good[begin + 2], np.pad(labels, (0, 2))[begin + 3], np.uint64(0))
        rows = np.stack([labels[begin], labels[begin + 1], labels[begin + 2], fourth], 1)
        used = np.flatnonzero(good[: len(labels)] | np.concatenate([[False], good[: len(labels) - 1]]))
        return Counts(rows, np.ones(len(rows), np.int64)), used

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        bits = frequent.value if frequent else None
        held, size, totals, told, spelled = [], 0, {}, set(), {}
        for part in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if text:
                    texts.setdefault(lang, []).append(text.encode().translate(FOLD))
            for lang, own in texts.items():
                for block in blocks(own):
                    labels, piece, starts, ends = labelled(block, xxh3_64_intdigest(lang))
                    if not len(labels):
                        continue
                    if bits is None:
                        totals[lang] = totals.get(lang, 0) + len(labels)
                        held.append((labels, np.concatenate([[False], piece[1:] == piece[:-1]])))
                        size += len(labels)
                    else:
                        found, used = runs(labels, piece, bits)
                        names, first = np.unique(labels[used], return_index=True)
                        new = [(n, used[i]) for n, i in zip(names.view(np.int64).tolist(), first) if n not in told]
                        told = told if len(told) < 1_000_000 else set()
                        told.update(n for n, _ in new)
                        for n, i in new:
                            spelled.setdefault((WORDS - n % 64, lang), []).append(block[starts[i] : ends[i]])
                        held.append(found)
                        size += found.rows.size
                    if size > HELD:
                        yield batch(by_range(whole(held), ranges) + packed(spelled))
                        size = 0
        if held:
            yield batch(by_range(whole(held), ranges) + packed(spelled))
        yield batch([(TOTALS, None, lang, n, None) for lang, n in totals.items()])

    def packed(spelled: dict) -> list[tuple]:
        """The text of the words, one row for each share of a language's words."""
        rows = [(share, None, lang, None, b" ".join(words)) for (share, lang), words in spelled.items()]
        spelled.clear()
        return rows

    def whole(held: list) -> Counts:
        """One automaton of all that is held, which is let go before the counting."""
        parts = [(c.rows, c.weights) for c in held] if frequent else held
        joined = [np.concatenate(p) for p in zip(*parts)]
        held.clear()
        del parts
        return Counts(*joined) if frequent else pairs(*joined)

    return scan


def words_of(table: pa.Table) -> Iterator[tuple[str, int, bytes]]:
    """Each word of packed rows once, with its language and label."""
    from xxhash import xxh3_64_intdigest

    words: dict[str, set[bytes]] = {}
    for lang, data in zip(table["lang"].to_pylist(), table["data"].to_pylist()):
        words.setdefault(lang, set()).update(data.split(b" "))
    for lang, own in words.items():
        for block in blocks(list(own)):
            labels, _, starts, ends = labelled(block, xxh3_64_intdigest(lang))
            yield from ((lang, n, block[i:j]) for n, i, j in zip(labels.view(np.int64).tolist(), starts, ends))


def _united(min_count: int, longer: bool):
    """A grouped function that unites the automata of a range and keeps frequent paths; sums totals, drops repeated words."""

    def unite(table: pa.Table) -> pa.Table:
        kind = table["range"][0].as_py()
        if kind == TOTALS:
            sums = table.group_by("lang").aggregate([("number", "sum")])
            return pa.Table.from_batches([batch([(kind, None, r["lang"], r["number_sum"], None) for r in sums.to_pylist()])])
        if kind < 0:
            return pa.Table.from_batches([batch([(kind, None, lang, n, word) for lang, n, word in words_of(table)])])
        counts = Counts.union(table["data"].to_pylist())
        parts = [counts.prefixes(3), counts.only(counts.rows[:, 3] > 0)] if longer else [counts]
        kept = [part.only(part.weights >= min_count).pack() for part in parts]
        return pa.Table.from_batches([batch([(kind, None, None, None, k) for k in kept])])

    return unite


def parts_of(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place to cut a phrase: the phrases that have it, their first parts and the rest."""
    for cut in range(1, LONGEST):
        longer = np.flatnonzero(rows[:, cut] > 0)
        first = np.where(np.arange(LONGEST) < cut, rows[longer], np.uint64(0))
        yield longer, first, np.pad(rows[longer, cut:], ((0, 0), (0, cut)))


def _ask(ranges: int):
    """From the phrases of a range to the parts they need, by the range that knows them."""

    def ask(table: pa.Table) -> pa.Table:
        counts = Counts.union(table["data"].to_pylist())
        parts = np.concatenate([side for _, *sides in parts_of(counts.rows) for side in sides])
        asked = Counts(parts, np.ones(len(parts), np.int64))
        return pa.Table.from_batches([batch(by_range(asked, ranges, table["range"][0].as_py()))])

    return ask


def _answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
    known = Counts.union(counts["data"].to_pylist())
    rows = []
    for source, data in zip(asked["source"].to_pylist(), asked["data"].to_pylist()):
        parts = Counts.unpack(data).rows
        rows.append((source, None, None, None, Counts(parts, known.compose(parts), ready=True).pack()))
    return pa.Table.from_batches([batch(rows)])


def _score(counts: pa.Table, answers: pa.Table) -> pa.Table:
    """Phrases with their counts and those of the parts at their weakest cut."""
    phrases, parts = Counts.union(counts["data"].to_pylist()), Counts.union(answers["data"].to_pylist())
    phrases = phrases.only(phrases.rows[:, 1] > 0)
    best = [None] * len(phrases.rows)
    for chosen, first, rest in parts_of(phrases.rows):
        left, right = parts.compose(first).tolist(), parts.compose(rest).tolist()
        for i, a, l, r in zip(chosen.tolist(), phrases.weights[chosen].tolist(), left, right):
            score = 2_000_000 * a // (l + r)  # Python's integers have no limit
            if best[i] is None or score < best[i][0]:
                best[i] = score, l, r
    labels = [[x for x in row if x] for row in phrases.rows.view(np.int64).tolist()]
    score, left, right = zip(*best) if best else [()] * 3
    return pa.table({"labels": pa.array(labels, pa.list_(pa.int64())), "a": pa.array(phrases.weights, pa.int64()),
                     **{n: pa.array(v, pa.int64()) for n, v in (("l", left), ("r", right), ("score", score))}})


def _frequent_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        for data in part.column(0).to_pylist():
            rows = Counts.unpack(data).rows
            bits = np.unique(filter_bits(rows[:, 0], rows[:, 1])[rows[:, 1] > 0])
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.left_shift(np.int64(1), bits & 63))], names=["word", "bits"])


def mine_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases are runs of 2 to 4 words, A-Z lower-cased, between the signs
    ``.,;:!?`` and line ends, that occur ``a`` >= ``min_count`` times.  ``l``
    and ``r`` count the two parts at the cut where 2,000,000 * a / (l + r),
    rounded down, is lowest; that is the score.  A phrase goes if a longer one
    around it has at least ``covered`` percent of its occurrences.  ``n``
    counts all words of the language.  Order: score, ``a``, phrase.

    NULL and empty texts have no words; a NULL language is ``und``; repeated
    rows count each time.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    united = lambda scan, longer: write_once(texts.mapInArrow(scan, ROWS).groupBy("range").applyInArrow(_united(min_count, longer), ROWS))

    short = united(_counted(ranges), False)
    words = short.filter("range >= 0").select("data").mapInArrow(_frequent_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    long = united(_counted(ranges, spark.sparkContext.broadcast(bits)), True)

    counts = short.union(long).filter("range >= 0")
    asked = counts.groupBy("range").applyInArrow(_ask(ranges), ROWS)
    answers = write_once(counts.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(_answer, ROWS))
    schema = "labels array<long>, a long, l long, r long, score long"
    scored = write_once(counts.groupBy("range").cogroup(answers.groupBy("range")).applyInArrow(_score, schema))

    inner = [F.slice("labels", start, size) for size in (2, 3) for start in range(1, LONGEST + 1 - size + 1)]
    inside = scored.filter("size(labels) > 2").select("a", F.size("labels").alias("size"), F.explode(F.array(*inner)).alias("labels"))
    inside = inside.filter("size(labels) > 1 AND size(labels) < size").groupBy("labels").agg(F.max("a").alias("most"))
    own = scored.join(inside, "labels", "left").filter(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a"))).drop("most")

    names = long.filter(f"range <= {WORDS}").select(F.col("number").alias("label"), "lang", F.col("data").cast("string").alias("word"))
    spelled = own.select("labels", F.posexplode("labels").alias("place", "label")).join(names, "label")
    spelled = spelled.groupBy("labels").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    phrases = own.join(spelled.select("labels", "lang", F.concat_ws(" ", "words.word").alias("phrase")), "labels")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = short.filter(f"range = {TOTALS}").select("lang", F.col("number").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
