"""Benchmark decontamination with one Aho-Corasick automaton.

Test questions and answers are normalised (A-Z lower-cased, words of letters,
digits and non-ASCII characters) and cut into windows of consecutive words.
One automaton over all windows scans each normalised text once; matches are
mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import spread

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For UTF-8 bytes: A-Z to lower case, other ASCII signs but digits and letters to blanks.
FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def windows(text: str | None, size: int) -> set[bytes]:
    """The word windows of a test item; a shorter item is one window, one without words none."""
    words = (text or "").encode().translate(FOLD).split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class WindowScanner:
    """The automaton over all windows, with the items each of them comes from."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        import ahocorasick

        owners: dict[bytes, set[str | None]] = {}
        for item, text in items:
            for window in windows(text, size):
                owners.setdefault(window, set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in owners.items():
            self.automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, found))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        words = (text or "").encode().translate(FOLD).split()
        if not words or self.empty:
            return len(words), 0, [], []
        line = f" {b' '.join(words).decode('latin-1')} "
        runs: list[list[int]] = []  # word numbers [from, to) of merged matches
        items: set[str | None] = set()
        at = word = 0
        for end, (length, found) in self.automaton.iter(line):
            word += line.count(" ", at, end)
            at = end
            items |= found
            # matches come by their end, so a longer one can reach back over several runs
            start = word - length
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append([start, word])
        if not runs:
            return len(words), 0, [], []
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
        return len(words), sum(b - a for a, b in runs), sorted(i for i in items if i is not None), spans


@lru_cache(maxsize=2)
def _scanner(key: int, held) -> WindowScanner:
    return WindowScanner(held.value, key)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, max_mb: int = 64) -> DataFrame:
    """``docs`` with the words that any benchmark window covers.

    Adds ``n_words``, ``n_hit`` (words inside matches), ``items`` (distinct ids
    as strings, sorted) and ``spans`` (character offsets in the original text,
    merged, end exclusive).  NULL texts have no words; a benchmark without
    words matches nothing; repeated items count once; an item without an id
    still marks words.  Existing columns of those names are replaced.

    The automaton lives in every Python worker, so a benchmark of over
    ``max_mb`` MB of text is refused; scan against it in parts then.
    """
    chosen = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_mb * 1_000_000:
        raise ValueError(f"the benchmark holds {size / 1e6:.0f} MB of text; at most {max_mb} MB fit one automaton")
    held = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.distinct().collect()])

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        scanner = _scanner(window, held)
        return pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return spread(docs, "_scan", scan(F.col(f"`{text}`")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that no benchmark window occurs in, with their own columns."""
    columns = docs.columns
    text = options.get("text", "text")
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    options["text"] = "text"
    return find_contamination(held, benchmark, **options).filter("n_hit = 0").select("row.*")
