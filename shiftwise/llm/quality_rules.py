"""Quality rules learnt as boosted trees over document statistics.

A document is described by counts that need no word list: its words, symbols,
repeated lines and phrases, and shares made of them.  Gradient boosting fits
shallow trees on labelled documents.  Chosen statistics are monotonic: more
repeats or symbols never raise a score.  All trees have the same depth, so they
lie in numpy arrays of nodes, and a batch of documents walks down every tree at
once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .columns import spread

BLANKS, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
CAPITALS, DIGITS, STOPS = bytes(range(0x41, 0x5B)), b"0123456789", b".!?"
SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics the trees read, and whether a larger one may only lower (-1) the score.
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated phrases": -1, "distinct words": 0, "doubled words": -1,
            "commonest word": 0, "capitals": 0, "digits": 0, "signs": 0, "sentence ends": 0, "longest word": 0, "words a line": 0}


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in runs of three that the text holds more than once."""
    if len(ids) < 4:
        return 0
    pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
    again = np.concatenate([[False, False], times[place] > 1, [False, False]])
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts of ``COUNTS`` and the statistics of ``FEATURES``; all 0 for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    holds = lambda signs: len(raw) - len(raw.translate(None, signs))
    symbols = holds(SYMBOLS)
    if not words:
        return (0, 0, symbols, 0, 0), (0.0,) * len(FEATURES)
    n, chars = len(words), len(text) - holds(BLANKS)
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(ids)
    most = int(np.bincount(ids).max())
    return (n, chars, symbols, dup_lines, repeats), (
        float(n), chars / n, symbols / n, dup_lines / len(lines), repeats / n, len(numbers) / n, float((ids[1:] == ids[:-1]).sum()) / n,
        most / n, holds(CAPITALS) / n, holds(DIGITS) / n, holds(SIGNS) / n, holds(STOPS) / n, float(max(map(len, words))), n / len(lines))


@dataclass
class Trees:
    """Trees of one depth as node arrays: the children of node i are 2i + 1 and, above the cut, 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        at = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            above = np.take_along_axis(rows, self.feature[trees, at], 1) > self.cut[trees, at]
            at = 2 * at + 1 + above
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, at - inner].sum(1))))


def grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, edges: list[np.ndarray], signs: np.ndarray, depth: int, least: int) -> tuple[np.ndarray, ...]:
    """One tree by second-order gain over binned statistics.

    A split of a monotonic statistic must order its sides the right way, and
    what grows below each side stays on its side of the middle between them.
    """
    inner = 2**depth - 1
    feature, cut, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(2 * inner + 1)
    limits = np.tile([-np.inf, np.inf], (2 * inner + 1, 1))
    node = np.zeros(len(binned), np.int64)
    best = lambda g, h: -g / (h + 1.0)
    value[0] = best(slope.sum(), curve.sum())
    for i in range(inner):
        rows = np.flatnonzero(node == i)
        low, high = limits[i]
        chosen = None
        for f, own in enumerate(edges):
            sums = [np.cumsum(np.bincount(binned[rows, f], w, len(own) + 1)) for w in (slope[rows], curve[rows], np.ones(len(rows)))]
            (g, h, n), (all_g, all_h, all_n) = (s[:-1] for s in sums), (s[-1] for s in sums)
            left, right = np.clip(best(g, h), low, high), np.clip(best(all_g - g, all_h - h), low, high)
            loss = lambda v, g, h: g * v + 0.5 * (h + 1.0) * v * v
            gain = loss(np.clip(best(all_g, all_h), low, high), all_g, all_h) - loss(left, g, h) - loss(right, all_g - g, all_h - h)
            allowed = (n >= least) & (all_n - n >= least) & (signs[f] * (right - left) >= 0)
            if allowed.any() and (chosen is None or gain[allowed].max() > chosen[0]):
                at = int(np.argmax(np.where(allowed, gain, -np.inf)))
                chosen = gain[at], f, at, left[at], right[at]
        one, other = 2 * i + 1, 2 * i + 2
        limits[[one, other]] = limits[i]
        if chosen is None or chosen[0] <= 1e-9:
            value[[one, other]] = value[i]
            node[rows] = one
            continue
        _, feature[i], at, value[one], value[other] = chosen
        cut[i] = edges[feature[i]][at]
        if signs[feature[i]]:
            middle = (value[one] + value[other]) / 2
            limits[one, 1 if signs[feature[i]] > 0 else 0] = middle
            limits[other, 0 if signs[feature[i]] > 0 else 1] = middle
        node[rows] = np.where(binned[rows, feature[i]] > at, other, one)
    return feature, cut, value[inner:], value[node]


def train(rows: np.ndarray, labels: np.ndarray, rounds: int = 80, depth: int = 3, rate: float = 0.2, bins: int = 64, least: int = 10) -> Trees:
    """Boosted trees for logistic loss; with labels of one kind only, the smoothed share of label 1."""
    labels, signs = np.asarray(labels, np.float64), np.array(list(FEATURES.values()))
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner = 2**depth - 1
    if len(set(labels)) < 2:
        return Trees(np.zeros((1, inner), np.int64), np.full((1, inner), np.inf), np.zeros((1, inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], 1)
    total, trees = np.full(len(rows), start), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        feature, cut, leaf, own = grow(binned, chance - labels, chance * (1 - chance), edges, signs, depth, least)
        trees.append((feature, cut, rate * leaf))
        total += rate * own
    return Trees(*map(np.stack, zip(*trees)), start)


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t)[1] for t in texts], dtype=object)


def fit_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 10_000) -> Trees:
    """Trees for labelled documents: at most ``max_rows`` of them, chosen by a hash of their id.

    Only their statistics pass through the driver.  Rows without a label are
    left out.
    """
    key = F.col(f"`{doc_id}`")
    chosen = labels.filter(F.col(f"`{label}`").isNotNull()).select(key.alias("id"), F.col(f"`{label}`").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(key.alias("id"), F.col(f"`{text}`").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", _features("text").alias("row")).collect()
    rows.sort(key=lambda r: (r.id, r.label, r.row))
    return train(np.array([r.row for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows]))


def judge_texts(docs: DataFrame, trees: Trees, text: str = "text", threshold: float = 0.5, min_words: int = 50, max_repeats: int = 50) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed``, ``score`` and ``kept``.

    Words stand between ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines
    equal to an earlier one, ``n_repeat_words`` words in runs of three that the
    text repeats.  ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeats`` percent of them in repeats.  A document is kept if it did
    not fail and the trees give it ``threshold`` or more.  NULL and empty texts
    have no words and fail.  Repeated rows stay; existing columns of those
    names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts, rows = zip(*map(statistics, texts)) if len(texts) else ((), ())
        out = pd.DataFrame(list(counts), columns=list(COUNTS), dtype="int64")
        out["base_failed"] = (out.n_words < min_words) | (100 * out.n_repeat_words > max_repeats * out.n_words)
        out["score"] = held.value.scores(np.array(rows).reshape(-1, len(FEATURES)))
        out["kept"] = ~out.base_failed & (out.score >= threshold)
        return out

    return spread(docs, "_judged", judge(F.col(f"`{text}`")))
