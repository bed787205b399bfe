"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector, fixed by its hash.  A word's
vector sums the index vectors of the words next to it in the training texts,
so words used alike have similar vectors.  A document is the mean of its
words' vectors; a two-layer network turns that into a probability, calibrated
by one temperature on rows that its training did not use.

Words are read at two levels: the folded word itself, and its shape (case,
digits and signs, without its letters), so that spelling habits count even
where the words are new.  The share of words that
repeat the one before them is one more input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import put

#: For UTF-8 bytes: capitals to A, digits to 0; other letters are left out of a shape.
SHAPE = bytes(0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b for b in range(256))
NO_SHAPE = bytes([*range(0x61, 0x7B), *range(0x80, 0x100)])
BUCKETS = 1 << 15


def cut_words(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """The folded words of a text and their shapes."""
    words = (text or "").encode().split()
    if not words:
        return [], []
    line = b" ".join(words)
    return line.lower().split(b" "), line.translate(SHAPE, NO_SHAPE).split(b" ")


def word_buckets(words: Iterable[bytes], count: int) -> np.ndarray:
    """The buckets of words, in the upper half."""
    from xxhash import xxh3_64_intdigest

    half = np.uint64(BUCKETS // 2)
    return (np.fromiter(map(xxh3_64_intdigest, words), np.uint64, count) % half + half).astype(np.int64)


@lru_cache(maxsize=50_000)
def shape_bucket(shape: bytes) -> int:
    """The bucket of a word's shape, in the lower half; long shapes count by their ends."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(shape if len(shape) < 5 else shape[:2] + shape[-2:]) % (BUCKETS // 2)


def shape_buckets(shapes: Iterable[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(shape_bucket, shapes), np.int64, count)


def index_vectors(size: int) -> np.ndarray:
    """One sparse vector of ones and minus ones for each bucket."""
    rng = np.random.default_rng(20)
    return rng.choice(np.array([-1, 0, 1], np.float32), p=[0.1, 0.8, 0.1], size=(BUCKETS, size))


@dataclass
class QualityModel:
    """Word vectors and network weights."""

    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def pool(self, text: str | None) -> np.ndarray:
        """The mean vector of a text's words and of their shapes, and the share of repeats."""
        words, shapes = cut_words(text)
        if not words:
            return np.zeros(2 * self.words.shape[1] + 1, np.float32)
        parts = []
        for counts, buckets in ((Counter(words), word_buckets), (Counter(shapes), shape_buckets)):
            times = np.fromiter(counts.values(), np.float32, len(counts))
            parts.append(times @ self.words[buckets(counts, len(counts))] / len(words))
        return np.concatenate([*parts, [np.float32(sum(map(eq, words, words[1:])) / len(words))]])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, texts) -> np.ndarray:
        """The calibrated probability of label 1 for each text."""
        pooled = np.stack([self.pool(t) for t in texts]) if len(texts) else np.zeros((0, len(self.mean)), np.float32)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -50, 50))).astype(np.float64)


def word_vectors(texts: list[str | None], size: int) -> np.ndarray:
    """Each bucket's index vector plus those of its neighbours in the texts, at length one."""
    index = index_vectors(size)
    pairs = []
    for text in texts:
        words, shapes = cut_words(text)
        for ids in (word_buckets(words, len(words)), shape_buckets(shapes, len(shapes))):
            pairs += [(ids[1:], ids[:-1]), (ids[:-1], ids[1:])]
    word, other = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))
    both, times = np.unique(word * BUCKETS + other, return_counts=True)
    vectors = index.copy()
    for at in range(0, len(both), 100_000):  # in parts, as every pair needs a vector for a moment
        part = both[at : at + 100_000]
        rows, first = np.unique(part // BUCKETS, return_index=True)
        vectors[rows] += np.add.reduceat(index[part % BUCKETS] * np.log1p(times[at : at + 100_000, None]).astype(np.float32), first)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def train(texts: list[str | None], labels: np.ndarray, size: int = 48, hidden: int = 24, rounds: int = 300, seed: int = 3) -> QualityModel:
    """Fit the model; every fifth row is kept for the temperature.

    Without any row, or with labels of one kind only, the score is that
    kind's smoothed share for every text.
    """
    labels = np.asarray(labels, np.float64)
    rng = np.random.default_rng(seed)
    width = 2 * size + 1
    model = QualityModel(word_vectors(texts, size), np.zeros(width, np.float32), np.ones(width, np.float32),
                         rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden),
                         float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    held = np.arange(len(labels)) % 5 == 4
    if len(set(labels[~held])) < 2:
        return model
    pooled = np.stack([model.pool(t) for t in texts])
    model.mean, model.scale = pooled[~held].mean(0), pooled[~held].std(0) + 1e-4
    x, y = (pooled[~held] - model.mean) / model.scale, labels[~held]
    weights = [model.hidden, model.hidden_bias, rng.normal(0, hidden**-0.5, hidden), np.array([model.out_bias])]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):  # Adam on all rows
        layer = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(layer @ weights[2] + weights[3]))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - layer**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), layer.T @ error + 1e-4 * weights[2], np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.hidden, model.hidden_bias, model.out, model.out_bias = *weights[:3], float(weights[3][0])
    if held.any():
        logits, truth = model.logits(pooled[held]), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(1, 8, 40), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", max_rows: int = 4000) -> QualityModel:
    """Train on labelled documents: at most ``max_rows`` of them, chosen by a hash of their id.

    Rows without a label are left out.  The sample, its texts and the model
    pass through the driver, so ``max_rows`` bounds its memory; scoring
    covers any number of documents.
    """
    key = F.col(f"`{doc_id}`")
    chosen = labels.filter(F.col(f"`{label}`").isNotNull()).select(key.alias("id"), F.col(f"`{label}`").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(key.alias("id"), F.col(f"`{text}`").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "label").collect()
    return train([r.text for r in rows], np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with a quality ``score`` from 0 to 1 and ``predicted`` (1 from the threshold on).

    Only the text counts.  NULL and empty texts get the score of a text
    without words.  Existing columns of those names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(held.value.scores(texts))

    scored = put(docs, score=score(F.col(f"`{text}`")))
    return put(scored, predicted=(F.col("score") >= threshold).cast("int"))
