"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into segments.  The means and standard deviations of the
segments bound the distance of two vectors from below, and so their inner
product from above:  sum over segments of length * (mean * mean + deviation *
deviation).  Coarse segments are tried first, finer ones on what is left, and
exact products are computed for the candidates that no bound could rule out.

Queries run in blocks of fixed size against all vectors.  Each task keeps its
own best results of a block; a ranking over those gives the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import write_once

#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
FOUND = "query int, query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """The scaled and floored vectors as rows of whole numbers, cut or filled with zeros to a width."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    out[row[inside], column[inside]] = flat[inside]
    return out


def summary(rows: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that their inner product is the bound."""
    parts = rows.reshape(len(rows), segments, -1)
    return np.concatenate([parts.mean(2), parts.std(2)], axis=1) * np.sqrt(parts.shape[2])


class BlockSearch:
    """The best k candidates seen so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.coarse = [summary(queries, s) for s in LEVELS]
        self.floor = np.full(len(ids), -np.inf)  # the k-th best score
        self.best = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        for segments, bounds in zip(LEVELS, self.coarse):
            limit = bounds @ summary(rows, segments).T
            left = (limit * (1 + 1e-9) + 1 + 1e-9 * np.abs(limit) >= self.floor[:, None]).any(0)
            ids, rows = ids[left], rows[left]
        scores = self.queries @ rows.T
        for i in np.flatnonzero((scores >= self.floor[:, None]).any(1)):
            chosen = np.flatnonzero((scores[i] >= self.floor[i]) & (ids != self.ids[i]))
            score = np.concatenate([self.best[i][0], scores[i, chosen]])
            found = np.concatenate([self.best[i][1], ids[chosen]])
            order = np.lexsort((found, -score))[: self.k]
            self.best[i] = score[order], found[order]
            if len(order) == self.k:
                self.floor[i] = score[order[-1]]


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
           vector: str = "embedding", block: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query vector.

    Components x count as floor(scale * x).  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores rank by the smaller id.
    A query's own id is no candidate, and fewer than k candidates give fewer
    rows.  Vectors that are NULL or hold a NULL or non-finite component take
    no part, nor do rows without an id; a shorter vector counts as filled
    with zeros.  Repeated rows are candidates each, and a repeated query row
    is answered again.  Sums are exact below 2^53 and doubles beyond that.

    ``block`` queries at a time pass through the driver to all tasks, and their
    results go to a table in the shared folder.
    """
    columns = [F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector")]
    candidates = vectors.select(*columns).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = queries.select(*columns).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    answers = [write_once(_answer(candidates, rows, k, scale)) for rows in batched(asked.toLocalIterator(), block)]
    if not answers:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, answers)


def _answer(candidates: DataFrame, rows: tuple, k: int, scale: int) -> DataFrame:
    """The results of one block of queries."""
    step = max(LEVELS)
    width = max(step, -(-max(len(r.vector) for r in rows) // step) * step)
    ids = np.array([r.id for r in rows])
    held = candidates.sparkSession.sparkContext.broadcast((ids, matrix(pa.array([r.vector for r in rows]), width, scale)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = held.value
        state = BlockSearch(own, asked, k)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                state.add(part.column(0).to_numpy(), matrix(part.column(1), width, scale))
        counts = [len(found) for _, found in state.best]
        numbers = np.repeat(np.arange(len(own), dtype=np.int32), counts)
        scores = np.clip(np.concatenate([s for s, _ in state.best]), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(own[numbers]), pa.array(np.concatenate([f for _, f in state.best])), pa.array(scores)],
            names=["query", "query_id", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.mapInArrow(scan, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
