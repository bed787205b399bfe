"""Token counts per document, counting each distinct pre-token once.

Every text becomes a frequency table of pre-tokens (pieces that the tokenizer
never joins across).  Each distinct pre-token of a group of texts is tokenised
once; its count is joined to the frequencies and summed.  No id lists are
kept, and no text leaves its task, so no shuffle is needed.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import KEPT_PIECES, pieces
from .columns import put

#: Characters of text whose frequency tables are held at a time.
GROUP_CHARS = 2_000_000


class PieceCounter:
    """Counts tokens of texts with the tokenizers library, one distinct pre-token at a time."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without a normalizer can be counted piece by piece")
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t["content"] for t in spec.get("added_tokens", ())]
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, wanted: set[str]) -> None:
        """Make ``known`` hold every wanted piece; pieces unused for a generation go."""
        if len(self.known) > KEPT_PIECES:
            self.older, self.known = self.known, {}
        missing = wanted - self.known.keys()
        if again := missing & self.older.keys():
            self.known.update((p, self.older[p]) for p in again)
            missing -= again
        new = list(missing)
        self.known.update(zip(new, self._lengths([" " + p for p in new])))

    def _group(self, texts: list[str]) -> list[int]:
        # what stands before the first cut, or a text with special tokens, goes to the library as it is
        cut = [(t, []) if any(s in t for s in self.specials) else pieces(t) for t in texts]
        heads = self._lengths([head for head, _ in cut])
        frequencies = [Counter(rest) for _, rest in cut]
        self._learn(set().union(*frequencies))
        known = self.known
        return [n + sum(known[piece] * times for piece, times in f.items()) for n, f in zip(heads, frequencies)]

    def counts(self, texts: pd.Series) -> Iterator[int]:
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        if group:
            yield from self._group(group)


_COUNTERS: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of a text column.

    ``vocabulary`` is the text of a byte-level vocabulary file (JSON).  Strings
    of special tokens inside a text count as that token; none are added.  A
    NULL text counts as empty: 0 and 0.  Existing columns of those names are
    replaced; repeated rows stay.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _COUNTERS.get(key := hash(held.value))
        if counter is None:
            _COUNTERS.clear()
            counter = _COUNTERS[key] = PieceCounter(held.value)
        return pd.Series(list(counter.counts(texts)), dtype="int64")

    column = F.col(f"`{text}`")
    return put(docs, n_bytes=F.coalesce(F.octet_length(column), F.lit(0)).cast("long"), n_tokens=tokens(column))
