"""Phrase mining against plain counting."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shiftwise.llm import phrases


def plain(rows, min_count, top):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in wanted.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in wanted.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("held, block", [(phrases.HELD, phrases.BLOCK), (40, 30)])
def test_phrases_equal_plain_counts(spark, monkeypatch, held, block):
    monkeypatch.setattr(phrases, "HELD", held)
    monkeypatch.setattr(phrases, "BLOCK", block)
    rng = random.Random(4)
    words = ["a", "b", "C", "c", "été", "　x", "e\x00", "f"]
    rows = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t ", ", ", "\n", ".", "  "]) for _ in range(rng.randrange(60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " . "), ("de", "one"), ("en", "New York City " * 30), ("en", rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int")
    found = phrases.mine_phrases(docs, min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 40)


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def made_up(words: int, vocabulary: int) -> pa.RecordBatch:
    """Texts of random words, made up for the test."""
    text = np.char.add("w", np.random.default_rng(5).integers(0, vocabulary, words).astype(str)).reshape(-1, 1000)
    return pa.RecordBatch.from_pydict({"lang": ["en"] * len(text), "text": [" ".join(row) for row in text.tolist()]})


def test_counting_holds_little_at_a_time():
    part = made_up(5_000_000, 3000)
    tracemalloc.start()
    for _ in phrases._counted(8)(part.slice(at, 500) for at in range(0, part.num_rows, 500)):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6


def test_words_travel_in_few_rows():
    class Every:  # a filter that lets all pairs pass
        value = np.full(phrases.FILTER_BITS >> 6, -1, np.int64)

    found = pa.Table.from_batches(phrases._counted(1, Every)(iter([made_up(50_000, 5000)]))).to_pylist()
    rows = [r for r in found if r["range"] <= phrases.WORDS]
    assert len(rows) <= 64
    words = [w for _, _, w in phrases.words_of(pa.Table.from_pylist(rows))]
    assert len(words) == len(set(words)) == 5000
