"""Document statistics against plain counting, and the trees' promises."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from shiftwise.llm import quality_rules as rules

#: Made-up texts, odd ones included.
TEXTS = ["", None, "one", "a b c a b c", "a a a a", "x y z\nx y z\n\nx y z\r\n # $ <", "　 café | é\x0bé\n \n \n", "\x1cword \x85next", "w " * 60 + "end",
         " ".join(f"w{i}" for i in range(60)), "a b a b a"]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_counts_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept int")
    trees = rules.train(np.zeros((3, len(rules.FEATURES))), np.array([1, 1, 1]))
    found = rules.judge_texts(docs, trees)
    assert found.columns == ["doc_id", "text", *rules.COUNTS, "base_failed", "score", "kept"]
    rows = sorted(found.collect())
    assert [tuple(r[2:8]) for r in rows] == [plain(t) for t in TEXTS]
    assert [r.kept for r in rows] == [not r.base_failed for r in rows]
    assert rules.judge_texts(docs.limit(0), trees).collect() == []


def test_monotonic_statistics_never_raise_a_score():
    rng = np.random.default_rng(1)
    rows = rng.random((800, len(rules.FEATURES)))
    labels = (rows[:, 2] + rows[:, 0] + rng.normal(0, 0.5, 800) > 1).astype(int)  # against the allowed direction
    trees = rules.train(rows, labels)
    for place, sign in enumerate(rules.FEATURES.values()):
        if sign:
            more = rows.copy()
            more[:, place] += rng.random(800)
            assert (sign * (trees.scores(more) - trees.scores(rows)) >= -1e-12).all()
    assert ((trees.scores(rows) > 0.5) == labels).mean() > 0.7


def test_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trees = rules.fit_rules(docs, labels.filter("doc_id % 4 <> 0"))
    judged = rules.judge_texts(docs.select("doc_id", "text"), trees).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in judged]
    assert len(right) > 300 and sum(right) / len(right) > 0.97


@pytest.mark.parametrize("labels", [[], [0, 0]])
def test_without_both_labels(labels):
    trees = rules.train(np.zeros((len(labels), len(rules.FEATURES))), np.array(labels))
    assert trees.scores(np.ones((2, len(rules.FEATURES)))).tolist() == pytest.approx([1 / (2 + len(labels))] * 2)
