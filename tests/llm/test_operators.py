"""Text operators against plain versions of their rules, with odd rows.

All texts, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeats
from shiftwise.llm import bpe, near_duplicates
from shiftwise.llm.decontaminate import find_contamination, remove_contaminated
from shiftwise.llm.html_text import extract_text, main_text
from shiftwise.llm.licenses import detect_licenses, signature_rules
from shiftwise.llm.near_duplicates import group_near_duplicates
from shiftwise.llm.quality import score_quality, train
from shiftwise.llm.repeated_spans import remove_repeats
from shiftwise.llm.token_counts import count_tokens
from shiftwise.llm.top_k import search
from shiftwise.llm.url_rules import judge_urls

SYLLABLES = "ba ke li mo nu ra se ti vo wy".split()
DOCS = "doc_id long, text string, score string, n_words string"  # the last two clash with results


def prose(rng: random.Random, words: int) -> str:
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if i % 7 == 6 else w for i, w in enumerate(made))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary("byte_bpe_50k.json")


def odd_texts(rng: random.Random) -> list[str | None]:
    signs = "aabtheérst  \n\t.,'’s0129½²\x1c\x85\xa0　中😀<|endoftext|>"
    drawn = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "a  ", "  a", "<|endoftext|>a  <|endoftext|> b", "a" * 500, prose(rng, 3000), *drawn]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    texts = odd_texts(random.Random(1))
    coded = frame(spark, texts).withColumn("ids", bpe.encoder(spark, vocabulary)("text"))
    rows = coded.withColumn("back", bpe.decoder(spark, vocabulary)("ids")).orderBy("doc_id").collect()
    counted = count_tokens(frame(spark, texts), vocabulary).orderBy("doc_id").collect()
    for text, row, counts in zip(texts, rows, counted, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)
        assert (counts.n_bytes, counts.n_tokens) == (len((text or "").encode()), len(ids))


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org", "block")]
    urls = {
        "http://Example.NET/en/1?q=/de/": ("example.net", "/en/1", "example.net/en/", "allow"),
        "x://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://a.org#/x": ("a.org", "", "org", "block"),
        f"http://{'a.' * 200_000}net/": (f"{'a.' * 200_000}net", "/", "net/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in [*urls, *urls]], "url string, rule string")
    for row in judge_urls(pages, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == urls[row.url]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_licenses_resolve_overlaps(spark):
    texts = ["Under the GNU General Public License, version 3. Or: CC BY 4.0!", "mit license MIT-License", None, "", "submit license"]
    rows = detect_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    found = [[(d.label, d.start, d.words) for d in r.detections] for r in rows]
    assert sorted(found[0]) == [("cc-by", 9, 2), ("cc-by-4.0", 9, 4), ("gpl", 2, 4), ("gpl-3", 2, 6)]
    assert found[1:] == [[("mit", 0, 2), ("mit", 2, 2)], [], [], []]
    assert [r.n_words for r in rows] == [13, 4, 0, 0, 2]
    assert rows[0].coverage == pytest.approx(10 / 13) and rows[2].coverage == 0
    assert len(signature_rules()) > 200


def test_notices_that_allow_later_versions(spark):
    names = {"gpl-2": "General Public License", "lgpl-2.1": "Lesser General Public License", "lgpl-3": "Lesser General Public License",
             "lgpl-2": "Library General Public License", "agpl-3": "Affero General Public License", "gfdl-1.3": "Free Documentation License"}
    notice = "GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [notice.format(name, label.split("-")[1]) for label, name in names.items()]
    rows = detect_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections if not d.inside] for r in rows] == [[f"{label}-or-later"] for label in names]
    assert [r.coverage for r in rows] == [1.0] * len(names)


def test_workers_keep_no_pieces_of_texts_after_encoding(spark, vocabulary):
    texts = frame(spark, odd_texts(random.Random(4))).repartition(4)
    assert texts.select(bpe.coder(spark, vocabulary)("text").alias("coded")).filter("length(coded.ids) > 0").count() > 300

    @F.pandas_udf("long")
    def kept(ids):
        import gc

        return ids * 0 + sum(len(o) + len(o.old) for o in gc.get_objects() if type(o).__name__ == "Memo")

    assert spark.range(64).repartition(16).select(F.max(kept("id"))).first()[0] == 0


def similar(a: str | None, b: str | None, size: int) -> bool:
    def shingles(text):
        words = (text or "").lower().split()
        n = min(size, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()

    x, y = shingles(a), shingles(b)
    return bool(x | y) and 100 * len(x & y) >= 80 * len(x | y)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = prose(rng, 120).split()
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(30)] + [None, "", "one", "ONE", " ".join(base)]
    for _ in range(90):  # a large group of near copies, some of them only linked through others
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], ["xx"], [copy[at], "yy"]])
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    want = list(range(len(texts)))
    for _ in texts:  # labels spread until nothing changes
        new = [min(want[j] for j in range(len(texts)) if j == i or similar(texts[i], texts[j], 4)) for i in range(len(texts))]
        if new == want:
            break
        want = new
    rows = group_near_duplicates(frame(spark, texts), shingle=4).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == want
    assert [r.kept for r in rows] == [i == w for i, w in enumerate(want)]
    assert group_near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_near_copies_among_texts_of_common_sections(spark):
    rng = random.Random(12)
    sections = [[prose(rng, 30) for _ in range(4)] for _ in range(6)]
    texts = [" ".join(rng.choice(s) for s in sections) for _ in range(500)]
    copies = {}
    for i in range(0, 500, 10):
        words = texts[i].split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "xx"
        copies[len(texts)] = i
        texts.append(" ".join(words))
    rows = {r.doc_id: r.component_id for r in group_near_duplicates(frame(spark, texts)).collect()}
    linked = [(i, j) for i, j in copies.items() if similar(texts[i], texts[j], 5)]
    assert len(linked) > 40 and all(rows[i] == rows[j] for i, j in linked)
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    want = list(range(len(texts)))
    near = [[j for j, b in enumerate(shingles) if 100 * len(a & b) >= 80 * len(a | b)] for a in shingles]
    while (new := [min(want[j] for j in js) for js in near]) != want:
        want = new
    assert [rows[i] for i in range(len(texts))] == want


def test_crowds_of_unlike_texts_make_no_row_for_each_pair(spark, monkeypatch):
    base, compared = prose(random.Random(3), 264).split(), []
    texts = []
    for i in range(121):  # each text lacks six words of one base, any two texts lack at most one in common
        gone = {4 * (11 * k + (i // 11 + k * (i % 11)) % 11) for k in range(6)}
        texts.append(" ".join(w for at, w in enumerate(base) if at not in gone))
    texts += [t.rsplit(" ", 1)[0] for t in texts[:5]]
    confirm = near_duplicates.confirm
    monkeypatch.setattr(near_duplicates, "confirm", lambda near, *rest: compared.append(near.count()) or confirm(near, *rest))
    rows = [r.component_id for r in group_near_duplicates(frame(spark, texts), shingle=4).orderBy("doc_id").collect()]
    want = list(range(len(texts)))
    near = [[j for j in want if similar(a, texts[j], 4)] for a in texts]
    while (new := [min(want[j] for j in js) for js in near]) != want:
        want = new
    assert rows == want and len(set(want)) == 121
    assert sum(compared) < len(texts) ** 2


def test_contamination_marks_words_and_places(spark):
    rng = random.Random(8)
    item = prose(rng, 14)
    bench = spark.createDataFrame([(7, item), (7, item), (8, "Short one"), (9, None), (10, "")], "item_id long, text string")
    texts = [f"Intro, {item.upper()} end", " ".join(item.split()[1:10]), "a short: ONE b short", None, ""]
    rows = find_contamination(frame(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.items) for r in rows] == [(16, 14, ["7"]), (9, 0, []), (5, 2, ["8"]), (0, 0, []), (0, 0, [])]
    assert texts[2][rows[2].spans[0].start : rows[2].spans[0].end] == "short: ONE"
    kept = remove_contaminated(frame(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == frame(spark, texts).columns


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article>"
        "<div id=comments><p>Nice.</p></div><footer>(c)</footer>"
    )
    assert main_text(page) == "A & B\nOne two three\nFour"
    running = "the cat of the house was in the garden and it sat on a wall for an hour " * 3
    # short blocks follow the nearest decided one; ties and the page's ends are boilerplate
    plain = f"<p>Site</p><p>{running}</p><p>Heading</p><p>{running}</p><p>Near</p><p>Far</p><ul><li><a href=1>Next page</a></li></ul><p>Imprint</p>"
    assert main_text(plain) == f"{running.strip()}\nHeading\n{running.strip()}\nNear"
    rows = extract_text(spark.createDataFrame([(None, 1), ("", 2), ("<p", 3)], "html string, text int")).collect()
    assert [(r.text, r.n_chars) for r in rows] == [("", 0)] * 3


def test_articles_inside_forms_and_widgets():
    inside = "<ul class=menu><li>Home</ul><article><p>Story<div class=comments><p>Nice.</div><nav>Next</nav></article><p>Send"
    for start, end in (("<form id=page>", "</form>"), ("<div class='elementor-widget'>", "</div>")):
        assert main_text(f"{start}{inside}{end}") == "Story"
    assert main_text("<div class='comments widget'><article><p>Nice.</article></div>") == ""


def test_texts_without_words_outlast_the_cut(spark):
    passage = prose(random.Random(2), 60)
    rows = [(1, passage, 9), (2, passage, 9), (3, None, 0), (4, " ", 1), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(r.doc_id for r in cut_repeats(spark, docs, "").collect()) == [1, 3, 4, 5]


def test_later_repeats_go(spark):
    rng = random.Random(3)
    passage, own = prose(rng, 56), [prose(rng, 35) for _ in range(5)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage.upper()}\n{own[3]}", own[4], None, "", f"{own[4]} {passage}"]
    rows = remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{own[2]}\n{own[3]}", own[4], None, "", ""]
    assert rows[0].score == "x" and remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_later_repeats_inside_sentences_go(spark):
    rng = random.Random(9)
    plain = lambda words: prose(rng, words).replace(".", "").lower()
    passage, own = plain(60), [plain(20) for _ in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}.", f"{own[2]} {passage.upper()}, \"{own[3]}\".", " ".join(passage.split()[:49]), "again " * 70]
    rows = remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{own[2]} \"{own[3]}\".", texts[2], ("again " * 50).rstrip()]


def test_quality_on_unseen_texts(spark):
    rng = random.Random(4)
    draw = lambda good: prose(rng, 60) if good else " ".join(w + "!!" for w in prose(rng, 60).upper().split())
    labels = np.array([rng.random() < 0.7 for _ in range(300)], int)
    model = train([draw(y) for y in labels], labels)
    texts = [draw(i % 2) for i in range(100)]
    rows = score_quality(frame(spark, [*texts, None, ""]), model).orderBy("doc_id").collect()
    assert sum(r.predicted == r.doc_id % 2 for r in rows[:100]) >= 97
    assert all(0 <= r.score <= 1 for r in rows) and rows[100].score == rows[101].score
    assert 0 < train(["a"], np.array([1])).scores(["b"])[0] < 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(size=(300, 20)).astype(np.float32)]
    vectors[10:40] = [vectors[9]] * 30  # ties go to the smaller id
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024)
    want = []
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    found = search(table, table.filter(F.col("vec_id") % 25 == 0), block=5)
    assert sorted(map(tuple, found.collect())) == want
    assert search(table, table.limit(0)).count() == 0


def test_first_of_many_equal_sentences_stays(spark):
    # 40 equal sentences of five words: the first run of 25 words is the original, the rest repeats it
    rows = remove_repeats(frame(spark, ["One two three four five. " * 40])).collect()
    assert rows[0].text == ("One two three four five. " * 5).rstrip()
