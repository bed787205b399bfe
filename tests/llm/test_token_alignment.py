"""Token alignment against a plain version that works on whole texts."""

import os
from collections import Counter, defaultdict

import pytest

from shiftwise.llm import bpe
from shiftwise.llm.token_alignment import align_tokens

#: Made-up texts, odd ones included: special tokens, the blank sign of one vocabulary, controls, no blanks.
TEXTS = ["The cat sat on the mat.", "the  cat\n\n sat \t on", "", None, "<|endoftext|> is text </s>", "a▁b c", "naïve café 가나 \U0001f600!",
         " lead and trail  ", "x" * 900 + " end", "word " * 400, "The cat sat on the mat.", " odd  blank 　 here", "zero\x00byte one"]


def plain(texts):
    """Groups and links of each text from its whole token lists, by comparing all byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    symbols = bpe.byte_symbols()
    piece = lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a = [(i, bytes(symbols[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in other.encode(text or "")]
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in side) != raw for side in (a, b)):
            rows.append(None)
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in own if begin < e <= end) for own in spans) for begin, end in zip([0, *ends], ends)]
        rows.append((len(a), len(b), links, groups))
    times = Counter(pair for r in rows if r for pair in r[2])
    most = defaultdict(int)
    for (_, second), n in times.items():
        most[second] = max(most[second], n)
    return [(r[0], r[1], len(r[3]), len(r[2]), sum(times[p] == most[p[1]] for p in r[2]), sum(times[p] for p in r[2]), ";".join(r[3])) if r else (0, 0, 0, 0, 0, 0, "")
            for r in rows]


@pytest.mark.parametrize("chunk", [1 << 16, 37, 4])
def test_alignment_equals_whole_texts(spark, chunk):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links string")
    found = align_tokens(docs, bpe.read_vocabulary("byte_bpe_50k.json"), bpe.read_model("piece_bpe_32k.model"), chunk=chunk)
    assert found.columns == ["doc_id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r[1:]) for r in sorted(found.collect())] == plain(TEXTS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    found = align_tokens(docs, bpe.read_vocabulary("byte_bpe_50k.json"), bpe.read_model("piece_bpe_32k.model"), digest=True)
    assert found.collect() == []
