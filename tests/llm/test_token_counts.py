import os
import random

import pytest
import sentencepiece

from demandcast.llm.token_counts import PartCounter, count_tokens, whole_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_texts_count_as_the_library_counts_them(spark, library):
    pieces = ["a", " ", "  ", "\n", "\t", "the", "The", "▁", "<s>", "</s>", "<0x41>", "é", "　", "\0", "\U0001f600", "1", ".", "ing"]
    rng = random.Random(3)
    texts = ["", " ", "   ", "a ", " a", None, "x" * 50_000, "the " * 9_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(600)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "the end", None), (3, "a ", "again")]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), MODEL).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([tuple(r)[:3] for r in got], key=order) == sorted(want, key=order)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got) and any(r.over_limit for r in got)


def test_whole_tokens_encode_alone_as_one(library):
    with open(MODEL, "rb") as file:
        model = file.read()
    whole = whole_tokens(model)
    assert "the" in whole and len(whole) > 10_000
    assert all(len(library.encode(w)) == 1 for w in list(whole)[:500])
    assert PartCounter(model, whole).count(["the the", "the  the "]) == [2, len(library.encode("the  the "))]


def test_no_rows(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
