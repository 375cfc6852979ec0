"""Encoding, decoding and token attribution against the tiktoken library."""

import os

import numpy as np
import pytest

from tidepool.llm import bpe, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "\n\n  x", "It's 12 o'clock!\n\nnaïve 😀 日本語", "<|endoftext|> as text",
         "word " * 500, "a" * 3000, "  lead\n trail  "]


@pytest.fixture(scope="module")
def encoding():
    return bpe.load_encoding(bpe.read_ranks(RANKS))


@pytest.mark.parametrize("size", [1, 7, 60])
def test_pieces_encode_like_the_whole(encoding, size):
    for text in filter(None, [*TEXTS, "a  b \n c\td\x1c e  f'll  g\n\n h" * 20]):
        pieces = list(bpe.safe_pieces(text, size))
        assert "".join(pieces) == text
        ids = [i for p in pieces for i in encoding.encode_ordinary(p)]
        assert ids == encoding.encode_ordinary(text)


def test_round_trip(spark, encoding):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, back string")
    rows = bpe.decode(bpe.encode(docs, "text", RANKS, "ids"), "ids", RANKS, "back").collect()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_sections_share_out_the_tokens(spark, encoding, rule):
    docs = spark.createDataFrame([(i, t, "head") for i, t in enumerate(TEXTS)],
                                 "id int, text string, section string")
    rows = token_counts.count_tokens(spark, docs, "id", ["section", "text"], RANKS, rule).collect()
    for i, text in enumerate(TEXTS):
        own = [r for r in rows if r.id == i]
        whole = "head\n" + (text or "")
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(whole))
        assert sum(r.n_chars for r in own) == len(whole)
        assert sum(r.field == "text" for r in own) == (text or "").count("\n") + 1


def test_rules_for_crossing_tokens():
    ends, starts = np.array([3, 9, 10]), np.array([0, 4, 10])
    assert token_counts.attribute(ends, starts, "first").tolist() == [0, 0, 1]
    assert token_counts.attribute(ends, starts, "last").tolist() == [0, 1, 1]
    assert token_counts.attribute(ends, starts, "most").tolist() == [0, 1, 1]


@pytest.mark.parametrize("run", [" ", "\n", " \n", "a", "-", "é"])
def test_very_long_runs(encoding, run):
    short = run * (30_000 // len(run))
    for text in (short, f"x{short}y", f"{short} z {short}"):
        assert bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    text = f"x{run * 3_000_000}y"
    assert encoding.decode(bpe.encode_text(encoding, text).tolist()) == text
