"""Token files: exact round trip, keyed access and the perfect hash."""

import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm import token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test.
TEXTS = ["Hello  world, it's   fine\n\n  indented\tand\ttabbed ", "", None, "a<|endoftext|>b", "!!!!",
         "x y\x1cz ..\x1c..  end", "日本語 text — ünïcode 🙂🙂  \n", " " * 5000 + "x", "\n" * 4001,
         "word " * 3000, "é" * 3000, "\r\n\r\n line\r\n", " \n \n a", "tab\t  two", "'s 's's ''s"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(MODEL)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_the_whole_text(plain):
    with open(MODEL, encoding="utf-8") as file:
        encode = token_files.piece_encoder(file.read(), 2)
    for text in [t or "" for t in TEXTS] * 2:  # the second time from memory
        assert np.frombuffer(encode(text), "<u2").tolist() == plain(text), text[:40]


def test_files_hold_every_document_in_key_order(spark, scratch, plain):
    rows = [(n * 7 % 15 if n else None, text, "x") for n, text in enumerate(TEXTS)] + [(3, "again", "x")] * 3
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    token_files.write_shards(df, "doc_id", "text", MODEL, f"{scratch}/ids", shard_bytes=4000)
    found = token_files.with_corpus_start(token_files.read_shards(spark, f"{scratch}/ids")).collect()
    found = sorted(found, key=lambda r: r.start)
    keys = [r.key for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert len({r.shard for r in found}) > 2
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = lambda packed: tuple(np.frombuffer(packed, "<u4").tolist())
    assert (sorted((str(r.key), ids(r.token_ids)) for r in found)
            == sorted((str(key), (*plain(text), 0)) for key, text, _ in rows))


def test_documents_are_found_by_key_in_a_mapped_file(spark, scratch, plain):
    df = spark.range(500).selectExpr("id * 3 as k", "concat('text ', id) as t")
    token_files.write_shards(df, "k", "t", MODEL, f"{scratch}/ids")
    path, = glob.glob(f"{scratch}/ids/part-*")
    shard = token_files.Shard(np.memmap(path, np.uint8, "r"))
    at, missing = shard.find([b"=27", b"=28"])
    assert shard.tokens(at).tolist() == [*plain("text 9"), 0]
    assert missing == -1
    assert len(shard.ids) == shard.starts[-1]


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_shards(df, "doc_id", "text", MODEL, f"{scratch}/ids")
    assert token_files.with_corpus_start(token_files.read_shards(spark, f"{scratch}/ids")).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_hash_is_minimal_and_perfect(count):
    hashes = np.random.default_rng(count).integers(0, 2 ** 64, count, np.uint64)
    perfect = token_files.PerfectHash.of(hashes)
    assert sorted(perfect.slots(hashes)) == list(range(count))
