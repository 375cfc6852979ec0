"""Token ids of a corpus as binary files with keyed access.

The rows of a table are sorted by key and written as shards, each a text file of
Spark's own writer whose content is binary:

* the ids of all its documents, one after the other, as little-endian unsigned
  integers of 2 or 4 bytes, each document closed by the end id 0;
* an index: where each document starts, its key, and a minimal perfect hash that
  leads from a key to its document;
* the sizes of these parts, in the last bytes.

The hash gives each distinct key a slot of its own and leaves none free. Its first
table marks the places that exactly one key falls on, the next does the same for
the keys left over, and so on; a key's slot is the number of marks before its
own. A slot holds a fingerprint, so that a key that the shard lacks is told apart
without reading any document.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.staging import join_staged, stage

END_ID = 0
# Text bytes that one shard is made for.
SHARD_BYTES = 32 << 20
# Ids that leave a task at once.
BATCH_BYTES = 1 << 20
# Distinct pieces of text whose ids a task remembers.
KNOWN_PIECES = 400_000
# It starts anew after so many times as many others.
FORGET_AFTER = 20
# Longest piece that is remembered.
PIECE_CHARS = 40
# Places in a hash table per key that is still without a slot, and most tables.
SPREAD, MOST_TABLES = 2, 40

FOOTER = struct.Struct("<8sQQQQQQ")
MAGIC = b"tokens01"
# White space followed by visible characters. The tokenizer's split pattern always
# ends a match before white space that follows a visible character.
PIECES = re.compile(r"\s*\S+|\s+")
OTHER_SPACE = re.compile(r"[^\S \t\r\n]")


# The index ------------------------------------------------------------------

def key_hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))


def _places(hashes: np.ndarray, table: int, size: int) -> np.ndarray:
    """Where the hashes fall in a table of ``size`` places."""
    x = hashes * np.uint64(0x9E3779B97F4A7C15 + 2 * table)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """A slot from 0 to n - 1 for each of n keys.

    ``sizes`` are those of the tables, ``marks`` their places in use as bits, and
    ``before`` the number of marks ahead of each byte.
    """

    def __init__(self, sizes: np.ndarray, marks: np.ndarray) -> None:
        self.sizes, self.marks = sizes.astype(np.int64), marks
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        left, sizes, marks = np.unique(hashes), [], []
        while len(left):
            if len(sizes) == MOST_TABLES:
                raise ValueError("keys do not spread over the tables of the hash")
            size = SPREAD * len(left) + 1
            at = _places(left, len(sizes), size)
            used = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            marks.append(used)
            left = left[~used[at]]
        bits = np.concatenate(marks) if marks else np.zeros(0, bool)
        return cls(np.array(sizes, np.int64), np.packbits(bits, bitorder="little"))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or -1 where no table has its place marked."""
        found = np.full(len(hashes), -1, np.int64)
        for table, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            at = self.first[table] + _places(hashes[open_], table, size)
            byte, bit = self.marks[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            below = byte & ((np.uint8(1) << bit) - np.uint8(1))
            rank = self.before[at >> 3] + np.bitwise_count(below)
            found[open_[hit]] = rank[hit]
        return found


def build_index(shard: int, width: int, keys: list[bytes], lengths: list[int]) -> bytes:
    """The bytes that follow the ids in a shard of documents in key order."""
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.uint64)]).astype("<u8")
    ends = np.cumsum([0, *map(len, keys)]).astype("<u4")
    hashes = key_hashes(keys)
    distinct, first = np.unique(hashes, return_index=True)
    perfect = PerfectHash.of(distinct)
    slots = np.zeros(len(distinct), [("print", "<u4"), ("document", "<u4")])
    at = perfect.slots(distinct)
    slots["print"][at], slots["document"][at] = _fingerprints(distinct), first
    parts = [starts.tobytes(), ends.tobytes(), b"".join(keys), perfect.sizes.astype("<u8").tobytes(),
             perfect.marks.tobytes(), slots.tobytes()]
    footer = FOOTER.pack(MAGIC, shard, width, len(keys), len(distinct), len(perfect.sizes),
                         sum(map(len, parts)) + FOOTER.size)
    return b"".join(parts) + footer


class Shard:
    """One shard, read from its bytes or a memory map of its file."""

    def __init__(self, content) -> None:
        # The file's last row is the index, closed like a document by the end id.
        for width in (2, 4):
            at = len(content) - width - FOOTER.size
            if at >= 0 and bytes(content[at:at + 8]) == MAGIC:
                break
        else:
            raise ValueError("not a shard of token ids")
        _, self.number, self.width, self.documents, distinct, tables, size = FOOTER.unpack(
            content[at:at + FOOTER.size])
        place = at + FOOTER.size - size

        def take(kind, count: int) -> np.ndarray:
            nonlocal place
            part = np.frombuffer(content, kind, count, place)
            place += part.nbytes
            return part

        self.ids = np.frombuffer(content, f"<u{self.width}", place // self.width)
        self.starts = take("<u8", self.documents + 1).astype(np.int64)
        self._ends = take("<u4", self.documents + 1).astype(np.int64)
        self._keys = take("u1", int(self._ends[-1]))
        sizes = take("<u8", tables)
        marks = take("u1", -(-int(sizes.sum()) // 8))
        self._perfect = PerfectHash(sizes, marks)
        self._slots = take([("print", "<u4"), ("document", "<u4")], distinct)

    def key(self, document: int) -> bytes:
        return self._keys[self._ends[document]:self._ends[document + 1]].tobytes()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The first document of each key, or -1."""
        hashes = key_hashes(keys)
        slots = self._perfect.slots(hashes)
        found = np.full(len(keys), -1, np.int64)
        known = np.flatnonzero(slots >= 0)
        known = known[self._slots["print"][slots[known]] == _fingerprints(hashes[known])]
        found[known] = self._slots["document"][slots[known]]
        for n in known:  # equal fingerprints, or even equal hashes, do not prove equal keys
            if self.key(found[n]) != keys[n]:
                found[n] = next((d for d in range(self.documents) if self.key(d) == keys[n]), -1)
        return found

    def tokens(self, document: int) -> np.ndarray:
        """A document's ids, its end id included."""
        return self.ids[self.starts[document]:self.starts[document + 1]]


# Encoding -------------------------------------------------------------------

@lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str, width: int) -> Callable[[str], bytes]:
    """A function that encodes whole texts as packed ids, without special tokens.

    A text is cut where the tokenizer's split pattern always ends a match, and
    the ids of short pieces are remembered. Texts with rare kinds of white space,
    for which regular expressions differ, are encoded in one go. A Python worker
    keeps the function, and what it remembers, for its next tasks.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    known: dict[str, bytes] = {}
    missed = 0

    def packed(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{width}").tobytes()
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(text: str) -> bytes:
        nonlocal missed
        if OTHER_SPACE.search(text):
            return packed([text])[0]
        pieces = PIECES.findall(text)
        parts = list(map(known.get, pieces))
        if None in parts:
            new = list({piece for piece, part in zip(pieces, parts, strict=True) if part is None})
            ids = dict(zip(new, packed(new), strict=True))
            parts = [ids[piece] if part is None else part
                     for piece, part in zip(pieces, parts, strict=True)]
            # A full memory stays as it is, with the commonest pieces, until the texts
            # have changed so much that it misses too many.
            missed += len(ids)
            if missed > FORGET_AFTER * KNOWN_PIECES:
                known.clear()
                missed = 0
            if len(known) < KNOWN_PIECES:
                known.update((piece, i) for piece, i in ids.items() if len(piece) <= PIECE_CHARS)
        return b"".join(parts)

    return encode


PACKED = pa.schema([("value", pa.binary())])


def in_batches(rows: Iterator[dict], largest: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of about a megabyte in the column ``largest``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[largest]) + 64
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def write_shards(df: DataFrame, key: str, text: str, tokenizer_file: str, folder: str,
                 shard_bytes: int = SHARD_BYTES) -> None:
    """Write the ids of every text as shards in ``folder``, in the order of
    ``key`` (null keys first).

    Null and empty texts have only the end id. Rows with equal keys follow each
    other, a common key's rows in as many shards as they need; only rows that are
    equal in key and text share one. Other columns are ignored. An empty table gives no documents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4
    model = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = (df.select(F.col(key).alias("_order"), F.xxhash64(text).alias("_tie"),
                      F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("_key"),
                      F.coalesce(text, F.lit("")).alias("_text"))
            .repartitionByRange(1 + size // shard_bytes, "_order", "_tie")
            .sortWithinPartitions("_order", "_tie").select("_key", "_text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        encode, keys, lengths = piece_encoder(model.value, width), [], []
        for batch in batches:
            for row_key, row_text in zip(*batch.columns, strict=True):
                ids = encode(row_text.as_py())
                keys.append(row_key.as_py().encode())
                lengths.append(len(ids) // width + 1)
                yield {"value": ids}
        yield {"value": build_index(TaskContext.get().partitionId(), width, keys, lengths)}

    # Text files hold the bytes of their rows as they are; the end id closes a row.
    (rows.mapInArrow(lambda b: in_batches(pack(b), "value", PACKED), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", chr(END_ID) * width).text(folder))


def read_shards(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """Every document in the shards of ``folder``: ``key``, ``shard``, ``start``
    (the ids before it in its shard), ``n_tokens`` and ``token_ids`` (little-endian
    unsigned 32-bit), the end id included. Each is found through the index."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_buffer())
                keys = [shard.key(n) for n in range(shard.documents)]
                repeat, found = 0, shard.find(keys)
                for n, row_key in enumerate(keys):
                    repeat = repeat + 1 if n and row_key == keys[n - 1] else 0
                    at = int(found[n]) + repeat
                    ids = shard.tokens(at)
                    yield {"key": row_key.decode(), "shard": shard.number, "start": int(shard.starts[at]),
                           "n_tokens": len(ids), "token_ids": ids.astype("<u4").tobytes()}

    schema = pa.schema([("key", pa.string()), ("shard", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("token_ids", pa.binary())])
    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(lambda b: in_batches(unpack(b), "token_ids", schema),
                        "key string, shard long, start long, n_tokens long, token_ids binary")
            .withColumn("key", F.when(F.col("key") != "", F.substr("key", F.lit(2))).cast(key_type)))


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """``start`` counted from the first shard on. ``documents`` has one row per
    document of all shards; only one number per shard is summed up."""
    documents = stage(documents)
    before = Window.orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (documents.groupBy(F.col("shard").alias("_shard")).agg(F.sum("n_tokens").alias("_n"))
              .select("_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (join_staged(documents, stage(starts), F.col("shard") == F.col("_shard"), "inner")
            .withColumn("start", F.col("start") + F.col("_before")).drop("_shard", "_before"))
