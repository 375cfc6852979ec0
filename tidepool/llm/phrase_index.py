"""A distributed positional inverted index, and benchmark phrases found in it.

The training documents are indexed in blocks. A block is one row: its distinct
terms and, for each, the sorted positions in the block's documents. The index is
a DataFrame like any other: search it at once, or write it as a table and search
it whenever a benchmark appears.

A phrase is looked up from its rarest term in the block: that term's positions,
less its offset in the phrase, are the possible starts; each further term, from
rare to common, keeps only the starts that its own shifted positions contain.
With some slack per term the same search finds passages with a word or two put
in or left out (proximity matches).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WINDOW = 10
SLACK = 2
# Text in one row of the index, in bytes; a longer document has a row of its own.
BLOCK_BYTES = 2_000_000
# Benchmark text sent to the tasks at once, in characters. A larger benchmark
# is searched in several steps.
STEP_CHARS = 4_000_000
# Free positions between documents, so that no phrase spans two of them.
GAP = 2 * (WINDOW + SLACK)

# Words are runs of digits, small letters and non-ASCII characters; capitals
# A to Z become small, every other ASCII character separates.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower()
                   else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The index of ``docs``: one row per block of whole documents.

    ``keys`` and ``n_words`` list the block's documents in order, ``terms`` holds
    its distinct terms joined by spaces, ``counts`` and ``positions`` (packed
    32-bit integers) how often and where each occurs. Null texts have no words;
    repeated rows are indexed each.
    """
    key_type = docs.schema[key].dataType
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    schema = T.StructType([T.StructField("keys", T.ArrayType(key_type)),
                           T.StructField("n_words", T.ArrayType(T.LongType())),
                           *(T.StructField(c, T.BinaryType())
                             for c in ("terms", "counts", "positions", "covered")),
                           T.StructField("spans", T.ArrayType(T.ArrayType(span))),
                           T.StructField("items", T.ArrayType(T.ArrayType(T.StringType()))),
                           T.StructField("near", T.ArrayType(T.ArrayType(T.StringType())))])
    arrow_schema = to_arrow_schema(schema)

    def row(keys: list, texts: list[str]) -> pa.RecordBatch:
        ids: dict[bytes, int] = {}
        found, lengths, at = [], [], 0
        for t in texts:
            words = words_of(t)
            found.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int32,
                                     len(words)))
            lengths.append(len(words))
        terms = np.concatenate(found) if found else np.zeros(0, np.int32)
        order = np.argsort(terms, kind="stable")
        shift = np.repeat(np.arange(len(lengths)) * GAP, lengths)
        return pa.RecordBatch.from_pylist([{
            "keys": keys, "n_words": lengths, "terms": b" ".join(ids),
            "counts": np.bincount(terms, minlength=len(ids)).astype("<i4").tobytes(),
            "positions": (order + shift[order]).astype("<i4").tobytes(),
            "covered": b"", "spans": [[] for _ in keys], "items": [[] for _ in keys], "near": [[] for _ in keys]}], arrow_schema)

    # Arrow batches are read value by value: a task holds Python copies of one
    # block's texts, not of a whole batch.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for k, value in zip(*batch.columns, strict=True):
                t = value.as_py()
                if keys and size + len(t or "") > BLOCK_BYTES:
                    yield row(keys, texts)
                    keys, texts, size = [], [], 0
                keys.append(k.as_py())
                texts.append(t)
                size += len(t or "")
        if keys:
            yield row(keys, texts)

    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(run, schema)


@dataclass(frozen=True)
class Phrases:
    """Windows of benchmark items as rows of term numbers; -1 fills short ones."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    item: np.ndarray
    names: list[str]


def phrases_of(items: list[tuple[str, str | None]], width: int = WINDOW) -> Phrases:
    """All windows of ``width`` words; a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    windows, owner = [], []
    for i, (_, text) in enumerate(items):
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        if not ids:
            continue
        padded = np.array(ids + [-1] * (width - len(ids)), np.int32)
        own = np.lib.stride_tricks.sliding_window_view(padded, width)
        windows.append(own)
        owner.append(np.full(len(own), i))
    return Phrases(vocabulary, np.concatenate(windows) if windows else np.zeros((0, width), int),
                   np.concatenate(owner) if owner else np.zeros(0, int), [n for n, _ in items])


def find(phrases: Phrases, terms: list[bytes], counts: np.ndarray, positions: np.ndarray,
         slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and starts where every term lies within ``slack`` positions of
    its place."""
    empty = np.zeros(0, np.int64)
    known = np.fromiter(map(phrases.vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
    local = np.full(len(phrases.vocabulary) + 1, -1)  # the last is the filler's
    local[known[known >= 0]] = np.flatnonzero(known >= 0)
    size = np.where(local >= 0, counts[local] if len(counts) else 0, 0)
    filler = phrases.windows < 0
    alive = np.flatnonzero(((size[phrases.windows] > 0) | filler).all(axis=1))
    if not len(alive):
        return empty, empty
    windows = phrases.windows[alive]
    rarity = np.where(filler[alive], np.iinfo(np.int64).max, size[windows])
    order = np.argsort(rarity, axis=1, kind="stable")
    # Positions of all terms in one sorted array: each term has its own range.
    span = int(positions.max()) + 2 * (WINDOW + slack) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    ranged = np.repeat(np.arange(len(counts)), counts) * span + positions
    rarest = local[windows[np.arange(len(windows)), order[:, 0]]]
    window = np.repeat(np.arange(len(windows)), counts[rarest])
    within = np.arange(len(window)) - np.repeat(np.cumsum(counts[rarest]) - counts[rarest],
                                                counts[rarest])
    start = positions[first[rarest[window]] + within] - order[window, 0]
    for j in range(1, windows.shape[1]):
        offset = order[window, j]
        term = windows[window, offset]
        target = local[term] * span + start + offset
        at = np.searchsorted(ranged, target - slack)
        hit = (at < len(ranged)) & (ranged[np.minimum(at, len(ranged) - 1)] <= target + slack)
        keep = hit | (term < 0)
        window, start = window[keep], start[keep]
    return alive[window], start


def _add_matches(row: dict, phrases: Phrases, slack: int) -> dict:
    """The index row with the words covered and the items found so far."""
    lengths = np.asarray(row["n_words"], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths - GAP
    counts, positions = (np.frombuffer(row[c], "<i4").astype(np.int64)
                         for c in ("counts", "positions"))
    covered = np.unpackbits(np.frombuffer(row["covered"], np.uint8))
    end = int((lengths + GAP).sum())
    covered = covered[:end] if len(covered) else np.zeros(end, np.uint8)
    found = {}
    for name, room in (("items", 0), ("near", slack)):
        sets = [set(x) for x in row[name]]
        window, start = (find(phrases, row["terms"].split(), counts, positions, room)
                         if len(positions) else (np.zeros(0, int),) * 2)
        doc = np.searchsorted(starts, start + room, "right") - 1
        for d, i in set(zip(doc.tolist(), phrases.item[window].tolist(), strict=True)):
            sets[d].add(phrases.names[i])
        if name == "items":
            width = (phrases.windows[window] >= 0).sum(axis=1)
            edges = np.zeros(end + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + width, -1)
            covered = covered | (np.cumsum(edges)[:end] > 0)
        found[name] = [sorted(s) for s in sets]
    marks, spans = covered.astype(np.int8), []
    for at, length, hits in zip(starts, lengths, found["items"], strict=True):
        edges = np.flatnonzero(np.diff(marks[at:at + length], prepend=0, append=0)) if hits else np.zeros(0, int)
        spans.append([{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)])
    return row | found | {"covered": np.packbits(covered.astype(np.uint8)).tobytes(), "spans": spans}


def search(index: DataFrame, items: DataFrame, item_key: str, item_text: str,
           slack: int = SLACK) -> DataFrame:
    """``index`` with the matches of all ``items`` filled in.

    The items are sent to the tasks in steps of a bounded size, each step a
    pass over the index rows in the same job. Items without words match nothing.
    """
    chars = items.select(F.sum(F.length(item_text) + 1)).first()[0] or 0
    steps = -(-chars // STEP_CHARS) or 1
    named = items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).alias("t"))
    for step in range(steps):
        part = named.where((F.pmod(F.xxhash64("name", "t"), F.lit(steps)) == step)
                           & F.col("name").isNotNull()).collect()
        sent = index.sparkSession.sparkContext.broadcast(phrases_of([tuple(r) for r in part]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    yield pa.RecordBatch.from_pylist([_add_matches(row, sent.value, slack)],
                                                     batch.schema)

        index = index.mapInArrow(run, index.schema)
    return index


def matches(index: DataFrame, key: str) -> DataFrame:
    """One row per document of a searched index: ``key``, ``n_words``, ``spans``
    (first and last word of each stretch that matches), ``items`` and
    ``near_items`` (found exactly, found with slack)."""
    # Without Python: its workers would run beside those of the search.
    one = F.explode(F.arrays_zip("keys", "n_words", "spans", "items", "near")).alias("_d")
    return index.select(one).select(F.col("_d.keys").alias(key), "_d.n_words", "_d.spans", "_d.items",
                                    F.col("_d.near").alias("near_items"))
