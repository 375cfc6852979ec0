"""Removal of passages that occur earlier in the corpus.

Every document is parsed relative to the documents before it: into factors,
stretches of at least 20 words that can be copied from an earlier place, and
the words between them. The factors are removed.

The reference is indexed in blocks. A 20-word window belongs to the 6-word
group with the smallest hash among the 15 in it, its anchor; consecutive windows
with one anchor form a block. Equal windows have equal anchors, so an earlier
copy of a window can only be in a block with its anchor. A block that occurs
earlier as a whole lies inside a factor. Factors begin and end in blocks that
occur earlier in part: there the single windows are compared. Joined together,
the windows found give the longest factors there are.

Blocks are compared once in each batch of documents before they are shuffled:
a passage that a third of all documents share reaches the shuffle once per
batch. Windows are compared by 96 hashed bits, anchor and window together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.hashing import Hashes, mix

WINDOW = 20
GROUP = 6
# Documents are hashed together up to this many bytes of text.
BATCH_BYTES = 1_000_000
# A place is the checksum of the document's text, then the word's number.
PLACE_BITS = 40

def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_place(text: str | None) -> int:
    """The first place of a document: a checksum of its text, shifted. It tells
    rows with the same id but other texts apart."""
    return int.from_bytes(pd.util.hash_array(np.array([text or ""], object))[:1]
                          .tobytes()[:2], "little") << PLACE_BITS


def find_blocks(keys: list[int], texts: list[str | None]) -> dict[str, np.ndarray] | None:
    """The blocks of some documents: anchor, document, place, number of windows
    whether equal windows may lie inside it, and 32 bits of each window's hash. A block that occurs earlier in the same
    batch carries no hashes, and an anchor that spreads such blocks evenly."""
    words = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in words])
    if sizes.max(initial=0) < WINDOW:
        return None
    hashes = Hashes(b" ".join([b" ".join(w) for w in words if w]))
    doc = np.repeat(np.arange(len(texts)), sizes)
    first = np.flatnonzero(doc[:1 - WINDOW] == doc[WINDOW - 1:])
    groups = np.arange(len(doc) - GROUP + 1)
    values = hashes.of(groups, groups + GROUP - 1)
    anchor = _least_of(values, WINDOW - GROUP + 1)[first]
    begins = np.flatnonzero((np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) != 0)
                            | (np.diff(doc[first], prepend=-1) != 0))
    count = np.diff(np.append(begins, len(first)))
    start = first[begins]
    # Equal windows inside one block: near each other their first groups are
    # equal too; further apart they need a long block.
    near = np.zeros(len(values) + 1, np.int64)
    for step in range(1, WINDOW - GROUP + 1):
        near[1:-step] |= values[:-step] == values[step:]
    near = np.cumsum(near)
    inner = (near[start + count] > near[start]) | (count > WINDOW - GROUP + 1)
    whole = hashes.of(start, start + count + WINDOW - 2)
    base = np.array([text_place(t) for t in texts])
    begin_of = np.cumsum(sizes) - sizes
    owner = doc[start]
    key = np.array(keys, np.int64)[owner]
    place = base[owner] + start - begin_of[owner]
    order = np.lexsort((place, key, whole))
    fresh = np.diff(whole[order], prepend=whole[order][:1] + np.uint64(1)) != 0
    leader = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    later = np.zeros(len(start), bool)
    later[order] = (key[order] != key[leader]) | (place[order] != place[leader])
    own_anchor = np.where(later, mix(whole + np.arange(len(whole)).astype(np.uint64)),
                          anchor[begins])
    windows = (hashes.of(first, first + WINDOW - 1) >> np.uint64(32)).astype("<u4")
    return {"anchor": own_anchor.view(np.int64), "key": key, "place": place, "count": count,
            "inner": inner, "hashes": windows[~np.repeat(later, count)],
            "sent": np.where(later, 0, count)}


def blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``find_blocks`` over a table, one row per block."""
    def table(keys: list, texts: list) -> pa.RecordBatch | None:
        found = find_blocks(keys, texts)
        if found is None:
            return None
        ends = np.concatenate([[0], np.cumsum(4 * found["sent"])]).astype(np.int32)
        hashes = pa.BinaryArray.from_buffers(
            pa.binary(), len(ends) - 1,
            [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(found["hashes"].tobytes())])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(found[c].astype(np.int64)) for c in ("anchor", "key", "place", "count")),
             pa.array(found["inner"]), hashes],
            names=["anchor", "key", "place", "count", "inner", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                t = t.as_py()
                keys.append(k)
                texts.append(t)
                size += len(t or "")
                if size >= BATCH_BYTES:
                    if (out := table(keys, texts)) is not None:
                        yield out
                    keys, texts, size = [], [], 0
        if keys and (out := table(keys, texts)) is not None:
            yield out

    return (docs.select(_key(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, "anchor bigint, key bigint, place bigint, count bigint, "
                             "inner boolean, hashes binary"))


def _key(key: str):
    return F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63))


def repeated_windows(found: DataFrame) -> DataFrame:
    """``key, place, count``: runs of windows that also start earlier.

    One shuffle, by anchor. A whole block is decided by its checksum; single
    windows are compared only for the first copies of blocks whose anchor has
    several different blocks.
    """
    anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "whole").orderBy("key", "place")
    piece = Window.partitionBy("anchor", "whole_repeat", "window").orderBy("key", "place")
    sent = F.length("hashes") > 0
    judged = (found.withColumn("whole", F.xxhash64("hashes"))
              .withColumns({"least": F.min("whole").over(anchor), "most": F.max("whole").over(anchor),
                            "blocks": F.count("*").over(anchor)})
              .where((F.col("blocks") > 1) | ~sent | F.col("inner"))
              .withColumn("whole_repeat", ~sent | (F.rank().over(same) > 1))
              .where(F.col("whole_repeat") | (F.col("least") != F.col("most"))
                     | F.col("inner")))
    one = F.array(F.struct(F.lit(None).cast("binary").alias("window"),
                           F.lit(0).cast("long").alias("offset"), F.col("count").alias("n")))
    each = F.transform(F.sequence(F.lit(0).cast("long"), F.col("count") - 1), lambda i: F.struct(
        F.substring("hashes", (4 * i + 1).cast("int"), F.lit(4)).alias("window"),
        i.alias("offset"), F.lit(1).cast("long").alias("n")))
    return (judged.select("anchor", "key", "place", "whole_repeat",
                          F.inline(F.when(F.col("whole_repeat"), one).otherwise(each)))
            .withColumn("place", F.col("place") + F.col("offset"))
            .withColumn("earlier", F.rank().over(piece) > 1)
            .where("whole_repeat or earlier")
            .select("key", "place", F.col("n").alias("count")))


def drop_factors(text: str | None, places: np.ndarray, counts: np.ndarray) -> tuple[int, int, str]:
    """Number of words, number removed, and the words kept, joined by spaces."""
    words = (text or "").encode().split()
    base = text_place(text)
    own = (places >> PLACE_BITS << PLACE_BITS) == base
    edges = np.zeros(len(words) + 1, np.int64)
    first = places[own] - base
    np.add.at(edges, first, 1)
    np.add.at(edges, first + counts[own] + WINDOW - 1, -1)
    keep = np.cumsum(edges)[:-1] == 0
    return len(words), int((~keep).sum()), b" ".join(
        w for w, k in zip(words, keep.tolist(), strict=True) if k).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``; columns of
    these names are replaced.

    Earlier means a smaller id, or an earlier start in the same document. Null
    ids come first and count as one document, as do rows that share an id;
    exact repetitions of a row are not earlier than each other. Null texts have
    no words. Documents of fewer than 20 words keep everything.
    """
    found = (repeated_windows(blocks(docs, key, text)).groupBy(F.col("key").alias("_key"))
             .agg(F.collect_list("place").alias("_places"), F.collect_list("count").alias("_counts")))

    def drop(texts: pd.Series, places: pd.Series, counts: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        return pd.DataFrame(
            [drop_factors(t, none if p is None else np.asarray(p), none if c is None else np.asarray(c))
             for t, p, c in zip(texts, places, counts, strict=True)],
            columns=["n_words", "n_removed", "kept_text"])

    parsed = F.pandas_udf(drop, "n_words bigint, n_removed bigint, kept_text string")
    joined = docs.join(found, _key(key) == F.col("_key"), "left")
    return (joined.withColumn("_kept", parsed.asNondeterministic()(text, "_places", "_counts"))
            .withColumns({c: F.col("_kept")[c] for c in ("n_words", "n_removed", "kept_text")})
            .drop("_kept", "_key", "_places", "_counts"))
