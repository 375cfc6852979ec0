"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. MinHash samples of the set are used
twice. Grouped into bands they bring possible duplicates together: sets that
share a band belong to one cluster of candidates. Folded into an odd sketch, a
bitmap in which every sample flips one bit, they tell how similar two sets are:
samples in common cancel out when two sketches are combined by exclusive or, so
the number of bits left gives the number of samples that differ. That estimate
is sharpest for similar sets, where few bits are left. Pairs that pass it are
confirmed on the full sets.

Equal sets are one node of the graph of links, so copies cost nothing. A large
cluster is cut into blocks of bounded size, and every pair of blocks is compared
in a task of its own, which returns a spanning forest of the links it finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.hashing import Hashes, mix
from tidepool.llm.staging import join_staged, stage

SHINGLE = 5
# Links need this many hundredths of the union in common.
PERCENT = 80
# 40 bands of 6 samples: a pair at the similarity 0.8 is missed by all of them
# once in 190,000 times.
BANDS, ROWS = 40, 6
SKETCH_BITS = 1024
# Sketches pass down to this similarity, five standard errors below 0.8.
SKETCH_LEAST = 0.66
# Documents and bytes of text in one block of a cluster.
BLOCK_DOCS, BLOCK_BYTES = 1500, 3_000_000

_RANDOM = np.random.default_rng(11)
SAMPLE_FACTORS = _RANDOM.integers(0, 2 ** 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
SAMPLE_SHIFTS = _RANDOM.integers(0, 2 ** 32, (BANDS * ROWS, 1), dtype=np.uint32)
BAND_FACTORS = _RANDOM.integers(0, 2 ** 64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
BAND_NAMES = _RANDOM.integers(0, 2 ** 64, BANDS, dtype=np.uint64)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles. A text of fewer words is one
    shingle; a text without words has none. Capitals A to Z count as small."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    first = np.arange(max(1, len(words) - width + 1))
    return np.unique(Hashes(b" ".join(words)).of(first, np.minimum(first + width, len(words)) - 1))


def set_digest(own: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(mix(mix(own + np.uint64(len(own))).sum(keepdims=True)).view(np.int64)[0])


def samples(own: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set that is not empty."""
    short = (own >> np.uint64(32)).astype(np.uint32)
    return np.min([(part * SAMPLE_FACTORS + SAMPLE_SHIFTS).min(axis=1)
                   for part in np.array_split(short, -(-len(short) // 8192))], axis=0)


def band_keys(drawn: np.ndarray) -> np.ndarray:
    return mix((drawn.reshape(BANDS, ROWS).astype(np.uint64) * BAND_FACTORS).sum(axis=1)
               + BAND_NAMES).view(np.int64)


def odd_sketch(drawn: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, as 64-bit words."""
    names = np.arange(len(drawn), dtype=np.uint64) << np.uint64(32)
    flips = np.bincount((mix(names | drawn) % np.uint64(SKETCH_BITS)).astype(np.int64),
                        minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def bits_left(similarity: float) -> float:
    """Expected bits left of two sketches of sets with this similarity."""
    differing = 2 * BANDS * ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among some sets.

    Each set is compared with all later ones that it is not yet connected to,
    unless their sketches or sizes rule a link out.
    """
    size = np.array([len(s) for s in sets])
    sketches = np.stack([odd_sketch(samples(s)) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.cumsum(size) - size
    marked = np.zeros(element.max() + 1, bool)
    group, found, most = np.arange(len(sets)), [], bits_left(SKETCH_LEAST)
    for i in range(len(sets) - 1):
        later = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        low, high = np.minimum(size[later], size[i]), np.maximum(size[later], size[i])
        later = later[100 * low >= percent * high]
        left = np.bitwise_count(sketches[later] ^ sketches[i]).sum(axis=1)
        later = later[left <= most]
        if not len(later):
            continue
        own = element[begin[i]:begin[i] + size[i]]
        marked[own] = True
        for part in np.array_split(later, -(-int(size[later].sum()) // 4_000_000)):
            ends = np.cumsum(size[part])
            at = np.arange(ends[-1]) + np.repeat(begin[part] - ends + size[part], size[part])
            common = np.add.reduceat(marked[element[at]], ends - size[part], dtype=np.int64)
            linked = part[100 * common >= percent * (size[part] + size[i] - common)]
            for j in linked:
                if group[j] != group[i]:
                    found.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[own] = False
    return found


def describe(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``key, n_shingles, digest, size, bands`` for each row; rows without words
    have no digest and no bands."""
    kind = pa.struct([("n_shingles", pa.int64()), ("digest", pa.int64()), ("size", pa.int64()),
                      ("bands", pa.list_(pa.int64()))])

    # Texts are read one by one, so a task never copies a whole batch of them.
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            t = t.as_py()
            own = shingles(t, width)
            rows.append((len(own), set_digest(own), len(t), band_keys(samples(own)))
                        if len(own) else (0, None, 0, None))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    described = F.arrow_udf(run, "n_shingles bigint, digest bigint, size bigint, bands array<bigint>")
    return (docs.select(F.col(key).alias("key"), described.asNondeterministic()(text).alias("d"))
            .select("key", "d.*"))


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``digest, cluster``: sets that are joined by shared bands."""
    banded = nodes.select("digest", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
              .where("least != most").select("band", "least"))
    links = banded.join(shared, "band").where("digest != least").select("digest", "least")
    return connected_components(links).toDF("digest", "cluster")


def confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: links among the members of each cluster, enough to connect all
    that are connected. ``members`` has ``digest, cluster, size, text``."""
    blocks = members.groupBy(F.col("cluster").alias("of")).agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_BYTES)).alias("blocks"))
    number = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    task = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: F.struct(
        F.least(number, j).alias("low"), F.greatest(number, j).alias("high"))))
    placed = (members.join(blocks, F.col("cluster") == F.col("of"))
              .select("cluster", task.alias("task"), "digest", "text")
              .select("cluster", "task.low", "task.high", "digest", "text"))

    def compare(rows: list[tuple[int, str]]) -> pd.DataFrame | None:
        sets = {}
        for digest, text in rows:
            own = shingles(text, width)
            if len(own) and set_digest(own) == digest:  # else another row with this id
                sets[digest] = own
        names = list(sets)
        found = links_within(list(sets.values()), percent) if len(sets) > 1 else []
        return pd.DataFrame([(names[i], names[j]) for i, j in found], columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, rows = None, []
        for batch in batches:
            for cluster, low, high, digest, text in batch.itertuples(index=False):
                if (cluster, low, high) != current:
                    yield compare(rows)
                    current, rows = (cluster, low, high), []
                rows.append((digest, text))
        yield compare(rows)

    order = ["cluster", "low", "high"]
    return (placed.repartition(*order).sortWithinPartitions(*order)
            .mapInPandas(run, "a bigint, b bigint"))


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id, kept``: one row per row of ``docs``.

    ``component_id`` is the least key among all documents that are connected by
    links of at least ``percent`` hundredths; only the row with that key is
    kept. Texts without words are linked with nothing. Every row is judged by
    its own text. Rows without a key are kept if nothing with a key is linked
    to them.
    """
    rows = stage(describe(docs, key, text, width))
    nodes = (rows.where("digest is not null").groupBy("digest")
             .agg(F.min("key").alias("first")))
    distinct = (rows.join(nodes.withColumnRenamed("digest", "node"),
                          F.col("digest").eqNullSafe(F.col("node")) & (F.col("key") == F.col("first")))
                .dropDuplicates(["digest"]).select("digest", "key", "size", "bands"))
    clusters = candidate_clusters(distinct)
    wanted = stage(distinct.select(F.col("digest").alias("node"), "key", "size")
                   .join(clusters, F.col("node") == F.col("digest"))
                   .select("digest", "cluster", "size", F.col("key").alias("_key")))
    members = (join_staged(docs.select(F.col(key).alias("_doc"), F.col(text).alias("text")), wanted,
                           F.col("_doc") == F.col("_key"), "inner")
               .select("digest", "cluster", "size", "text"))
    groups = connected_components(confirmed_links(members, width, percent)).toDF("node", "group")
    joined = nodes.join(groups, F.col("digest") == F.col("node"), "left").select(
        F.col("digest").alias("set"), "first", F.coalesce("group", "digest").alias("group"))
    least = joined.groupBy(F.col("group").alias("of")).agg(F.min("first").alias("component"))
    components = joined.join(least, F.col("group") == F.col("of")).select("set", "component")
    component = F.coalesce("component", "key")
    return (rows.join(components, F.col("digest") == F.col("set"), "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.col("key").eqNullSafe(component).alias("kept")))
