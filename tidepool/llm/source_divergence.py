"""How far the sources of a corpus differ in their words.

The terms that a language keeps are numbered, the commonest first. Each source's
counts form a segment tree over these numbers: a leaf is a count, an inner node a
pair of subtrees. Equal subtrees are one node, wherever and in whichever source
they occur, so a rare word's stretch of zeros is stored once.

To price two sources, both trees are walked down together. A pair of nodes that
comes up again is not walked again: what its first walk found counts as often as
the pair occurs. Sums are taken in integers and are exact.

Spark deals out stretches of term numbers; a task holds one stretch of one
language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import join_staged, number_in_order, stage

# Runs of letters, with everything outside ASCII counted as a letter.
TERMS = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000
# Documents of a language that must hold a term.
LEAST_DOCUMENTS = 10
# Terms that a task counts before it hands them on.
HELD_TERMS = 200_000
# Term numbers in one stretch, as a power of two, and sources in one block. A task
# compares two blocks of sources on one stretch.
STRETCH_BITS = 14
BLOCK_SOURCES = 64

COUNTS = "lang string, source string, term binary, n long, docs long"


def count_terms(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``lang, source, term, n, docs``: how often each term occurs in each source
    of each language, and in how many documents. A to Z count as lower case. Null
    texts, languages and sources count as empty; a source without terms has one
    row with an empty term and no count."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], list[Counter]] = defaultdict(lambda: [Counter({b"": 0}), Counter()])

        def flush() -> Iterator[pa.RecordBatch]:
            for (in_lang, in_source), (n, documents) in counts.items():
                size = len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([in_lang] * size), pa.array([in_source] * size), pa.array(list(n), pa.binary()),
                     pa.array(list(n.values()), pa.int64()),
                     pa.array([documents[t] for t in n], pa.int64())], schema=schema)
            counts.clear()

        for batch in batches:
            for in_lang, in_source, value in zip(*batch.columns, strict=True):
                terms = Counter(TERMS.findall(value.as_py().encode().lower()))  # lowers A to Z only
                n, documents = counts[in_lang.as_py(), in_source.as_py()]
                n.update(terms)
                documents.update(terms.keys())
                if len(n) > HELD_TERMS or sum(len(c[0]) for c in counts.values()) > 4 * HELD_TERMS:
                    yield from flush()
        yield from flush()

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
             for c, a in ((lang, "lang"), (source, "source"), (text, "text"))]
    return (docs.select(*named).mapInArrow(run, COUNTS)
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


# Segment trees ---------------------------------------------------------------

UNUSED = -1  # the count of a number beyond the last term


class SharedTrees:
    """Segment trees in which equal subtrees are one node.

    There is one tree per row of ``counts``; the columns are term numbers, as many
    as some power of two. ``counts`` keeps the distinct counts, which are the
    leaves, and each of ``levels`` the distinct pairs of nodes of the level below.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes, below, self.levels = nodes.reshape(counts.shape), len(self.counts), []
        while nodes.shape[1] > 1:
            pairs, nodes = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append((np.stack([pairs // below, pairs % below]), below))
            below = len(pairs)
        self.roots = nodes[:, 0]

    def meetings(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of leaves at which two trees have the same number,
        and at how many. On each level, equal pairs of nodes go on as one."""
        left, right, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for children, below in reversed(self.levels):
            both, at = np.unique(children[:, left].ravel() * below + children[:, right].ravel(),
                                 return_inverse=True)
            times = np.bincount(at, np.tile(times, 2)).astype(np.int64)
            left, right = both // below, both % below
        return left, right, times


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The smoothed share of each count in ``total``, in units of 1 / SCALE."""
    return np.array([1 if c == UNUSED else 1 + SCALE * (int(c) + 2) // (total + 2 * kept)
                     for c in counts], np.int64)


def compare(counts: np.ndarray, totals: list[int], kept: int,
            pairs: Iterator[tuple[int, int]]) -> list[int]:
    """The divergence of each pair of rows of ``counts``."""
    trees = SharedTrees(counts)
    share = [shares(trees.counts, total, kept) for total in totals]
    values = []
    for a, b in pairs:
        left, right, times = trees.meetings(a, b)
        p, q = share[a][left], share[b][right]
        values.append(int(((p - q) ** 2 // (p + q) * times).sum()))
    return values


# The audit ---------------------------------------------------------------------

def share(n: Column, total: Column, kept: Column) -> Column:
    """:func:`shares` as a Spark expression, exact for any count."""
    above = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + 2 * kept).cast("decimal(20,0)")
    return ((above - above % below) / below).cast("long") + 1


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks that its source's block is in."""
    own = (F.col("number") / BLOCK_SOURCES).cast("int")
    last = ((F.col("sources") - 1) / BLOCK_SOURCES).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(
        F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return rows.withColumn("_blocks", F.explode(pairs))


def source_pairs(counts: DataFrame, groups: DataFrame, stretch_bits: int = STRETCH_BITS) -> DataFrame:
    """``lang, a, b, value`` for every two sources of a language, by number.

    ``counts`` has ``lang, number, sources, place, n``; ``groups`` has ``lang,
    number, sources, total, kept`` for every source, also without terms.
    """
    last = F.greatest(F.lit(0).cast("long"), F.shiftright(F.col("kept") - 1, stretch_bits))
    everywhere = groups.withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    dealt = counts.withColumn("_stretch", F.shiftright("place", stretch_bits))

    def run(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("number")
        numbers, kept = sources.column("number").to_numpy(), sources.column("kept")[0].as_py()
        first = key[1].as_py() << stretch_bits
        used = min(kept - first, 1 << stretch_bits)
        table = np.full((len(numbers), 1 << max(0, used - 1).bit_length()), UNUSED, np.int64)
        table[:, :used] = 0
        table[np.searchsorted(numbers, terms.column("number").to_numpy()),
              terms.column("place").to_numpy() - first] = terms.column("n").to_numpy()
        block, (block_a, block_b) = numbers // BLOCK_SOURCES, (key[2].as_py()[c] for c in "ab")
        pairs = [(i, j) for i in np.flatnonzero(block == block_a) for j in np.flatnonzero(block == block_b)
                 if numbers[i] < numbers[j]]
        values = compare(table, sources.column("total").to_pylist(), kept, pairs)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(pairs), pa.string()),
                         "a": pa.array([numbers[i] for i, _ in pairs], pa.int32()),
                         "b": pa.array([numbers[j] for _, j in pairs], pa.int32()),
                         "value": pa.array(values, pa.int64())})

    keys = ["lang", "_stretch", "_blocks"]
    return (_block_pairs(dealt).groupBy(*keys).cogroup(_block_pairs(everywhere).groupBy(*keys))
            .applyInArrow(run, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          least_documents: int = LEAST_DOCUMENTS, top_terms: int = 10,
          stretch_bits: int = STRETCH_BITS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` has every other source of the language with the divergence of
    the two, part ``term`` the ``top_terms`` terms that the source uses more than
    its language does. A language keeps the terms in at least ``least_documents``
    of its documents. With p and q the smoothed shares of a term on either side,
    in billionths, its divergence is (p - q)^2 / (p + q), rounded down. Ranks
    start at 1 with the greatest value; of equal values the lesser item is first.

    Null texts, languages and sources count as empty text, repeated rows count
    each, other columns are ignored, and an empty table has no groups.
    """
    counts = stage(count_terms(docs, text, lang, source))
    kept = (counts.where(F.col("term") != F.lit(b"")).groupBy("lang", "term")
            .agg((-F.sum("n")).alias("_less"), F.sum("docs").alias("_docs"))
            .where(F.col("_docs") >= least_documents).drop("_docs"))
    numbered = stage(number_in_order(kept, "lang", ["_less", "term"])
                     .select(F.col("lang").alias("_lang"), F.col("term").alias("_term"), "place",
                             F.col("total").alias("kept"), (-F.col("_less")).alias("lang_n")))
    found = stage(join_staged(counts, numbered,
                              (F.col("lang") == F.col("_lang")) & (F.col("term") == F.col("_term")), "inner")
                  .select("lang", "source", "term", "n", "place", "lang_n"))

    langs = numbered.groupBy(F.col("_lang").alias("lang")).agg(
        F.max("kept").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = Window.partitionBy("lang")
    groups = stage(counts.select("lang", "source").distinct()
                   .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c)
                                               for c in ("total", "kept", "lang_total")],
                           (F.row_number().over(in_lang.orderBy("source")) - 1).alias("number"),
                           F.count("*").over(in_lang).cast("int").alias("sources")))

    named = groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "total", "kept",
                          "lang_total", "number", "sources")
    terms = join_staged(found, named, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source")),
                        "inner")
    pairs = source_pairs(terms.select("lang", "number", "sources", "place", "n"),
                         groups.select(*[F.col(c).alias(c) for c in ("lang", "number", "sources", "total", "kept")]),
                         stretch_bits)
    both_ways = pairs.select("lang", "value", F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_p"))
    names = lambda column: groups.select("lang", F.col("source").alias(column),
                                         F.col("number").alias(f"_{column}"))
    between = (both_ways.select("lang", "value", F.col("_p.a").alias("_source"), F.col("_p.b").alias("_item"))
               .join(names("source"), ["lang", "_source"]).join(names("item"), ["lang", "_item"])
               .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    p, q = share(F.col("n"), F.col("total"), F.col("kept")), share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    above = (terms.where("n > 0").select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                     F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best))
    return ranked(between).unionByName(ranked(above).where(F.col("rank") <= top_terms))
