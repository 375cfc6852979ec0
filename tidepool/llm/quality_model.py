"""A quality classifier: gradient-boosted trees over document statistics.

Each text is reduced to a few dozen statistics. Trees are grown on histograms
of these (each statistic in at most 64 bins) from a bounded sample of labelled
documents, and stored as flat arrays. Scoring walks all trees for a batch of
documents at once, one array step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Training reads at most this many labelled documents, chosen by a hash of
# their ids.
MAX_TRAINING_ROWS = 20_000
BINS, DEPTH, TREES, RATE, MIN_LEAF, RIDGE = 64, 4, 80, 0.15, 5, 1.0

ASCII_GROUPS = {
    "space": b" ", "line end": b"\n", "digit": b"0123456789",
    "capital": bytes(range(65, 91)), "small": bytes(range(97, 123)),
    "symbol": b"#*$%&|<>", "exclamation": b"!", "stop": b".?", "comma": b",;:",
    "other mark": b"\"'()-/@[\\]^_`{}~+=",
}
GROUP_OF = np.full(256, len(ASCII_GROUPS), np.int64)
for _i, _chars in enumerate(ASCII_GROUPS.values()):
    GROUP_OF[list(_chars)] = _i


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode(), np.uint8)
    by_group = np.bincount(GROUP_OF, np.bincount(raw, minlength=256),
                           minlength=len(ASCII_GROUPS) + 1)
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, m, size = max(1, len(words)), max(1, len(lines)), max(1, len(raw))
    pairs = set(zip(words, words[1:], strict=False))
    return [*(by_group / size), np.log1p(len(words)), np.log1p(len(lines)),
            len(text) / n, len(set(words)) / n, len(pairs) / n, len(set(lines)) / m,
            max(map(len, words), default=0), max(map(len, lines), default=0) / size,
            sum(map(str.isupper, words)) / n, sum(map(str.isalpha, words)) / n]


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth. Node ``i`` has the children ``2i + 1`` (not
    above the threshold) and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of statistics."""
        count, inner = self.feature.shape
        rows, trees = np.arange(len(x))[:, None], np.arange(count)[None, :]
        node = np.zeros((len(x), count), np.int64)
        for _ in range(int(np.log2(inner + 1)) if count else 0):
            above = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + above
        total = self.base + self.value[trees, node - inner].sum(axis=1) if count else (
            np.full(len(x), self.base))
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels ``y`` (0 or 1).

    Without rows every score is 0.5; with one label only, or too few rows to
    split, scores are the smoothed share of the label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner, width = float(np.log(share / (1 - share))), 2 ** DEPTH - 1, x.shape[1]
    feature = np.zeros((TREES, inner), np.int64)
    threshold = np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(feature[:0], threshold[:0], value[:0], base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
             for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    total = np.full(len(y), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                cell = (node - first) * BINS + binned[:, f]
                sums = [np.bincount(cell, w, minlength=count * BINS).reshape(count, BINS)
                        for w in (slope, curve, np.ones(len(y)))]
                left = [s.cumsum(1)[:, :len(cuts)] for s in sums]
                right = [s.sum(1, keepdims=True) - part for s, part in zip(sums, left, strict=True)]
                gain = (left[0] ** 2 / (left[1] + RIDGE) + right[0] ** 2 / (right[1] + RIDGE)
                        - sums[0].sum(1, keepdims=True) ** 2
                        / (sums[1].sum(1, keepdims=True) + RIDGE))
                gain[(left[2] < MIN_LEAF) | (right[2] < MIN_LEAF)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(count), at] > best
                best = np.where(better, gain[np.arange(count), at], best)
                feature[t, first:first + count][better] = f
                threshold[t, first:first + count][better] = cuts[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = RATE * (np.bincount(leaf, slope, minlength=inner + 1)
                           / (np.bincount(leaf, curve, minlength=inner + 1) + RIDGE))
        total += value[t, leaf]
    return Trees(feature, threshold, value, base)


def in_holdout(key: Column) -> Column:
    """A fifth of all documents, by a checksum of the id: never trained on."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees from at most ``max_rows`` labelled documents outside the holdout.

    Labels other than 0 and 1 and labels without a document are passed over; a
    document labelled both ways counts as 0. Only the sample's statistics
    reach the session's driver.
    """
    sample = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()
                           & ~in_holdout(F.col(key)))
              .groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    known = (docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
             .join(F.broadcast(sample), F.col("_doc") == F.col("_key"))
             .select(measure(F.col("_text")).alias("x"), "_label")
             .orderBy(F.xxhash64("x"), "x", "_label").limit(max_rows).toPandas())
    x = (np.stack(known["x"].to_list()) if len(known)
         else np.zeros((0, len(statistics("")))))
    return grow(x.astype(float), known["_label"].to_numpy(float))


def measure(text: Column) -> Column:
    # Texts are read one by one, so a task never copies a whole batch of them.
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def score(spark: SparkSession, text: Column, trees: Trees) -> Column:
    """Each text's probability of being good, from 0 to 1. Null and empty
    texts get the score of an empty text."""
    model = spark.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([statistics(t.as_py()) for t in texts], float).reshape(len(texts), -1)
            yield pa.array(model.value.score(x))

    return F.arrow_udf(run, "double").asNondeterministic()(text)
