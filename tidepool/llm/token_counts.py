"""Token counts of a record's fields and sections, from one encoding each.

The fields of a record are joined into one text and encoded once, as a model
would see them. Every token covers a span of that text, every section (a line
of a field) another; sorted search joins the two. A token that crosses a
boundary goes to one section by the chosen rule, so the counts of a record add
up to the length of its encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import encode_text, load_encoding, read_ranks

# Who gets a token that crosses a boundary.
RULES = ("first", "last", "most")
SPANS = "array<struct<field:string,section:int,n_chars:bigint,n_tokens:bigint>>"


def section_bounds(fields: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the fields joined by line ends: where each section starts, and its
    field and number. A section is a line with its line end."""
    starts, owner, number, at = [], [], [], 0
    for i, field in enumerate(fields):
        ends = np.flatnonzero(np.frombuffer(field, np.uint8) == 10) + 1
        starts.append(np.concatenate([[0], ends]) + at)
        owner.append(np.full(len(ends) + 1, i))
        number.append(np.arange(len(ends) + 1))
        at += len(field) + 1
    return np.concatenate(starts), np.concatenate(owner), np.concatenate(number)


def attribute(token_ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token. ``first`` and ``last`` take the section of
    the token's first or last byte, ``most`` the one that holds most of its
    bytes (of equals the earlier)."""
    token_starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(starts, token_starts, "right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(starts, token_ends - 1, "right") - 1
    if rule == "last":
        return last
    chosen = first.copy()
    for t in np.flatnonzero(first != last):
        edges = np.concatenate([[token_starts[t]], starts[first[t] + 1:last[t] + 1],
                                [token_ends[t]]])
        chosen[t] = first[t] + int(np.argmax(np.diff(edges)))
    return chosen


def count_tokens(spark: SparkSession, df: DataFrame, key: str, fields: list[str],
                 rank_file: str, rule: str = "first") -> DataFrame:
    """``key, field, section, n_chars, n_tokens``: one row per section.

    Sections are numbered from 0 within their field. A null field counts as
    empty; an empty field has one empty section. Repeated rows are counted
    each, and other columns of ``df`` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks.value)
        widths = np.zeros(encoding.n_vocab, np.int64)
        for token, rank in encoding._mergeable_ranks.items():
            widths[rank] = len(token)
        for frame in batches:
            rows = []
            for texts in zip(*(frame[c] for c in frame.columns), strict=True):
                texts = ["" if t is None else t for t in texts]
                ids = encode_text(encoding, "\n".join(texts))
                raw = [t.encode() for t in texts]
                starts, owner, number = section_bounds(raw)
                tokens = np.bincount(attribute(np.cumsum(widths[ids]), starts, rule),
                                     minlength=len(starts))
                joined = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
                chars = np.add.reduceat((joined & 0xC0) != 0x80, starts, dtype=np.int64)
                chars[-1] -= 1
                rows.append([{"field": fields[o], "section": int(s), "n_chars": int(c),
                              "n_tokens": int(n)}
                             for o, s, c, n in zip(owner, number, chars, tokens, strict=True)])
            yield pd.Series(rows, dtype=object)

    spans = F.pandas_udf(run, SPANS).asNondeterministic()
    return (df.select(F.col(key).alias("_key"), spans(F.struct(*fields)).alias("_spans"))
            .select("_key", F.inline("_spans"))
            .withColumnRenamed("_key", key))
