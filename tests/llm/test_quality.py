"""Quality rules and the quality classifier against plain Python versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import quality_model, quality_rules

SCHEMA = "doc_id bigint, lang string, text string, n_words string"
TEXTS = [None, "", " \n\t ", "a", "one two\none two\n\none two", "x\x0by\x0cz q é# <b> 😀$",
         "a b c d e f g h " * 4, " ".join(f"w{i % 37}" for i in range(3000)), "a b c d e f g h",
         "a b c d e f g h i a b c d e f g h", "Line A\nline A\nLine A\r\nLine A"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice("abc") for _ in range(rng.randrange(60)))
                     for _ in range(60)]
    df = spark.createDataFrame([(i, "en", t, "clash") for i, t in enumerate(texts)], SCHEMA)
    for row in quality_rules.add_statistics(df).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected(row.text), repr(row.text)[:80]


@pytest.mark.parametrize("n, k, rate", [(1, 0, .01), (300, 0, .0125), (2600, 16, .0125),
                                        (40000, 430, .0125), (50, 20, .01), (10 ** 6, 12000, .0125)])
def test_binomial_tail_is_exact(spark, n, k, rate):
    got = spark.range(1).select(
        quality_rules.binomial_tail(F.lit(n), F.lit(k), rate)).first()[0]
    if k >= n * rate:
        assert got == 1
        return
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(k + 1)]
    assert got == pytest.approx(sum(map(math.exp, logs)), rel=1e-6)


def test_cutoffs_are_certified_by_stratum(spark):
    """Enough good documents certify a cutoff; a small stratum gets none."""
    rows = [("big", 1, 0, 100)] * 3000 + [("big", 0, 40, 100)] * 50
    rows += [("small", 1, 0, 100)] * 20 + [("small", 0, 40, 100)] * 20
    rows += [(None, 1, 0, 100)] * 900 + [(None, 0, 40, 100)] * 9 + [("big", None, 90, 100)]
    zeros = {c: F.lit(0) for c in ("n_capitals", "n_dup_lines", "n_repeat_words")}
    df = (spark.createDataFrame(rows, "lang string, quality int, n_symbols int, word_chars int")
          .withColumns(zeros | {"n_lines": F.lit(1), "n_words": F.lit(100)}))
    cutoffs = quality_rules.choose_cutoffs(df, "lang", "quality")
    found = {(r.stratum, r.rule): r.cutoff for r in cutoffs.collect()}
    assert set(found) == {("big", "symbols"), (None, "symbols")}
    judged = quality_rules.apply_cutoffs(df, cutoffs, "lang")
    verdicts = {(r.lang, r.quality): r.within_cutoffs for r in judged.distinct().collect()}
    assert verdicts == {("big", 1): True, ("big", 0): False, ("small", 1): True,
                        ("small", 0): True, (None, 1): True, (None, 0): False,
                        ("big", None): False}
    assert judged.count() == len(rows)
    assert quality_rules.choose_cutoffs(df.limit(0), "lang", "quality").count() == 0


def made_up(rng, good):
    """A text made up for the test: plain words, or words with symbols."""
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "$$")
                    for _ in range(rng.randrange(5, 60)))


def test_classifier_learns_and_covers_every_row(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (900, ""), (900, "")],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)]
                                   + [(None, 1), (7, None), (5000, 0)],
                                   "doc_id bigint, quality int")
    trees = quality_model.train(docs, labels)
    out = docs.select("doc_id", quality_model.in_holdout(F.col("doc_id")).alias("held"),
                      quality_model.score(spark, F.col("text"), trees).alias("score")).collect()
    assert len(out) == 603 and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held and r.doc_id is not None and r.doc_id < 600]
    assert len(held) > 80
    assert sum((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)
    none = quality_model.train(docs.limit(0), labels)
    assert none.score(np.zeros((2, 21))).tolist() == [0.5, 0.5]
