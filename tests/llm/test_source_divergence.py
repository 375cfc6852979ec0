"""The source audit against a plain count over the same rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, value string"


def plain_audit(rows, least, top=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[g] for g in counts if g[0] == lang), Counter())

        def shares(group):
            total = sum(group[t] for t in kept) + 2 * len(kept)
            return [1 + 10 ** 9 * (group[t] + 2) // total for t in kept]

        p, q = shares(own), shares(whole)
        pairs = [(s, sum((a - b) ** 2 // (a + b) for a, b in zip(p, shares(counts[lang, s]))))
                 for of, s in counts if of == lang and s != source]
        terms = [(t, (a - b) ** 2 // (a + b)) for t, a, b in zip(kept, p, q) if own[t] and a > b]
        for part, items, last in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:last]
            out += [(lang, source, part, item, v, n) for n, (item, v) in enumerate(ranked, 1)]
    return sorted(out)


def some_documents(count, seed=5):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "ça", "ÉT", "日本") for b in ("ra", "to", "NI", "e", "")]
    rows = []
    for n in range(count):
        source = draw.choice(["a", "b", "c", None, "é", "only-" + str(n % 3)])
        text = draw.choice([" ", "-", "1"]).join(draw.choices(words, [1 + i for i in range(len(words))], k=n % 23))
        rows.append((n, None if n % 17 == 0 else text, draw.choice(["x", "x", "y", None]), source, "extra"))
    return rows + rows[:9] + [(1, "!!", "empty", "s", ""), (2, None, "empty", "t", "")]


@pytest.mark.parametrize("stretch_bits", [2, 14])
def test_audit_equals_a_plain_count(spark, stretch_bits):
    rows = some_documents(250)
    found = source_divergence.audit(spark.createDataFrame(rows, SCHEMA), least_documents=6,
                                    stretch_bits=stretch_bits)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 6)


def test_more_sources_than_a_block_holds(spark):
    rows = [(n, f"common w{n % 7} " + "ab" * (n % 3), "x", f"s{n}", "") for n in range(150)]
    found = source_divergence.audit(spark.createDataFrame(rows, SCHEMA), least_documents=3)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 3)


def test_empty_table(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_subtrees_are_one_node():
    counts = np.array([[5, 0, 0, 0, 0, 0, 0, 0], [5, 0, 0, 0, 0, 0, 0, 0], [0, 0, 0, 0, 5, 0, 0, 0]])
    trees = source_divergence.SharedTrees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert [pairs.shape[1] for pairs, _ in trees.levels] == [2, 2, 2]
    left, right, times = trees.meetings(0, 2)
    assert sorted(zip(trees.counts[left], trees.counts[right], times)) == [(0, 0, 6), (0, 5, 1), (5, 0, 1)]
