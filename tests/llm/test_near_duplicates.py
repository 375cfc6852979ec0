"""Groups of near-duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tidepool.llm import near_duplicates
from tidepool.llm.components import connected_components


def sets_of(text, width):
    words = [bytes(w) for w in (text or "").encode().lower().split()]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def components_of(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links += [(i, i + 1) for i in range(1000, 1100)] + [(5, 5), (None, 3), (2000, 2001), (2000, 2001)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert {r.node: r.component for r in rows} == components_of({n for x in real for n in x}, real)
    assert len(rows) == len({r.node for r in rows})
    empty = connected_components(spark.createDataFrame([], "a bigint, b bigint"))
    assert empty.count() == 0


@pytest.mark.parametrize("block", [1500, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    rng = random.Random(block)
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one Two"), (4, "ONE two"), (5, "two one"),
            (6, "É a b c d"), (7, "é a b c d")]
    for source in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(40, 200))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(words)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(30)}"
            docs.append((len(docs), " ".join(copy)))
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, size string")
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(df, width=4).collect()}
    sets = {k: sets_of(t, 4) for k, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components_of(sets, links)
    assert {k: r.component_id for k, r in got.items()} == expected
    assert all(r.n_shingles == len(sets[k]) and r.kept == (expected[k] == k) for k, r in got.items())


def test_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "x y z"), (3, "x y z"), (9, "X y z"), (None, None)],
                               "doc_id bigint, text string")
    rows = near_duplicates.find_near_duplicates(df).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (9, 3, False)]
    assert near_duplicates.find_near_duplicates(df.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    """The bits left of two sketches lie near what the similarity predicts."""
    rng = np.random.default_rng(0)
    for common in (600, 780, 900):
        pool = rng.integers(0, 2 ** 64, 2000, dtype=np.uint64)
        rest = (1000 - common) // 2
        a, b = pool[:common + rest], np.concatenate([pool[:common], pool[common + rest:1000]])
        left = [near_duplicates.odd_sketch(near_duplicates.samples(s)) for s in (a, b)]
        bits = int(np.bitwise_count(left[0] ^ left[1]).sum())
        assert abs(bits - near_duplicates.bits_left(common / 1000)) < 45
