"""Phrases found through the index against a search word by word."""

import random
import re

import pytest

from tidepool.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            w = words(item)
            for window in {tuple(w[i:i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(name)
        out.append((key, len(own), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("step, block", [(4_000_000, 2_000_000), (150, 300)])
def test_matches_a_plain_search(spark, monkeypatch, step, block):
    monkeypatch.setattr(phrase_index, "STEP_CHARS", step)
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices("the of And, É 日本 x1 b's".split(), k=n))
    items = [(i, say(rng.randrange(1, 16))) for i in range(20)] + [(20, None), (21, " .,; ")]
    docs = [(i, say(rng.randrange(40)) + " " + (items[i % 22][1] or "") + "! " + say(5))
            for i in range(60)]
    docs += [(1, None), (None, ""), (7, items[0][1]), (7, items[0][1])]
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id int, text string, items string")
    bench = spark.createDataFrame([*items, (None, "the of")], "item_id int, text string")
    index = phrase_index.build_index(df, "doc_id", "text")
    rows = phrase_index.matches(phrase_index.search(index, bench, "item_id", "text"),
                                "doc_id").collect()
    got = sorted(((r.doc_id, r.n_words, [w for s in r.spans for w in range(s.first, s.last + 1)],
                   sorted(map(int, r.items))) for r in rows), key=repr)
    assert got == brute_force(docs, items)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_proximity_allows_an_inserted_word(spark):
    docs = spark.createDataFrame([(1, "x a b c d e EXTRA f g h i j y"), (2, "a b c d e"),
                                  (3, "a b c d e f g h i"), (4, "j y a b c d e f g h i")],
                                 "doc_id int, text string")
    bench = spark.createDataFrame([("p", "a b c d e f g h i j")], "item_id string, text string")
    index = phrase_index.build_index(docs.coalesce(1), "doc_id", "text")
    found = phrase_index.matches(phrase_index.search(index, bench, "item_id", "text"), "doc_id")
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {
        1: ([], ["p"]), 2: ([], []), 3: ([], []), 4: ([], [])}
    empty = phrase_index.search(phrase_index.build_index(docs.limit(0), "doc_id", "text"),
                                bench.limit(0), "item_id", "text")
    assert phrase_index.matches(empty, "doc_id").count() == 0


def test_matches_start_no_python_workers(spark):
    """Those of the search hold whole blocks, and all would run at the same time."""
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    index = phrase_index.build_index(docs, "doc_id", "text").localCheckpoint()
    plan = phrase_index.matches(index, "doc_id")._jdf.queryExecution().toString()
    assert "InPandas" not in plan and "InArrow" not in plan
