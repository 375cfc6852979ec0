"""Merkle proofs against a plain tree over the same rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidepool.llm import merkle

SCHEMA = "doc_id bigint, lang string, leaf string, changed string, extra string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(digests):
    """All levels of a tree, from its leaves to the one node at the top."""
    levels = [digests]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([hashed(*last[i:i + 8]) for i in range(0, len(last), 8)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        run = place // 8 * 8
        yield from (d for i, d in enumerate(level[run:run + 8], run) if i != place)
        place //= 8


def plain_proofs(rows):
    """The expected row of each leaf, with the root rebuilt for each change."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels_above([r[2] for r in groups[n]]) for n in names}
    top = levels_above([trees[n][-1][0] for n in names])
    out = []
    for at, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            changed = [r[2] for r in groups[name]]
            changed[place] = row[3] or row[2]
            tops = list(top[0])
            tops[at] = levels_above(changed)[-1][0]
            proof = hashed(*siblings(trees[name], place), *siblings(top, at))
            out.append((row[0], row[2], trees[name][-1][0], top[-1][0], proof, levels_above(tops)[-1][0]))
    return out


def some_rows(count, groups, seed):
    draw = random.Random(seed)
    return [(None if i == 3 else draw.randrange(count), draw.choice(groups), hashed(str(i)),
             hashed("new", str(i)) if i % 3 == 0 else None, "x") for i in range(count)]


@pytest.mark.parametrize("count,groups,levels", [
    (300, ["a", "b", None, "é"], 1),          # several rounds of blocks in each group
    (200, [f"g{i}" for i in range(20)], 1),   # more groups than a parent has children
    (90, ["only"], 4),                        # one group: its top is the root
    (5, ["a", "b", "c", "d", "e", "f"], 4),   # groups of one leaf
    (1, ["a"], 4),
])
def test_proofs_equal_a_plain_tree(spark, count, groups, levels):
    rows = some_rows(count, groups, count)
    found = merkle.prove(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", levels)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_proofs(rows), key=str)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(7, "a", hashed("same"), None, "x")] * 11
    found = merkle.prove(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang").collect()
    assert sorted(map(tuple, found)) == sorted(plain_proofs(rows))
    assert merkle.prove(spark.createDataFrame([], SCHEMA), "doc_id", "lang").collect() == []


def test_row_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "é"), ("", "-")], "x string, y string")
    digests = [r[0] for r in rows.select(merkle.row_digest([F.col("x"), F.col("y")])).collect()]
    assert digests == [hashed("2:ab", "1:c"), hashed("1:a", "2:bc"), hashed("-", "2:é"), hashed("0:", "1:-")]


def test_only_ascii_letters_are_lowered(spark):
    row = spark.createDataFrame([("ÉCOLE Z ẞ",)], "t string").select(merkle.ascii_lower(F.col("t"))).first()
    assert row[0] == "École z ẞ"
