"""Repeated lines against a comparison of all lines."""

import random
import re

from pyspark.sql import functions as F

from tidepool.llm import fuzzy_lines


def words(line):
    return tuple(w for w in re.split(r"[\W_]+", line.lower()) if w)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_groups_of_alike_lines_keep_their_first(spark):
    """Exact copies always go. What goes is like some line that comes earlier
    or is connected to one; most lines with one edit are found."""
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    bases = [say(60) for _ in range(30)]
    docs, edited, exact = [], set(), set()
    for i in range(120):
        lines = [" ".join(say(12)), "", "---"]
        if i >= 60:
            line = list(rng.choice(bases))
            if i % 2:
                line[rng.randrange(60)] = "EDIT"
            (edited if i % 2 else exact).add(i)
            lines.append(", ".join(line).upper() if i % 4 else " ".join(line))
        elif i < 30:
            lines.append(" ".join(bases[i]))
        docs.append((i, "\n".join(lines)))
    df = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, n_lines string")
    out = {r.doc_id: r for r in fuzzy_lines.drop_repeated_lines(df).collect()}
    assert all(out[i].text == t and out[i].n_dropped == 0 for i, t in docs[:60])
    assert all(out[i].text == "\n".join(docs[i][1].split("\n")[:3]) for i in exact)
    found = [i for i in edited if out[i].n_dropped]
    assert len(found) >= 0.5 * len(edited)
    for i in found:
        gone = words(docs[i][1].split("\n")[3])
        assert min(edits(gone, tuple(b)) for b in bases) <= 0.2 * 60


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "same line"), (1, None), (2, ""), (3, "Same LINE!\nother"),
                                (3, "Same LINE!\nother"), (4, "other\nother\n\n")],
                               "doc_id bigint, text string")
    rows = fuzzy_lines.drop_repeated_lines(df).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in rows if r.text is not None) == [
        (0, "same line", 0), (2, "", 0), (3, "other", 1), (3, "other", 1), (4, "\n", 2)]
    assert len(rows) == 6
    assert fuzzy_lines.drop_repeated_lines(df.where(F.lit(False))).count() == 0


def dropped(spark, lines):
    """Numbers of the lines that go when each is a document."""
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    return {r.doc_id for r in fuzzy_lines.drop_repeated_lines(df).where("n_dropped > 0").collect()}


def test_every_pair_of_a_full_bucket_is_compared(spark):
    """300 unlike lines begin with the same words; the last 40 repeat others of them
    with one edit."""
    rng = random.Random(5)
    lines = [["one", "common", "start", *(f"w{rng.randrange(10**6)}" for _ in range(7))] for _ in range(300)]
    lines += [[*line[:9], "EDIT"] for line in lines[100:140]]
    assert dropped(spark, [" ".join(line) for line in lines]) == set(range(300, 340))


def test_lines_within_a_fifth_of_edits_are_found(spark):
    """Substitutions, insertions and deletions: with one edit all lines are found, with
    the most that count as alike at least nine in ten of every length."""
    rng = random.Random(6)
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    lines, copies, kinds = [], [], []
    for n in (4, 5, 9, 10, 20, 60):
        for most in {1, max(1, n // 5)}:
            for i in range(60):
                line = say(n)
                copy = list(line)
                for _ in range(most):
                    at = rng.randrange(len(copy))
                    copy[at:at + (i % 3 != 1)] = say(1) if i % 3 != 2 or n % 5 else []
                if edits(line, copy) <= 0.2 * max(len(line), len(copy)):
                    lines.append(line)
                    copies.append(copy)
                    kinds.append((n, most))
    found = dropped(spark, [" ".join(line) for line in lines + copies])
    assert min(found) >= len(lines)
    for kind in set(kinds):
        of_kind = [i + len(lines) in found for i, k in enumerate(kinds) if k == kind]
        assert len(of_kind) >= 20
        assert sum(of_kind) >= (1 if kind[1] == 1 else 0.9) * len(of_kind), kind


def test_long_lines_of_unequal_length_are_found(spark):
    rng = random.Random(7)
    line = [f"w{rng.randrange(10**6)}" for _ in range(805)]
    assert dropped(spark, [" ".join(line), " ".join(line[:400] + line[410:])]) == {1}


def test_keys_of_a_line_do_not_depend_on_other_texts(spark):
    """However often its words occur elsewhere, a line meets others by the same keys."""
    line = "alpha beta gamma delta epsilon zeta"
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    keys = lambda texts: fuzzy_lines.describe_lines(frame(texts), "doc_id", "text").where("doc = 0").first().sketch
    assert keys([line]) == keys([line, *(f"alpha beta gamma number{i}" for i in range(4000))])


def test_a_quoted_passage_seldom_brings_unlike_lines_together(spark):
    """200 lines quote the same ten words among thirty of their own: of their 19,900
    pairs few share a bucket."""
    rng = random.Random(8)
    say = lambda n: [f"word{rng.randrange(10**6)}" for _ in range(n)]
    quoted = say(10)
    lines = [" ".join([*say(15), *quoted, *say(15)]) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    shared = fuzzy_lines.buckets(fuzzy_lines.describe_lines(df, "doc_id", "text")).select("bucket", "line")
    pairs = shared.join(shared.toDF("bucket", "other"), "bucket").where("line < other").select("line", "other")
    assert pairs.distinct().count() < 2000
