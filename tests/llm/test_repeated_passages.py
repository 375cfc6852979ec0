"""Repeated passages against a comparison of all windows."""

import random

import pytest

from tidepool.llm import repeated_passages


def brute_force(docs):
    seen, places = {}, []
    for key, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - 19):
            w = tuple(words[i:i + 20])
            seen[w] = min(seen.get(w, (key, i)), (key, i))
    for key, text in docs:
        words = (text or "").encode().split()
        gone = {i + j for i in range(len(words) - 19) for j in range(20)
                if seen[tuple(words[i:i + 20])] < (key, i)}
        places.append((key, len(words), len(gone),
                       b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(places)


@pytest.mark.parametrize("batch, seed", [(1_000_000, 1), (400, 2), (3000, 3)])
def test_matches_all_windows_compared(spark, monkeypatch, batch, seed):
    monkeypatch.setattr(repeated_passages, "BATCH_BYTES", batch)
    rng = random.Random(seed)
    say = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    sources = [say(120) for _ in range(6)]
    docs = []
    for i in range(150):
        words = say(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            source = rng.choice(sources)
            at = rng.randrange(100)
            part = source[at:at + rng.randrange(15, 80)]
            if rng.random() < 0.5 and part:
                part[rng.randrange(len(part))] = "edited"
            words += part + say(rng.randrange(3))
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rng.shuffle(docs)
    docs += [(200, None), (201, ""), (202, "a " * 300), (206, "q " * 22), (207, "r s " * 12), (208, "t u v " * 9), (203, "a " * 70 + "b"), (204, "é \x85" * 50),
             (205, " ".join(sources[0])), (205, " ".join(sources[0]))]
    df = spark.createDataFrame([(*d, "clash") for d in docs],
                               "doc_id bigint, text string, n_words string").repartition(5)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text)
                 for r in repeated_passages.remove_repeats(df).collect())
    assert got == brute_force(docs)


def test_shared_and_missing_ids(spark):
    """Rows without an id count as one first document; an empty table passes."""
    passage = " ".join(f"p{i}" for i in range(25))
    df = spark.createDataFrame([(None, passage), (1, passage), (1, "x " + passage)],
                               "doc_id bigint, text string")
    got = {r.text: (r.doc_id, r.n_removed) for r in
           repeated_passages.remove_repeats(df).where("doc_id is not null").collect()}
    assert got == {passage: (1, 25), "x " + passage: (1, 25)}
    assert repeated_passages.remove_repeats(df.limit(0)).count() == 0
