"""Removal of lines that repeat, word for word or nearly.

Lines are normalised to lower-case words without punctuation. Two are alike if at
most a fifth of the longer one's words has to be edited. Exact repeats are settled
first, by digest. Each distinct line is then described by its SKETCH least words, in
a fixed order, and lines that have KEY_WORDS of those in common are candidates. Long
words come first in the order: these are rare in any language. As the least words lie
anywhere in a line, a passage that unlike lines quote seldom brings them together.

An edit replaces one of the least words at most, so lines with one or two edits always
meet unless their words repeat, and those with more edits nearly always.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import join_staged, stage
from tidepool.session import new_run_dir

# Alike: at most this share of the longer line's words has to be edited.
MOST_EDITED = 0.2
# Words that describe a line, and how many of them alike lines have in common.
SKETCH, KEY_WORDS = 6, 4
# Words of fewer letters have the bit SHORT set in their hash, above all others.
LETTERS = 5
SHORT = 1 << 62
# Words are compared as single characters, from this many after the first.
FIRST_CHARACTER, CHARACTERS = 0x100, 0xD700
# Numbers of 64 bits that mark the words of a line.
MARKS = 8


def line_words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def word_hash(word: Column) -> Column:
    rest = F.shiftrightunsigned(F.xxhash64(word), 2)
    return F.when(F.length(word) < LETTERS, rest.bitwiseOR(F.lit(SHORT))).otherwise(rest)


def sketch(hashes: Column) -> Column:
    """The least words of a line, by their hashes. Words count once, except in lines
    that have too few different ones."""
    least = F.slice(F.array_distinct(F.sort_array(hashes)), 1, SKETCH)
    return F.when(F.size(least) < SKETCH, F.slice(F.sort_array(hashes), 1, SKETCH)).otherwise(least)


def keys(least: Column) -> Column:
    """One key for each KEY_WORDS of a line's least words; null where it has fewer."""
    return F.array_distinct(F.array(*[
        F.when(F.size(least) > chosen[-1], F.xxhash64(*[F.get(least, F.lit(i)) for i in chosen]))
        for chosen in combinations(range(SKETCH), KEY_WORDS)]))


def word_codes(words: Column) -> Column:
    """One character for each word, so that the edit distance counts words."""
    characters = F.split(F.lit(" ".join(chr(FIRST_CHARACTER + i) for i in range(CHARACTERS))), " ")
    return F.array_join(F.transform(words, lambda w: F.get(
        characters, F.pmod(F.xxhash64(w), F.lit(CHARACTERS)).cast("int"))), "")


def word_marks(code: Column) -> Column:
    """Numbers in whose bits each word of a line flips one. An edit changes two of
    the bits at most, so most unlike lines are told apart without their words."""
    flip = lambda part: F.aggregate(
        F.transform(F.split(code, ""), lambda c: F.ascii(c)), F.lit(0).cast("long"),
        lambda marks, c: F.when(F.shiftright(c, 6) % MARKS == part, marks.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(F.lit(63))))).otherwise(marks))
    return F.struct(F.length(code).alias("n"), *[flip(part).alias(f"m{part}") for part in range(MARKS)])


def may_be_alike(a: str, b: str) -> Column:
    """False for lines whose lengths or marks differ by more than alike lines' can."""
    most = F.floor(MOST_EDITED * F.greatest(F.col(f"{a}.n"), F.col(f"{b}.n")))
    changed = sum((F.bit_count(F.col(f"{a}.m{part}").bitwiseXOR(F.col(f"{b}.m{part}"))) for part in range(MARKS)),
                  F.lit(0))
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= most) & (changed <= 2 * most)


def describe_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc, number, digest, sketch, words`` for each line with a word, kept as a table
    in the shared folder. Texts are split into words here alone."""
    # One-element explodes: values that are used several times are computed once. Outer
    # forms: before the others the optimizer puts a filter that would split every text.
    lines = (docs.select(F.col(key).alias("doc"), F.posexplode_outer(F.split(F.col(text), "\n")).alias("number", "line"))
             .select("doc", "number", F.explode_outer(F.array(line_words(F.col("line")))).alias("words"))
             .where(F.size("words") > 0)
             .select("*", F.explode_outer(F.array(F.transform("words", word_hash))).alias("hashes")))
    path = new_run_dir(docs.sparkSession, "lines")
    # Shorter lines are alike only if they are equal.
    fuzzy = (F.size("words") + 1) * MOST_EDITED >= 1
    (lines.select("doc", "number", F.xxhash64("words").alias("digest"),
                  F.when(fuzzy, sketch(F.col("hashes"))).alias("sketch"),
                  F.when(fuzzy, F.array_join("words", " ")).alias("words"))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def buckets(lines: DataFrame) -> DataFrame:
    """``bucket, line, least, most``: digests of lines that have a key in common with
    another line, and the least and the greatest digest of the bucket."""
    # Copies of a line are settled before the keys are spread.
    distinct = (lines.where("sketch is not null").groupBy(F.col("digest").alias("line"))
                .agg(F.min("sketch").alias("sketch")))
    # One shuffle serves both uses: the search for shared buckets and the join with them.
    placed = (distinct.select("line", F.explode(keys(F.col("sketch"))).alias("bucket"))
              .where("bucket is not null").repartition("bucket"))
    shared = (placed.groupBy(F.col("bucket").alias("_bucket"))
              .agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least != most"))
    return placed.join(shared, F.col("bucket") == F.col("_bucket")).select("bucket", "line", "least", "most")


def alike(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    most = F.floor(MOST_EDITED * longest).cast("int")
    return (F.abs(F.length(a) - F.length(b)) <= most) & (
        F.call_function("levenshtein", a, b, most) >= 0)


def links(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """``a, b``: digests of those pairs of lines that are alike."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for end in ("a", "b"):
        text = codes.select(F.col("digest").alias("_d"), F.col("code").alias(f"code_{end}"))
        pairs = pairs.join(text, F.col(end) == F.col("_d")).drop("_d")
    return pairs.where(alike(F.col("code_a"), F.col("code_b"))).select("a", "b")


def linked_lines(shared: DataFrame, codes: DataFrame) -> DataFrame:
    """``digest, group`` for lines that are connected by links.

    Each line is first compared with two lines of its bucket. Lines that this connects,
    in whatever buckets, need no comparison with each other; all other pairs of a
    bucket are compared. So the near copies of one line cost no more than their number.
    """
    ends = shared.select("line", F.explode(F.array("least", "most")).alias("end")).where("line != end")
    groups = stage(connected_components(stage(links(ends.toDF("a", "b"), codes))).toDF("_line", "_group"))
    grouped = (join_staged(shared.select("bucket", "line"), groups, F.col("line") == F.col("_line"))
               .select("bucket", "line", F.coalesce("_group", "line").alias("group")))
    mixed = (grouped.groupBy(F.col("bucket").alias("_bucket"))
             .agg(F.min("group").alias("_least"), F.max("group").alias("_most")).where("_least != _most"))
    apart = stage(grouped.join(mixed, F.col("bucket") == F.col("_bucket")).select("bucket", "line", "group"))
    marks = stage(join_staged(codes, stage(apart.select(F.col("line").alias("_line")).distinct()),
                              F.col("digest") == F.col("_line"), "inner")
                  .select("digest", word_marks(F.col("code")).alias("marks")))
    apart = stage(apart.join(marks, F.col("line") == F.col("digest")).select("bucket", "line", "group", "marks"))
    one, other = apart.toDF("bucket", "a", "a_group", "a_marks"), apart.toDF("_bucket", "b", "b_group", "b_marks")
    rest = one.join(other, (F.col("bucket") == F.col("_bucket")) & (F.col("a") < F.col("b"))
                    & (F.col("a_group") != F.col("b_group")) & may_be_alike("a_marks", "b_marks")).select("a", "b")
    return connected_components(stage(groups.union(links(rest, codes)))).toDF("digest", "group")


def repeated_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc, numbers``: the lines of each document that repeat an earlier one.

    Of each group of alike lines the first occurrence stays, by document and line
    number.
    """
    lines = describe_lines(docs, key, text)
    place = F.struct("doc", "number")
    shared = stage(buckets(lines))
    wanted = stage(shared.select(F.col("line").alias("_line")).distinct())
    codes = stage(join_staged(lines.select("digest", "words"), wanted, F.col("digest") == F.col("_line"), "inner")
                  .groupBy("digest").agg(F.min(word_codes(F.split("words", " "))).alias("code")))
    groups = stage(linked_lines(shared, codes).toDF("_digest", "group"))
    grouped = (join_staged(lines.select("doc", "number", "digest"), groups, F.col("digest") == F.col("_digest"))
               .select("doc", "number", F.coalesce("group", "digest").alias("group")))
    kept = stage(grouped.groupBy(F.col("group").alias("_group"))
                 .agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").select("_group", "kept"))
    return (join_staged(grouped, kept, F.col("group") == F.col("_group"), "inner")
            .where(~place.eqNullSafe(F.col("kept")))
            .groupBy("doc").agg(F.collect_set("number").alias("numbers")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and the columns ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names.

    Lines without a letter or digit always stay, and so do null and empty texts.
    Rows that share an id are numbered as one document: of exact repetitions of
    a row all keep the same lines. Null ids come first, as one document.
    """
    repeated = stage(repeated_lines(docs, key, text).toDF("_doc", "_numbers"))
    joined = join_staged(docs, repeated, F.col(key).eqNullSafe(F.col("_doc")))
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_numbers", i))
    return (joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size("_numbers"), F.lit(0)).cast("long"),
        text: F.when(F.col("_numbers").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))})
        .drop("_doc", "_numbers"))
