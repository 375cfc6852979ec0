"""The operators with production parameters, applied to a folder's tables.

Every function takes a session and the folder that holds the Parquet tables
and returns one row per document, page or section, for all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (bpe, fuzzy_lines, html_text, merkle, near_duplicates, phrase_index,
                          quality_model, quality_rules,
                          repeated_passages, shards, source_divergence, token_counts,
                          token_files)
from tidepool.llm.staging import stage
from tidepool.session import new_run_dir

SHARDS = {"regions": 3, "racks": 2, "shards_per_rack": 4}
# Documents that score less are rejected.
QUALITY_CUTOFF = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (html_text.extract_main_text(pages).drop("html")
            .withColumn("n_chars", F.length("text").cast("long")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from trees trained on the labels outside
    the holdout."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    trees = quality_model.train(docs, read(spark, tables_dir, "labels"))
    return (docs.select("doc_id", quality_model.in_holdout(F.col("doc_id")).alias("held_out"),
                        quality_model.score(spark, F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place on 24 shards, and its shard if there were 25."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shards.assign_shards(docs, "doc_id", shards.build_tree(**SHARDS))
    grown = shards.assign_shards(placed, "doc_id", shards.build_tree(**SHARDS, added=1),
                                 "grown_shard")
    return (shards.number_slots(grown, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it; the
    cutoffs are certified on the labelled documents of each language."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stage(quality_rules.add_statistics(docs).drop("text"))
    labels = (read(spark, tables_dir, "labels").where("doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    cutoffs = quality_rules.choose_cutoffs(
        measured.where(~quality_rules.base_failed()).join(labels, "doc_id"), "lang", "quality")
    return (quality_rules.apply_cutoffs(measured, cutoffs, "lang")
            .withColumn("base_failed", quality_rules.base_failed())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("within_cutoffs")).alias("kept")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from
    them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, "text", rank_file()).drop("text")
    return (bpe.decode(encoded, "token_ids", rank_file())
            .select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document's source name and of each line of its text,
    from one encoding of both."""
    return token_counts.count_tokens(spark, read(spark, tables_dir, "documents"), "doc_id",
                                     ["source", "text"], rank_file())


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that lie in a passage of the benchmark, and the
    benchmark items found."""
    index = phrase_index.build_index(read(spark, tables_dir, "documents"), "doc_id", "text")
    found = phrase_index.matches(phrase_index.search(
        index, read(spark, tables_dir, "benchmark"), "item_id", "text"), "doc_id")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["last"] - s["first"] + 1)
    return (found.withColumn("n_hit", hits)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.size("near_items").cast("long").alias("n_near_items")))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more
    that occur earlier in the table."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return (repeated_passages.remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, by shingles of four words."""
    return near_duplicates.find_near_duplicates(read(spark, tables_dir, "documents"), width=4)


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line, exactly or
    nearly."""
    return fuzzy_lines.drop_repeated_lines(
        read(spark, tables_dir, "documents").select("doc_id", "text"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in the Merkle tree of the table, and the root that
    the tree would have with the document as it is found later.

    Stands in for a later copy: the documents whose crc32 of the id is divisible
    by 3 have their text in lower case. ``verified`` is false where that changed
    a document.
    """
    docs = read(spark, tables_dir, "documents")
    fields = lambda text: [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", merkle.row_digest(fields(F.col("text"))).alias("leaf"),
                         F.when(altered, merkle.row_digest(fields(merkle.ascii_lower(F.col("text")))))
                         .alias("changed"))
    return (merkle.prove(leaves, "doc_id", "lang")
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and digest in the token files, read back from them."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_shards(read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file(), folder)
    found = token_files.read_shards(spark, folder).select(
        F.col("key").alias("doc_id"), "shard", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
    return (token_files.with_corpus_start(found)
            .select("doc_id", "start", "n_tokens", "ids_crc32", "shard"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each."""
    return source_divergence.audit(read(spark, tables_dir, "documents"))
