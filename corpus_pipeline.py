"""From raw documents to token ids, in five stages.

1. The quality classifier drops documents that it scores below the cutoff.
2. Repeated lines go, except for their first occurrence; a document that has
   no words left goes with them.
3. Of each group of near-duplicates one document stays.
4. Documents with a passage of the benchmark go.
5. The texts are encoded, and the ids decoded again to prove that nothing is
   lost.

Each stage reads what the one before it has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, fuzzy_lines, near_duplicates, phrase_index, quality_model
from tidepool.llm.queries import QUALITY_CUTOFF, rank_file, read
from tidepool.llm.staging import join_staged, stage
from tidepool.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject."""
    trees = quality_model.train(read(spark, tables_dir, "documents"),
                                read(spark, tables_dir, "labels"))
    return (docs.withColumn("_score", quality_model.score(spark, F.col("text"), trees))
            .where(F.col("_score") >= QUALITY_CUTOFF).drop("_score"))


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without repeated lines. Documents that lose all their words go."""
    return (fuzzy_lines.drop_repeated_lines(docs)
            .where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    others = (near_duplicates.find_near_duplicates(docs).where(~F.col("kept"))
              .select(F.col("doc_id").alias("_id")).distinct())
    return join_staged(docs, stage(others), F.col("doc_id") == F.col("_id"), "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = phrase_index.search(phrase_index.build_index(docs, "doc_id", "text"),
                                read(spark, tables_dir, "benchmark"), "item_id", "text")
    hits = (phrase_index.matches(found, "doc_id").where(F.size("items") > 0)
            .select(F.col("doc_id").alias("_id")).distinct())
    return join_staged(docs, stage(hits), F.col("doc_id") == F.col("_id"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each text, and whether they decode to it."""
    # Kept in between: each core then needs the Python workers of one step at a time.
    encoded = stage(bpe.encode(docs.select("doc_id", "text"), "text", rank_file()))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (bpe.decode(encoded, "token_ids", rank_file())
            .select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                    (F.col("decoded") == text).alias("exact")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Each stage's output is a
    Parquet folder below the session's shared folder."""
    docs, folder = read(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, apply) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        apply(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
