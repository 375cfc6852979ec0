"""Document indexes stored as Parquet, partitioned by ``_index``.

Two ways to write one. :func:`upsert_index` merges documents by
``(_index, _id)`` and rewrites the indexes it touches, so the table always
holds one row per key. :func:`append_index_batch` and
:func:`append_earlier_docs` only append, each batch into its own
``_batch=<id>`` folder, and :func:`read_first_docs` picks one version per
key on read; nothing stored is ever rewritten, which suits indexes where
each key is written about once (a device's first launch of a day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.docs import DOC_KEY, with_fresh_ids
from tidepool.sinks.tables import append_batch, append_earlier, merge_into


def upsert_index(spark: SparkSession, path: str, docs: DataFrame,
                 first_by: list[str] | None = None) -> bool:
    """Write documents by ``(_index, _id)``; a document replaces the stored
    one as a whole. Only the indexes that receive documents are rewritten;
    an empty batch does nothing and a replay changes nothing.

    With ``first_by`` (columns stored with the documents), the document
    smallest in those columns wins, whether it is stored or new: a batch
    never replaces a document that an earlier batch found to come first.
    """
    if first_by:
        return merge_into(spark, path, docs, DOC_KEY, ["_index"], order=first_by, latest=False)
    one_per_key = docs.dropDuplicates(DOC_KEY)
    return merge_into(spark, path, one_per_key, DOC_KEY, ["_index"])


def append_docs(docs: DataFrame, path: str) -> None:
    """Append documents under freshly generated ids."""
    with_fresh_ids(docs).write.mode("append").partitionBy("_index").parquet(path)


def append_index_batch(docs: DataFrame, path: str, batch: int | str) -> None:
    """Append one batch's documents to the index at ``path``.

    The documents land in ``_index=<name>/_batch=<batch>``; a rerun of the
    same batch overwrites just those folders, so the write is safe to
    repeat. Nothing already stored is rewritten, whatever the index size.
    """
    append_batch(docs, path, ["_index"], batch)


def append_earlier_docs(spark: SparkSession, path: str, docs: DataFrame,
                        first_by: list[str], batch: int | str) -> None:
    """Append the documents that come before every stored version of their
    ``(_index, _id)`` in ``first_by`` (or have none), as batch ``batch``.

    Only the stored keys and ``first_by`` columns of the indexes the
    documents go to are read; nothing is rewritten. A rerun of a batch finds
    its own documents stored and appends nothing new.
    """
    append_earlier(spark, path, docs, DOC_KEY, ["_index"], first_by, batch)


def current_docs(stored: DataFrame, first_by: list[str]) -> DataFrame:
    """One document per ``(_index, _id)`` from an index written by
    :func:`append_index_batch`: the one smallest in ``first_by``.

    A later batch writes a second version of a document only when it found
    an earlier-arriving one, which is rare, so this is mostly a pass over
    distinct keys; it is combined on the map side like any grouped ``min``.
    """
    rest = [c for c in stored.columns if c not in DOC_KEY + first_by + ["_batch"]]
    winner = F.min(F.struct(*[F.col(c) for c in first_by + rest])).alias("_w")
    return stored.groupBy(*DOC_KEY).agg(winner).select(
        *DOC_KEY, *[F.col(f"_w.{c}").alias(c) for c in rest + first_by])


def read_first_docs(spark: SparkSession, path: str, first_by: list[str]) -> DataFrame:
    """An appended index as one document per ``(_index, _id)``."""
    return current_docs(spark.read.parquet(path), first_by)
