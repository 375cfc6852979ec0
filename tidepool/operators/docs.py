"""Document indexes: keyed upserts and appends.

An index is a table of documents partitioned by ``_index`` and addressed by
``_id``. Upserts replace whole documents; appends generate fresh ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["_index", "_id"]


def upsert_docs(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The index after writing ``new``: every new document, plus every
    existing one whose ``(_index, _id)`` no new document has.

    ``new`` must hold one row per key. A new document replaces the old one
    as a whole, so writing the same documents again changes nothing. Both
    sides are read once: ``new`` is often an expensive plan (parsing a whole
    topic), and using it twice would compute it twice.
    """
    rest = [c for c in existing.columns if c not in DOC_KEY]
    both = (existing.select(*DOC_KEY, F.struct(*rest).alias("_doc"), F.lit(False).alias("_new"))
            .unionByName(new.select(*DOC_KEY, F.struct(*rest).alias("_doc"),
                                    F.lit(True).alias("_new"))))
    picked = both.groupBy(*DOC_KEY).agg(F.max_by("_doc", "_new").alias("_doc"))
    return picked.select(*DOC_KEY, *[F.col(f"_doc.{c}").alias(c) for c in rest])


def with_fresh_ids(docs: DataFrame) -> DataFrame:
    """Every row as a new document with a freshly generated ``_id``."""
    return docs.withColumn("_id", F.expr("uuid()"))
