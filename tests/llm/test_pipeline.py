"""The corpus pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.join(good, "doc_id", "left_semi").count() >= 0.98 * good.count()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns
        assert 0.8 * before.count() <= kept.count() <= before.count()
    out = corpus_pipeline.encode(spark, kept, folder)
    assert out.count() == kept.count() and out.where(~F.col("exact")).count() == 0


def test_token_steps_run_one_after_the_other(spark, capsys):
    """A core that encodes does not decode at the same time."""
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    out = corpus_pipeline.encode(spark, docs, "")
    out.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert out.where("exact").count() == 2
