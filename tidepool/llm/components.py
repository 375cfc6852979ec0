"""Connected groups of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (two columns of one type):
    the component is the least node that can be reached.

    Two steps alternate until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the least node it knows. The number
    of rounds grows with the logarithm of the graph, and every round is
    checkpointed. Loops, repeated links and null ends are ignored.
    """
    a, b = links.columns
    state = stage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .distinct())
    before = None
    while True:
        both = state.union(state.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        larger = (both.join(least, "node").where("next > node")
                  .select(F.col("next").alias("node"), F.col("least").alias("next")).distinct())
        known = larger.groupBy("node").agg(F.min("next").alias("least"))
        state = stage(larger.join(known, "node").where("next != least")
                      .select(F.col("next").alias("high"), F.col("least").alias("low"))
                      .union(known).distinct())
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (state.toDF("node", "component")
            .union(state.select("low", "low").distinct()).toDF("node", "component"))
