"""Connected components of a graph that may have hubs and long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``edges`` (a, b).

    Rounds of two steps move links to ever smaller nodes until each node is linked to the
    smallest of its component: first a node's larger neighbours, then its smaller ones, are
    linked to its smallest neighbour. The smallest neighbour comes from a partial aggregate,
    so a hub's links are never gathered in one task. Links with a NULL end are ignored."""
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        large = both.where("next > node").join(least, "node") \
                    .select(F.col("next").alias("high"), F.least("node", "least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = small.select("link.*").where("high <> low").distinct().checkpoint()
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
