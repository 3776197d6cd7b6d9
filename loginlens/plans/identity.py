"""Identity clusters: visitors and customers linked by shared login events, as connected
components.

Visitor node ids sort before customer ids, so a component's smallest node is its smallest
visitor id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.operators.components import connected_components


def identity_clusters(login_rows: DataFrame) -> DataFrame:
    """Each visitor with its cluster's smallest visitor id and the numbers of visitors and
    customers in the cluster. A visitor without a customer is a cluster of its own."""
    ev = login_rows.select("visitor_id", "cust_id").where(F.col("visitor_id").isNotNull())
    v = F.concat(F.lit("0"), F.col("visitor_id"))
    c = F.concat(F.lit("1"), F.col("cust_id"))
    edges = ev.where(F.col("cust_id").isNotNull() & ~F.col("cust_id").startswith("EAP")) \
              .select(v.alias("a"), c.alias("b")).distinct().checkpoint()
    nodes = ev.select(v.alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = nodes.join(connected_components(edges), "node", "left") \
                  .select("node", F.coalesce("component", "node").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(
        F.sum(F.when(F.col("node").startswith("0"), 1).otherwise(0)).cast("long").alias("visitors"),
        F.sum(F.when(F.col("node").startswith("1"), 1).otherwise(0)).cast("long").alias("customers"))
    out = labels.where(F.col("node").startswith("0")).join(sizes, "label")
    return out.select(F.expr("substring(node, 2)").alias("visitor_id"),
                      F.expr("substring(label, 2)").alias("cluster_id"), "visitors", "customers")
