"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and component, its smallest reachable node.

    ``links`` has two columns of node ids. Each round hangs every node's larger
    neighbours, then its smaller ones, under the smallest node next to it, until
    only stars are left; the rounds grow with the logarithm of a component's
    size. A node with many links is aggregated before it is joined.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    before = None
    while True:
        print_of = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("hash")).first()
        if print_of == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = print_of
        ways = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(edges.select("low", "high"))
        least = ways.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = ways.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(smaller.union(least.select("high", F.col("least").alias("low"))).where("high > low").distinct(), "links")
