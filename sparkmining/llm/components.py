"""Connected components of an undirected graph, as a table, in few rounds.

Every round hangs each node's greater neighbours, then its smaller ones, under the
smallest node it knows (large-star and small-star). Edges never grow in number,
and chains shorten by half or more, so long ones need a logarithm of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmining.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for each node of ``edges`` (``a``, ``b``); the id is its smallest node."""
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        greater = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = greater.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        hung = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(hung.union(least.select("a", F.col("m"))).filter("a <> b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct()
    )
