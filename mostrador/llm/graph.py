"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.staging import discard, stage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every linked node: ``id``, ``component_id`` (the smallest
    id that links reach).  Nodes without a link to another are left out.

    Alternates two steps until all nodes point at their smallest: each node's
    larger neighbours are linked to its smallest neighbour, then its smaller
    ones are.  Steps are joins and minima on the links, so no component has to
    fit into one task; the number of steps grows with the logarithm of the
    longest chain.
    """
    links = links.filter(F.col(a) != F.col(b))
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = stage(both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        following = stage(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct())
        discard(edges, large)
        edges = following
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
