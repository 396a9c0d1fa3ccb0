"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelake.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round links every node and its larger neighbours to the smallest node
    around it, then every node and its smaller neighbours likewise, which
    shortens paths by about half, until all edges lead to the smallest node.
    No node's neighbours are ever gathered in one row.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        edges = written(_to_smallest(large, F.lit(True)), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


def _to_smallest(edges: DataFrame, moved: F.Column) -> DataFrame:
    """Lead the chosen neighbours b of each node a, and a itself, to the smallest node around a."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("_a"), F.least("a", "low").alias("low"))
    led = edges.join(smallest, F.col("a") == F.col("_a"))
    out = led.where(moved).select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select(F.col("_a").alias("a"), F.col("low").alias("b")))
    return out.where("a > b").distinct()
