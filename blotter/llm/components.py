"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.hot_keys import join_spread
from blotter.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Returns ``(node, label)`` for every node of a link between two different
    nodes. Alternates the large-star and small-star steps, which replace each
    link by links to the smallest neighbour, until the links are stars around
    the labels. Every step combines neighbours with pre-aggregated minima and
    deals the links of a node with very many to several tasks, so they are not
    gathered anywhere. Links and minima are written to the shared checkpoint folder:
    a lost executor costs one step at most, and every query stays a short one, as
    planning long ones takes much of the driver's memory.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    edges = cut_lineage(oriented(links), "links")
    before = (edges.count(), None)
    while True:
        # A step never has more than both directions of every link.
        total = 2 * before[0]
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        least = cut_lineage(least.select("a", F.least("a", "m").alias("m"), "n"), "minima")
        large = join_spread(both, least, "a", total).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = cut_lineage(large.where("a <> b").distinct(), "links")
        lowest = cut_lineage(large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "minima")
        small = join_spread(large, lowest, "a", total).select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select("a", F.col("m").alias("b"))
        )
        edges = cut_lineage(oriented(small), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
