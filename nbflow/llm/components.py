"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nbflow.plans.common import materialize


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``), where
    the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every node hands its larger, then its smaller neighbours to the smallest
    node it knows. The table never grows beyond one row a link, and the number
    of rounds follows the logarithm of the nodes. Each round is written under
    ``work``, so a lost executor costs one round at most."""
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = materialize(edges.distinct(), f"{work}/round-0")
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where(F.col("b") > F.col("a")).join(smallest, "a")
        large = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
        small = moved.unionByName(lowest).select("a", F.col("m").alias("b")).distinct()
        turn += 1
        edges = materialize(small, f"{work}/round-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
