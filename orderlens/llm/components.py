"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import reliable_checkpoint


def _stars(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node, then the node itself, on the smallest node nearby."""
    both = links.union(links.select("root", "node"))
    smallest = both.groupBy("node").agg(F.min("root").alias("low"))
    large = (
        both.where("root > node")
        .join(smallest, "node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
    )
    lowest = large.groupBy("node").agg(F.min("root").alias("low"))
    small = large.join(lowest, "node").select(
        F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e")
    )
    return small.select("e.node", "e.root").where("node > root").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b) can reach.

    Returns (node, root) for every node that is not its own root.  Each round
    is written to the checkpoint folder; the number of rounds grows with the
    logarithm of the longest chain.  Nothing is collected but two totals.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    links = reliable_checkpoint(links.distinct())
    seen = None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(total) == seen:
            return links
        seen = tuple(total)
        links = reliable_checkpoint(_stars(links))
