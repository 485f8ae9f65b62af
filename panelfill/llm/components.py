"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): root is the component's smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller ones,
    until only stars around the smallest nodes are left. Groups are only ever reduced to a minimum, so
    no node's neighbours are gathered; each round is written to the shared folder.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
        state = found
