"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``.  Every round ties a node's larger, then
    its smaller neighbours to the smallest one, until all point at their root;
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(low, "a")
        edges = written(
            tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(tied.select("a", F.col("low").alias("b")))
            .where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
