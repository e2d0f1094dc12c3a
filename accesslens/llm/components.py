"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every linked node.

    Each round hangs every node on the smallest node it is linked with, first all neighbours and then
    the smaller ones, until the links form stars. The number of rounds grows with the logarithm of
    the longest path. All rounds run as joins and aggregates over links; nothing is collected.
    """
    u, v = F.col(a), F.col(b)
    links = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        larger = stored(larger, "larger")
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        after = stored(smaller.where("u > v").distinct(), "links")
        # Both tables hold one link for each node below its star's centre once nothing changes.
        if links.exceptAll(after).isEmpty() and after.exceptAll(links).isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                after.select("v", "v").distinct()
            )
        links = after
