"""Connected components of an edge table, entirely as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songsift.llm.saved import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for each node of ``edges``.

    ``edges`` has two columns of one orderable type without NULLs. Every round hangs the
    larger neighbours of a node onto its smallest one, then does the same for the smaller
    neighbours. The number of rounds grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where(F.col("root") > F.col("node")).join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root"))).where("node != root").distinct()
        links = saved(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.union(links.select(F.col("root").alias("node"), "root")).distinct()
