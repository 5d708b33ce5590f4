"""Connected components of a table of links, for any number of nodes and any hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of links (a, b) but the lowest of each component, which names it.

    Alternates two steps until nothing changes: every node hands its higher neighbours to its
    lowest one, then its lower neighbours.  Links become stars around the lowest node, in rounds
    that grow with the logarithm of the longest chain.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct())
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(20,0)"))).first()) != state:
        state = now
        both = links.select(F.col("id").alias("u"), F.col("component").alias("v")).union(links.select("component", "id"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.join(lowest, "u").where("v > u").select(F.col("v").alias("id"), F.col("m").alias("component")).distinct()
        lowest = links.groupBy("id").agg(F.min("component").alias("m"))
        lower = links.join(lowest, "id").where("component > m").select("component", "m")
        links = saved(lower.union(lowest).toDF("id", "component").distinct())
    return links
