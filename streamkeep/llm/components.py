"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.tables import store


def _linked_to_least(links: DataFrame, *, larger: bool) -> DataFrame:
    """Links from the neighbours of each node to the least of them and the node itself.

    ``larger`` relinks the neighbours above the node; otherwise those below it and the node itself are relinked.
    """
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = store(links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "least")
    near = links.where("b > a") if larger else links.unionByName(links.select("a", F.col("a").alias("b")).distinct())
    return near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def least_member(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (integer columns ``a`` and ``b``) with the least node that each can reach.

    Returns ``node`` and ``root``; nodes without links to others do not appear. Alternating star
    contractions leave a star around the least node of each component after about log(n) rounds. A hub's
    links are pre-aggregated to its least neighbour. That is stored before it is joined, so that Spark can split the hub's rows.
    """
    links = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    state = None
    while True:
        links = store(_linked_to_least(_linked_to_least(links, larger=True), larger=False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
