"""Connected components of a graph of links, by grouped aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import saved


def component_ids(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that is linked to it) of all linked ids.

    ``links`` has columns ``a`` and ``b`` of one orderable type, not null.  Each round first
    links larger neighbours to the smallest one near them and then does the same for
    smaller ones, so that even long chains fold up in a few rounds.  A node's
    neighbours are only aggregated, never collected.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Dealt by node once, for the aggregate and the join after it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).repartition("a")
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where("a != b").distinct())
        # Done when every node has one link and leads to one that has none.
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("lowest")).unionByName(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("links"), F.lit(1).alias("lowest"))
        )
        open_nodes = ends.groupBy("id").agg(F.sum("links").alias("links"), F.max("lowest").alias("lowest"))
        if open_nodes.where("links + lowest > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
