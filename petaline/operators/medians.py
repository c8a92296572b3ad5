"""Exact medians of groups of any size, without sorting them.

The range of a group's values is cut into equal parts and the values are counted by part, which
Spark does before any shuffle.  The counts tell in which part the median lies, and only
that part is cut again, from its least to its greatest value, until both are the same.  A group with a third of all
rows costs no task more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petaline.session import stored

PARTS = 1024


def exact_medians(values: DataFrame, keys: list[str], parts: int = PARTS) -> DataFrame:
    """``keys`` and ``median`` of the column ``value`` in each group; the mean of the two middle values if there are two.

    ``values`` has no null or NaN in ``value`` and no null in ``keys``, and is read a few times.
    """
    groups = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    middle = F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    # One row for each middle value: how many values of its range come before it.
    sought = stored(groups.select(*keys, F.posexplode(middle).alias("side", "before"), "low", "high"), "medians")
    found = None
    while True:
        done = sought.where("low = high").select(*keys, "low")
        found = done if found is None else found.unionByName(done)
        sought = sought.where("low < high")
        if sought.isEmpty():
            return found.groupBy(*keys).agg(F.avg("low").alias("median"))
        share = (F.col("value") / 2 - F.col("low") / 2) / F.nullif(F.col("high") / 2 - F.col("low") / 2, F.lit(0.0))
        inner = F.coalesce(F.least(F.floor(share * (parts - 1)), F.lit(parts - 2)), F.lit(0))
        part = F.when(F.col("value") == F.col("high"), parts - 1).when(F.col("value") == F.col("low"), 0).otherwise(inner)
        counts = (
            values.join(sought, keys)
            .where("value between low and high")
            .groupBy(*keys, "side", "before", part.alias("part"))
            .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        )
        earlier = F.sum("n").over(Window.partitionBy(*keys, "side").orderBy("part")) - F.col("n")
        inside = counts.withColumn("rank", F.col("before") - earlier).where("rank >= 0 and rank < n")
        sought = stored(inside.select(*keys, "side", F.col("rank").alias("before"), "low", "high"), "medians")
