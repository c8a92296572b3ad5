"""Numbering of rows in the order of their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petaline.llm.common import saved


def placed(rows: DataFrame, group: str, order: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``place``, their number in ``group`` from 0 without gaps, by the columns of ``order``.

    All groups are sorted together in ranges, so that a large one is spread over many
    tasks.  Nulls come first, null groups included; rows that are equal in all named columns are
    numbered in any order.  ``rows`` is read twice.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # These ids count up by one within a range, and ranges are numbered in order.
    numbered = saved(ranges.withColumn("place", F.monotonically_increasing_id()))
    in_range = F.shiftright("place", 33)
    parts = numbered.groupBy(F.col(group).alias("in_group"), in_range.alias("range")).agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    earlier = Window.partitionBy("in_group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("in_group", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.col(group).eqNullSafe(F.col("in_group")) & (in_range == F.col("range"))
    return numbered.join(shifts, same).withColumn("place", F.col("place") + F.col("shift")).drop("in_group", "range", "shift")
