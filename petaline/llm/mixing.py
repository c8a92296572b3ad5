"""Mixing of sources to target weights.

Every source should give its weight's share of the mix, but no source may be
repeated more than ``max_epochs`` times.  Sources that would be are held at
that limit and what they cannot give is shared among the others by weight,
until none is above its limit.  A target of 2.4 times a source's size takes
each document twice and a seeded choice of documents, 40 % of the source by
size, a third time.  That choice is a run of documents in hash order, but for
the last few, which are the ones whose sizes best add up to what is missing.

Only sums per source, and per hash range of a source, are ever brought
together, so a source that holds most of the corpus is no harder than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petaline.llm.common import WORD, saved, text_of

#: A source is cut into 2 to this power hash ranges, of which the first ones get the fractional repetition.
RANGE_BITS = 12
#: Documents on either side of the end of those that are chosen one by one.
SINGLE = 32
#: Sizes are rounded to this part of what is missing when documents are chosen one by one.
PRECISION = 1 << 20


def word_count(text_col: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.regexp_count(text_of(text_col), F.lit(WORD)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn, for sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (place % len(weights)).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The level is the target per unit of weight.  Whoever would be above its limit
    is held there and the level rises for the others, until it stays the same.
    If all are at their limit the mix is smaller than ``total``.  Sources without
    size or weight get 0.
    """
    limit = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("source_size") * max_epochs).otherwise(0.0)
    level, above = 0.0, None
    while True:
        held = limit <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.sum(F.when(held, limit)).alias("held"),
            F.sum(F.when(~held, F.col("weight"))).alias("weight"),
            F.count(F.when(held, 1)).alias("above"),
        ).first()
        if not now.weight or now.above == above:
            break
        level, above = (total - (now.held or 0.0)) / now.weight, now.above
    target = limit if not now.weight else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target)


def closest_subset(sizes: Sequence[int], goal: float) -> list[int]:
    """Positions of the sizes whose sum comes nearest to ``goal``.

    Keeps the sums that the first sizes can reach as the bits of one number each.
    """
    unit = max(1.0, goal / PRECISION)
    steps, aim = [round(s / unit) for s in sizes], max(0, round(goal / unit))
    # More than twice the goal is further off than nothing at all.
    mask = (1 << 2 * aim + 1) - 1
    reached = [1]
    for step in steps:
        reached.append((reached[-1] | reached[-1] << step if step <= 2 * aim else reached[-1]) & mask)
    below = (reached[-1] & (1 << aim + 1) - 1).bit_length() - 1
    more = reached[-1] >> aim
    above = aim + (more & -more).bit_length() - 1 if more else below
    left, chosen = (above if above - aim < aim - below else below), []
    for k in range(len(steps) - 1, -1, -1):
        if not reached[k] >> left & 1:
            chosen.append(k)
            left -= steps[k]
    return chosen[::-1]


def _chosen(sizes: DataFrame, ranges: DataFrame, rates: DataFrame) -> DataFrame:
    """The documents of each source (``of``) whose sizes come nearest to ``part``.

    They are those of hash ranges up to ``whole_ranges``, those with a place up to ``up_to``, and the
    places in ``single``.  Only documents of the few ranges around the end are put in order.
    """
    source = Window.partitionBy("source")
    fits = F.col("filled") <= F.col("part")
    ends = (
        ranges.withColumn("filled", F.sum("size").over(source.orderBy("range")))
        .withColumn("docs", F.sum("docs").over(source.orderBy("range")))
        .join(rates.select(F.col("source").alias("of"), "part"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("inside", F.coalesce(F.max(F.when(fits, F.col("docs"))).over(source), F.lit(0)))
        .withColumn("outside", F.min(F.when(~fits, F.col("docs"))).over(source))
    )
    early = fits & (F.col("docs") <= F.col("inside") - SINGLE)
    beyond = 1 << RANGE_BITS
    ends = saved(
        ends.groupBy("of", "part").agg(
            F.coalesce(F.max(F.when(early, F.col("range"))), F.lit(-beyond)).alias("whole_ranges"),
            F.coalesce(F.max(F.when(early, F.col("filled"))), F.lit(0)).alias("base"),
            F.coalesce(F.min(F.when(F.col("docs") >= F.col("outside") + SINGLE, F.col("range"))), F.lit(beyond)).alias("last_range"),
        )
    )
    in_range = F.shiftright("place", 64 - RANGE_BITS)
    of = Window.partitionBy("of")
    near = (
        sizes.join(ends, F.col("source").eqNullSafe(F.col("of")))
        .where((in_range > F.col("whole_ranges")) & (in_range <= F.col("last_range")))
        .groupBy("of", "part", "whole_ranges", "base", "place")
        .agg(F.sum("size").alias("size"))
        .withColumn("filled", F.col("base") + F.sum("size").over(of.orderBy("place")))
        .withColumn("number", F.row_number().over(of.orderBy("place")))
        .withColumn("after", F.col("number") - F.count(F.when(fits, 1)).over(of))
    )
    sure, open_ = F.col("after") <= -SINGLE, (F.col("after") > -SINGLE) & (F.col("after") <= SINGLE)
    found = near.groupBy("of", "part", "whole_ranges", "base").agg(
        F.max(F.when(sure, F.col("place"))).alias("up_to"),
        F.max(F.when(sure, F.col("filled"))).alias("filled"),
        F.sort_array(F.collect_list(F.when(open_, F.struct("place", "size")))).alias("near"),
    )
    closest = F.udf(closest_subset, "array<int>", useArrow=False)
    missing = (F.col("part") - F.coalesce("filled", "base")).cast("double")
    return found.withColumn("positions", closest("near.size", missing)).select(
        "of", "whole_ranges", "up_to", F.transform("positions", lambda k: F.get("near.place", k)).alias("single")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    max_epochs: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` are either numbers, given in turn to the sources in code point
    order (null last), or a table of ``source`` and ``weight``; a source that it
    leaves out has weight 0.  Sizes are words.

    Returns the input as struct ``row`` with ``size``, ``source_size``, ``target``
    (of the source) and ``copies``.  Null text has size 0; a null source is a
    source of its own; repeated rows are documents of their own, though both are
    taken equally often.  The choice depends only on ``seed``, the ids and the
    sizes, so reruns agree.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    marked = docs.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), place.alias("place")
    )
    sizes = saved(marked.select("source", "size", "place"))

    in_range = F.shiftright("place", 64 - RANGE_BITS)
    ranges = saved(sizes.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("docs")))
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    else:
        sources = cyclic_weights(sources, weights)
    sources = saved(sources)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rates = water_fill(sources, float(total), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = rates.withColumn("whole", F.floor(rate)).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = saved(rates.join(_chosen(sizes, ranges, rates), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    again = (in_range <= F.col("whole_ranges")) | (F.col("place") <= F.col("up_to")) | F.array_contains("single", F.col("place"))
    return marked.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")).cast("int").alias("copies")
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as many times as it is taken, with their own columns."""
    return mixed.where(F.col("copies") > 0).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
