"""Training text from logged conversations.

Chat services often log the whole conversation again after each turn, so a
log holds many snapshots that are beginnings of longer ones.  Every turn gets
a digest of the conversation up to it.  A conversation whose last digest also
appears before the end of another is a snapshot of that one and is dropped; of
equal conversations the one with the smallest id stays.  The rest is rendered.

A digest is the exclusive or of the digests of its turns, each taken with the
turn's place.  It can be put together from blocks of turns, so that a
conversation of any length is never brought together in one task.  Places come
from sorting all turns in ranges, so blocks are of one size whatever the turns'
numbers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petaline.llm.common import saved

#: Turns that are rendered together.
BLOCK = 1024

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def placed_turns(turns: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """Turns with their ``block`` and ``place`` in it, both from 0 without gaps.

    Takes ``conv_id``, ``turn``, ``role``, ``text``; returns ``conv_id``, ``block``, ``place``, ``role``
    and ``text``.  Rows that are equal in all four columns are one turn.  Turns are in
    order of their number (null after all others), role and text.  Nulls: a missing role
    counts as ``user``, a missing text as empty, and turns without ``conv_id`` form one conversation.
    """
    own = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit((1 << 62))).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    order = ("conv_id", "turn", "role", "text")
    # Row numbers count up within a range, and ranges are numbered in order.
    ranges = own.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(ranges.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("row")))
    in_range = F.shiftright("row", 33)
    parts = rows.groupBy("conv_id", in_range.alias("range")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("conv_id").alias("of"), F.col("range"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")
    )
    at = F.col("row") + F.col("shift")
    return rows.join(starts, F.col("conv_id").eqNullSafe(F.col("of")) & (in_range == F.col("range"))).select(
        "conv_id", F.floor(at / block_size).alias("block"), (at % block_size).alias("place"), "role", "text"
    )


def turn_prefixes(placed: DataFrame) -> DataFrame:
    """Placed turns with the digest ``a``, ``b`` of everything up to them and ``last`` (whether the conversation ends here)."""
    turn = (F.col("block"), F.col("place"), F.col("role"), F.col("text"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    within = placed.select(
        "conv_id",
        "block",
        "place",
        "role",
        "text",
        F.bit_xor(F.xxhash64(*turn)).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), *turn)).over(so_far).alias("b"),
    )
    blocks = within.groupBy("conv_id", "block").agg(
        F.max("place").alias("places"), F.max_by("a", "place").alias("a"), F.max_by("b", "place").alias("b")
    )
    conversation = Window.partitionBy("conv_id").orderBy("block")
    earlier = conversation.rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("conv_id").alias("of"),
        F.col("block").alias("in_block"),
        F.when(F.lead("block").over(conversation).isNull(), F.col("places")).alias("end"),
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("b0"),
    )
    return within.join(starts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block"))).select(
        "conv_id",
        "block",
        "place",
        "role",
        "text",
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
        F.coalesce(F.col("place") == F.col("end"), F.lit(False)).alias("last"),
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_logged`` (equal conversations) of those that no longer one begins with."""
    ends = prefixes.where("last").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    inside = prefixes.where("not last").select("a", "b").distinct()
    return ends.join(inside, ["a", "b"], "left_anti").select("conv_id", "n_logged")


def format_conversations(turns: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """Rendered text of all maximal conversations.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_logged`` and ``text``.  A
    conversation is one row, part 0, unless it has more than ``block_size`` turns;
    then it goes on in further parts, to be read in order.  Other columns are left
    out; an empty table gives no rows.
    """
    prefixes = saved(turn_prefixes(placed_turns(turns, block_size)))
    kept = maximal_conversations(prefixes).select(F.col("conv_id").alias("kept"), "n_logged")
    rendered = F.concat(F.lit(TURN_START), "role", F.lit("\n"), "text", F.lit(TURN_END))
    return (
        prefixes.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")))
        .groupBy("conv_id", F.col("block").alias("part"))
        .agg(
            F.count("*").alias("n_turns"),
            F.first("n_logged").alias("n_logged"),
            F.array_sort(F.collect_list(F.struct("place", rendered.alias("turn")))).alias("turns"),
        )
        .select("conv_id", "part", "n_turns", "n_logged", F.array_join(F.col("turns.turn"), "").alias("text"))
    )
