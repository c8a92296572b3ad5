"""Stable assignment of documents to shards through a filled lookup table.

Each shard has its own order of preference over the slots of a table whose
length is a prime number.  Shards take turns, each claiming the first slot of
its order that is still free, until the table is full.  Every shard then owns
nearly the same number of slots, and adding or removing a shard moves few
others.  A document's slot is its key's hash modulo the table length, so its
shard is one look into a table of fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, at least a hundred times the number of shards.
SLOTS = 65537


def _number(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}:{name}".encode(), digest_size=8).digest(), "little")


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index in ``shards`` that owns each slot.

    A shard's order is an arithmetic progression modulo ``slots`` (a prime, so it
    meets every slot) with a start and step drawn from the shard's name alone.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct names, at least one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number not below the number of shards")
    start = [_number(s, "start") % slots for s in shards]
    step = [_number(s, "step") % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    free, turn = slots, 0
    while free:
        shard = turn % len(shards)
        while owner[start[shard]] >= 0:
            start[shard] = (start[shard] + step[shard]) % slots
        owner[start[shard]] = shard
        free, turn = free - 1, turn + 1
    return owner


def assign_shards(
    docs: DataFrame, shards: Sequence[str], keys: Sequence[str | Column] = ("doc_id",), slots: int = SLOTS
) -> DataFrame:
    """The input as struct ``row`` with ``slot`` and ``shard`` (a name of ``shards``).

    ``slot`` is the hash of the key columns modulo ``slots``.  Rows with equal keys
    share a shard; null keys count as equal.  The table is broadcast: its size is
    ``slots`` rows, whatever the size of the input.
    """
    owner = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(owner.tolist())], "slot int, shard string"
    )
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return docs.select(F.struct("*").alias("row"), slot.alias("slot")).join(F.broadcast(table), "slot")


def write_shards(assigned: DataFrame, path: str, seed: int = 0) -> None:
    """Write each shard as a folder ``shard=<name>`` of Parquet files in shuffled order.

    Rows are dealt by slot, so one shard is written by many tasks.
    """
    rows = assigned.select("row.*", F.col("shard").alias("shard"), F.col("slot").alias("slot"))
    shuffled = rows.repartition("shard", "slot").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), *[c for c in ("slot",)]))
    shuffled.drop("slot").write.partitionBy("shard").parquet(path)
