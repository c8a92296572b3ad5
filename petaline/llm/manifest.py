"""A Merkle manifest: digests that prove which documents a dataset holds.

Every document has a leaf digest.  Three neighbours at a time are hashed together,
level by level, until each source has one digest, and the sources' digests
are brought together in the same way.  Whoever knows the root can then check a single document
with the few digests beside its way to the root.

A large tree is kept as aligned subtrees of a few levels, one row each.  Their roots are
the leaves of the subtrees above, and so on up to the root, so that no task ever holds
more than one subtree of a source.  Inside a row the digests lie in the van Emde Boas order: a
tree is split at half its height, and the top and each of the trees below are stored one
after another, split in the same way.  Nodes near each other in the tree are near each other in
the row at any scale, and the address of a node follows from its level and number alone.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import saved
from petaline.llm.places import placed

#: Nodes that are hashed together.
FAN = 3
#: Levels of a full subtree above its leaves.
HEIGHT = 6
DIGEST_BYTES = 32

STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_size(levels: int) -> int:
    """Nodes of a complete tree."""
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where the nodes ``number`` of one ``depth`` (root: 0) lie in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(number)
    top = levels // 2
    if depth < top:
        return address(top, depth, number)
    below = FAN ** (depth - top)
    part = tree_size(top) + number // below * tree_size(levels - top)
    return part + address(levels - top, depth - top, number % below)


@functools.cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Addresses of all nodes of each depth."""
    return tuple(address(levels, depth, np.arange(FAN**depth)) for depth in range(levels))


def build_tree(leaves: list[str], height: int) -> bytes:
    """All digests of a subtree of so many levels above its leaves; places without a node hold zeros."""
    where = addresses(height + 1)
    tree = np.zeros((tree_size(height + 1), DIGEST_BYTES), dtype=np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        tree[where[depth][: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST_BYTES)
        level = [sha256("".join(level[k : k + FAN]).encode()).hexdigest() for k in range(0, len(level), FAN)]
    return tree.tobytes()


def height_of(leaves: int) -> int:
    """Levels above so many leaves until one node is left."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return height


def siblings(tree: bytes, leaves: int) -> list[tuple[tuple[str, str], ...]]:
    """For each leaf, from the bottom up, the digests to the left and right of its way to the subtree's root."""
    height = next(h for h in itertools.count() if tree_size(h + 1) * DIGEST_BYTES == len(tree))
    ways: list[tuple[tuple[str, str], ...]] = [()]
    for depth in range(1, height + 1):
        count = -(-leaves // FAN ** (height - depth))
        row = [tree[k : k + DIGEST_BYTES].hex() for k in (addresses(height + 1)[depth][:count] * DIGEST_BYTES).tolist()]
        runs = [row[k - k % FAN : k - k % FAN + FAN] for k in range(count)]
        beside = [("".join(run[: k % FAN]), "".join(run[k % FAN + 1 :])) for k, run in enumerate(runs)]
        ways = [(beside[k], *ways[k // FAN]) for k in range(count)]
    return ways


def _grow(height: int):
    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            digests = members.flatten().field("digest")
            ends = (members.offsets.to_numpy() - members.offsets[0].as_py()).tolist()
            trees = []
            for start, end, alone in zip(ends, ends[1:], batch.column("alone").to_pylist()):
                leaves = digests.slice(start, end - start).to_pylist()
                trees.append(build_tree(leaves, height_of(len(leaves)) if alone else height))
            roots = [tree[:DIGEST_BYTES].hex() for tree in trees]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(trees, pa.binary()), pa.array(roots, pa.string())],
                [*batch.schema.names, "tree", "digest"],
            )

    return grown


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per member of each subtree, with the digests beside its way to the root."""
    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1)
            members = row.column("members").flatten()
            above = [(s["left"], s["right"]) for s in row.column("above")[0].as_py()]
            ways = [[*way, *above] for way in siblings(row.column("tree")[0].as_py(), len(members))]
            first = pa.array(np.zeros(len(members), np.int64))
            repeated = [row.column(c).take(first) for c in ("of", "subroot")]
            yield pa.RecordBatch.from_arrays([*repeated, members, pa.array(ways, steps)], ["of", "subroot", "member", "steps"])


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def grow(nodes: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The subtrees over ``nodes`` (``of``, ``place``, ``digest`` and others), from the leaves to the last roots.

    Each table has a row per subtree: ``of`` (the tree), ``place`` (its number among those of the
    tree), ``members`` (its nodes in order), ``alone`` (whether it reaches the tree's root), ``tree``
    (its digests) and ``digest`` (its root).
    """
    span, levels = FAN**height, []
    while True:
        sizes = nodes.groupBy(F.col("of").alias("sized")).agg((F.max("place") < span).alias("alone"))
        inside = F.struct("place", *[c for c in nodes.columns if c not in ("of", "place")])
        grouped = nodes.groupBy("of", F.floor(F.col("place") / span).alias("place")).agg(
            F.array_sort(F.collect_list(inside)).alias("members")
        )
        rows = grouped.join(sizes, F.col("of").eqNullSafe(F.col("sized"))).drop("sized")
        schema = ", ".join(f"{c} {_type(rows, c)}" for c in rows.columns)
        levels.append(saved(rows.mapInArrow(_grow(height), f"{schema}, tree binary, digest string")))
        nodes = levels[-1].where("not alone").select("of", "place", "digest")
        if nodes.isEmpty():
            return levels


def walk(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``of``, ``subroot``, ``member`` and ``steps`` of every node that ``levels`` were grown from.

    ``tops`` has for each tree (``top_of``) its ``subroot``, passed on as it is, and the steps above it.
    """
    found = None
    for rows in reversed(levels):
        rows = rows.join(tops, F.col("of").eqNullSafe(F.col("top_of")))
        above = F.col("top_steps")
        if found is not None:
            lower = found.select(
                F.col("of").alias("above_of"), F.col("member.place").alias("above_place"), F.col("steps").alias("above_steps")
            )
            same = F.col("of").eqNullSafe(F.col("above_of")) & (F.col("place") == F.col("above_place"))
            rows = rows.join(lower, same & ~F.col("alone"), "left")
            above = F.when(F.col("alone"), above).otherwise(F.col("above_steps"))
        rows = rows.select("of", "subroot", "members", "tree", above.alias("above"))
        member = rows.schema["members"].dataType.elementType.simpleString()
        found = rows.mapInArrow(_walk, f"of {_type(rows, 'of')}, subroot {_type(rows, 'subroot')}, member {member}, steps {STEPS}")
    return found


def prove(leaves: DataFrame, group: str, order: str, height: int = HEIGHT) -> DataFrame:
    """Build the manifest over ``leaves`` and return the way of every leaf to the root.

    ``leaves`` has ``digest``, the columns ``group`` (a tree each) and ``order`` (the leaves' order in
    it, then by digest), and any others.  Returns ``leaf`` (a struct of the other columns), ``group``,
    ``subroot`` (the group's digest), ``root`` and ``steps``: from the bottom up, the digests ``left`` and
    ``right`` of the way.  Groups are in order of their names in UTF-8.  Nulls come first, as group
    and in order; repeated rows are leaves of their own, and an empty table gives no rows.
    """
    others = F.struct(*[F.col(c) for c in leaves.columns if c != group])
    nodes = saved(leaves.select(F.col(group).alias("of"), F.col(order).alias("at"), "digest", others.alias("leaf")))
    trees = grow(placed(nodes, "of", ("at", "digest")).drop("at"), height)
    subroots = _roots(trees).select(F.lit(0).alias("of"), F.col("of").alias("name"), "digest")
    crown = grow(placed(subroots, "of", ("name",)), height)
    root = _roots(crown).select(
        F.col("of").alias("top_of"), F.col("digest").alias("subroot"), F.array().cast(STEPS).alias("top_steps")
    )
    tops = walk(crown, root).select(
        F.col("member.name").alias("top_of"),
        F.struct(F.col("member.digest").alias("subroot"), F.col("subroot").alias("root")).alias("subroot"),
        F.col("steps").alias("top_steps"),
    )
    return walk(trees, saved(tops)).select("member.leaf", F.col("of").alias(group), "subroot.*", "steps")


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``of`` and ``digest`` of every tree's root."""
    return functools.reduce(DataFrame.unionByName, [rows.where("alone").select("of", "digest") for rows in levels])


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf digest leads to with the digests beside its way."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest over all digests beside a way, from the bottom up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
