"""The manifest against a tree that is built level by level. All rows are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from petaline.llm import manifest


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(leaves):
    """The root and, for each leaf, all digests beside its way."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    beside = []
    for leaf in range(len(leaves)):
        found = []
        for level in levels[:-1]:
            run = leaf - leaf % 3
            found += level[run:leaf] + level[leaf + 1 : run + 3]
            leaf //= 3
        beside.append(found)
    return levels[-1][0], beside


def test_addresses_split_the_tree_at_half_its_height():
    for levels in range(1, 8):
        found = np.concatenate(manifest.addresses(levels))
        assert sorted(found.tolist()) == list(range(manifest.tree_size(levels)))
    # Four levels: the two upper ones first, then nine trees of two levels.
    assert manifest.addresses(4)[1].tolist() == [1, 2, 3]
    assert manifest.addresses(4)[2][:2].tolist() == [4, 8] and manifest.addresses(4)[3][:4].tolist() == [5, 6, 7, 9]


def test_leaf_digest_states_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0] == joined("2:12", "-", "3:é:", "0:")


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_of_every_leaf(spark, height):
    sizes = {None: 1, "": 3, "Z": 10, "a": 28, "é": 82, "b": 2}
    rows = [(s, k if k else None, joined(str(s), str(k)), "x") for s, n in sizes.items() for k in range(n)]
    rows.append(("b", 1, joined("b", "1"), "y"))
    leaves = spark.createDataFrame(rows, "source string, id int, digest string, place string").repartition(5)
    found = manifest.prove(leaves, "source", "id", height)
    folded = manifest.fold(F.col("leaf.digest"), F.col("steps")).alias("folded")
    got = found.select("source", "leaf.id", "leaf.digest", "leaf.place", "subroot", "root", folded, manifest.proof_digest(F.col("steps")))

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        members = sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] or 0, r[2]))
        trees[s] = members, *plain_tree([r[2] for r in members])
    root, above = plain_tree([trees[s][1] for s in order])
    expected = []
    for s, top in zip(order, above):
        members, subroot, beside = trees[s]
        expected += [(*r[:3], subroot, root, root, joined(*way, *top)) for r, way in zip(members, beside)]
    # The two equal leaves may stand in either order, so their other column is left out.
    assert sorted([(*r[:3], *r[4:]) for r in got.collect()], key=str) == sorted(expected, key=str)


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    leaves = spark.createDataFrame([("a", k, joined(str(k))) for k in range(5)], "source string, id int, digest string")
    found = manifest.prove(leaves, "source", "id")
    changed = found.select((manifest.fold(F.lit(joined("other")), F.col("steps")) == F.col("root")).alias("same"))
    assert [r[0] for r in changed.collect()] == [False] * 5
    assert manifest.prove(leaves.limit(0), "source", "id").isEmpty()
