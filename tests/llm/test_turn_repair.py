"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from petaline.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string"
MAY_END = {"", "a"}
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_faults(rows):
    seen, faults = set(), []
    for _, _, role, text in rows:
        said = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def plain_repair(rows):
    """The least cost, audit and repaired turns: all edits of one turn after another, the best for each last role."""
    best = {"": (0, "", ())}

    def offer(table, state, way):
        if state not in table or way[:2] < table[state][:2]:
            table[state] = way

    def with_inserted(table):
        for _ in range(2):
            for state, (cost, audit, turns) in list(table.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in NEXT:
                        offer(table, NEXT[state, role[0]], (cost + 3, audit + "I", (*turns, (role, ""))))
        return table

    best = with_inserted(best)
    for (_, _, role, text), fault in zip(rows, plain_faults(rows)):
        found = {}
        for state, (cost, audit, turns) in best.items():
            offer(found, state, (cost + 4, audit + "D", turns))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault else 0
            for new, letter, price in ((role or "", "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                if (state, new[:1]) in NEXT:
                    offer(found, NEXT[state, new[:1]], (cost + extra + price, audit + letter, (*turns, (new, text))))
        best = with_inserted(found)
    return min(best[state] for state in MAY_END if state in best)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "tool", None, "user", "assistant"]
    texts = ["Yes.", "No", "", " \n", None, "ok!", "x {}.", "y {}.\n", "z {}"]
    return [
        (conv, turn, rng.choice(roles), (rng.choice(texts) or "").format(turn) or None)
        for conv in range(150)
        for turn in range(rng.randint(1, 20))
    ]


@pytest.mark.parametrize("block_size", [3, 1024])
def test_repairs_are_the_cheapest(spark, turns, block_size):
    repaired = turn_repair.repair(spark.createDataFrame(turns, TURNS).repartition(4), block_size).cache()
    costs = dict(repaired.groupBy("conv_id").agg(F.sum("cost")).collect())
    rest = {r[0]: r[1:] for r in turn_repair.recite(repaired).collect()}
    for conv in range(150):
        rows = [r for r in turns if r[0] == conv]
        cost, audit, result = plain_repair(rows)
        text = "\n".join(f"{role}:{text}" for role, text in result)
        assert (costs[conv], *rest[conv]) == (cost, audit, sha256(text.encode()).hexdigest())
        found = sorted(repaired.where(F.col("conv_id") == conv).collect()) if conv < 3 else []
        assert [r["fault"] for r in found] == (plain_faults(rows) if found else [])
        assert [tuple(t) for r in found for t in r["repaired"]] == (list(result) if found else [])
    repaired.unpersist()


def test_odd_rows(spark):
    rows = [
        (None, None, "user", "Hello?", 1),
        (None, 2, "assistant", "Yes.", 1),
        (7, None, "user", "Same turn.", 1),
        (7, None, "user", "Same turn.", 1),
        (8, 1, None, None, 1),
    ]
    table = spark.createDataFrame(rows, TURNS + ", place int")
    found = [(r["conv_id"], r["place"], r["fault"], r["edit"]) for r in turn_repair.repair(table).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 0, "", "K"), (None, 1, "", "K"), (7, 0, "", "K"), (7, 1, "duplicate", "DI"), (8, 0, "blank", "D")], key=str
    )
    empty = turn_repair.repair(table.limit(0))
    assert empty.isEmpty() and turn_repair.recite(empty).isEmpty()


def test_roles_that_may_not_follow_each_other(spark):
    rows = [(1, k, role, f"{k}.") for k, role in enumerate(["system", "user", "user", "assistant", "tool", "user", "assistant", "system"])]
    found = turn_repair.repair(spark.createDataFrame(rows, TURNS), 3).orderBy("place")
    assert [r["illegal"] for r in found.collect()] == [False, False, True, False, True, True, False, True]
