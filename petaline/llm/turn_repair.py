"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation is empty, or has user and assistant speaking in turn, from a user's
to an assistant's turn, after at most one system turn.  Its grammar in Chomsky normal form
has a symbol for each pair of states ``p``, ``q`` (what was said last before and at the end of a
span) and the rules ``pq -> pr rq``.  A turn can be kept, given another role or deleted, and
turns can be inserted, each at a cost.

As in CYK parsing, a table holds for every span and symbol the cheapest derivation, of equal ones
that with the least audit string, the initials of its edits in order.  Cells of longer spans are made
from those of shorter ones, bottom-up.  Since the rules allow every split for every symbol, all splits
of a span give the same cell, and one split in the middle is enough: the work grows with the number of turns
and not with its cube.  Insertions before a turn are already part of its cell.

A cell keeps the order of audits instead of their text.  All spans of a batch are combined at once
with numpy, blocks of turns first and then the blocks of each conversation, so that a conversation of
any length is parsed in many tasks.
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

from petaline.llm.common import WORD, digest, saved
from petaline.llm.places import placed

#: Turns that are parsed together.
BLOCK = 1024
RETAG, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Costs from here on mean that there is no derivation.
NEVER = 1 << 50

START, SYSTEM, USER, ASSISTANT = range(4)
#: Initials of roles by number, the last for all others; and the states that they lead to.
INITIALS = "sua"
AFTER = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (ASSISTANT, 1): USER, (USER, 2): ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ("", "truncated", "blank", "duplicate")


def speak(state: int) -> int:
    """The state after the turn that a repair would put in: the user's or the assistant's."""
    return ASSISTANT if state == USER else USER


def edits_of(role: int, fault: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and audit of the best edits around one turn, by the states before and after it."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before, inserted in itertools.product(range(4), range(3)):
        state = before
        for _ in range(inserted):
            state = speak(state)
        ways = [(state, DELETE, "D")]
        if FAULTS[fault] not in ("blank", "duplicate"):
            cut_off = CUT_OFF if FAULTS[fault] == "truncated" else 0
            ways.append((speak(state), RETAG + cut_off, "R"))
            if (state, role) in AFTER:
                ways.append((AFTER[state, role], cut_off, "K"))
        for after, cost, letter in ways:
            way = (cost + INSERT * inserted, "I" * inserted + letter)
            found[before, after] = min(way, found.get((before, after), way))
    return found


def _tables() -> tuple[np.ndarray, np.ndarray, list]:
    """Costs, orders and audits of single turns by kind (role, then fault) and states."""
    cost = np.full((16, 4, 4), NEVER)
    order = np.zeros((16, 4, 4), dtype=np.int64)
    audits = [[[""] * 4 for _ in range(4)] for _ in range(16)]
    for role, fault in itertools.product(range(4), range(4)):
        kind = role * 4 + fault
        for (p, q), (c, audit) in edits_of(role, fault).items():
            cost[kind, p, q], audits[kind][p][q] = c, audit
        for p, q in itertools.product(range(4), range(4)):
            order[kind, p, q] = sum(a < audits[kind][p][q] for a in audits[kind][p] if a)
    return cost, order, audits


TURN_COST, TURN_ORDER, TURN_AUDIT = _tables()
#: A kind for the time before the first turn, and which role's turn may follow which.
NOBODY = 16
MAY_FOLLOW = np.zeros((5, 4), dtype=bool)
MAY_FOLLOW[[0, 1, 2, 4, 4, 4, 4], [1, 2, 1, 0, 1, 2, 3]] = True
#: Numbers that describe the way through a block.
WAY = ("block", "before", "after", "closing", "previous")
#: Turns to insert at the end, by the last state.
CLOSING = np.array([0, 2, 1, 0])


class Spans:
    """Cells of whole sequences, made from those of their parts, level by level.

    ``cost`` and ``order`` have a 4 x 4 cell for each part of all sequences, one after another, and
    ``lengths`` the number of parts of each sequence, at least 1.
    """

    def __init__(self, cost: np.ndarray, order: np.ndarray, lengths: np.ndarray):
        self.levels = []
        while lengths.max(initial=1) > 1:
            number = np.arange(len(cost)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            left = np.flatnonzero(number % 2 == 0)
            paired = number[left] + 1 < np.repeat(lengths, lengths)[left]
            a, b = left[paired], left[paired] + 1
            total = cost[a][:, :, :, None] + cost[b][:, None, :, :]
            # Of equal costs the least audit of the first half wins; no audit there begins with another.
            middle = (total * 4 + order[a][:, :, :, None]).argmin(axis=2)
            first, second = np.arange(4)[None, :, None], np.arange(4)[None, None, :]
            at = np.arange(len(a))[:, None, None]
            audit = order[a][at, first, middle] * 4 + order[b][at, middle, second]
            best = np.minimum(total[at, first, middle, second], NEVER)
            audit = np.where(best < NEVER, audit, 16)
            cost, order = cost[left], order[left]
            cost[paired] = best
            order[paired] = (audit[:, :, :, None] > audit[:, :, None, :]).sum(axis=3)
            self.levels.append((paired, middle))
            lengths = -(-lengths // 2)
        self.cost, self.order = cost, order

    def ways(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States before and after every part on the best way between the given ones of each sequence."""
        for paired, middle in reversed(self.levels):
            between = middle[np.arange(len(middle)), before[paired], after[paired]]
            sizes = 1 + paired
            starts = np.cumsum(sizes) - sizes
            wide_before, wide_after = np.repeat(before, sizes), np.repeat(after, sizes)
            wide_after[starts[paired]] = between
            wide_before[starts[paired] + 1] = between
            before, after = wide_before, wide_after
        return before, after


def _lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Values and lengths of an array column."""
    return column.flatten(), np.diff(column.offsets.to_numpy())


def _rebuilt(values: np.ndarray, like: pa.Array) -> pa.Array:
    """Numbers as an array column with the lengths of another."""
    offsets = pa.array(like.offsets.to_numpy() - like.offsets[0].as_py(), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64()))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of blocks of turns."""
    for batch in batches:
        kinds, lengths = _lists(batch.column("kind"))
        kinds = kinds.to_numpy()
        spans = Spans(TURN_COST[kinds], TURN_ORDER[kinds], lengths)
        columns = [pa.array(list(x.reshape(-1, 16)), pa.list_(pa.int64())) for x in (spans.cost, spans.order)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cost", "order"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each block on the best way through its conversation."""
    for batch in batches:
        blocks, lengths = _lists(batch.column("blocks"))
        cells = [blocks.field(name).flatten().to_numpy().reshape(-1, 4, 4) for name in ("cost", "order")]
        spans = Spans(*cells, lengths)
        end = ((spans.cost[:, START] + INSERT * CLOSING) * 4 + spans.order[:, START]).argmin(axis=1)
        before, after = spans.ways(np.zeros_like(end), end)
        last = np.zeros(len(before), dtype=np.int64)
        last[np.cumsum(lengths) - 1] = CLOSING[end]
        previous = np.roll(blocks.field("last").to_numpy(), 1)
        previous[np.cumsum(lengths) - lengths] = NOBODY
        numbers = (blocks.field("block").to_numpy(), before, after, last, previous)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[_rebuilt(x, batch.column("blocks")) for x in numbers]], ["conv_id", *WAY]
        )


@functools.cache
def replacement(edit: str, state: int, role: int) -> list[tuple[str | None, bool]]:
    """Role (none: its own) and whether it has a text for each turn that comes in place of one."""
    turns = []
    for letter in edit:
        if letter == "K":
            state = AFTER[state, role]
            turns.append((None, True))
        elif letter != "D":
            state = speak(state)
            turns.append((NAMES[state], letter == "R"))
    return turns


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every turn, what comes in its place, and whether it may not follow the turn before it."""
    for batch in batches:
        kinds, lengths = _lists(batch.column("kind"))
        kinds = kinds.to_numpy()
        outside, previous = [batch.column(name).to_numpy() for name in ("before", "after")], batch.column("previous").to_numpy()
        before, after = Spans(TURN_COST[kinds], TURN_ORDER[kinds], lengths).ways(*outside)
        starts = np.cumsum(lengths) - lengths
        edits = [TURN_AUDIT[k][p][q] for k, p, q in zip(kinds.tolist(), before.tolist(), after.tolist())]
        for at, count in zip((starts + lengths - 1).tolist(), batch.column("closing").to_pylist()):
            edits[at] += "I" * count
        put = [replacement(*x) for x in zip(edits, before.tolist(), (kinds // 4).tolist())]
        earlier = np.roll(kinds, 1)
        earlier[starts] = previous
        place = np.arange(len(kinds)) + np.repeat(batch.column("first").to_numpy() - starts, lengths)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(np.repeat(np.arange(len(batch)), lengths))),
                pa.array(place),
                pa.array(edits, pa.string()),
                pa.array(put, pa.list_(pa.struct([("role", pa.string()), ("spoken", pa.bool_())]))),
                pa.array(~MAY_FOLLOW[earlier // 4, kinds // 4]),
            ],
            ["conv_id", "place", "edit", "put", "illegal"],
        )


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation and their first ``fault``, if any.

    Blank turns have nothing but white space, duplicates repeat role and text of an earlier turn of the
    conversation, and truncated ones don't end in ``.``, ``!`` or ``?``.
    """
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = placed(own, "conv_id", ("turn", "role", "text")).withColumn("said", digest(F.col("role"), F.col("text")))
    firsts = rows.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("same")).agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("same"))
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    return rows.join(firsts.where("times > 1"), same, "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _kind() -> Column:
    """Number of a turn's kind, from the initial of its role and its fault."""
    initial = (F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))) + 3) % 4
    return (initial * 4 + F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1).cast("int")


def repair(turns: DataFrame, block_size: int = BLOCK) -> DataFrame:
    """The cheapest repair of every conversation, one row per turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``place`` (from 0, in order of the
    turns' numbers, nulls first, then role and text), ``turn``, ``role``, ``text``, ``fault``, ``illegal`` (whether its role may
    not follow the one before), ``edit`` (``K`` keep, ``R`` give another role, ``D`` delete and ``I`` insert, in order),
    ``cost`` and ``repaired``, the turns that come in its place.  Blank and repeated turns are always deleted.  A null role
    or text counts as empty, rows without ``conv_id`` are one conversation, repeated rows are
    duplicates, other columns are left out, and an empty table gives no rows.
    """
    rows = saved(with_faults(turns))
    conv = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    sequences = rows.groupBy("conv_id", F.floor(F.col("place") / block_size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", _kind().alias("kind")))).alias("turns")
    )
    cells = saved(
        sequences.select("conv_id", "block", "turns.kind").mapInArrow(
            _sum_up, f"{conv}, block bigint, kind array<int>, cost array<bigint>, order array<bigint>"
        )
    )
    cell = F.struct("block", "cost", "order", F.element_at("kind", -1).alias("last"))
    ways = (
        cells.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(cell)).alias("blocks"))
        .mapInArrow(_choose, ", ".join([conv, *[f"{name} array<bigint>" for name in WAY]]))
        .select(F.col("conv_id").alias("in_conv"), F.inline(F.arrays_zip(*WAY)))
        .withColumnRenamed("block", "in_block")
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("block") == F.col("in_block"))
    edits = (
        cells.join(ways, same)
        .select("conv_id", "kind", *WAY[1:], (F.col("block") * block_size).alias("first"))
        .mapInArrow(_edit, f"{conv}, place bigint, edit string, put array<struct<role:string,spoken:boolean>>, illegal boolean")
        .withColumnsRenamed({"conv_id": "in_conv", "place": "in_place"})
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("place") == F.col("in_place"))
    left_cut_off = (F.col("fault") == "truncated") & ~F.contains("edit", F.lit("D"))
    cost = sum(
        F.length(F.regexp_replace("edit", f"[^{letter}]", "")) * price
        for letter, price in (("R", RETAG), ("D", DELETE), ("I", INSERT))
    ) + F.when(left_cut_off, CUT_OFF).otherwise(0)
    repaired = F.transform(
        "put",
        lambda t: F.struct(
            F.coalesce(t["role"], "role").alias("role"), F.when(t["spoken"], F.col("text")).otherwise("").alias("text")
        ),
    )
    return rows.join(edits, same).select(
        *rows.columns, "illegal", "edit", cost.cast("bigint").alias("cost"), repaired.alias("repaired")
    )


def recite(repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``audit`` (all edits in order) and ``repaired_sha256`` of each repaired conversation.

    The digest is of its turns as ``role:text``, joined by line breaks.  One task reads the turns of a
    conversation in order, as the digest needs, but holds no more than a batch of them.
    """
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    turns = repaired.select("conv_id", "place", "edit", lines.alias("lines"))
    conv = turns.schema["conv_id"].dataType.simpleString()
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_recite, f"conv_id {conv}, audit string, repaired_sha256 string")
    )


def _recite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        ids, edits, lines = (batch.column(name).to_pylist() for name in ("conv_id", "edit", "lines"))
        for conv, edit, added in zip(ids, edits, lines):
            if current is None or current[0] != conv:
                done.append(current)
                current = (conv, [], sha256(), [])
            current[1].append(edit)
            for line in added:
                # All lines but the first come after a line break.
                current[2].update("".join([*current[3], line]).encode())
                current[3][:] = "\n"
        yield _recited(done, batch.column("conv_id").type)
        kind = batch.column("conv_id").type
    if current is not None:
        yield _recited([current], kind)


def _recited(conversations: list, kind: pa.DataType) -> pa.RecordBatch:
    rows = [(conv, "".join(edits), text.hexdigest()) for conv, edits, text, _ in filter(None, conversations)]
    columns = [pa.array([row[k] for row in rows], t) for k, t in enumerate((kind, pa.string(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "audit", "repaired_sha256"])
