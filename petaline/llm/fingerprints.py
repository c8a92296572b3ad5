"""Text fingerprints from which the changed paragraphs can be recovered.

A fingerprint is an invertible Bloom lookup table: the digest of each
paragraph goes to one cell in each of three subtables, and a cell keeps how
many it got, their exclusive or and that of their check digests.  Subtracting
the table of one version from that of another cancels the common paragraphs.
A cell with one digest left gives it away; taking that digest out of its other
cells frees more, until nothing is left.  If too many paragraphs differ for
the table, peeling gets stuck and those versions are compared again with
larger tables.

A paragraph is a line; longer lines are cut from their start into pieces of
``PIECE`` characters.  Repeated paragraphs count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import saved

PIECE = 256
SUBTABLES = 3
#: Marks recovered digests among the cells.
FOUND = -1
#: Cells of a subtable in a stored fingerprint.
CELLS = 8
#: Passes over the subtables before a comparison counts as stuck.
PASSES = 4


def paragraph_digests(text: Column) -> Column:
    """Digests of a text's distinct paragraphs; an empty or null text has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PIECE}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: int, cells: Column) -> Column:
    """The cell of a digest in a subtable of 2^k cells: each subtable looks at other bits."""
    return F.shiftrightunsigned(digest, 20 * table).bitwiseAND(cells - 1)


def fingerprint(text: Column, digests: Column, cells: int = CELLS) -> Column:
    """The fingerprint of a text as a string, from the digests of its paragraphs.

    It holds the digest of the whole text, then count, exclusive or and check of every
    cell in hexadecimal.  Equal texts have equal fingerprints; null counts as empty.
    """

    def number(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    def shown(inside: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.concat(
            F.hex(F.size(inside)),
            F.lit("."),
            number(F.aggregate(inside, zero, lambda s, d: s.bitwiseXOR(d))),
            number(F.aggregate(inside, zero, lambda s, d: s.bitwiseXOR(F.xxhash64(d)))),
        )

    def subtable(table: int) -> Column:
        contents = F.transform(
            F.sequence(F.lit(0), F.lit(cells - 1)),
            lambda cell: F.filter(digests, lambda d: _cell(d, table, F.lit(cells)) == cell),
        )
        return F.transform(contents, lambda inside: F.when(F.size(inside) == 0, F.lit("")).otherwise(shown(inside)))

    tables = [subtable(table) for table in range(SUBTABLES)]
    return F.concat(number(F.xxhash64(F.coalesce(text, F.lit("")))), F.lit(":"), F.array_join(F.concat(*tables), ","))


def _difference(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Cells in which the tables of ``new`` and ``old``, with ``cells`` to a subtable, differ."""
    signed = F.concat(
        F.transform("new", lambda d: F.struct(d.alias("x"), F.lit(1).alias("n"))),
        F.transform("old", lambda d: F.struct(d.alias("x"), F.lit(-1).alias("n"))),
    )
    places = F.array(*[F.struct(F.lit(t).alias("table"), _cell(F.col("x"), t, F.col("cells")).alias("cell")) for t in range(SUBTABLES)])
    rows = versions.select(*keys, "cells", F.inline(signed)).select(*keys, "cells", "x", "n", F.inline(places))
    return _summed(rows.withColumn("check", F.xxhash64("x")), keys)


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add up what falls into the same cell; cells without content go."""
    cells = rows.groupBy(*keys, "cells", "table", "cell").agg(
        F.sum("n").cast("int").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("check").alias("check")
    )
    return cells.where("n != 0 or x != 0")


def _peel(rows: DataFrame, keys: list[str], table: int) -> DataFrame:
    """Take the single digests of one subtable out of all three.

    A digest has one cell in a subtable, so none is taken out twice.  A digest that is
    recovered is kept as a cell of a subtable ``FOUND`` in the place that it names.
    """

    def row(table: int, cell: Column, n: Column, check: Column) -> Column:
        return F.struct(F.lit(table).alias("table"), cell.alias("cell"), n.alias("n"), F.col("x"), check.alias("check"))

    n, x, check, cells = F.col("n"), F.col("x"), F.col("check"), F.col("cells")
    single = (F.col("table") == table) & (F.abs(n) == 1) & (F.xxhash64("x") == check)
    others = [row(t, _cell(x, t, cells), -n, check) for t in range(SUBTABLES) if t != table]
    same = F.struct("table", "cell", "n", "x", "check")
    out = F.when(single, F.array(row(FOUND, x, n, check), *others)).otherwise(F.array(same))
    return _summed(rows.select(*keys, "cells", F.inline(out)), keys)


def changed_paragraphs(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The paragraph digests that only one of two versions has.

    ``versions`` has key columns, not null and unique together, and the arrays ``new`` and
    ``old`` from ``paragraph_digests``.  Returns the keys, ``digest`` and ``n``: 1 if the new
    version has it, -1 if the old one has.  Equal versions give no rows.  Tables start with
    room for about as many changes as there are paragraphs; comparisons that get stuck are
    repeated with tables four times as large until none is left.
    """
    paragraphs = F.size("new") + F.size("old")
    start = F.greatest(F.lit(2), F.pow(F.lit(2), F.ceil(F.log2(0.55 * paragraphs + 1)))).cast("bigint")
    waiting, out = versions.select(*keys, "new", "old", start.alias("cells")), None
    while True:
        # Dealt by the first key once; all sums below then stay within their partition.
        rows = _difference(waiting.repartition(keys[0]), keys)
        for step in range(PASSES * SUBTABLES):
            rows = _peel(rows, keys, step % SUBTABLES)
        changes = rows.groupBy(*keys).agg(
            F.count(F.when(F.col("table") != FOUND, 1)).alias("stuck"),
            F.collect_list(F.when(F.col("table") == FOUND, F.struct(F.col("x").alias("digest"), "n"))).alias("changes"),
        )
        changes = saved(changes)
        found = changes.where("stuck = 0").select(*keys, F.inline("changes"))
        out = found if out is None else out.unionByName(found)
        stuck = changes.where("stuck > 0").select(*keys)
        if stuck.isEmpty():
            return out
        waiting = waiting.join(stuck, keys, "left_semi").withColumn("cells", 4 * F.col("cells"))


def likeness(n_new: Column, n_old: Column, n_changed: Column) -> Column:
    """Common paragraphs of all distinct ones, 0 to 1; two texts without paragraphs are alike."""
    both = n_new + n_old
    return F.when(both == 0, F.lit(1.0)).otherwise((both - n_changed) / (both + n_changed))
