"""Removal of lines that repeat, exactly or but for one character, across documents.

Equal lines are put together by their digests.  Lines that differ by one
inserted, deleted or replaced character are found by a segment join: cut into
two segments, one of them must be equal in both lines.  Each line is indexed
by its segments and its length, and looks itself up among lines of its own
length and of one character less, where a segment stands from the left or from
the right.  What meets there is verified with a banded edit distance.

If many lines share a segment, they are not compared with each other.  The
part outside that segment is cut in two again, and so on: lines that differ in
one place stay together down to that place, and others part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import digest, saved, text_of
from petaline.llm.components import component_ids

#: Shorter lines count as repeated only if they are equal.
NEAR_FROM = 16
#: Lines with a common segment that are compared pair by pair.
SMALL = 12


def _keys(length: Column, left: Column, right: Column, line: Column) -> Column:
    """The two halves of what lies between ``left`` and ``right`` characters, each left out once.

    Entries for lines of ``length`` and, from a longer line, for those of one less.
    """

    def key(shorter: int) -> Column:
        short = length - shorter
        inner = short - left - right
        half = F.floor(inner / 2).cast("int")

        def entry(a: Column, b: Column) -> Column:
            found = F.xxhash64(short, a, b, F.left(line, a), F.right(line, b))
            return F.struct(found.alias("key"), a.cast("int").alias("left"), b.cast("int").alias("right"), F.lit(shorter == 0).alias("indexed"))

        return F.array(entry(left + half, right), entry(left, right + inner - half))

    return F.concat(key(0), key(1))


def _shared(rows: DataFrame) -> DataFrame:
    """Keys under which an indexed line meets another, with the number of entries."""
    groups = rows.groupBy("key").agg(
        F.count("*").alias("entries"), F.min("id").alias("low"), F.max("id").alias("high"), F.max("indexed").alias("indexed")
    )
    return groups.where("low != high and indexed").select("key", "entries")


def near_equal_lines(lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between lines one edit apart that put all such lines into the right components.

    ``lines`` has ``id`` (equal for equal lines, orderable) and ``line`` of at least two characters;
    repeated rows are fine.
    """
    zero = F.lit(0)
    keyed = lines.select("id", F.inline(_keys(F.length("line"), zero, zero, F.col("line"))))
    shared = saved(_shared(keyed))
    candidates = keyed.join(shared.select("key"), "key", "left_semi").select("id").distinct()
    texts = saved(lines.join(candidates, "id", "left_semi").dropDuplicates(["id"]))

    links = None
    rows = texts.select("id", "line", F.inline(_keys(F.length("line"), zero, zero, F.col("line"))))
    while True:
        rows = saved(rows.join(_shared(rows), "key"))
        small = rows.where(F.col("entries") <= SMALL)
        other = small.select("key", F.col("id").alias("b"), F.col("line").alias("other"), F.col("indexed").alias("b_indexed"))
        pairs = small.join(other, "key").where("id < b and (indexed or b_indexed)")
        found = pairs.where(F.levenshtein("line", "other", 1) >= 0).select(F.col("id").alias("a"), "b")
        large = rows.where(F.col("entries") > SMALL)
        # Down to one place: lines of one length differ just there, and a line one shorter has nothing there.
        place = F.length("line") - F.col("left") - F.col("right")
        ends = large.where(F.when(F.col("indexed"), place).otherwise(place - 1) <= 1)
        same = ends.where("indexed").groupBy("key").agg(F.min("id").alias("b"))
        stars = ends.where("indexed").join(same, "key").where("id != b").select(F.col("id").alias("a"), "b")
        # With one character to go, the longer lines hold the shorter one's character and another.
        gone = ends.select(
            "id",
            F.inline(
                F.when(F.col("indexed"), F.array(F.struct(F.col("line").alias("whole")))).otherwise(
                    F.array(
                        *[
                            F.struct(F.concat(F.left("line", F.col("left") + k), F.right("line", F.col("right") + 1 - k)).alias("whole"))
                            for k in (0, 1)
                        ]
                    )
                )
            ),
            "indexed",
            "key",
        )
        shorter = gone.where("indexed").select("key", "whole", F.col("id").alias("b"))
        longer = gone.where("not indexed").join(shorter, ["key", "whole"]).select(F.col("id").alias("a"), "b")
        found = saved(found.unionByName(stars).unionByName(longer).distinct())
        links = found if links is None else links.unionByName(found)
        more = large.where(F.when(F.col("indexed"), place).otherwise(place - 1) > 1)
        if more.isEmpty():
            return links
        length = F.length("line") - F.when(F.col("indexed"), 0).otherwise(1)
        inner = length - F.col("left") - F.col("right")
        half = F.floor(inner / 2).cast("int")

        def entry(a: Column, b: Column) -> Column:
            found = F.xxhash64("key", length, a, b, F.left("line", a), F.right("line", b))
            return F.struct(found.alias("key"), a.cast("int").alias("left"), b.cast("int").alias("right"))

        halves = F.array(entry(F.col("left") + half, F.col("right")), entry(F.col("left"), F.col("right") + inner - half))
        rows = more.select("id", "line", "indexed", F.inline(halves))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input as struct ``row`` with ``cleaned``, the text without repeated lines, and ``n_removed``.

    Of all lines that are equal or linked by single edits, the first stays: the one in the
    document with the smallest id, and there the earliest.  Lines without a word stay as they are.

    A null text gives a null ``cleaned``.  Rows that repeat an id and text are treated alike.
    """
    text = text_of(text_col)
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("of"), F.xxhash64(text).alias("version"), text.alias("text"))
    lines = own.select("of", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    near = near_equal_lines(
        lines.where(F.length("line") >= NEAR_FROM).select(digest(F.col("line")).alias("id"), "line")
    )
    classes = component_ids(near).select(F.col("id").alias("line_id"), "component")

    places = lines.select("of", "version", "line_no", digest(F.col("line")).alias("line_id"))
    place = F.struct("of", "version", "line_no")
    # Only lines that repeat go further.  Each class of them keeps its first place.
    equal = places.groupBy("line_id").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    merged = equal.join(classes, "line_id", "left").withColumn("class", F.coalesce("component", "line_id"))
    firsts = merged.where("component is not null").groupBy("component").agg(F.min("first").alias("class_first"))
    repeated = saved(
        merged.join(firsts, "component", "left")
        .where("n > 1 or component is not null")
        .select("line_id", "class", F.coalesce("class_first", "first").alias("first"))
    )
    found = places.join(repeated, "line_id").groupBy("of", "version", "class").agg(
        F.first("first").alias("first"), F.sort_array(F.collect_set("line_no")).alias("at")
    )
    elsewhere = ~(F.col("first.of").eqNullSafe(F.col("of")) & (F.col("first.version") == F.col("version")))
    gone = F.when(elsewhere, F.col("at")).otherwise(F.slice("at", 2, F.size("at")))
    removed = found.groupBy(F.col("of").alias("in_doc"), F.col("version").alias("in_version")).agg(F.flatten(F.collect_list(gone)).alias("gone"))
    joined = own.join(removed, F.col("of").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left")
    split = joined.select("row", "gone", F.split("text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cleaned = F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n")
    return split.select(
        "row",
        F.when(F.size("gone") > 0, cleaned).otherwise(F.col("row")[text_col]).alias("cleaned"),
        F.coalesce(F.greatest(F.size("gone"), F.lit(0)), F.lit(0)).alias("n_removed"),
    )
