"""Classes of near-duplicate documents from dart signatures.

A document is a weighted set of runs of five words.  Every run throws darts:
a fixed, hashed sequence of points above its weight interval, each with a
height and a coordinate.  A coordinate's lowest dart is the document's value
there, and two documents agree in a coordinate with a probability equal to
their weighted Jaccard similarity.  Only darts below a height at which about
``k log k`` are expected are thrown, so a signature costs little more than
reading the text once.

Documents that agree in all coordinates of a band are compared by their texts.
Where too many agree to compare all pairs, those that can be similar are found by
their rarest runs: two sets that share enough also share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import saved, small_batches, text_of
from petaline.llm.components import component_ids
from petaline.llm.word_hashes import distinct, hash_shingles, hash_words, mixed

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: What is left of groups up to this size after a comparison with one member is compared pair by pair.
SMALL = 48
#: Counters for how common runs are.  Runs that share one are taken for equally common, which costs time but no pairs.
COUNTERS = 1 << 20
#: Texts with a common rare run that one task compares with others.
SALTED = 256


def _throw(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, height: np.ndarray, k: int):
    """All darts below their set's height: place (set and coordinate), rank and name of each."""
    darts, low, level = [], 0.0, 0
    while True:
        width = max(low, 1.0)
        active = np.flatnonzero(weights > low)
        if not len(active):
            break
        seed = mixed(elements[active] + np.uint64((level + 1) * 0xA0761D6478BD642F % 2**64))
        rank, throw = np.zeros(len(active)), 0
        while len(active):
            throw += 1
            name = mixed(seed + np.uint64(throw * 0xE7037ED1A0B428DB % 2**64))
            rank = rank - np.log(((name >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
            below = rank < height[owner[active]]
            active, seed, rank, name = active[below], seed[below], rank[below], name[below]
            more = mixed(name)
            hit = low + width * (more & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 < weights[active]
            place = owner[active] * k + ((more >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
            darts.append((place[hit], rank[hit], name[hit]))
        low, level = low + width, level + 1
    return (np.concatenate(column) for column in zip(*darts))


def dart_signatures(elements: np.ndarray, counts: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Signatures of weighted sets: one row of ``k`` hashes for each set.

    ``elements`` holds the sets one after the other, ``counts`` how many each has.
    Weights are cut into the intervals [0,1), [1,2), [2,4), ...; each interval of an
    element throws its own darts, and those beyond the element's weight miss.  Sets in
    which a coordinate got no dart throw again up to twice the height.  A set without
    elements has the signature 0.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(owner, weights=weights, minlength=len(counts))
    height = (k * np.log(k) + 2 * k) / np.maximum(total, 1e-12)
    signature = np.zeros((len(counts), k), dtype=np.uint64)
    todo = total > 0
    while todo.any():
        thrown = todo[owner]
        place, rank, name = _throw(elements[thrown], owner[thrown], weights[thrown], height, k)
        order = np.lexsort((rank, place))
        place, first = np.unique(place[order], return_index=True)
        signature.ravel()[place] = name[order][first]
        todo &= np.bincount(place // k, minlength=len(counts)) < k
        height = height * 2
    return signature


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, "text"):
            elements, counts, _ = distinct(*hash_shingles(*hash_words(part.column("text"))))
            signature = dart_signatures(elements, counts, np.ones(len(elements)), BANDS * ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
            for row in range(ROWS):
                keys = mixed(keys + signature[:, row::ROWS])
            ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS)
            lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), lists], ["id", "key", "bands"])


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, "text_a", "text_b"):
            sides = [distinct(*hash_shingles(*hash_words(part.column(c))))[:2] for c in ("text_a", "text_b")]
            shingles = np.concatenate([s for s, _ in sides])
            pair = np.concatenate([np.repeat(np.arange(len(part)), n) for _, n in sides])
            order = np.lexsort((shingles, pair))
            shingles, pair = shingles[order], pair[order]
            common = (shingles[1:] == shingles[:-1]) & (pair[1:] == pair[:-1])
            both = np.bincount(pair[1:][common], minlength=len(part))
            either = sides[0][1] + sides[1][1] - both
            # Two texts without words are equal.
            similarity = np.where(either == 0, 1.0, both / np.maximum(either, 1))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similarity)], ["a", "b", "similarity"])


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts share enough of their runs of words."""
    sides = pairs
    for side in ("b", "a"):
        sides = sides.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    compared = sides.select("a", "b", "text_a", "text_b").mapInArrow(_similarities, "a bigint, b bigint, similarity double")
    return compared.where(F.col("similarity") >= similarity).select("a", "b")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"))


def _centre_pairs(rows: DataFrame) -> DataFrame:
    """Every member of a group with the one that shares most bands with others.

    In a group of edited copies that is the text that they were made from.
    ``rows`` has ``group``, ``id`` and ``weight``.
    """
    centres = rows.groupBy("group").agg(F.max(F.struct("weight", "id")).alias("c")).select("group", F.col("c.id").alias("b"))
    return _ordered(rows.join(centres, "group").where("id != b")).distinct()


def _group_pairs(rows: DataFrame) -> DataFrame:
    """All pairs of different classes in a group.  ``rows`` has ``group``, ``id`` and ``class``."""
    other = rows.select("group", F.col("id").alias("b"), F.col("class").alias("class_b"))
    return _ordered(rows.join(other, "group").where("id > b and class != class_b"))


def _run_counts(texts: DataFrame) -> np.ndarray:
    """About how many texts have a run of words, by the run's counter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in small_batches(batch, "text"):
                runs = distinct(*hash_shingles(*hash_words(part.column("text"))))[0]
                np.add.at(total, (runs % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    sums = texts.select("text").mapInArrow(counted, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in sums.toArrow().to_batches():
        counts[batch.column("counter").to_numpy()] = batch.column("n").to_numpy()
    return counts


def rare_run_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different classes, among them all that share ``similarity`` of their runs.

    ``texts`` has ``id``, ``class`` and ``text``.  With all runs in one order, rare ones first, a text
    of n runs can miss fewer than (1 - similarity) n + 1 of them in a similar one, so one
    of its first so many is also among the other's first.
    """
    common = texts.sparkSession.sparkContext.broadcast(_run_counts(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                runs, sizes, _ = distinct(*hash_shingles(*hash_words(part.column("text"))))
                text = np.repeat(np.arange(len(part)), sizes)
                order = np.lexsort((runs, common.value[(runs % np.uint64(COUNTERS)).astype(np.int64)], text))
                place = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                first = place <= sizes[text] - np.ceil(similarity * sizes[text] - 1e-6)
                of = pa.array(text[first])
                columns = [pa.array(runs[order][first].view(np.int64)), part.column("id").take(of), part.column("class").take(of)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sizes[text][first]), pa.array(place[first])], ["run", "id", "class", "size", "place"]
                )

    rows = saved(texts.select("id", "class", "text").mapInArrow(rarest, "run bigint, id bigint, class bigint, size bigint, place bigint"))
    # Of two classes at most one is the largest, so only members of the others look for partners.
    groups = saved(
        rows.groupBy("run")
        .agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), F.mode("class", True).alias("main"))
        .where("low != high")
        .select("run", "main", F.ceil(F.col("n") / SALTED).cast("int").alias("salts"))
    )
    shared = rows.join(groups, "run")
    seekers = shared.where("class != main").withColumn("salt", F.pmod(F.xxhash64("id"), F.col("salts")).cast("int"))
    others = shared.select(
        "run",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        *[F.col(c).alias(f"{c}_b") for c in ("id", "class", "size", "place")],
    )
    # The most that two texts can share if this run is the first that both have.
    most = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    enough = most >= similarity / (1 + similarity) * (F.col("size") + F.col("size_b")) - 1e-6
    found = seekers.join(others, ["run", "salt"]).where((F.col("class") != F.col("class_b")) & enough)
    return _ordered(found.withColumnRenamed("id_b", "b")).distinct()


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the document's class, for every row.

    Documents are of one class if a chain of texts leads from one to the other in which
    neighbours share at least ``similarity`` of their distinct runs of five words.  Equal
    texts are always of one class; so are all texts without words.  Null text counts as empty.
    A row without id is known by a hash of its text.  Ids are whole numbers; rows
    that repeat an id with another text join the classes of both.

    Equal texts are put together first, so a text that makes up a third of the table is
    compared once.  Groups of similar texts that agree in a band are first compared with
    their centre.  If that leaves several classes, small groups compare all pairs between
    them, and texts of larger ones those pairs that share a rare run of words.
    """
    text = text_of(text_col)
    own = docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.xxhash64(text)).alias("id"), F.sha2(text, 256).alias("key"), text.alias("text")
    )
    signed = saved(own.mapInArrow(_band_keys, "id bigint, key string, bands array<bigint>"))
    firsts = signed.groupBy("key").agg(F.min("id").alias("first"))
    members = saved(signed.join(firsts, "key").select("id", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")))
    nodes = members.where("bands is not null").select("id", "bands").dropDuplicates(["id"])
    copies = members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    banded = nodes.select("id", F.posexplode("bands").alias("band", "group"))
    sizes = banded.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    rows = saved(banded.join(sizes, "group"))
    weights = saved(rows.groupBy("id").agg(F.sum("size").alias("weight")))
    texts = saved(own.select("id", "text").join(weights.select("id"), "id", "left_semi").dropDuplicates(["id"]))

    links = saved(_links(saved(_centre_pairs(rows.join(weights, "id"))), texts, similarity))
    classes = saved(
        weights.select("id").join(component_ids(links), "id", "left").select("id", F.coalesce("component", "id").alias("class"))
    )
    known = rows.where("size > 2").join(classes, "id")
    divided = known.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    left = saved(known.join(divided.select("group"), "group", "left_semi").select("group", "size", "id", "class"))
    pairs = _group_pairs(left.where(F.col("size") <= SMALL))
    large = saved(left.where(F.col("size") > SMALL).select("id", "class").distinct())
    if not large.isEmpty():
        pairs = pairs.unionByName(rare_run_pairs(texts.join(large, "id"), similarity))
    links = links.unionByName(saved(_links(saved(pairs.distinct()), texts, similarity)))
    joined = component_ids(links.unionByName(copies))
    return members.select("id").join(joined, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id")
    )
