"""Packing of documents into training sequences of fixed length.

Documents are tokenized, each followed by an end id, and cut only where one is
longer than a sequence.  How pieces go together is decided on the histogram
of their lengths alone, which has at most one entry per length:

1. All patterns of up to three lengths that fill a sequence exactly are listed.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram; the counts are rounded to whole numbers.
3. What is left is packed by best fit, longest first, many equal pieces at once.

The pieces of each length are then dealt to the places that the plan has for
that length.  The plan does not depend on the number of documents.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petaline.llm.common import byte_slices, saved, text_of

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Words whose ids a worker remembers.
REMEMBERED = 3 << 17
#: Words that are tokenized at once; what the tokenizer returns takes far more memory than their ids.
TOGETHER = 1 << 13
#: A stop or comma after a word.  Its last letter is one that stays a single letter in any normal form and case.
STOP = r"([a-zß-öø-į])([.,]) "
#: Bytes of text that are encoded at once; a longer text is taken alone.
SLICE_BYTES = 4 << 20
#: Pieces that are numbered together.
RANK_GROUP = 1 << 16


def patterns(length: int) -> np.ndarray:
    """All multisets of one to three positive numbers that add up to ``length``, padded with 0."""
    found = [np.array([[length, 0, 0]])]
    pair = np.arange((length + 1) // 2, length)
    found.append(np.stack([pair, length - pair, 0 * pair], axis=1))
    for largest in range(-(-length // 3), length - 1):
        rest = length - largest
        middle = np.arange((rest + 1) // 2, min(largest, rest - 1) + 1)
        found.append(np.stack([np.full(len(middle), largest), middle, rest - middle], axis=1))
    return np.concatenate(found)


def fit_counts(shapes: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts of patterns whose pieces come nearest to the histogram.

    Accelerated projected gradient descent on the squared error.  Longer pieces weigh
    more, since short ones left over are easily packed.
    """
    size = len(histogram)
    weight = np.arange(size) / (size - 1.0)
    used = shapes > 0

    def times(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(shapes[:, k], weights=x * used[:, k], minlength=size) for k in range(3))

    def back(r: np.ndarray) -> np.ndarray:
        return sum(r[shapes[:, k]] * used[:, k] for k in range(3))

    guess = np.ones(len(shapes))
    for _ in range(20):
        guess = back(weight * times(guess))
        norm = np.linalg.norm(guess)
        guess /= norm
    x = y = np.zeros(len(shapes))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - back(weight * (times(y) - histogram)) / (1.02 * norm))
        grown = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / grown * (new - x), grown
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and their counts that place every piece; ``histogram[l]`` pieces have length ``l``."""
    length, left, plan = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    shapes = patterns(length)
    shapes = shapes[(histogram[shapes] > 0).all(axis=1, where=shapes > 0)]
    if len(shapes):
        # Rounding running totals keeps what many small counts add up to.
        total = np.round(np.cumsum(fit_counts(shapes, histogram)))
        repeats = np.diff(total, prepend=0).astype(np.int64)
        for k in np.flatnonzero(repeats):
            pieces = tuple(int(p) for p in shapes[k] if p)
            count = min(int(repeats[k]), *(int(left[p]) // pieces.count(p) for p in pieces))
            if count > 0:
                plan.append((pieces, count))
                for p in pieces:
                    left[p] -= count
    return plan + best_fit(left)


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the open sequences with the least room that still hold it."""
    length, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms = np.zeros(length + 1, dtype=bool)

    def put(pieces: tuple[int, ...], count: int) -> None:
        room = length - sum(pieces)
        open_by_room.setdefault(room, []).append((pieces, count))
        rooms[room] = True

    for piece in range(length, 0, -1):
        while left[piece]:
            fitting = np.flatnonzero(rooms[piece:])
            if not len(fitting):
                fill = length // piece
                whole, rest = divmod(int(left[piece]), fill)
                if whole:
                    put((piece,) * fill, whole)
                if rest:
                    put((piece,) * rest, 1)
                break
            room = piece + int(fitting[0])
            pieces, count = open_by_room[room].pop()
            rooms[room] = bool(open_by_room[room])
            each = room // piece
            whole, rest = divmod(int(left[piece]), each)
            filled = min(count, whole)
            if filled:
                put(pieces + (piece,) * each, filled)
                left[piece] -= filled * each
                count -= filled
            if count and left[piece] < each and left[piece]:
                put(pieces + (piece,) * int(left[piece]), 1)
                left[piece] = 0
                count -= 1
            if count:
                open_by_room[room].append((pieces, count))
                rooms[room] = True
    return [group for groups in open_by_room.values() for group in groups]


class WordEncoder:
    """Encodes texts with tokenizers that drop white space and case and part letters from punctuation.

    The ids of a text are then those of its words, and of the stops and commas after them.  Each distinct
    word of a batch is looked up once, and words that have been seen are not tokenized again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), TOGETHER):
            part = new[at : at + TOGETHER]
            for word, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(encoded.ids, dtype="<u4").tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        cut = pc.split_pattern(pc.replace_substring_regex(texts, STOP, r"\1 \2 "), " ")
        words = cut.flatten().dictionary_encode()
        encoded = self.word_ids(words.dictionary.to_pylist())
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")
        sizes = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
        word = words.indices.to_numpy()
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        return ids[np.repeat(shift, lengths) + np.arange(ends[-1])], np.diff(ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()])


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which remembers words from one task to the next."""
    return WordEncoder(path)


def _pieces(tokenizer_path: str, length: int):
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for a, b in byte_slices(batch.column("text"), SLICE_BYTES):
                ids, counts = encoder.encode(batch.column("text").slice(a, b - a))
                ends = np.cumsum(counts).tolist()
                for doc_id, start, stop in zip(batch.column("doc_id")[a:b].to_pylist(), [0, *ends], ends):
                    text = ids[start:stop].tobytes() + end
                    for piece, at in enumerate(range(0, len(text), 4 * length)):
                        part = text[at : at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )
            pa.default_memory_pool().release_unused()

    return cut


def _placed(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]]):
    """A function that gives the k-th piece of a length its sequence and offset.

    Pieces of one length are dealt to runs of places: the same place in all sequences of
    a pattern.  The runs are broadcast; there are at most a few for each pattern.
    """
    runs, sequence, used = [], 0, {}
    for pieces, count in plan:
        offset = 0
        for piece in pieces:
            runs.append((piece, used.get(piece, 0), sequence, offset))
            used[piece] = used.get(piece, 0) + count
            offset += piece
        sequence += count
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((table[:, 0] << 48 | table[:, 1], table[:, 1:]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, runs = shared.value
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = np.searchsorted(first, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            sequence = runs[run, 1] + rank - runs[run, 0]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence), pa.array(runs[run, 2])],
                [*names, "sequence_id", "offset"],
            )

    return place


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is one
    piece with only the end id.  Repeated rows are packed as often as they occur, and a null
    id stays null.  An empty table gives no rows.
    """
    pieces = saved(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text_of(text_col).alias("text")).mapInArrow(
            _pieces(tokenizer_path, length), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        )
    )
    counts = pieces.groupBy("length").count().collect()
    histogram = np.zeros(length + 1, dtype=np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    # A piece's rank among those of its length: its rank in a hash group, after all groups before.
    groups = int(histogram.max()) // RANK_GROUP + 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    within = grouped.withColumn(
        "place", F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    )
    sizes = grouped.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = within.join(starts, ["length", "group"]).withColumn("rank", F.col("before") + F.col("place") - 1)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _placed(docs.sparkSession, plan_sequences(histogram)),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
