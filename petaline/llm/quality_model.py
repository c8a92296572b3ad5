"""Ordinal regression on graded documents.

A document has one score, the sum of the weights of its hashed features, and
ordered thresholds cut the score's range into grades: the chance of a grade up
to ``j`` is the logistic function of threshold ``j`` less the score.  All
grades share the weights, so each graded document informs every threshold.

Features are the distinct words of the whole text, without capitals, full stops and commas, and its shape: the shares of
symbols, capitals and different words and the mean length of words, each as
one of a few levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaline.llm.common import small_batches, text_of
from petaline.llm.word_hashes import distinct, hash_words, mixed, plain_bytes, text_bytes

FEATURES = 1 << 18
#: Graded documents that the model is fitted on, the first in order of a hash of their ids.
SAMPLE_ROWS = 8000
#: Graded documents that a feature must occur in to get a weight.
COMMON = 8
#: Strength of the pull of weights towards 0.
PENALTY = 3.0


@dataclass
class OrdinalModel:
    """Weights by feature and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, one text after the other, and how many each has."""
    words, counts = hash_words(texts, plain_bytes())
    unique, n_unique, _ = distinct(words, counts)
    data, ends = text_bytes(texts)

    def share(of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(of, dtype=np.int64)))
        return np.diff(total[ends]) / np.maximum(np.diff(ends), 1)

    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>!?=_{}[]", dtype=np.uint8))
    capitals = (data >= 65) & (data <= 90)
    shape = np.stack(
        [
            np.digitize(share(symbols), [0.002, 0.01, 0.03, 0.1, 0.3]),
            np.digitize(share(capitals), [0.005, 0.02, 0.06, 0.15, 0.4]),
            np.digitize(n_unique / np.maximum(counts, 1), [0.02, 0.1, 0.2, 0.35, 0.5, 0.8]),
            np.digitize(np.diff(ends) / np.maximum(counts, 1), [3, 4, 5, 7, 9, 12, 20]),
        ],
        axis=1,
    ).astype(np.uint64)
    shape = mixed(shape + np.arange(1, 5, dtype=np.uint64) * np.uint64(1000))
    all_counts = n_unique + shape.shape[1]
    out = np.empty(int(all_counts.sum()), dtype=np.uint64)
    is_shape = np.zeros(len(out), dtype=bool)
    last = np.cumsum(all_counts)
    for k in range(shape.shape[1]):
        out[last - 1 - k] = shape[:, k]
        is_shape[last - 1 - k] = True
    out[~is_shape] = unique
    return (out % np.uint64(FEATURES)).astype(np.int32), all_counts


def fit(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, levels: int, steps: int = 80) -> OrdinalModel:
    """Fit weights and thresholds by gradient ascent on the penalized likelihood.

    Steps are scaled by each weight's past gradients, so that rare words count too.
    Without graded documents every text gets the highest grade.
    """
    if not len(grades):
        return OrdinalModel(np.zeros(FEATURES), np.arange(levels - 1) - 20.0)
    row = np.repeat(np.arange(len(counts)), counts)
    # Words of a few documents would only learn those documents by heart.
    common = np.bincount(features, minlength=FEATURES) >= COMMON
    row, features = row[common[features]], features[common[features]]
    below = np.array([(grades <= j).mean() for j in range(levels - 1)]).clip(0.001, 0.999)
    thresholds = np.log(below / (1 - below)) + np.arange(levels - 1) * 1e-3
    weights, past, past_t = np.zeros(FEATURES), np.full(FEATURES, 1e-3), np.full(levels - 1, 1e-3)
    for _ in range(steps):
        score = np.bincount(row, weights=weights[features], minlength=len(counts))
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        upper[grades == levels - 1], lower[grades == 0] = 1.0, 0.0
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(features, weights=(upper + lower - 1)[row], minlength=FEATURES) - PENALTY * weights
        slope_t = np.bincount(grades, weights=upper * (1 - upper) / chance, minlength=levels)[:-1]
        slope_t -= np.bincount(grades, weights=lower * (1 - lower) / chance, minlength=levels)[1:]
        past += slope**2
        past_t += slope_t**2
        weights += 0.2 * slope / np.sqrt(past)
        thresholds = np.maximum.accumulate(thresholds + 0.2 * slope_t / np.sqrt(past_t) + np.arange(levels - 1) * 1e-9)
    return OrdinalModel(weights, thresholds)


def grade_chances(model: OrdinalModel, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance of each grade, one row per text."""
    row = np.repeat(np.arange(len(counts)), counts)
    score = np.bincount(row, weights=model.weights[features], minlength=len(counts))
    up_to = _logistic(model.thresholds[None, :] - score[:, None])
    return np.diff(np.hstack([np.zeros((len(counts), 1)), up_to, np.ones((len(counts), 1))]), axis=1)


def train(docs: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit a model on at most ``sample_rows`` graded documents.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 to ``levels - 1``; rows with a null in either are left out.
    """
    order = F.xxhash64("doc_id")
    sample = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int")).orderBy(order, "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(sample), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = text_features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("grade"), lists], ["doc_id", "grade", "features"])

    rows = texts.mapInArrow(features, "doc_id bigint, grade int, features array<int>").toArrow().sort_by("doc_id")
    lists = rows.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and lists.num_chunks else lists
    if not len(rows):
        return fit(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), levels)
    return fit(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), rows.column("grade").to_numpy().astype(np.int64), levels)


def score(docs: DataFrame, model: OrdinalModel, keep_from: float = 0.6) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_chance`` (of the highest grade) and ``kept`` for every row.

    A document is kept if its chance of the highest grade is at least ``keep_from``.
    A null text counts as empty; a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                chances = grade_chances(OrdinalModel(*shared.value), *text_features(part.column("text")))
                expected = chances @ np.arange(chances.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(expected), pa.array(chances[:, -1]), pa.array(chances[:, -1] >= keep_from)],
                    ["doc_id", "expected_grade", "top_chance", "kept"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")).mapInArrow(
        scored, "doc_id bigint, expected_grade double, top_chance double, kept boolean"
    )
