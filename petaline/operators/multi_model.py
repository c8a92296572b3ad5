"""Scoring many models over the same rows, vectorized per Arrow batch.

Re-evaluating every saved classifier on a table means scoring each row once
per model.  Written as Column expressions that is tens of thousands of
literal terms in one projection, so instead each Arrow batch is scored with
numpy: per feature model the terms are computed once for the batch, per
classifier the scores are one matrix product, and the batch is reduced on
the spot to ``(run_id, true_label, predicted_label, rows)`` counts.  Only
those counts are shuffled; Spark sums them per run afterwards.

The models travel with the task closure, so callers with very many of them score
one group at a time (see :func:`petaline.plans.context.model_groups`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaline.functions.models import FeatureModel, LinearClassifier
from petaline.functions.polynomial import term_factor_lists

COUNTS_SCHEMA = "run_id string, true_label string, predicted_label string, rows long"


@dataclass(frozen=True)
class ScoringModel:
    run_id: str
    feature_run_id: str | None
    features: FeatureModel | None
    classifier: LinearClassifier


def _terms(z: np.ndarray, factors: Sequence[Sequence[int]]) -> np.ndarray:
    out = np.empty((z.shape[0], len(factors)))
    for j, f in enumerate(factors):
        col = z[:, f[0]].copy()
        for i in f[1:]:
            col *= z[:, i]
        out[:, j] = col
    return out


def _predict_index(terms: np.ndarray, clf: LinearClassifier) -> np.ndarray:
    """Index of the highest-scoring label per row (first, i.e. smallest, on ties)."""
    w = np.asarray(clf.weights)
    b = np.asarray(clf.intercepts)
    return np.argmax(terms @ w.T + b, axis=1)


def _counts(run_id: str, truth_codes: np.ndarray, truth_names: np.ndarray, pred: np.ndarray, clf) -> pd.DataFrame:
    """``(run_id, true_label, predicted_label, rows)`` of one batch, counted with bincount."""
    n_labels = len(clf.labels)
    pairs = np.bincount(truth_codes * n_labels + pred, minlength=len(truth_names) * n_labels)
    hit = np.flatnonzero(pairs)
    return pd.DataFrame(
        {
            "run_id": run_id,
            "true_label": truth_names[hit // n_labels],
            "predicted_label": np.asarray(clf.labels, dtype=object)[hit % n_labels],
            "rows": pairs[hit].astype(np.int64),
        }
    )


def confusion_from_raw(
    df: DataFrame,
    models: Sequence[ScoringModel],
    input_cols: Sequence[str],
    label_col: str = "class",
) -> DataFrame:
    """Confusion counts of every model on rows of raw inputs (all rows valid)."""
    by_features: dict[FeatureModel, list[ScoringModel]] = {}
    for m in models:
        by_features.setdefault(m.features, []).append(m)
    cols = list(input_cols)
    plans = [
        (
            np.asarray(fm.means),
            np.asarray(fm.stds),
            [list(f) for f in term_factor_lists(len(fm.input_cols), fm.degree)],
            [cols.index(c) for c in fm.input_cols],
            ms,
        )
        for fm, ms in by_features.items()
    ]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            names, codes = np.unique(pdf[label_col].to_numpy(dtype=object), return_inverse=True)
            parts = []
            for means, stds, factors, idx, ms in plans:
                safe = np.where(stds == 0.0, 1.0, stds)
                z = np.where(stds == 0.0, 0.0, (x[:, idx] - means) / safe)
                terms = _terms(z, factors)
                for m in ms:
                    pred = _predict_index(terms, m.classifier)
                    parts.append(_counts(m.run_id, codes, names, pred, m.classifier))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    counts = df.select(*cols, label_col).mapInPandas(score, COUNTS_SCHEMA)
    return counts.groupBy("run_id", "true_label", "predicted_label").agg(F.sum("rows").alias("rows"))


def confusion_from_stored(
    df: DataFrame,
    models: Sequence[ScoringModel],
    features_col: str = "x",
    key_col: str = "feature_run_id",
    label_col: str = "class",
) -> DataFrame:
    """Confusion counts of every model on stored feature vectors of its own feature run."""
    by_run: dict[str, list[ScoringModel]] = {}
    for m in models:
        by_run.setdefault(m.feature_run_id, []).append(m)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = []
            for run, group in pdf.groupby(key_col):
                ms = by_run.get(run, [])
                if not ms:
                    continue
                vecs = list(group[features_col])
                widths = {len(v) for v in vecs}
                names, codes = np.unique(group[label_col].to_numpy(dtype=object), return_inverse=True)
                x = None
                for m in ms:
                    if widths != {m.classifier.width}:
                        raise ValueError(f"run {m.run_id} needs width {m.classifier.width}, but stored vectors of its feature run have {sorted(widths)}")
                    if x is None:
                        x = np.vstack(vecs).astype(np.float64)
                    parts.append(_counts(m.run_id, codes, names, _predict_index(x, m.classifier), m.classifier))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    counts = df.select(key_col, features_col, label_col).mapInPandas(score, COUNTS_SCHEMA)
    return counts.groupBy("run_id", "true_label", "predicted_label").agg(F.sum("rows").alias("rows"))
