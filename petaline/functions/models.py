"""Fitted models as small values, and the Column expressions that apply them.

A :class:`FeatureModel` is the whole state of a fitted feature pipeline
(assemble, standardize, expand): the input columns, one mean and one sample
standard deviation per input, and the polynomial degree.  A
:class:`LinearClassifier` is one intercept and one weight vector per label.
Both are a few hundred numbers at most, so applying them is a projection of
literal arithmetic that Catalyst compiles into one whole-stage-codegen block;
no join, shuffle or Python worker is involved.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from petaline.functions.polynomial import expand_columns, expansion_width

MEASUREMENTS = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")
"""The four measured inputs, in table and assembly order."""


@dataclass(frozen=True)
class FeatureModel:
    """State of a fitted feature pipeline."""

    input_cols: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    degree: int
    run_id: str | None = None
    fitted_rows: int | None = None

    def __post_init__(self) -> None:
        if not (len(self.input_cols) == len(self.means) == len(self.stds)):
            raise ValueError("input_cols, means and stds must have the same length")
        if self.degree < 1:
            raise ValueError("degree must be at least 1")

    @property
    def width(self) -> int:
        return expansion_width(len(self.input_cols), self.degree)

    def standardized(self, inputs: Sequence[Column] | None = None) -> list[Column]:
        """``(x - mean) / std`` per input, 0.0 where the deviation is 0."""
        cols = inputs if inputs is not None else [F.col(c) for c in self.input_cols]
        out = []
        for x, m, s in zip(cols, self.means, self.stds):
            out.append(F.lit(0.0) if s == 0.0 else (x - F.lit(m)) / F.lit(s))
        return out

    def terms(self, inputs: Sequence[Column] | None = None) -> list[Column]:
        """Expanded feature terms of the standardized inputs, in expansion order."""
        return expand_columns(self.standardized(inputs), self.degree)

    def features(self, inputs: Sequence[Column] | None = None) -> Column:
        """The feature vector as ``array<double>``."""
        return F.array(*self.terms(inputs))


@dataclass(frozen=True)
class LinearClassifier:
    """Multinomial linear classifier: ``score_l = intercept_l + weights_l . x``.

    Labels are kept in ascending code-point order, so the first label with the
    highest score is also the smallest one, which is the tie rule.
    """

    labels: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]
    run_id: str | None = None
    feature_run_id: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        if not (len(self.labels) == len(self.intercepts) == len(self.weights)):
            raise ValueError("labels, intercepts and weights must have the same length")
        if list(self.labels) != sorted(self.labels):
            raise ValueError("labels must be in ascending order")
        widths = {len(w) for w in self.weights}
        if len(widths) > 1:
            raise ValueError(f"weight vectors differ in width: {sorted(widths)}")

    @classmethod
    def from_rows(cls, rows: Sequence[tuple[str, float, Sequence[float]]], **kw) -> "LinearClassifier":
        """Build from ``(label, intercept, weights)`` rows in any order."""
        rows = sorted(rows, key=lambda r: r[0])
        return cls(
            labels=tuple(r[0] for r in rows),
            intercepts=tuple(float(r[1]) for r in rows),
            weights=tuple(tuple(float(v) for v in r[2]) for r in rows),
            **kw,
        )

    @property
    def width(self) -> int:
        return len(self.weights[0]) if self.weights else 0

    def scores(self, terms: Sequence[Column]) -> list[Column]:
        """One score Column per label; zero weights are left out of the sum."""
        if len(terms) != self.width:
            raise ValueError(f"classifier expects {self.width} features, got {len(terms)}")
        out = []
        for b, w in zip(self.intercepts, self.weights):
            parts = [F.lit(b)] + [t * v for t, v in zip(terms, w) if v != 0.0]
            out.append(functools.reduce(operator.add, parts))
        return out

    def predict(self, terms: Sequence[Column]) -> Column:
        """Label with the highest score, ties to the smallest label."""
        return argmax_label(F.array(*self.scores(terms)), list(self.labels))

    def scores_array(self, features: Column) -> Column:
        """The scores of all labels, in their order, for an ``array<double>`` feature column of this width."""
        return F.array(*self.scores([F.get(features, j) for j in range(self.width)]))

    def predict_array(self, features: Column) -> Column:
        """Prediction for an ``array<double>`` feature column of this width."""
        return argmax_label(self.scores_array(features), list(self.labels))


def argmax_label(scores: Column, labels: Sequence[str] | Column) -> Column:
    """First label whose score equals the array maximum.

    ``array_position`` finds the first maximal score, so with labels in
    ascending order ties go to the smallest label.
    """
    label_arr = labels if isinstance(labels, Column) else F.array(*[F.lit(x) for x in labels])
    idx = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.element_at(label_arr, idx)


def model_scores(features: Column, intercepts: Column, weights: Column) -> Column:
    """Per-label scores when the model itself is a column (one model per row).

    ``weights`` is ``array<array<double>>`` aligned with ``intercepts``.
    """
    return F.transform(
        weights,
        lambda w, l: F.element_at(intercepts, l + 1)
        + F.aggregate(F.zip_with(w, features, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v),
    )


def model_standardize(values: Column, means: Column, stds: Column) -> Column:
    """``(x - mean) / std`` element-wise when the statistics are columns."""
    return F.transform(
        values,
        lambda x, i: F.when(F.element_at(stds, i + 1) == 0.0, F.lit(0.0)).otherwise(
            (x - F.element_at(means, i + 1)) / F.element_at(stds, i + 1)
        ),
    )


def all_valid(cols: Sequence[Column]) -> Column:
    """True when every column is non-null and not NaN."""
    return functools.reduce(operator.and_, [c.isNotNull() & ~F.isnan(c) for c in cols])


def inputs_by_name(names: Column, available: Sequence[str] = MEASUREMENTS) -> Column:
    """Array of the row's columns named by the ``array<string>`` column ``names``, in its order."""

    def pick(name: Column) -> Column:
        branch = F.lit(None).cast("double")
        for c in reversed(available):
            branch = F.when(name == c, F.col(c).cast("double")).otherwise(branch)
        return branch

    return F.transform(names, pick)


def with_scores(
    df,
    features: FeatureModel,
    classifier: LinearClassifier,
    inputs: Sequence[str] | None = None,
    output: str = "scores",
):
    """``df`` with the score of every label, in their order; null when an input is null or NaN.

    Standardized inputs, terms and scores are separate projections, so each
    is computed once per row (an expression under a conditional branch is
    not shared by Spark's common-subexpression elimination).
    """
    names = list(inputs or features.input_cols)
    if features.width != classifier.width:
        raise ValueError(f"feature model expands to {features.width} terms, classifier expects {classifier.width}")
    keep = [F.col(c) for c in df.columns]
    z_cols = [f"_z{i}" for i in range(len(names))]
    staged = df.select(
        *keep,
        all_valid([F.col(c) for c in names]).alias("_ok"),
        *[z.alias(n) for z, n in zip(features.standardized([F.col(c) for c in names]), z_cols)],
    )
    t_cols = [f"_t{j}" for j in range(features.width)]
    staged = staged.select(
        *keep, "_ok", *[t.alias(n) for t, n in zip(expand_columns([F.col(c) for c in z_cols], features.degree), t_cols)]
    )
    staged = staged.select(*keep, "_ok", F.array(*classifier.scores([F.col(c) for c in t_cols])).alias("_s"))
    return staged.select(*keep, F.when(F.col("_ok"), F.col("_s")).alias(output))


def with_prediction(
    df,
    features: FeatureModel,
    classifier: LinearClassifier,
    inputs: Sequence[str] | None = None,
    output: str = "prediction",
):
    """``df`` with a prediction from its raw inputs; null when an input is null or NaN."""
    scored = with_scores(df, features, classifier, inputs, "_scores")
    label = F.when(F.col("_scores").isNotNull(), argmax_label(F.col("_scores"), list(classifier.labels)))
    return scored.select(*df.columns, label.alias(output))


def probabilities(scores: Column) -> Column:
    """The labels' probabilities by their scores, which may be of any size: only differences to the highest count."""
    shares = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(shares, lambda s: s / F.aggregate(shares, F.lit(0.0), lambda total, x: total + x))
