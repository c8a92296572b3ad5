"""Fitted models by run id: the model store and the model tables.

Feature models and classifiers are small (a few hundred numbers), so they are
stored as one-file Parquet datasets under ``<root>/<run_id>/<name>`` and read
back as :class:`~petaline.functions.models.FeatureModel` and
:class:`~petaline.functions.models.LinearClassifier` values.  The same values
can be taken from the ``feature_models`` and ``classifier_weights`` tables.

For jobs where every row names its own model (requests, re-evaluation of all
runs) :func:`model_frame` builds one row per classifier run with its feature
statistics, term structure and coefficients as array columns; it is joined
to the data by run id and applied with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.functions.models import FeatureModel, LinearClassifier
from petaline.functions.polynomial import term_factor_lists
from petaline.operators.sizing import require_small
from petaline.sources.tables import CLASSIFIER_WEIGHTS_SCHEMA, FEATURE_MODELS_SCHEMA

FEATURE_MODEL = "feature_model"
CLASSIFIER = "classifier"
MAX_MODEL_ROWS = 100_000
"""Upper bound on the rows of one model (labels of a classifier)."""


def feature_model_from_table(feature_models: DataFrame, run_id: str) -> FeatureModel | None:
    """The fitted statistics of one feature run, or None when it has none."""
    rows = require_small(feature_models.where(F.col("run_id") == run_id), 1, f"feature model {run_id}")
    if not rows:
        return None
    r = rows[0]
    return FeatureModel(
        input_cols=tuple(r["input_cols"]),
        means=tuple(float(v) for v in r["means"]),
        stds=tuple(float(v) for v in r["stds"]),
        degree=int(r["degree"]),
        run_id=r["run_id"],
        fitted_rows=r["fitted_rows"],
    )


def classifier_from_table(
    classifier_weights: DataFrame, run_id: str, feature_run_id: str | None = None
) -> LinearClassifier | None:
    """The coefficients of one classifier run (repeated rows count once), or None."""
    rows = require_small(
        classifier_weights.where(F.col("run_id") == run_id).dropDuplicates(["run_id", "label"]),
        MAX_MODEL_ROWS,
        f"classifier {run_id}",
    )
    if not rows:
        return None
    return LinearClassifier.from_rows(
        [(r["label"], r["intercept"], r["weights"]) for r in rows],
        run_id=run_id,
        feature_run_id=feature_run_id,
    )


class ModelStore:
    """Models saved by run id under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, run_id: str, name: str) -> str:
        return f"{self.root}/{run_id}/{name}"

    def save_feature_model(self, model: FeatureModel, run_id: str, name: str = FEATURE_MODEL) -> str:
        row = (run_id, model.degree, list(model.input_cols), list(model.means), list(model.stds), model.fitted_rows)
        path = self.path(run_id, name)
        self.spark.createDataFrame([row], FEATURE_MODELS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
        return path

    def load_feature_model(self, run_id: str, name: str = FEATURE_MODEL) -> FeatureModel:
        df = self.spark.read.schema(FEATURE_MODELS_SCHEMA).parquet(self.path(run_id, name))
        model = feature_model_from_table(df, run_id)
        if model is None:
            raise FileNotFoundError(f"no feature model saved for run {run_id}")
        return model

    def save_classifier(self, clf: LinearClassifier, run_id: str, name: str = CLASSIFIER) -> str:
        rows = [(run_id, lab, b, list(w)) for lab, b, w in zip(clf.labels, clf.intercepts, clf.weights)]
        path = self.path(run_id, name)
        df = self.spark.createDataFrame(rows, CLASSIFIER_WEIGHTS_SCHEMA).withColumn(
            "feature_run_id", F.lit(clf.feature_run_id).cast("string")
        )
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        return path

    def load_classifier(self, run_id: str, name: str = CLASSIFIER) -> LinearClassifier:
        df = self.spark.read.parquet(self.path(run_id, name))
        first = df.select("feature_run_id").first()
        clf = classifier_from_table(df, run_id, None if first is None else first[0])
        if clf is None:
            raise FileNotFoundError(f"no classifier saved for run {run_id}")
        return clf


def factor_column(shapes: list[tuple[int, int]], degree: F.Column, n_inputs: F.Column) -> F.Column:
    """Term structure per row: factor positions of every term, for each ``(n_inputs, degree)`` shape."""
    branch = F.lit(None).cast("array<array<int>>")
    for k, d in sorted(set(shapes)):
        if d < 1 or k < 1:
            continue
        lit = F.array(*[F.array(*[F.lit(i) for i in f]) for f in term_factor_lists(k, d)])
        branch = F.when((degree == d) & (n_inputs == k), lit).otherwise(branch)
    return branch


def model_frame(
    runs: DataFrame, feature_models: DataFrame, classifier_weights: DataFrame, with_factors: bool = True
) -> DataFrame:
    """One row per classifier run that has weights.

    Columns: ``run_id, feature_run_id, degree, input_cols, means, stds, n_inputs,
    expected_width, factors, labels, intercepts, weights, n_labels,
    min_width, max_width, has_features``.  Labels are sorted, so the first
    maximal score is the smallest label.
    """
    per_run = (
        classifier_weights.dropDuplicates(["run_id", "label"])
        .groupBy("run_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("label", "intercept", "weights"))).alias("_m"),
            F.min(F.size("weights")).alias("min_width"),
            F.max(F.size("weights")).alias("max_width"),
        )
    )
    params = runs.select("run_id", F.try_element_at("params", F.lit("feature_run_id")).alias("feature_run_id"))
    fm = feature_models.select(
        F.col("run_id").alias("feature_run_id"),
        "degree",
        "input_cols",
        "means",
        "stds",
        F.size("input_cols").alias("n_inputs"),
    )
    shapes = []
    if with_factors:
        shapes = [
            (int(r[0]), int(r[1]))
            for r in require_small(
                fm.select("n_inputs", "degree").distinct().where("degree is not null"), 1000, "model shapes"
            )
            if r[0] is not None
        ]
    out = per_run.join(params, "run_id", "left").join(fm, "feature_run_id", "left")
    return out.select(
        "run_id",
        "feature_run_id",
        "degree",
        "input_cols",
        "means",
        "stds",
        "n_inputs",
        (F.expr("aggregate(sequence(1, n_inputs), 1L, (acc, i) -> (acc * (degree + i)) div i) - 1").cast("int")).alias(
            "expected_width"
        ),
        factor_column(shapes, F.col("degree"), F.col("n_inputs")).alias("factors"),
        F.transform("_m", lambda s: s["label"]).alias("labels"),
        F.transform("_m", lambda s: s["intercept"]).alias("intercepts"),
        F.transform("_m", lambda s: s["weights"]).alias("weights"),
        F.size("_m").cast("bigint").alias("n_labels"),
        "min_width",
        "max_width",
        F.col("degree").isNotNull().alias("has_features"),
    )
