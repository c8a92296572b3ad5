"""End-to-end batch jobs: ingest, fit, materialize, train, score.

Each job is a function of the session and the folder holding the input
tables; parameters that select a run default to the deployed model (see
:mod:`petaline.plans.context`).  Jobs that write take an optional workspace
``root`` (a fresh shared folder otherwise) and return the rows they wrote,
read back through the stored schema.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petaline.functions.models import MEASUREMENTS, FeatureModel, LinearClassifier, argmax_label, with_prediction
from petaline.functions.vectors import dense_values, require_width
from petaline.operators import features as feat
from petaline.operators.classify import train_l1_logistic
from petaline.operators.evaluate import confusion, per_class_f1
from petaline.operators.split import stratified_split
from petaline.plans.context import (
    ResolvedModel,
    Tables,
    default_feature_run,
    labeled_feature_rows,
    scoring_model,
)
from petaline.plans.feature_tables import FeatureTable, feature_table, write_feature_table
from petaline.plans.workspace import Workspace
from petaline.sources import runs as run_reports
from petaline.sources.csv_lines import parse_lines
from petaline.sources.datasets import read_dataset, write_dataset
from petaline.sources.tables import CLASSIFIER_EXPERIMENT, FEATURE_EXPERIMENT, read_table

F1_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("macro_f1", T.DoubleType()),
    ]
)


def write_versioned_dataset(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    mode: str = "error",
    fmt: str = "parquet",
) -> DataFrame:
    """Write the feature table as a versioned dataset with its schema, then read it back."""
    ws = Workspace.open(spark, tables_dir, root, "datasets")
    rows = read_table(spark, tables_dir, "feature_rows")
    path = ws.dataset("interim", "feature_rows", 1)
    write_dataset(rows, path, mode=mode, fmt=fmt)
    return read_dataset(spark, path, fmt=fmt)


def ingest_measurement_files(
    spark: SparkSession, tables_dir: str, root: str | None = None, mode: str = "error"
) -> DataFrame:
    """Parse the uploaded CSV lines into the raw specimen dataset and write it with its schema."""
    ws = Workspace.open(spark, tables_dir, root, "ingest")
    parsed = parse_lines(Tables(spark, tables_dir).read("measurement_lines"))
    path = ws.dataset("raw", "specimen_measurements")
    write_dataset(parsed, path, mode=mode)
    return read_dataset(spark, path)


def fit_features(
    spark: SparkSession,
    specimens: DataFrame,
    ws: Workspace,
    degree: int = 3,
    input_cols: Sequence[str] = MEASUREMENTS,
) -> tuple[str, FeatureModel]:
    """Fit the feature pipeline, save it under a new feature run and record the run."""
    import uuid

    start = dt.datetime.now(dt.timezone.utc)
    run_id = uuid.uuid4().hex
    model = feat.fit_feature_model(specimens, input_cols, degree, run_id=run_id)
    ws.models.save_feature_model(model, run_id)
    ws.runs.append(
        FEATURE_EXPERIMENT,
        {"degree": str(degree)},
        {},
        start_time=start,
        artifact_uri=ws.models.path(run_id, ""),
        run_id=run_id,
    )
    return run_id, model


def _model_rows(spark: SparkSession, model: FeatureModel, run_id: str) -> DataFrame:
    rows = [
        (run_id, model.degree, i, c, m, s, model.fitted_rows)
        for i, (c, m, s) in enumerate(zip(model.input_cols, model.means, model.stds))
    ]
    return spark.createDataFrame(
        rows,
        "run_id string, degree int, position int, input_col string, mean double, std double, n_rows bigint",
    )


def fit_feature_model(spark: SparkSession, tables_dir: str, degree: int = 3, root: str | None = None) -> DataFrame:
    """Fit standardization statistics on the valid specimens and save the pipeline under a new run.

    Returns ``run_id, degree, position, input_col, mean, std, n_rows``.
    """
    ws = Workspace.open(spark, tables_dir, root, "features")
    run_id, model = fit_features(spark, Tables(spark, tables_dir).read("specimens"), ws, degree)
    return _model_rows(spark, model, run_id)


SPECIMEN_KEYS = ("specimen_id", "loaded_at")


def materialize_features(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    root: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Apply a saved feature pipeline to the valid specimens and write the table keyed by degree."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    ws = Workspace.open(spark, tables_dir, root, "materialize")
    runs = ws.runs.read()
    status = run_reports.run_status(runs, feature_run_id)
    if status != "FINISHED":
        raise ValueError(f"feature run {feature_run_id} is {status or 'unknown'}, not FINISHED")
    degree_text = run_reports.one_param(runs, feature_run_id, "degree")
    if degree_text is None:
        raise ValueError(f"feature run {feature_run_id} records no degree")
    model = ws.load_feature_model(feature_run_id)
    if str(model.degree) != degree_text.strip():
        raise ValueError(f"feature run {feature_run_id} records degree {degree_text} but its model has {model.degree}")
    return write_feature_table(ws, t.specimens, model, feature_run_id, SPECIMEN_KEYS, mode).rows


def evaluate_labels(df: DataFrame, true_col: str = "class", pred_col: str = "prediction") -> list:
    """Per-class ``label, test_rows, f1, macro_f1`` rows (collected; one per label)."""
    f1 = per_class_f1(confusion(df, true_col, pred_col))
    return [
        (r["label"], int(r["test_rows"]), float(r["f1"]), float(r["macro_f1"]))
        for r in f1.orderBy("label").collect()
    ]


def split_train_evaluate(
    rows: DataFrame,
    key: F.Column,
    tie_cols: Sequence[str],
    features: F.Column,
    fraction: float,
    seed: int,
    C: float,
    max_iter: int,
    feature_run_id: str | None = None,
    solver: str = "newton",
):
    """Split ``rows``, train on the training side and evaluate on the test side.

    ``rows`` hold one row per key with a non-null label in ``class``;
    ``features`` computes the ``array<double>`` feature vector of a row.
    Returns ``(train result, per-class F1 rows)``.
    """
    from pyspark import StorageLevel

    split = stratified_split(rows, key, tie_cols, "class", fraction, seed).withColumn("_x", features)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = train_l1_logistic(
            split.where(~F.col("is_test")), "_x", "class", C, max_iter, solver=solver, feature_run_id=feature_run_id
        )
        test = split.where(F.col("is_test")).withColumn("prediction", result.classifier.predict_array(F.col("_x")))
        f1_rows = evaluate_labels(test)
    finally:
        split.unpersist()
    return result, f1_rows


def record_classifier(
    ws: Workspace,
    result,
    f1_rows: list,
    C: float,
    max_iter: int,
    feature_run_id: str | None,
    start,
) -> str:
    """Save a trained classifier and its label list and record the run.

    The tag ``converged`` tells whether training reached the optimum or ran out of iterations.
    """
    import uuid

    run_id = uuid.uuid4().hex
    clf = result.classifier
    saved = LinearClassifier(clf.labels, clf.intercepts, clf.weights, run_id=run_id, feature_run_id=feature_run_id)
    ws.models.save_classifier(saved, run_id)
    macro = f1_rows[0][3] if f1_rows else 0.0
    params = {"C": repr(float(C)), "penalty": "l1", "max_iter": str(max_iter)}
    if feature_run_id is not None:
        params["feature_run_id"] = feature_run_id
    ws.runs.append(
        CLASSIFIER_EXPERIMENT,
        params,
        {"f1_score": macro, "n_iter_": float(result.n_iter)},
        start_time=start,
        artifact_uri=ws.models.path(run_id, ""),
        tags={"converged": str(result.converged).lower()},
        run_id=run_id,
    )
    return run_id


def train_classifier(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    fraction: float = 0.25,
    seed: int = 0,
    C: float = 0.1,
    max_iter: int = 2000,
    root: str | None = None,
) -> DataFrame:
    """Split a stored feature table, train the L1 classifier, evaluate, record and save it.

    The table is that of ``feature_run_id``, in the workspace ``root`` or the given tables.
    Returns per label ``label, test_rows, f1, macro_f1``.
    """
    t = Tables(spark, tables_dir)
    ws = Workspace.open(spark, tables_dir, root, "classifier")
    table = feature_table(t, feature_run_id or default_feature_run(t), root)
    _, f1_rows = train_on(ws, table, fraction, seed, C, max_iter)
    return spark.createDataFrame(f1_rows, F1_SCHEMA)


def train_on(
    ws: Workspace, table: FeatureTable, fraction: float = 0.25, seed: int = 0, C: float = 0.1, max_iter: int = 2000
) -> tuple[str, list]:
    """Split a feature table, train, evaluate, and save and record the classifier.

    Returns the run id and the per-class F1 rows.
    """
    start = dt.datetime.now(dt.timezone.utc)
    result, f1_rows = split_train_evaluate(
        table.labeled(), table.rank_key, table.keys, table.values, fraction, seed, C, max_iter, table.feature_run_id
    )
    return record_classifier(ws, result, f1_rows, C, max_iter, table.feature_run_id, start), f1_rows


def train_logistic_l1(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    C: float = 0.1,
    max_iter: int = 2000,
    solver: str = "newton",
) -> DataFrame:
    """Train on all labeled stored feature rows of a run; ``label, intercept, weights, objective, n_iter``."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    rows = labeled_feature_rows(t, feature_run_id).withColumn("_x", dense_values(F.col("features")))
    result = train_l1_logistic(rows, "_x", "class", C, max_iter, solver=solver)
    clf = result.classifier
    out = [
        (lab, b, list(w), float(result.objective), int(result.n_iter))
        for lab, b, w in zip(clf.labels, clf.intercepts, clf.weights)
    ]
    return spark.createDataFrame(
        out, "label string, intercept double, weights array<double>, objective double, n_iter int"
    )


def stored_predictions(rows: DataFrame, clf: LinearClassifier, values: F.Column | None = None) -> DataFrame:
    """Rows of a stored feature table with ``prediction``; a vector of another width fails.

    The scores are a column of their own, as Spark computes an expression under a condition at every place where it stands.
    """
    dense = require_width(dense_values(F.col("features")) if values is None else values, clf.width)
    scored = rows.withColumn("_x", dense).withColumn("_scores", clf.scores_array(F.col("_x")))
    label = F.when(F.col("_x").isNotNull(), argmax_label(F.col("_scores"), clf.labels))
    return scored.withColumn("prediction", label).drop("_scores")


def batch_score_features(
    spark: SparkSession,
    tables_dir: str,
    model_run_id: str | None = None,
    root: str | None = None,
    mode: str = "error",
) -> DataFrame:
    """Score the feature table of the classifier's own feature run and write predictions keyed by degree.

    Model and table are those of the workspace ``root``, if it has them.
    """
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    ws = Workspace.open(spark, tables_dir, root, "batch_score")
    table = feature_table(t, rm.feature_run_id, root)
    scored = stored_predictions(table.rows, rm.classifier, table.values).select(*table.keys, *MEASUREMENTS, "prediction")
    path = ws.dataset("processed", "specimen_predictions", f"{rm.feature_model.degree}/{rm.model_run_id}")
    write_dataset(scored, path, mode=mode)
    return read_dataset(spark, path)


def score_raw_specimens(
    spark: SparkSession, tables_dir: str, model_run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """One pass from raw specimens to predictions through both saved models, no feature table.

    ``root`` is the workspace of a model that was trained there.
    """
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    return score_specimens_with(t.specimens, rm)


def score_specimens_with(specimens: DataFrame, rm: ResolvedModel) -> DataFrame:
    base = specimens.select("specimen_id", "loaded_at", *MEASUREMENTS, "class")
    return with_prediction(base, rm.feature_model, rm.classifier)


def score_uploaded_lines(
    spark: SparkSession, tables_dir: str, model_run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines and score each parsed row in the same pass."""
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    parsed = parse_lines(t.read("measurement_lines"))
    return with_prediction(parsed, rm.feature_model, rm.classifier)


def package_python_model(spark: SparkSession, clf: LinearClassifier, path: str) -> str:
    """Write a classifier as a self-contained JSON package for Python workers."""
    doc = json.dumps({"labels": clf.labels, "intercepts": clf.intercepts, "weights": clf.weights})
    spark.createDataFrame([(doc,)], "package string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def python_model_udf(spark: SparkSession, package_path: str):
    """A batch UDF that predicts labels from feature columns with a packaged model.

    The package is a small document; it is read once and broadcast, so several
    models can be used in one session.
    """
    import numpy as np
    import pandas as pd

    package = spark.sparkContext.broadcast(spark.read.text(package_path).first()[0])

    def predict(batches):
        doc = json.loads(package.value)
        labels = np.asarray(doc["labels"], dtype=object)
        weights = np.asarray(doc["weights"], dtype=np.float64)
        intercepts = np.asarray(doc["intercepts"], dtype=np.float64)
        for columns in batches:
            x = np.column_stack([c.to_numpy(dtype=np.float64) for c in columns])
            yield pd.Series(labels[np.argmax(x @ weights.T + intercepts, axis=1)])

    return F.pandas_udf(predict, T.StringType(), F.PandasUDFType.SCALAR_ITER)


def predict_external_model(
    spark: SparkSession, tables_dir: str, model_run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """Score stored features with the classifier packaged as a Python model run on the workers."""
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    ws = Workspace.open(spark, tables_dir, root, "python_model")
    package = package_python_model(spark, rm.classifier, ws.models.path(rm.model_run_id, "python_model"))
    udf = python_model_udf(spark, package)
    rows = t.feature_rows.where(F.col("feature_run_id") == rm.feature_run_id)
    dense = require_width(dense_values(F.col("features")), rm.classifier.width)
    staged = rows.withColumn("_x", dense).withColumn(
        "_xz", F.coalesce(F.col("_x"), F.array_repeat(F.lit(0.0), rm.classifier.width))
    )
    args = [F.get(F.col("_xz"), j) for j in range(rm.classifier.width)]
    return staged.select(
        "row_id", *MEASUREMENTS, F.when(F.col("_x").isNotNull(), udf(*args)).alias("prediction")
    )


def model_save_load_roundtrip(
    spark: SparkSession, tables_dir: str, model_run_id: str | None = None, root: str | None = None
) -> DataFrame:
    """Save a run's two models under their run ids, load them in a new session and score specimens."""
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id)
    ws = Workspace.open(spark, tables_dir, root, "models")
    ws.models.save_feature_model(rm.feature_model, rm.feature_run_id)
    ws.models.save_classifier(rm.classifier, rm.model_run_id)
    later = spark.newSession()
    store = Workspace(later, ws.root, tables_dir).models
    clf = store.load_classifier(rm.model_run_id)
    if clf.feature_run_id != rm.feature_run_id:
        raise ValueError("the loaded classifier names another feature run")
    fm = store.load_feature_model(clf.feature_run_id)
    loaded = ResolvedModel(rm.model_run_id, clf.feature_run_id, fm, clf)
    return score_specimens_with(read_table(later, tables_dir, "specimens"), loaded)


def specimen_training_rows(specimens: DataFrame, input_cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Valid, labeled specimens with repeated rows once (a re-measurement is its own row)."""
    return feat.valid_rows(specimens, input_cols).where(F.col("class").isNotNull()).dropDuplicates(
        ["specimen_id", "loaded_at"]
    )


def specimen_key() -> F.Column:
    """Rank key of a specimen measurement: ``specimen_id || ':' || loaded_at`` in microseconds."""
    return F.concat(F.col("specimen_id").cast("string"), F.lit(":"), F.unix_micros("loaded_at").cast("string"))


def features_then_classifier(
    spark: SparkSession,
    tables_dir: str,
    degree: int = 3,
    fraction: float = 0.25,
    seed: int = 0,
    C: float = 0.1,
    max_iter: int = 2000,
    root: str | None = None,
) -> DataFrame:
    """Fit features on all valid specimens, materialize them, then split, train and evaluate."""
    ws = Workspace.open(spark, tables_dir, root, "training_sequence")
    specimens = Tables(spark, tables_dir).read("specimens")
    feature_run_id, model = fit_features(spark, specimens, ws, degree)
    table = write_feature_table(ws, specimens, model, feature_run_id, SPECIMEN_KEYS)
    _, f1_rows = train_on(ws, table, fraction, seed, C, max_iter)
    return spark.createDataFrame(f1_rows, F1_SCHEMA)


def split_fit_evaluate(
    spark: SparkSession,
    tables_dir: str,
    degree: int = 3,
    fraction: float = 0.25,
    seed: int = 0,
    C: float = 0.1,
    max_iter: int = 2000,
) -> DataFrame:
    """Split raw specimens first, fit feature statistics on the training side only, train and score."""
    from pyspark import StorageLevel

    rows = specimen_training_rows(Tables(spark, tables_dir).read("specimens"))
    split = stratified_split(rows, specimen_key(), ["specimen_id", "loaded_at"], "class", fraction, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        model = feat.fit_feature_model(split.where(~F.col("is_test")), MEASUREMENTS, degree)
        staged = split.withColumn("_x", model.features())
        result = train_l1_logistic(staged.where(~F.col("is_test")), "_x", "class", C, max_iter)
        test = staged.where(F.col("is_test")).withColumn("prediction", result.classifier.predict_array(F.col("_x")))
        f1_rows = evaluate_labels(test)
    finally:
        split.unpersist()
    return spark.createDataFrame(f1_rows, F1_SCHEMA)

