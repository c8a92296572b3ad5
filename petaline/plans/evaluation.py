"""Model evaluation jobs: one model, every model, optimality and sweeps.

Single-model evaluation scores with literal Column expressions and reduces
to a grouped count.  Evaluating every saved model scores each Arrow batch
once per model with numpy and ships only per-batch counts
(:mod:`petaline.operators.multi_model`).  Sweeps share one split and train
their variants concurrently, since each fit is a sequence of small jobs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.functions.models import MEASUREMENTS
from petaline.functions.polynomial import expansion_width
from petaline.functions.vectors import dense_values
from petaline.operators import features as feat
from petaline.operators.classify import train_l1_logistic
from petaline.operators.evaluate import confusion, per_class_f1, summary_by_group
from petaline.operators.multi_model import ScoringModel, confusion_from_raw, confusion_from_stored
from petaline.operators.split import stratified_split
from petaline.plans.context import (
    MODEL_NUMBERS,
    Tables,
    default_feature_run,
    default_model_run,
    labeled_feature_rows,
    model_groups,
    resolve_model,
    scoring_models,
)
from petaline.plans.jobs import evaluate_labels, stored_predictions
from petaline.session import stored
from petaline.sources import runs as run_reports
from petaline.sources.models import model_frame


def _evaluated(spark: SparkSession, tables_dir: str, model_run_id: str | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    rm = resolve_model(t, model_run_id or default_model_run(t), need_finished=False)
    rows = labeled_feature_rows(t, rm.feature_run_id)
    return stored_predictions(rows, rm.classifier)


def evaluate_macro_f1(spark: SparkSession, tables_dir: str, model_run_id: str | None = None) -> DataFrame:
    """Per label ``tp, fp, fn, f1`` and the unweighted macro F1 of a saved classifier."""
    scored = _evaluated(spark, tables_dir, model_run_id)
    return per_class_f1(confusion(scored)).select("label", "tp", "fp", "fn", "f1", "macro_f1")


def confusion_matrix(spark: SparkSession, tables_dir: str, model_run_id: str | None = None) -> DataFrame:
    """Row counts by ``(true_label, predicted_label)`` for a saved classifier."""
    return confusion(_evaluated(spark, tables_dir, model_run_id))


def _recorded_f1(runs: DataFrame) -> DataFrame:
    return run_reports.latest_metric(runs, "f1_score", "recorded_f1")


def _confusion_of_all(
    t: Tables, usable_only: bool, most: int, count: Callable[[list[ScoringModel]], DataFrame]
) -> DataFrame:
    """Confusion counts of all saved classifiers, from one pass over the rows for each group of them.

    With several groups the counts of each are stored before the next is loaded.
    """
    groups = model_groups(t, most)
    if groups == 1:
        return count(scoring_models(t, usable_only))
    passes = [stored(count(scoring_models(t, usable_only, groups, k)), "model_counts") for k in range(groups)]
    return functools.reduce(DataFrame.unionByName, passes)


def evaluate_all_classifier_runs(spark: SparkSession, tables_dir: str, most: int = MODEL_NUMBERS) -> DataFrame:
    """Every saved classifier re-evaluated on its own feature run's rows, beside its recorded F1.

    Models with about ``most`` coefficients are scored in one pass.
    """
    t = Tables(spark, tables_dir)
    rows = (
        t.feature_rows.where(F.col("class").isNotNull() & F.col("features").isNotNull())
        .dropDuplicates(["feature_run_id", "row_id"])
        .select("feature_run_id", "class", dense_values(F.col("features")).alias("x"))
    )
    conf = _confusion_of_all(t, False, most, lambda models: confusion_from_stored(rows, models))
    summary = summary_by_group(conf, ["run_id"])
    all_runs = t.classifier_weights.select("run_id").distinct()
    params = run_reports.run_param(t.runs, "feature_run_id")
    return (
        all_runs.join(params, "run_id", "left")
        .join(summary, "run_id", "left")
        .join(_recorded_f1(t.runs), "run_id", "left")
        .select(
            "run_id",
            "feature_run_id",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "macro_f1",
            "recorded_f1",
        )
    )


def evaluate_runs_on_specimens(spark: SparkSession, tables_dir: str, most: int = MODEL_NUMBERS) -> DataFrame:
    """Every saved classifier measured on all labeled, valid specimens through its own feature model.

    Models with about ``most`` coefficients are scored in one pass.
    """
    t = Tables(spark, tables_dir)
    rows = feat.valid_rows(t.specimens).where(F.col("class").isNotNull()).select(*MEASUREMENTS, "class")
    conf = _confusion_of_all(t, True, most, lambda models: confusion_from_raw(rows, models, MEASUREMENTS))
    summary = summary_by_group(conf, ["run_id"])
    all_runs = t.classifier_weights.select("run_id").distinct()
    return all_runs.join(summary, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "accuracy",
        "macro_f1",
    )


def classifier_optimality_residual(
    spark: SparkSession, tables_dir: str, fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """How far each saved classifier is from the optimum of its training objective.

    Training rows are the training side of each feature run's own split.
    Per run the C-scaled gradient of the log-loss is summed over its rows in
    one grouped aggregate (one sum per label and feature), then the
    optimality residual is taken against the run's weights.
    """
    t = Tables(spark, tables_dir)
    rows = (
        t.feature_rows.where(F.col("class").isNotNull() & F.col("features").isNotNull())
        .dropDuplicates(["feature_run_id", "row_id"])
        .select("feature_run_id", "row_id", "class", dense_values(F.col("features")).alias("x"))
    )
    split = stratified_split(rows, F.col("row_id"), ["row_id"], "class", fraction, seed, group_cols=["feature_run_id"])
    train = split.where(~F.col("is_test"))
    mf = model_frame(t.runs, t.feature_models, t.classifier_weights).select(
        "run_id", "feature_run_id", "labels", "intercepts", "weights", "min_width", "max_width"
    )
    c_of = run_reports.run_param(t.runs, "C", "_c").select("run_id", F.col("_c").cast("double").alias("c"))
    models = stored(mf.join(c_of, "run_id", "left"), "models")
    joined = train.join(models, "feature_run_id")
    matching = F.when(F.size("x") == F.col("max_width"), F.col("x")).otherwise(
        F.raise_error(F.concat(F.lit("a stored vector does not have the width of run "), "run_id"))
    )
    scores = F.transform(
        "weights",
        lambda w, l: F.element_at("intercepts", l + 1)
        + F.aggregate(F.zip_with(w, "x", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v),
    )
    staged = joined.withColumn("x", matching).withColumn("_s", scores)
    top = F.array_max("_s")
    staged = staged.withColumn("_e", F.transform("_s", lambda v: F.exp(v - top)))
    total = F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)
    staged = staged.withColumn("_p", F.transform("_e", lambda v: v / total)).withColumn(
        "_known", F.array_contains("labels", F.col("class"))
    )
    resid = F.transform(
        "_p",
        lambda p, l: p - F.when(F.element_at("labels", l + 1) == F.col("class"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    ext = F.concat("x", F.array(F.lit(1.0)))
    grads = F.flatten(F.transform(resid, lambda r: F.transform(ext, lambda v: r * v)))
    staged = staged.withColumn("_g", grads)
    shapes = [
        r[0]
        for r in models.select((F.size("labels") * (F.col("max_width") + 1)).alias("n")).distinct().collect()
        if r[0] is not None
    ]
    longest = max(shapes) if shapes else 0
    sums = [F.sum(F.get(F.col("_g"), k)).alias(f"g{k}") for k in range(longest)]
    agg = staged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.min(F.col("_known").cast("int")).alias("_all_known"),
        *sums,
    )
    gvec = F.array(*[F.col(f"g{k}") for k in range(longest)]) if longest else F.array().cast("array<double>")
    per_run = agg.select("run_id", "train_rows", "_all_known", gvec.alias("_gsum")).join(models, "run_id")
    w1 = F.col("max_width") + 1
    flat_w = F.flatten(F.transform("weights", lambda w: F.concat(w, F.array(F.lit(None).cast("double")))))
    terms = F.transform(
        F.sequence(F.lit(0), F.size("labels") * w1 - 1),
        lambda k: F.struct(
            (F.col("c") * F.get(F.col("_gsum"), k)).alias("g"),
            F.get(flat_w, k).alias("w"),
        ),
    )

    def one(term):
        g, w = term["g"], term["w"]
        return (
            F.when(w.isNull(), F.abs(g))
            .when(w != 0.0, F.abs(g + F.signum(w)))
            .otherwise(F.greatest(F.lit(0.0), F.abs(g) - 1.0))
        )

    residual = F.array_max(F.transform(terms, one))
    result = per_run.select(
        "run_id",
        F.col("train_rows").cast("bigint"),
        F.when(F.col("_all_known") == 1, residual).alias("residual"),
    )
    everyone = t.classifier_weights.select("run_id").distinct()
    return everyone.join(result, "run_id", "left").select(
        "run_id", F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint").alias("train_rows"), "residual"
    )


def _parallel(fn, items, workers: int = 4):
    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(items)))) as pool:
        return list(pool.map(fn, items))


def degree_sweep(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    degrees=(1, 2, 3, 4),
    fraction: float = 0.25,
    seed: int = 0,
    C: float = 0.1,
    max_iter: int = 2000,
) -> DataFrame:
    """Held-out macro F1 per polynomial degree, refitting statistics and classifier on one split."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    rows = labeled_feature_rows(t, feature_run_id, need_features=False).select("row_id", "class", *MEASUREMENTS)
    split = stratified_split(rows, F.col("row_id"), ["row_id"], "class", fraction, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        counts = {r["is_test"]: r["n"] for r in split.groupBy("is_test").agg(F.count(F.lit(1)).alias("n")).collect()}
        train = split.where(~F.col("is_test"))

        def run(degree: int):
            model = feat.fit_feature_model(train, MEASUREMENTS, degree)
            staged = split.withColumn("_x", model.features())
            result = train_l1_logistic(staged.where(~F.col("is_test")), "_x", "class", C, max_iter)
            test = staged.where(F.col("is_test")).withColumn(
                "prediction", result.classifier.predict_array(F.col("_x"))
            )
            f1 = evaluate_labels(test)
            return (degree, expansion_width(len(MEASUREMENTS), degree), counts.get(False, 0), counts.get(True, 0), f1[0][3] if f1 else None)

        out = _parallel(run, list(degrees))
    finally:
        split.unpersist()
    return spark.createDataFrame(
        out, "degree int, width int, train_rows bigint, test_rows bigint, macro_f1 double"
    )


def regularization_sweep(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    cs=(0.01, 0.1, 1.0, 10.0),
    fraction: float = 0.25,
    seed: int = 0,
    max_iter: int = 2000,
) -> DataFrame:
    """Held-out macro F1, sparsity and iterations per C on one stored feature table and split."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    rows = labeled_feature_rows(t, feature_run_id).select(
        "row_id", "class", dense_values(F.col("features")).alias("_x")
    )
    split = stratified_split(rows, F.col("row_id"), ["row_id"], "class", fraction, seed).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        test_rows = split.where(F.col("is_test")).count()

        def run(c: float):
            result = train_l1_logistic(split.where(~F.col("is_test")), "_x", "class", c, max_iter)
            test = split.where(F.col("is_test")).withColumn(
                "prediction", result.classifier.predict_array(F.col("_x"))
            )
            f1 = evaluate_labels(test)
            nonzero = int(sum(int(np.count_nonzero(w)) for w in result.classifier.weights))
            return (float(c), int(test_rows), f1[0][3] if f1 else None, nonzero, int(result.n_iter))

        out = _parallel(run, list(cs))
    finally:
        split.unpersist()
    return spark.createDataFrame(out, "c double, test_rows bigint, macro_f1 double, nonzero_weights bigint, n_iter int")
