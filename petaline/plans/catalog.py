"""Reports over the run table and the saved models.

These read the small run and model tables; they are joins, explodes and
windows over rows per run, and never touch the (large) data tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.functions.polynomial import term_names
from petaline.operators.sizing import require_small
from petaline.plans.context import Tables, best_runs
from petaline.sources import runs as run_reports
from petaline.sources.models import model_frame
from petaline.sources.tables import CLASSIFIER_EXPERIMENT


def expansion_width_column(k: F.Column, degree: F.Column) -> F.Column:
    """Expanded width for ``k`` inputs at ``degree`` (exact integer arithmetic)."""
    return F.when(
        k.isNull() | degree.isNull(), F.lit(None).cast("int")
    ).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), k),
            F.lit(1).cast("bigint"),
            lambda acc, i: F.try_divide(acc * (degree + i), i).cast("bigint"),
        ).cast("int")
        - 1
    )


def classifier_coefficient_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, label, pos, term, weight``: every weight named by its polynomial term.

    ``pos`` -1 is the intercept.  ``term`` is null when the run's feature
    model is missing or expands to another width than the weights.
    """
    t = Tables(spark, tables_dir)
    fm = t.feature_models
    shapes = require_small(fm.select("input_cols", "degree").distinct(), 10_000, "feature model shapes")
    names = F.lit(None).cast("array<string>")
    for r in shapes:
        lit = F.array(*[F.lit(x) for x in term_names(list(r["input_cols"]), int(r["degree"]))])
        cond = (F.col("input_cols") == F.array(*[F.lit(x) for x in r["input_cols"]])) & (F.col("degree") == r["degree"])
        names = F.when(cond, lit).otherwise(names)
    fm_names = fm.select(F.col("run_id").alias("feature_run_id"), names.alias("_names"))
    params = t.runs.select("run_id", F.try_element_at("params", F.lit("feature_run_id")).alias("feature_run_id"))
    cw = t.classifier_weights.dropDuplicates(["run_id", "label"])
    joined = cw.join(params, "run_id", "left").join(fm_names, "feature_run_id", "left")
    weights = joined.select(
        "run_id",
        "label",
        F.posexplode("weights").alias("pos", "weight"),
        F.when(F.size("_names") == F.size("weights"), F.col("_names")).alias("_names"),
    ).select("run_id", "label", F.col("pos").cast("int"), F.get(F.col("_names"), F.col("pos")).alias("term"), "weight")
    intercepts = joined.select(
        "run_id", "label", F.lit(-1).alias("pos"), F.lit("(intercept)").alias("term"), F.col("intercept").alias("weight")
    )
    return intercepts.unionByName(weights)


def feature_model_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved feature fit and input: run state, statistics, width and a zero-deviation flag."""
    t = Tables(spark, tables_dir)
    fm = t.feature_models.withColumn("_k", F.size("input_cols"))
    status = t.runs.select("run_id", "status", "start_time")
    stats = fm.select(
        "run_id",
        "degree",
        "fitted_rows",
        "_k",
        F.posexplode(F.arrays_zip("input_cols", "means", "stds")).alias("position", "_s"),
    )
    return stats.join(status, "run_id", "left").select(
        "run_id",
        "status",
        "start_time",
        F.col("degree").cast("int"),
        F.col("position").cast("int"),
        F.col("_s.input_cols").alias("input_col"),
        F.col("_s.means").alias("mean"),
        F.col("_s.stds").alias("std"),
        F.col("fitted_rows").cast("bigint"),
        expansion_width_column(F.col("_k"), F.col("degree")).alias("width"),
        (F.col("_s.stds") == 0.0).alias("zero_std"),
    )


def check_model_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per classifier run: whether it can score, with the facts that decide it."""
    t = Tables(spark, tables_dir)
    runs = t.runs.where(F.col("experiment") == CLASSIFIER_EXPERIMENT).select(
        "run_id", "status", F.try_element_at("params", F.lit("feature_run_id")).alias("feature_run_id")
    )
    fm = t.feature_models.select(
        F.col("run_id").alias("feature_run_id"),
        F.col("degree").cast("int").alias("degree"),
        expansion_width_column(F.size("input_cols"), F.col("degree")).alias("expected_width"),
    )
    cw = (
        t.classifier_weights.groupBy("run_id")
        .agg(
            F.countDistinct("label").alias("n_labels"),
            F.min(F.size("weights")).cast("int").alias("min_width"),
            F.max(F.size("weights")).cast("int").alias("max_width"),
        )
    )
    out = runs.join(fm, "feature_run_id", "left").join(cw, "run_id", "left")
    usable = (
        (F.col("status") == "FINISHED")
        & F.col("degree").isNotNull()
        & (F.coalesce(F.col("n_labels"), F.lit(0)) >= 2)
        & (F.col("min_width") == F.col("expected_width"))
        & (F.col("max_width") == F.col("expected_width"))
    )
    return out.select(
        "run_id",
        "status",
        "feature_run_id",
        "degree",
        "expected_width",
        F.coalesce(F.col("n_labels"), F.lit(0)).cast("bigint").alias("n_labels"),
        "min_width",
        "max_width",
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def run_params_lookup(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """``run_id, experiment, status, key, value``; one run when ``run_id`` is given."""
    runs = Tables(spark, tables_dir).runs
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    return run_reports.run_params(runs)


def run_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric point of every run."""
    return run_reports.metric_history(Tables(spark, tables_dir).runs)


def latest_metric_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest point of each metric of each run, with the number of points."""
    return run_reports.latest_metrics(Tables(spark, tables_dir).runs)


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each run took, how it ended and its latest iteration count."""
    return run_reports.run_durations(Tables(spark, tables_dir).runs)


def best_classifier_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature degree, the finished classifier run with the best recorded F1."""
    t = Tables(spark, tables_dir)
    return best_runs(t.runs, t.feature_models)


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per classifier run with its coefficients and feature statistics as arrays."""
    t = Tables(spark, tables_dir)
    return model_frame(t.runs, t.feature_models, t.classifier_weights)
