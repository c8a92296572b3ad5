"""Looks at the data: previews, vectors, feature steps and split planning.

Each function takes the session and the folder holding the tables and
returns a lazy DataFrame.  All of them are narrow projections or one grouped
aggregate over their input, so they scale with the table and never bring
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petaline.functions.models import MEASUREMENTS, inputs_by_name, model_standardize
from petaline.functions.polynomial import expand_array, expand_columns
from petaline.functions.vectors import array_columns, dense_values, require_width, vector_values
from petaline.operators import features as feat
from petaline.operators.sizing import broadcast_if_small, require_small
from petaline.operators.split import class_quotas, stratified_split
from petaline.operators.validate import mark_valid, split_valid
from petaline.plans.context import (
    Tables,
    default_feature_run,
    default_model_run,
    feature_run_of,
    labeled_feature_rows,
)
from petaline.plans.workspace import Workspace
from petaline.sources.datasets import write_dataset
from petaline.sources.models import classifier_from_table, factor_column, feature_model_from_table
from petaline.sources.tables import FEATURE_ROWS_VECTOR_SCHEMA, SPECIMENS_SCHEMA, read_table


def feature_vector_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every stored feature vector as ``row_id, feature_run_id, pos, value``.

    The table is read with its vector column restored as an ML vector, then
    each vector is densified (sparse entries absent from ``indices`` are 0.0)
    and exploded with its position.  Null vectors give no rows.
    """
    fr = read_table(spark, tables_dir, "feature_rows", FEATURE_ROWS_VECTOR_SCHEMA)
    return fr.where(F.col("features").isNotNull()).select(
        "row_id",
        "feature_run_id",
        F.posexplode(vector_values(F.col("features"))).alias("pos", "value"),
    ).select("row_id", "feature_run_id", F.col("pos").cast("int").alias("pos"), "value")


def feature_array_columns(spark: SparkSession, tables_dir: str, model_run_id: str | None = None) -> DataFrame:
    """Stored vectors of a classifier's feature run as columns ``f0 .. f{w-1}``.

    The width ``w`` is the classifier's weight count; a vector of another
    width fails the job, a null vector gives nulls.
    """
    t = Tables(spark, tables_dir)
    model_run_id = model_run_id or default_model_run(t)
    feature_run_id = feature_run_of(t, model_run_id)
    clf = classifier_from_table(t.classifier_weights, model_run_id, feature_run_id)
    if clf is None:
        raise ValueError(f"classifier run {model_run_id} has no weights")
    w = clf.width
    rows = t.feature_rows.where(F.col("feature_run_id") == feature_run_id)
    dense = require_width(dense_values(F.col("features")), w)
    return rows.select("row_id", dense.alias("_v")).select("row_id", *array_columns(F.col("_v"), w))


def preview_specimens(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` specimens by id, load time and then every other column, nulls first.

    A top-n sort: each task keeps its own first ``n`` rows and only those
    are merged, so the cost stays one scan.
    """
    df = Tables(spark, tables_dir).read("specimens")
    first = ["specimen_id", "loaded_at"]
    names = first + [f.name for f in SPECIMENS_SCHEMA.fields if f.name not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in names]).limit(n)


def assemble_measurements(
    spark: SparkSession, tables_dir: str, input_cols: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """``specimen_id, loaded_at, features``: the chosen inputs of each valid specimen, in order."""
    df = feat.valid_rows(Tables(spark, tables_dir).read("specimens"), input_cols)
    return feat.assemble(df, input_cols).select("specimen_id", "loaded_at", "features")


def standardize_measurements(spark: SparkSession, tables_dir: str, feature_run_id: str | None = None) -> DataFrame:
    """``specimen_id, loaded_at, scaled`` with a saved fit's statistics, never refitted."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    fm = feature_model_from_table(t.feature_models, feature_run_id)
    if fm is None:
        raise ValueError(f"feature run {feature_run_id} has no feature model")
    df = feat.valid_rows(t.specimens, fm.input_cols)
    return feat.standardize(df, fm).select("specimen_id", "loaded_at", "scaled")


def polynomial_expand(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    """``specimen_id, loaded_at, expanded``: all monomials of the raw measurements up to ``degree``."""
    df = feat.valid_rows(Tables(spark, tables_dir).read("specimens"))
    terms = expand_columns([F.col(c) for c in MEASUREMENTS], degree)
    return df.select("specimen_id", "loaded_at", F.array(*terms).alias("expanded"))


def scaler_statistics(
    spark: SparkSession, tables_dir: str, input_cols: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """``position, input_col, n_rows, mean, std`` over all valid specimens; no rows fails."""
    df = feat.valid_rows(Tables(spark, tables_dir).read("specimens"), input_cols)
    stats = feat.statistics_frame(df, input_cols)
    return stats.withColumn(
        "n_rows",
        F.when(F.col("n_rows") > 0, F.col("n_rows")).otherwise(
            F.raise_error(F.lit("no valid rows to compute scaling statistics on"))
        ),
    ).select(F.col("position").cast("int"), "input_col", F.col("n_rows").cast("bigint"), "mean", "std")


def validate_specimens(
    spark: SparkSession, tables_dir: str, root: str | None = None, mode: str = "error"
) -> DataFrame:
    """``specimen_id, loaded_at, valid, reason`` for every specimens row.

    Invalid rows are also written, whole and with their reason, to the quarantine
    dataset of the workspace, so that they can be corrected and loaded again.
    """
    df = Tables(spark, tables_dir).read("specimens")
    _, invalid = split_valid(df)
    ws = Workspace.open(spark, tables_dir, root, "validate")
    write_dataset(invalid, ws.dataset("interim", "quarantined_specimens"), mode=mode)
    return mark_valid(df).select("specimen_id", "loaded_at", "valid", "reason")


def class_balance(
    spark: SparkSession, tables_dir: str, feature_run_id: str | None = None, fraction: float = 0.25
) -> DataFrame:
    """Per label: index, rows, share and the exact split quotas."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    rows = labeled_feature_rows(t, feature_run_id, need_features=False)
    counts = rows.groupBy(F.col("class").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    q = class_quotas(counts, fraction, "label")
    idx = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("label")) - 1
    return q.select(
        "label",
        idx.cast("int").alias("label_index"),
        F.col("rows").cast("bigint"),
        "share",
        "test_quota",
        "train_quota",
    )


def stratified_split_rows(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """``row_id, class, is_test`` for the labeled rows of one feature run."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    rows = labeled_feature_rows(t, feature_run_id, need_features=False).select("row_id", "class")
    return stratified_split(rows, F.col("row_id"), ["row_id"], "class", fraction, seed).select(
        "row_id", "class", "is_test"
    )


def score_consistency_check(spark: SparkSession, tables_dir: str, rel_tol: float = 1e-9) -> DataFrame:
    """Stored feature vectors that differ from what their own feature model computes.

    ``row_id, feature_run_id, reason, max_abs_diff`` with reason ``no_model``,
    ``null_features``, ``width`` or ``values``.  Every feature run's model is
    joined by run id (a broadcast of the small model table) and applied with
    higher-order functions, so all runs are checked in one pass.
    """
    t = Tables(spark, tables_dir)
    fm = t.feature_models.select(
        F.col("run_id").alias("feature_run_id"),
        "degree",
        "input_cols",
        "means",
        "stds",
        F.size("input_cols").alias("n_inputs"),
    )
    shapes = [(int(r[0]), int(r[1])) for r in require_small(fm.select("n_inputs", "degree").distinct(), 1000, "model shapes")]
    fm = fm.withColumn("factors", factor_column(shapes, F.col("degree"), F.col("n_inputs")))
    rows = t.feature_rows.join(broadcast_if_small(fm), "feature_run_id", "left")
    z = model_standardize(inputs_by_name(F.col("input_cols")), F.col("means"), F.col("stds"))
    rows = rows.withColumn("_z", z)
    rec = expand_array(F.col("_z"), F.col("factors"))
    stored = dense_values(F.col("features"))
    diffs = F.zip_with(stored, F.col("_rec"), lambda a, b: F.abs(a - b))
    bad = F.exists(
        F.zip_with(stored, F.col("_rec"), lambda a, b: F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(b))),
        lambda v: v,
    )
    staged = rows.withColumn("_rec", rec).withColumn("_stored", stored)
    reason = (
        F.when(F.col("degree").isNull(), F.lit("no_model"))
        .when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("_stored") != F.size("_rec"), F.lit("width"))
        .when(bad, F.lit("values"))
    )
    out = staged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(
        "row_id",
        "feature_run_id",
        "reason",
        F.when(F.col("reason") == "values", F.array_max(diffs)).alias("max_abs_diff"),
    )

