"""Scoring requests: each request is a list of raw rows and gets one label per row.

A request row carries its own ``rows`` array, so it is scored in place with
higher-order functions (standardize, expand, score and arg-max inside
``transform``), keeping the row order without any explode or regrouping
shuffle.  The requested model is attached by a join on run id against the
usable models.  These are stored first, so Spark knows their size: it
broadcasts them while they are small, and then a model requested by half of
all traffic causes no skew.  Beyond that it splits such a model's requests.

A request is all or nothing: ``error`` is ``unknown_model`` when the run
has no usable model, ``no_rows`` when ``rows`` is null or empty, and
``bad_row`` when any row is null, has other than the model's input count or
holds a null or NaN; otherwise ``labels`` holds one label per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.functions.models import argmax_label, model_scores, model_standardize
from petaline.functions.polynomial import expand_array
from petaline.session import stored


def _bad_row(r: Column, n_inputs: Column) -> Column:
    return (
        r.isNull()
        | (F.size(r) != n_inputs)
        | F.exists(r, lambda v: v.isNull() | F.isnan(v))
    )


def score_requests(requests: DataFrame, models: DataFrame, n_inputs: int = 4) -> DataFrame:
    """``request_id, model_run_id, labels, error`` for every request row given.

    ``models`` is :func:`petaline.sources.models.model_frame` output.  Usable
    models have a feature model and weights of its expanded width.
    """
    usable = models.where(
        F.col("has_features")
        & (F.col("min_width") == F.col("expected_width"))
        & (F.col("max_width") == F.col("expected_width"))
        & (F.col("n_inputs") == n_inputs)
    ).select(
        F.col("run_id").alias("model_run_id"),
        F.lit(True).alias("_known"),
        "means",
        "stds",
        "factors",
        "labels",
        "intercepts",
        "weights",
    )
    joined = requests.join(stored(usable, "models"), "model_run_id", "left")

    error = (
        F.when(F.col("_known").isNull(), F.lit("unknown_model"))
        .when(F.col("rows").isNull() | (F.size("rows") == 0), F.lit("no_rows"))
        .when(F.exists("rows", lambda r: _bad_row(r, F.lit(n_inputs))), F.lit("bad_row"))
    )
    # Each stage is its own column: an expression inside a lambda is
    # evaluated every time it is referenced, so standardized rows and their
    # terms are materialized before the next stage reads them.
    staged = (
        joined.withColumn("error", error)
        .withColumn(
            "_z",
            F.when(
                F.col("error").isNull(),
                F.transform("rows", lambda r: model_standardize(r, F.col("means"), F.col("stds"))),
            ),
        )
        .withColumn("_t", F.transform("_z", lambda z: expand_array(z, F.col("factors"))))
        .withColumn(
            "labels",
            F.transform(
                "_t",
                lambda t: argmax_label(model_scores(t, F.col("intercepts"), F.col("weights")), F.col("labels")),
            ),
        )
    )
    return staged.select("request_id", "model_run_id", "labels", "error")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; resent copies are identical, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def prediction_mix(scored: DataFrame) -> DataFrame:
    """``model_run_id, label, rows, requests`` over the answered requests."""
    flat = scored.where(F.col("error").isNull()).select(
        "request_id", "model_run_id", F.explode("labels").alias("label")
    )
    return flat.groupBy("model_run_id", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("request_id").alias("requests"),
    )
