"""Request scoring over the table of received requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petaline.operators.requests import distinct_requests, prediction_mix, score_requests
from petaline.plans.context import Tables
from petaline.sources.models import model_frame


def score_request_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per distinct request: its labels in row order, or the reason it failed."""
    t = Tables(spark, tables_dir)
    models = model_frame(t.runs, t.feature_models, t.classifier_weights)
    return score_requests(distinct_requests(t.read("score_requests")), models)


def prediction_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rows and requests per model and label across all answered requests."""
    return prediction_mix(score_request_batches(spark, tables_dir))
