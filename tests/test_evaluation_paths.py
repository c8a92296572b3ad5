"""The many-model evaluators agree with the single-model scoring path."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from petaline.operators.requests import score_requests
from petaline.plans import evaluation
from petaline.plans.context import Tables, default_model_run, resolve_model
from petaline.plans.jobs import score_specimens_with
from petaline.sources.models import model_frame


def test_request_scoring_matches_literal_scoring(spark, tiny):
    t = Tables(spark, tiny)
    run = default_model_run(t)
    rm = resolve_model(t, run)
    specimens = t.specimens.where(
        F.col("sepal_length_cm").isNotNull() & ~F.isnan("sepal_length_cm")
        & F.col("sepal_width_cm").isNotNull() & ~F.isnan("sepal_width_cm")
        & F.col("petal_length_cm").isNotNull() & ~F.isnan("petal_length_cm")
        & F.col("petal_width_cm").isNotNull() & ~F.isnan("petal_width_cm")
    ).orderBy("specimen_id", "loaded_at").limit(200)
    specimens = spark.createDataFrame(specimens.collect(), specimens.schema).withColumn(
        "request_id", F.row_number().over(Window.orderBy("specimen_id", "loaded_at")).cast("bigint")
    )
    literal = score_specimens_with(specimens, rm).select("specimen_id", "loaded_at", "prediction")
    as_requests = specimens.select(
        "request_id",
        F.lit(run).alias("model_run_id"),
        F.array(F.array("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")).alias("rows"),
        "specimen_id",
        "loaded_at",
    )
    models = model_frame(t.runs, t.feature_models, t.classifier_weights)
    answered = score_requests(as_requests, models).join(as_requests.select("request_id", "specimen_id", "loaded_at"), "request_id")
    joined = answered.join(literal, ["specimen_id", "loaded_at"])
    assert joined.count() >= literal.count()
    assert joined.where(F.element_at("labels", 1) != F.col("prediction")).count() == 0


def test_models_in_several_groups_give_the_same_results(spark, tiny):
    size = Tables(spark, tiny).classifier_weights.agg(F.sum(F.size("weights") + 1)).first()[0]
    for evaluate in (evaluation.evaluate_runs_on_specimens, evaluation.evaluate_all_classifier_runs):
        once, in_groups = (sorted(map(str, evaluate(spark, tiny, most).collect())) for most in (size, -(-size // 5)))
        assert once == in_groups
