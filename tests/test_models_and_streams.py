"""Scoring with packaged models, and streams over both layouts of a table."""

import os

import pytest
from pyspark.sql import functions as F

from petaline.plans import jobs
from petaline.streaming import jobs as streaming


def test_packaged_models_predict_as_batch_scoring_does(spark, tiny):
    runs = [r.run_id for r in spark.read.parquet(f"{tiny}/classifier_weights.parquet").select("run_id").distinct().orderBy("run_id").limit(40).collect()]
    compared = 0
    for run in runs:
        try:
            expected = jobs.batch_score_features(spark, tiny, run)
        except ValueError:
            continue
        want = sorted((r.row_id, r.prediction or "") for r in expected.select("row_id", "prediction").collect())
        found = jobs.predict_external_model(spark, tiny, run)
        assert sorted((r.row_id, r.prediction or "") for r in found.select("row_id", "prediction").collect()) == want
        compared += 1
        if compared == 2:
            break
    assert compared == 2


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, tiny, scratch, parts):
    for name in sorted(os.listdir(tiny)):
        if name in ("specimens.parquet", "runs.parquet", "feature_models.parquet", "classifier_weights.parquet"):
            table = spark.read.parquet(f"{tiny}/{name}")
            table.repartition(parts).write.parquet(f"{scratch}/{name}")
    rows = spark.read.parquet(f"{tiny}/specimens.parquet").count()
    found = streaming.stream_score_specimens(spark, scratch)
    assert found.count() == rows
    assert found.where(F.col("prediction").isNotNull()).count() > 0
