"""Jobs that use what earlier jobs of the same workspace wrote."""

import pytest
from pyspark.sql import functions as F

from petaline.functions.models import LinearClassifier
from petaline.plans import inspect, jobs
from petaline.plans.context import Tables
from petaline.plans.workspace import Workspace
from petaline.sources.datasets import read_dataset
from petaline.streaming import jobs as streaming


def test_a_trained_model_scores_by_run_id_in_a_new_session(spark, tiny, scratch):
    jobs.train_classifier(spark, tiny, root=scratch)
    later = spark.newSession()
    ws = Workspace.open(later, tiny, scratch, "scoring")
    given = later.read.parquet(f"{tiny}/runs.parquet").select("run_id")
    [run] = ws.runs.read().join(given, "run_id", "left_anti").select("run_id").collect()

    def answers(df):
        return sorted((r.specimen_id, str(r.loaded_at), r.prediction or "") for r in df.collect())

    batch = answers(jobs.score_raw_specimens(later, tiny, run.run_id, root=scratch))
    assert {label for _, _, label in batch} - {""}
    assert answers(streaming.stream_score_specimens(later, tiny, run.run_id, root=scratch)) == batch
    stored = jobs.batch_score_features(later, tiny, run.run_id, root=scratch)
    assert stored.where("prediction is not null").count() > 0


def test_invalid_specimens_are_quarantined(spark, tiny, scratch):
    marked = inspect.validate_specimens(spark, tiny, root=scratch)
    path = Workspace.open(spark, tiny, scratch, "validate").dataset("interim", "quarantined_specimens")
    quarantined = read_dataset(spark, path)
    invalid = marked.where("not valid").select("specimen_id", "loaded_at", "reason")
    assert quarantined.count() > 0
    assert quarantined.select(*invalid.columns).exceptAll(invalid).isEmpty()
    assert invalid.exceptAll(quarantined.select(*invalid.columns)).isEmpty()


def test_stored_features_are_scored_once(spark, capsys):
    clf = LinearClassifier(("a", "b", "c"), (0.0, 0.0, -1.0), ((0.8125, 0.0), (0.0, 0.5), (0.0, 0.5)))
    vectors = [[2.0, 1.0], [1.0, 4.0], [0.0, 0.0], None]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "id int, features array<double>")
    scored = jobs.stored_predictions(rows, clf, F.col("features"))
    assert dict(scored.select("id", "prediction").collect()) == {0: "a", 1: "b", 2: "a", 3: None}
    scored.select("id", "prediction").explain()
    assert capsys.readouterr().out.count("0.8125") == 1
