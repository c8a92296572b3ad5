"""Plan checks: scoring stays a JVM projection and reads only the columns it needs."""

from pyspark.sql import functions as F

from petaline.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_scoring_is_one_projection_without_python(spark, tiny):
    df = jobs.score_raw_specimens(spark, tiny)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "notes" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_batch_scoring_pushes_run_filter_to_scan(spark, tiny):
    t = jobs.Tables(spark, tiny)
    rm = jobs.scoring_model(t)
    rows = t.feature_rows.where(F.col("feature_run_id") == rm.feature_run_id)
    plan = _plan(jobs.stored_predictions(rows, rm.classifier))
    assert "PushedFilters: [IsNotNull(feature_run_id), EqualTo(feature_run_id," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
