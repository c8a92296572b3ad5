import re

from petaline.sources.runs import RunTable, latest_metrics, run_params


def test_append_keeps_existing_runs(spark, scratch, tiny):
    table = RunTable(spark, f"{scratch}/runs", base=f"{tiny}/runs.parquet")
    before = table.read()
    n = before.count()
    run_id = table.append("specimen_classification", {"C": "0.1"}, {"f1_score": 0.5})
    after = table.read()
    assert after.count() == n + 1
    assert re.fullmatch(r"[0-9a-f]{32}", run_id)
    kept = sorted(after.where(after.run_id != run_id).collect(), key=lambda r: r.run_id)
    assert kept == sorted(before.collect(), key=lambda r: r.run_id)
    new = after.where(after.run_id == run_id).first()
    known = before.where(before.experiment == "specimen_classification").first().experiment_id
    assert new.experiment_id == known and new.status == "FINISHED"
    assert new.params == {"C": "0.1"}
    assert new.metrics[0].step == 0 and new.metrics[0].timestamp == new.end_time
    other = table.append("brand_new", {}, {})
    top = before.agg({"experiment_id": "max"}).first()[0]
    latest = table.read()
    assert latest.where(latest.run_id == other).first().experiment_id == top + 1


def test_latest_point_rules(spark):
    # A run record made up for the test, with metric points out of step order.
    rows = [
        ("r", "e", "FINISHED", {"k": "v"}, [("m", 1.0, None, 0), ("m", 2.0, None, 2), ("m", 3.0, None, 1)]),
    ]
    df = spark.createDataFrame(
        rows,
        "run_id string, experiment string, status string, params map<string,string>, "
        "metrics array<struct<key:string,value:double,timestamp:timestamp,step:bigint>>",
    )
    latest = latest_metrics(df).first()
    assert (latest.value, latest.step, latest.n_points) == (2.0, 2, 3)
    assert [tuple(r) for r in run_params(df).collect()] == [("r", "e", "FINISHED", "k", "v")]
