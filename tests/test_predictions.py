"""The table of current predictions. The specimens are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from petaline.plans import jobs, predictions
from petaline.sources.versions import VersionedTable


def test_versions_come_into_use_when_complete(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    assert table.read() is None
    table.replace(spark.range(3))
    table.replace(table.read().where("id > 0"))
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    # A writer that was stopped leaves data without a schema.
    spark.range(9).write.parquet(f"{scratch}/table/3/data")
    assert table.read().count() == 2
    assert table.replace(table.read().where("id > 1")).count() == table.read().count() == 1


def test_merging_news(spark):
    def rows(*found):
        at = [(i, dt.datetime(2026, 1, day), p) for i, day, p in found]
        return spark.createDataFrame(at, "specimen_id long, loaded_at timestamp, prediction string")

    current = rows((1, 1, "a"), (2, 1, "b"), (3, 5, "c"))
    news = rows((2, 2, None), (3, 4, "x"), (4, 2, "d"))
    merged = predictions.merged_predictions(current, news)
    found = {r.specimen_id: (r.loaded_at.day, r.prediction, r.status) for r in merged.collect()}
    assert found == {1: (1, "a", "kept"), 2: (2, None, "remeasured"), 3: (5, "c", "remeasured"), 4: (2, "d", "new")}
    again = predictions.merged_predictions(merged, news).drop("status")
    assert again.exceptAll(merged.drop("status")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_predictions_equal_fresh_ones(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    found = predictions.refresh_predictions(spark, tables, root=scratch).cache()
    latest = predictions.latest_measurement_per_specimen(spark, tables)
    [run] = spark._jvm.java.io.File(f"{scratch}/data/processed/current_predictions").list()
    fresh = latest.join(jobs.score_raw_specimens(spark, tables, run).distinct(), ["specimen_id", "loaded_at"]).select(
        "specimen_id", "loaded_at", "prediction"
    )
    same = found.select("specimen_id", "loaded_at", "prediction")
    assert same.exceptAll(fresh).isEmpty() and fresh.exceptAll(same).isEmpty()
    early = spark.read.parquet(f"{tables}/specimens.parquet").where(F.col("loaded_at") < predictions.CUTOFF)
    kept = found.where("status != 'new'").select("specimen_id")
    assert kept.exceptAll(early.select("specimen_id").distinct()).isEmpty()
    assert {r.status for r in found.select("status").distinct().collect()} == {"new", "remeasured", "kept"}
    twice = predictions.refresh_predictions(spark, tables, root=scratch)
    assert twice.drop("status").exceptAll(found.drop("status")).isEmpty()
