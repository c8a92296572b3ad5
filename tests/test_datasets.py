import os

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import types as T

from petaline.functions.vectors import VECTOR_TYPE
from petaline.sources import datasets
from petaline.sources.datasets import content_stamp, dataset_path, is_complete, read_dataset, read_schema, write_dataset


def _frame(spark):
    schema = T.StructType(
        [
            T.StructField("k", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("features", VECTOR_TYPE),
        ]
    )
    rows = [
        (1, "a", 0.1, DenseVector([1.0, 2.5, -3.0])),
        (2, None, None, SparseVector(3, [2], [7.25])),
        (3, "c", float("nan"), None),
        (3, "c", float("nan"), None),
    ]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_round_trip_keeps_vectors_and_nulls(spark, scratch, fmt):
    df = _frame(spark)
    path = dataset_path(scratch, "interim", "things", 3)
    assert write_dataset(df, path, fmt=fmt)
    assert is_complete(spark, path)
    assert read_schema(spark, f"{path}/schema") == df.schema
    back = read_dataset(spark, path, fmt=fmt)
    assert back.schema == df.schema
    got = sorted((r.k, r.label, r.features) for r in back.collect())
    want = sorted((r.k, r.label, r.features) for r in df.collect())
    assert got == want
    assert isinstance([r for r in back.collect() if r.k == 2][0].features, SparseVector)


def test_existing_path_fails_skip_and_overwrite(spark, scratch):
    df = _frame(spark)
    path = os.path.join(scratch, "raw", "things")
    write_dataset(df, path)
    with pytest.raises(FileExistsError):
        write_dataset(df, path)
    assert write_dataset(df, path, mode="skip") is False
    assert write_dataset(df.limit(1), path, mode="overwrite") is True
    assert read_dataset(spark, path).count() == 1


def test_partial_output_is_not_complete(spark, scratch):
    df = _frame(spark)
    path = os.path.join(scratch, "half")
    df.write.parquet(f"{path}/data")
    assert not is_complete(spark, path)
    with pytest.raises(FileExistsError):
        write_dataset(df, path, mode="skip")


def test_overwrite_stopped_before_the_schema_leaves_an_incomplete_dataset(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "things")
    write_dataset(_frame(spark), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(datasets, "write_schema", stop)
        with pytest.raises(KeyboardInterrupt):
            write_dataset(spark.range(3), path, mode="overwrite")
    assert not is_complete(spark, path)
    write_dataset(spark.range(3), path, mode="overwrite")
    assert read_dataset(spark, path).columns == ["id"]


def test_content_stamp_changes_when_a_partition_gets_a_file(spark, scratch):
    path = os.path.join(scratch, "runs")
    rows = spark.range(2).selectExpr("id", "1 as experiment")
    rows.write.partitionBy("experiment").parquet(path)
    before = content_stamp(spark, path)
    assert content_stamp(spark, path) == before
    rows.coalesce(1).write.mode("append").partitionBy("experiment").parquet(path)
    assert content_stamp(spark, path) != before
