import os
import threading
import time

from pyspark.sql import functions as F

from petaline.plans.context import Tables, default_model_run, resolve_model
from petaline.plans.jobs import score_specimens_with
from petaline.sources.tables import read_table
from petaline.streaming.jobs import serve_requests, stream_score_requests, stream_score_specimens, stream_validate_specimens


def _stage(spark, tiny, name, parts):
    df = read_table(spark, tiny, name)
    chunks = df.randomSplit([1.0] * parts, seed=1)
    return df, chunks


def test_restart_loses_and_repeats_nothing(spark, tiny, scratch):
    source = os.path.join(scratch, "incoming")
    root = os.path.join(scratch, "job")
    df, chunks = _stage(spark, tiny, "specimens", 3)
    chunks[0].write.parquet(source)
    first = stream_score_specimens(spark, tiny, root=root, source_dir=source)
    n_first = first.count()
    for c in chunks[1:]:
        c.write.mode("append").parquet(source)
    again = stream_score_specimens(spark, tiny, root=root, source_dir=source)
    assert n_first == chunks[0].count()
    t = Tables(spark, tiny)
    batch = score_specimens_with(df, resolve_model(t, default_model_run(t)))
    assert again.count() == df.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_validation_stream_equals_batch(spark, tiny, scratch):
    from petaline.plans.inspect import validate_specimens

    got = stream_validate_specimens(spark, tiny, root=os.path.join(scratch, "v"))
    want = validate_specimens(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_request_copies_across_batches_answered_once(spark, tiny, scratch):
    source = os.path.join(scratch, "requests")
    root = os.path.join(scratch, "answers")
    reqs = read_table(spark, tiny, "score_requests")
    reqs.write.parquet(source)
    stream_score_requests(spark, tiny, root=root, source_dir=source)
    reqs.limit(50).write.mode("append").parquet(source)
    out = stream_score_requests(spark, tiny, root=root, source_dir=source)
    assert out.count() == reqs.select("request_id").distinct().count()
    assert out.groupBy("request_id").count().where(F.col("count") > 1).count() == 0


def test_a_model_published_while_requests_are_served_answers_the_next(spark, tiny, scratch):
    tables, source, root = (os.path.join(scratch, name) for name in ("tables", "requests", "job"))
    run = default_model_run(Tables(spark, tiny))
    weights = read_table(spark, tiny, "classifier_weights")
    for name in ("runs", "feature_models"):
        read_table(spark, tiny, name).write.parquet(f"{tables}/{name}.parquet")
    weights.where(F.col("run_id") != run).write.parquet(f"{tables}/classifier_weights.parquet")
    requests = read_table(spark, tiny, "score_requests").where("size(rows) > 0").dropDuplicates(["request_id"]).limit(2)
    first, second = spark.createDataFrame(requests.collect(), requests.schema).withColumn("model_run_id", F.lit(run)).collect()

    def send(request):
        spark.createDataFrame([request], requests.schema).write.mode("append").parquet(source)

    def error_of(request):
        for _ in range(90):
            if os.path.exists(f"{root}/answers/_spark_metadata"):
                found = spark.read.schema("request_id bigint, error string").parquet(f"{root}/answers")
                found = found.where(F.col("request_id") == request.request_id).collect()
                if found:
                    assert len(found) == 1
                    return found[0].error
            time.sleep(1)
        raise AssertionError("no answer")

    send(first)
    stop = threading.Event()
    server = threading.Thread(target=serve_requests, args=(spark, tables, root, source, stop, 1.0))
    server.start()
    try:
        assert error_of(first) == "unknown_model"
        weights.where(F.col("run_id") == run).write.mode("append").parquet(f"{tables}/classifier_weights.parquet")
        time.sleep(3)
        send(second)
        assert error_of(second) != "unknown_model"
        assert error_of(first) == "unknown_model"
    finally:
        stop.set()
        server.join()
