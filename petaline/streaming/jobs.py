"""Continuous jobs with Structured Streaming.

Each job reads its input folder as a file stream with the stored schema,
applies the same per-row transformation as its batch counterpart and appends
to a file sink with a checkpoint.  The file sink records committed files in
its own log, so after a stop and a restart from the checkpoint no row is
lost or written twice; bad rows are marked or set aside, never allowed to
stop the stream.

The scoring and validation jobs are stateless (one output row per input
row), so micro-batch boundaries cannot change their result.  Request scoring
drops resent copies across micro-batches with streaming deduplication on
``request_id``; without a watermark that state keeps every id, which is exact
(a late original is still answered).  RocksDB holds it on the executors'
disks, so it may outgrow their memory.

:func:`append_to` starts a query and returns its handle (continuous with
``available_now=False``); the ``stream_*`` functions run a query over what is
available and return the sink read back, which is how a scheduled job uses
them.  Running one again with the same workspace root resumes from its
checkpoint and picks up only new files.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petaline.functions.models import MEASUREMENTS, with_prediction
from petaline.operators.requests import score_requests
from petaline.operators.validate import mark_valid
from petaline.plans.context import ResolvedModel, Tables, default_feature_run, model_stamp, scoring_model
from petaline.plans.feature_tables import dataset_of, features_of
from petaline.plans.jobs import SPECIMEN_KEYS
from petaline.plans.workspace import Workspace
from petaline.sources.csv_lines import parse_lines
from petaline.sources.datasets import path_exists, write_schema
from petaline.sources.models import model_frame
from petaline.sources.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` with the stored schema of table ``name``.

    ``file_glob`` limits the stream to matching file names, e.g. one table's
    file in a folder of tables.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def append_to(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
    schema_path: str | None = None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet file sink with a checkpoint, keeping its schema beside it."""
    spark = df.sparkSession
    schema_path = schema_path or f"{sink}_schema"
    if not path_exists(spark, f"{schema_path}/_SUCCESS"):
        write_schema(spark, df.schema, schema_path)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def scored_specimens(stream: DataFrame, rm: ResolvedModel) -> DataFrame:
    base = stream.select("specimen_id", "loaded_at", *MEASUREMENTS, "class")
    return with_prediction(base, rm.feature_model, rm.classifier)


def _stream(t: Tables, name: str, source_dir: str | None) -> DataFrame:
    """Stream ``source_dir`` when given, else the table itself, be it one file or a folder of files."""
    if source_dir:
        return read_stream(t.spark, source_dir, name)
    # A pattern that matches just the table's name: only for patterns does Spark take a single file too.
    return read_stream(t.spark, f"{table_path(t.tables_dir, name)[:-1]}[t]", name)


def stream_score_specimens(
    spark: SparkSession,
    tables_dir: str,
    model_run_id: str | None = None,
    root: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Score arriving specimens with a saved pipeline and classifier; returns the sink."""
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    ws = Workspace.open(spark, tables_dir, root, "stream_score")
    sink, ckpt = f"{ws.root}/predictions", f"{ws.root}/checkpoints/predictions"
    q = append_to(scored_specimens(_stream(t, "specimens", source_dir), rm), sink, ckpt)
    _finish(q)
    return spark.read.parquet(sink)


def stream_validate_specimens(
    spark: SparkSession, tables_dir: str, root: str | None = None, source_dir: str | None = None
) -> DataFrame:
    """Validate arriving specimens: valid rows go on to scoring, invalid ones to quarantine.

    Returns ``specimen_id, loaded_at, valid, reason`` read back from both sinks.
    """
    t = Tables(spark, tables_dir)
    ws = Workspace.open(spark, tables_dir, root, "stream_validate")
    marked = mark_valid(_stream(t, "specimens", source_dir))
    accepted = marked.where(F.col("valid")).drop("valid", "reason")
    quarantined = marked.where(~F.col("valid")).drop("valid")
    qa = append_to(accepted, f"{ws.root}/accepted", f"{ws.root}/checkpoints/accepted")
    qq = append_to(quarantined, f"{ws.root}/quarantine", f"{ws.root}/checkpoints/quarantine")
    _finish(qa, qq)
    good = spark.read.parquet(f"{ws.root}/accepted").select(
        "specimen_id", "loaded_at", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.parquet(f"{ws.root}/quarantine").select(
        "specimen_id", "loaded_at", F.lit(False).alias("valid"), "reason"
    )
    return good.unionByName(bad)


def stream_ingest_measurement_lines(
    spark: SparkSession, tables_dir: str, root: str | None = None, source_dir: str | None = None
) -> DataFrame:
    """Parse newly uploaded CSV lines into the raw specimen dataset, appending with a checkpoint."""
    t = Tables(spark, tables_dir)
    ws = Workspace.open(spark, tables_dir, root, "stream_ingest")
    dataset = ws.dataset("raw", "specimen_measurements")
    sink = f"{dataset}/data"
    parsed = parse_lines(_stream(t, "measurement_lines", source_dir))
    _finish(append_to(parsed, sink, f"{ws.root}/checkpoints/ingest", schema_path=f"{dataset}/schema"))
    return spark.read.parquet(sink)


def stream_score_uploaded_lines(
    spark: SparkSession,
    tables_dir: str,
    model_run_id: str | None = None,
    root: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Score raw CSV lines as they are uploaded; returns the appended predictions."""
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id, root)
    ws = Workspace.open(spark, tables_dir, root, "stream_lines")
    parsed = parse_lines(_stream(t, "measurement_lines", source_dir))
    scored = with_prediction(parsed, rm.feature_model, rm.classifier)
    sink = f"{ws.root}/line_predictions"
    _finish(append_to(scored, sink, f"{ws.root}/checkpoints/line_predictions"))
    return spark.read.parquet(sink)


def stream_materialize_features(
    spark: SparkSession,
    tables_dir: str,
    feature_run_id: str | None = None,
    root: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Turn arriving specimens into feature rows, quarantining rows that cannot be assembled."""
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or default_feature_run(t)
    ws = Workspace.open(spark, tables_dir, root, "stream_features")
    fm = ws.load_feature_model(feature_run_id)
    stream = _stream(t, "specimens", source_dir)
    marked = mark_valid(stream, fm.input_cols)
    dataset = dataset_of(ws, feature_run_id, fm.degree)
    sink = f"{dataset}/data"
    qf = append_to(
        features_of(marked.where(F.col("valid")), fm, SPECIMEN_KEYS),
        sink,
        f"{ws.root}/checkpoints/features",
        schema_path=f"{dataset}/schema",
    )
    qq = append_to(
        marked.where(~F.col("valid")).drop("valid"), f"{ws.root}/quarantine", f"{ws.root}/checkpoints/quarantine"
    )
    _finish(qf, qq)
    return spark.read.parquet(sink)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def answer_requests(t: Tables, ws: Workspace, source_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start answering requests with the models that the tables hold now."""
    # A query keeps the settings of its start; the caller's session gets its own back.
    before = t.spark.conf.get(STATE_STORE)
    t.spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        models = model_frame(t.runs, t.feature_models, t.classifier_weights)
        requests = _stream(t, "score_requests", source_dir).dropDuplicates(["request_id"])
        return append_to(score_requests(requests, models), f"{ws.root}/answers", f"{ws.root}/checkpoints/answers", available_now)
    finally:
        t.spark.conf.set(STATE_STORE, before)


def stream_score_requests(
    spark: SparkSession, tables_dir: str, root: str | None = None, source_dir: str | None = None
) -> DataFrame:
    """Answer arriving requests once each, even when a request is resent in a later micro-batch."""
    ws = Workspace.open(spark, tables_dir, root, "stream_requests")
    _finish(answer_requests(Tables(spark, tables_dir), ws, source_dir))
    return spark.read.parquet(f"{ws.root}/answers")


def serve_requests(
    spark: SparkSession, tables_dir: str, root: str, source_dir: str, stop: threading.Event, check_seconds: float = 30.0
) -> None:
    """Answer requests as they arrive until ``stop`` is set, with new models soon after they are published.

    A running query keeps the models that it started with.  When the files of the model tables
    have changed, it is stopped and goes on from its checkpoint with the models of now.  A batch
    that this interrupts is done again; no request is lost or answered twice.
    """
    t = Tables(spark, tables_dir)
    ws = Workspace.open(spark, tables_dir, root, "stream_requests")
    while not stop.is_set():
        published = model_stamp(t)
        query = answer_requests(t, ws, source_dir, available_now=False)
        try:
            while not stop.wait(check_seconds) and query.isActive and model_stamp(t) == published:
                pass
        finally:
            failed = query.exception()
            query.stop()
        if failed is not None:
            raise RuntimeError(f"answering requests failed: {failed}")
