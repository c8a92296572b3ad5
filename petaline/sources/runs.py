"""The run table: training runs with their params, metrics and tags.

A run row holds its id, experiment, user, status, start and end time,
artifact location, ``params`` as text (``map<string,string>``), ``metrics``
as an array of ``(key, value, timestamp, step)`` points and ``tags``.  The
table is append-only and stored partitioned by experiment; an existing run
is never rewritten.  A :class:`RunTable` reads an optional read-only base
table together with the rows appended to its own folder.

The report functions turn the table into flat rows with ``explode`` and
windows over the (small) per-run point lists.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.sources.tables import RUNS_SCHEMA


class RunTable:
    """Append-only run table under ``path``, optionally on top of ``base`` (a table path)."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def _appended(self) -> DataFrame | None:
        from petaline.sources.datasets import path_exists

        if not path_exists(self.spark, self.path):
            return None
        cols = [f.name for f in RUNS_SCHEMA.fields]
        return self.spark.read.schema(RUNS_SCHEMA).parquet(self.path).select(*cols)

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.schema(RUNS_SCHEMA).parquet(self.base))
        appended = self._appended()
        if appended is not None:
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], RUNS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(
        self,
        experiment: str,
        params: Mapping[str, str],
        metrics: Mapping[str, float] | None = None,
        *,
        user_id: str = "petaline",
        status: str = "FINISHED",
        start_time: dt.datetime | None = None,
        end_time: dt.datetime | None = None,
        artifact_uri: str | None = None,
        tags: Mapping[str, str] | None = None,
        run_id: str | None = None,
    ) -> str:
        """Append one run and return its id (32 lowercase hex characters)."""
        current = self.read()
        known = current.where(F.col("experiment") == experiment).agg(F.min("experiment_id")).first()[0]
        if known is None:
            top = current.agg(F.max("experiment_id")).first()[0]
            known = 0 if top is None else int(top) + 1
        if run_id is None:
            while True:
                run_id = uuid.uuid4().hex
                if current.where(F.col("run_id") == run_id).limit(1).count() == 0:
                    break
        now = dt.datetime.now(dt.timezone.utc)
        end = end_time or now
        start = start_time or end
        if start > end:
            raise ValueError("start_time is after end_time")
        points = [(str(k), float(v), end, 0) for k, v in (metrics or {}).items()]
        row = (
            run_id,
            int(known),
            experiment,
            user_id,
            status,
            start,
            end,
            artifact_uri or f"{self.path}/{run_id}",
            {str(k): str(v) for k, v in params.items()},
            points,
            {"user": user_id, "source.type": "JOB", "source.name": "petaline", **(tags or {})},
        )
        df = self.spark.createDataFrame([row], RUNS_SCHEMA)
        df.write.mode("append").partitionBy("experiment").parquet(self.path)
        return run_id


def run_params(runs: DataFrame) -> DataFrame:
    """``run_id, experiment, status, key, value``: one row per run and param, text as stored."""
    return runs.select("run_id", "experiment", "status", F.explode("params").alias("key", "value"))


def metric_history(runs: DataFrame) -> DataFrame:
    """``run_id, experiment, key, step, timestamp, value``: every metric point."""
    return runs.select("run_id", "experiment", F.explode("metrics").alias("m")).select(
        "run_id",
        "experiment",
        F.col("m.key").alias("key"),
        F.col("m.step").alias("step"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.value").alias("value"),
    )


def latest_metrics(runs: DataFrame) -> DataFrame:
    """Latest point per run and metric key (highest step, then latest time, then highest value).

    ``run_id, experiment, status, key, step, timestamp, value, n_points``.
    """
    points = runs.select("run_id", "experiment", "status", F.explode("metrics").alias("m")).select(
        "run_id", "experiment", "status", "m.key", "m.step", "m.timestamp", "m.value"
    )
    return points.groupBy("run_id", "experiment", "status", "key").agg(
        F.max_by(F.struct("step", "timestamp", "value"), F.struct("step", "timestamp", "value")).alias("p"),
        F.count(F.lit(1)).alias("n_points"),
    ).select(
        "run_id",
        "experiment",
        "status",
        "key",
        F.col("p.step").alias("step"),
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.value").alias("value"),
        F.col("n_points").cast("bigint").alias("n_points"),
    )


def latest_metric(runs: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """``run_id`` and the latest value of metric ``key`` for runs that have it."""
    m = latest_metrics(runs).where(F.col("key") == key)
    return m.select("run_id", F.col("value").alias(alias or key))


def run_param(runs: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """``run_id`` and ``params[key]`` (null when absent)."""
    return runs.select("run_id", F.try_element_at("params", F.lit(key)).alias(alias or key))


def run_durations(runs: DataFrame) -> DataFrame:
    """``run_id, experiment, status, start_time, end_time, duration_ms, n_iter``."""
    n_iter = latest_metric(runs, "n_iter_", "n_iter")
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    return runs.join(n_iter, "run_id", "left").select(
        "run_id",
        "experiment",
        "status",
        "start_time",
        "end_time",
        F.when(F.col("end_time").isNull(), F.lit(None)).otherwise(F.floor(micros / 1000)).cast("bigint").alias("duration_ms"),
        F.col("n_iter").cast("double").alias("n_iter"),
    )


def one_param(runs: DataFrame, run_id: str, key: str) -> str | None:
    """The text of ``params[key]`` of one run (a filter on run_id)."""
    row = runs.where(F.col("run_id") == run_id).select(F.try_element_at("params", F.lit(key))).first()
    return None if row is None else row[0]


def run_status(runs: DataFrame, run_id: str) -> str | None:
    row = runs.where(F.col("run_id") == run_id).select("status").first()
    return None if row is None else row[0]

