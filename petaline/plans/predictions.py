"""A table of current predictions, kept up to date without scoring everything again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.functions.models import MEASUREMENTS, with_prediction
from petaline.plans.context import ResolvedModel, Tables, best_recorded_run, scoring_model
from petaline.plans.workspace import Workspace
from petaline.sources.versions import VersionedTable

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def latest_measurements(specimens: DataFrame) -> DataFrame:
    """Of each specimen the row that was loaded last, with all columns as stored.

    Rows equal in ``specimen_id`` and ``loaded_at`` are copies, so any of them will do.
    """
    rest = [c for c in specimens.columns if c != "specimen_id"]
    latest = specimens.groupBy("specimen_id").agg(F.max_by(F.struct(*rest), "loaded_at").alias("latest"))
    return latest.select("specimen_id", "latest.*").select(*specimens.columns)


def latest_measurement_per_specimen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per specimen: its latest measurement."""
    return latest_measurements(Tables(spark, tables_dir).specimens)


def predictions_of(specimens: DataFrame, rm: ResolvedModel) -> DataFrame:
    """``specimen_id, loaded_at, prediction`` of the latest measurement of each specimen."""
    latest = latest_measurements(specimens.select("specimen_id", "loaded_at", *MEASUREMENTS))
    return with_prediction(latest, rm.feature_model, rm.classifier).drop(*MEASUREMENTS)


def merged_predictions(current: DataFrame, news: DataFrame) -> DataFrame:
    """``current`` with newer measurements taken from ``news``, and the ``status`` of each specimen.

    The status is ``new`` for a specimen that was not there, ``remeasured`` if ``news`` has a measurement
    of it, and else ``kept``.  Merging the same rows again changes no prediction.
    """
    fields = ("loaded_at", "prediction")
    both = current.select("specimen_id", *fields, F.lit(False).alias("news")).unionByName(
        news.select("specimen_id", *fields, F.lit(True).alias("news"))
    )
    merged = both.groupBy("specimen_id").agg(
        # Of equally late rows the one that was there stays.
        F.max_by(F.struct(*fields), F.struct("loaded_at", ~F.col("news"))).alias("latest"),
        F.bool_and("news").alias("only_news"),
        F.bool_or("news").alias("any_news"),
    )
    status = F.when(F.col("only_news"), "new").when(F.col("any_news"), "remeasured").otherwise("kept")
    return merged.select("specimen_id", "latest.*", status.alias("status"))


def refresh_predictions(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = CUTOFF,
    model_run_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Score the measurements loaded since ``cutoff`` and bring the stored predictions up to date with them.

    A workspace without predictions gets them first, from everything loaded before.  Returns
    ``specimen_id, loaded_at, prediction, status`` of all specimens.
    """
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id or best_recorded_run(t), root)
    ws = Workspace.open(spark, tables_dir, root, "predictions")
    table = VersionedTable(spark, ws.dataset("processed", "current_predictions", rm.model_run_id))
    current = table.read()
    if current is None:
        current = table.replace(predictions_of(t.specimens.where(F.col("loaded_at") < cutoff), rm))
    return table.replace(merged_predictions(current, predictions_of(t.specimens.where(F.col("loaded_at") >= cutoff), rm)))
