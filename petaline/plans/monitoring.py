"""Jobs that watch models in use: drifting inputs, doubtful labels, and answers that were confirmed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petaline.functions.labels import species_of
from petaline.functions.models import argmax_label, probabilities, with_scores
from petaline.operators.evaluate import summary_by_group
from petaline.operators.features import valid_rows
from petaline.operators.medians import exact_medians
from petaline.plans.context import Tables, best_recorded_run, feature_run_of, scoring_model
from petaline.plans.serving import score_request_batches
from petaline.session import stored
from petaline.sources.models import feature_model_from_table


def drift_by_site(spark: SparkSession, tables_dir: str, feature_run_id: str | None = None) -> DataFrame:
    """Each site's measurements beside the statistics that the feature model was fitted on.

    ``mean_shift`` is in fitted standard deviations.  A site that enters millimetres shows ten times the median.
    """
    t = Tables(spark, tables_dir)
    feature_run_id = feature_run_id or feature_run_of(t, best_recorded_run(t))
    model = feature_model_from_table(t.feature_models, feature_run_id)
    if model is None:
        raise LookupError(f"feature run {feature_run_id} has no feature model")
    inputs = [
        F.struct(F.lit(c).alias("input_col"), F.col(c).alias("value"), F.lit(m).alias("fitted_mean"), F.lit(s).alias("fitted_std"))
        for c, m, s in zip(model.input_cols, model.means, model.stds)
    ]
    values = valid_rows(t.specimens, model.input_cols).select("site_code", F.inline(F.array(*inputs)))
    keys = ["site_code", "input_col"]
    sites = values.groupBy(*keys, "fitted_mean", "fitted_std").agg(
        F.count("*").alias("rows"),
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    scale = F.nullif("fitted_std", F.lit(0.0))
    return sites.join(exact_medians(values.select(*keys, "value"), keys), keys).select(
        F.lit(feature_run_id).alias("feature_run_id"),
        *keys,
        "rows",
        "mean",
        "std",
        "min",
        "median",
        "max",
        ((F.col("mean") - F.col("fitted_mean")) / scale).alias("mean_shift"),
        (F.col("std") / scale).alias("std_ratio"),
    )


def review_suspect_labels(spark: SparkSession, tables_dir: str, model_run_id: str | None = None) -> DataFrame:
    """Specimens whose recorded species the model contradicts, with the probabilities of both species.

    Labels that mean no species of the model are left out, and so are repeated rows.
    """
    t = Tables(spark, tables_dir)
    rm = scoring_model(t, model_run_id or best_recorded_run(t))
    labels = list(rm.classifier.labels)
    inputs = rm.feature_model.input_cols
    rows = valid_rows(t.specimens, inputs).withColumn("species", species_of(F.col("class")))
    named = rows.where(F.col("species").isin(labels)).dropDuplicates(["specimen_id", "loaded_at"])
    kept = ("specimen_id", "loaded_at", "site_code", "class", "species")
    scored = with_scores(named.select(*kept, *inputs), rm.feature_model, rm.classifier)
    chances = scored.select(*kept, argmax_label(F.col("scores"), labels).alias("prediction"), probabilities(F.col("scores")).alias("p"))
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("species")).cast("int")
    return chances.where("prediction != species").select(
        *kept, "prediction", F.array_max("p").alias("probability"), F.element_at("p", place).alias("species_probability")
    )


def confirmed_species(request_labels: DataFrame) -> DataFrame:
    """``request_id, row_no, species`` of the rows whose latest confirmation names a known species."""
    latest = request_labels.groupBy("request_id", "row_no").agg(F.max_by("class", "confirmed_at").alias("class"))
    return latest.select("request_id", "row_no", species_of(F.col("class")).alias("species")).where("species is not null")


def evaluate_served_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each served model did on the request rows whose species was confirmed later.

    Resent requests and repeated confirmations count once.  Returns ``model_run_id, requests, rows, accuracy, macro_f1``.
    """
    answers = score_request_batches(spark, tables_dir).where("error is null")
    served = answers.select("request_id", "model_run_id", F.posexplode("labels").alias("place", "prediction"))
    served = served.withColumn("row_no", F.col("place").cast("bigint") + 1)
    known = served.join(confirmed_species(Tables(spark, tables_dir).read("request_labels")), ["request_id", "row_no"])
    pairs = known.groupBy("model_run_id", "request_id", "species", "prediction").agg(F.count("*").alias("rows"))
    one = F.row_number().over(Window.partitionBy("model_run_id", "request_id").orderBy("species", "prediction")) == 1
    # Few rows, stored because both results need them and scoring is the bulk of the work.
    counts = stored(
        pairs.withColumn("request", one.cast("bigint"))
        .groupBy("model_run_id", F.col("species").alias("true_label"), F.col("prediction").alias("predicted_label"))
        .agg(F.sum("rows").alias("rows"), F.sum("request").alias("requests")),
        "served",
    )
    requests = counts.groupBy("model_run_id").agg(F.sum("requests").alias("requests"))
    summary = summary_by_group(counts, ["model_run_id"])
    return requests.join(summary, "model_run_id").select("model_run_id", "requests", "rows", "accuracy", "macro_f1")
