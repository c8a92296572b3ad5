"""Shared plumbing of the jobs: table access, model resolution and defaults.

Every job reads the tables of one folder (``tables_dir``).  Jobs that act on
"the deployed model" when no run id is given use the model that
:func:`best_runs` picks for degree 3 (the pipeline's default degree): the
finished, usable classifier run with the best recorded F1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petaline.functions.models import FeatureModel, LinearClassifier
from petaline.plans.workspace import Workspace
from petaline.sources import runs as run_reports
from petaline.sources.datasets import content_stamp, path_exists
from petaline.sources.models import CLASSIFIER, classifier_from_table, feature_model_from_table, model_frame
from petaline.sources.tables import CLASSIFIER_EXPERIMENT, read_table, table_path

DEFAULT_DEGREE = 3

DATA_TABLES = ("specimens", "measurement_lines", "feature_rows", "score_requests")
"""Tables that grow with the data; the others hold runs and models."""


@dataclass
class Tables:
    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        """A table as a DataFrame; the large data tables are spread over all cores."""
        df = read_table(self.spark, self.tables_dir, name)
        if name in DATA_TABLES:
            from petaline.operators.sizing import spread

            df = spread(df)
        return df

    @property
    def specimens(self) -> DataFrame:
        return self.read("specimens")

    @property
    def runs(self) -> DataFrame:
        return self.read("runs")

    @property
    def feature_models(self) -> DataFrame:
        return self.read("feature_models")

    @property
    def classifier_weights(self) -> DataFrame:
        return self.read("classifier_weights")

    @property
    def feature_rows(self) -> DataFrame:
        return self.read("feature_rows")


def best_runs(runs: DataFrame, feature_models: DataFrame) -> DataFrame:
    """Per feature degree, the finished classifier run with the best latest F1.

    ``degree, run_id, feature_run_id, c, f1_score, candidates``; a run whose
    feature model is missing falls in the null-degree group.
    """
    f1 = run_reports.latest_metric(runs, "f1_score", "f1_score")
    cand = (
        runs.where((F.col("experiment") == CLASSIFIER_EXPERIMENT) & (F.col("status") == "FINISHED"))
        .select(
            "run_id",
            F.try_element_at("params", F.lit("feature_run_id")).alias("feature_run_id"),
            F.try_element_at("params", F.lit("C")).alias("c"),
        )
        .join(f1, "run_id")
        .join(
            feature_models.select(F.col("run_id").alias("feature_run_id"), "degree"),
            "feature_run_id",
            "left",
        )
    )
    w = Window.partitionBy("degree")
    ranked = cand.withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("f1_score").desc(), F.col("run_id").asc()))
    ).withColumn("candidates", F.count(F.lit(1)).over(w))
    return ranked.where(F.col("_r") == 1).select(
        F.col("degree").cast("int").alias("degree"),
        "run_id",
        "feature_run_id",
        "c",
        "f1_score",
        F.col("candidates").cast("bigint").alias("candidates"),
    )


def usable_models(t: Tables) -> DataFrame:
    """Classifier runs that can score: finished, feature model present, widths matching."""
    mf = model_frame(t.runs, t.feature_models, t.classifier_weights)
    status = t.runs.select("run_id", "status")
    return (
        mf.join(status, "run_id", "left")
        .where(
            (F.col("status") == "FINISHED")
            & F.col("has_features")
            & (F.col("n_labels") >= 2)
            & (F.col("min_width") == F.col("expected_width"))
            & (F.col("max_width") == F.col("expected_width"))
        )
        .select("run_id", "feature_run_id", "degree")
    )


_RESOLVED: dict = {}
"""Resolved models per tables folder, keyed on the files of its model tables."""


def model_stamp(t: Tables) -> tuple:
    """Changes when a file of the run and model tables does."""
    return tuple(
        content_stamp(t.spark, table_path(t.tables_dir, n)) for n in ("runs", "feature_models", "classifier_weights")
    )


def _memo(key: tuple, compute):
    full = key + (model_stamp(key[1]),)
    plain = tuple(k.tables_dir if isinstance(k, Tables) else k for k in full)
    if plain not in _RESOLVED:
        _RESOLVED[plain] = compute()
    return _RESOLVED[plain]


def default_model_run(t: Tables, degree: int = DEFAULT_DEGREE) -> str:
    """Run id of the deployed model: best recorded F1 among usable runs, preferring ``degree``.

    Resolved once per tables folder and state of its model tables.
    """
    return _memo(("default", t, degree), lambda: _default_model_run(t, degree))


def _default_model_run(t: Tables, degree: int) -> str:
    f1 = run_reports.latest_metric(t.runs, "f1_score", "f1_score")
    cand = usable_models(t).join(f1, "run_id", "left")
    row = (
        cand.orderBy(
            (F.col("degree") == degree).desc(),
            F.col("f1_score").desc_nulls_last(),
            F.col("run_id").asc(),
        )
        .select("run_id")
        .first()
    )
    if row is None:
        raise ValueError("no usable classifier run in the run table")
    return row[0]


def best_recorded_run(t: Tables) -> str:
    """The finished classifier run with the highest recorded F1 whose feature model is there, ties to the smallest id."""
    return _memo(("best", t), lambda: _best_recorded_run(t))


def _best_recorded_run(t: Tables) -> str:
    known = best_runs(t.runs, t.feature_models).where(F.col("degree").isNotNull())
    row = known.orderBy(F.desc("f1_score"), "run_id").first()
    if row is None:
        raise ValueError("no finished classifier run with a recorded F1 and a feature model")
    return row["run_id"]


def feature_run_of(t: Tables, model_run_id: str) -> str | None:
    return run_reports.one_param(t.runs, model_run_id, "feature_run_id")


def default_feature_run(t: Tables) -> str:
    """Feature run of the deployed model."""
    fr = feature_run_of(t, default_model_run(t))
    if fr is None:
        raise ValueError("the deployed model names no feature run")
    return fr


@dataclass
class ResolvedModel:
    model_run_id: str
    feature_run_id: str
    feature_model: FeatureModel
    classifier: LinearClassifier


def resolve_model(t: Tables, model_run_id: str, need_finished: bool = True) -> ResolvedModel:
    """Load a classifier run and the feature model it was trained on, checking they fit."""
    status = _memo(("status", t, model_run_id), lambda: run_reports.run_status(t.runs, model_run_id))
    if status is None:
        raise ValueError(f"unknown classifier run {model_run_id}")
    if need_finished and status != "FINISHED":
        raise ValueError(f"classifier run {model_run_id} is {status}, not FINISHED")
    return _memo(("model", t, model_run_id), lambda: _resolve_model(t, model_run_id))


def _resolve_model(t: Tables, model_run_id: str) -> ResolvedModel:
    feature_run_id = feature_run_of(t, model_run_id)
    if feature_run_id is None:
        raise ValueError(f"classifier run {model_run_id} records no feature run")
    clf = classifier_from_table(t.classifier_weights, model_run_id, feature_run_id)
    if clf is None:
        raise ValueError(f"classifier run {model_run_id} has no weights")
    fm = feature_model_from_table(t.feature_models, feature_run_id)
    if fm is None:
        raise ValueError(f"feature run {feature_run_id} has no feature model")
    return _matched(model_run_id, feature_run_id, fm, clf)


def _matched(model_run_id: str, feature_run_id: str, fm: FeatureModel, clf: LinearClassifier) -> ResolvedModel:
    if fm.width != clf.width:
        raise ValueError(
            f"classifier {model_run_id} has {clf.width} weights per label but its feature model expands to {fm.width}"
        )
    return ResolvedModel(model_run_id, feature_run_id, fm, clf)


def scoring_model(t: Tables, model_run_id: str | None = None, root: str | None = None) -> ResolvedModel:
    """The model of a scoring job; the deployed one when no run is named.

    A run that was trained in the workspace ``root`` is loaded from there, any
    other from the model tables.
    """
    if model_run_id and root:
        ws = Workspace.open(t.spark, t.tables_dir, root, "models")
        if path_exists(t.spark, ws.models.path(model_run_id, CLASSIFIER)):
            status = run_reports.run_status(ws.runs.read(), model_run_id)
            if status != "FINISHED":
                raise ValueError(f"classifier run {model_run_id} is {status or 'not recorded'}, not FINISHED")
            clf = ws.load_classifier(model_run_id)
            if clf.feature_run_id is None:
                raise ValueError(f"classifier run {model_run_id} records no feature run")
            return _matched(model_run_id, clf.feature_run_id, ws.load_feature_model(clf.feature_run_id), clf)
    return resolve_model(t, model_run_id or default_model_run(t))


def labeled_feature_rows(t: Tables, feature_run_id: str, need_features: bool = True) -> DataFrame:
    """Rows of one feature run with a label (and features), one per ``row_id``."""
    fr = t.feature_rows.where(F.col("feature_run_id") == feature_run_id).where(F.col("class").isNotNull())
    if need_features:
        fr = fr.where(F.col("features").isNotNull())
    return fr.dropDuplicates(["row_id"])


MODEL_NUMBERS = 5_000_000
"""Coefficients of the models that are scored in one pass over the rows."""


def model_groups(t: Tables, most: int = MODEL_NUMBERS) -> int:
    """How many groups of classifier runs have about ``most`` coefficients each."""
    total = t.classifier_weights.agg(F.sum(F.size("weights") + 1)).first()[0]
    return max(1, -(-(total or 0) // most))


def scoring_models(t: Tables, usable_only: bool = True, groups: int = 1, group: int = 0) -> list:
    """The classifier runs of one group as small values, with their feature models when present.

    Runs are dealt to ``groups`` by a hash of their id.  With ``usable_only`` runs whose
    feature model is missing or whose width does not match are left out.
    """
    if groups == 1:
        return _memo(("scoring", t, usable_only), lambda: _scoring_models(t, t.classifier_weights, usable_only))
    dealt = F.pmod(F.xxhash64("run_id"), F.lit(groups)) == group
    return _scoring_models(t, t.classifier_weights.where(dealt), usable_only)


def _scoring_models(t: Tables, classifier_weights: DataFrame, usable_only: bool) -> list:
    from petaline.operators.multi_model import ScoringModel

    cols = [
        "run_id", "feature_run_id", "degree", "input_cols", "means", "stds",
        "labels", "intercepts", "weights", "min_width", "max_width", "expected_width",
    ]
    frame = model_frame(t.runs, t.feature_models, classifier_weights, with_factors=False).select(*cols)
    out = []
    for r in frame.collect():
        fm = None
        if r["degree"] is not None:
            fm = FeatureModel(
                input_cols=tuple(r["input_cols"]),
                means=tuple(float(v) for v in r["means"]),
                stds=tuple(float(v) for v in r["stds"]),
                degree=int(r["degree"]),
                run_id=r["feature_run_id"],
            )
        ok = fm is not None and r["min_width"] == r["max_width"] == r["expected_width"]
        if usable_only and not ok:
            continue
        if r["min_width"] != r["max_width"]:
            continue
        clf = LinearClassifier(
            labels=tuple(r["labels"]),
            intercepts=tuple(float(v) for v in r["intercepts"]),
            weights=tuple(tuple(float(v) for v in w) for w in r["weights"]),
            run_id=r["run_id"],
            feature_run_id=r["feature_run_id"],
        )
        out.append(ScoringModel(r["run_id"], r["feature_run_id"], fm, clf))
    return out
