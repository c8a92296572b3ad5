"""A job's writable area: run table, model store and datasets under one root.

Jobs that record runs, save models or write datasets do so under a
workspace root.  The run table of a workspace reads the given, read-only run
table as its base and appends new runs to its own folder, so earlier runs are
never rewritten.  Without an explicit root a job takes a fresh folder under
the session's shared checkpoint location (see :mod:`petaline.session`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from petaline.functions.models import FeatureModel, LinearClassifier
from petaline.session import fresh_dir
from petaline.sources.datasets import dataset_path
from petaline.sources.models import ModelStore, classifier_from_table, feature_model_from_table
from petaline.sources.runs import RunTable, one_param
from petaline.sources.tables import read_table, table_path


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    tables_dir: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str | None, root: str | None, purpose: str) -> "Workspace":
        return cls(spark, (root or fresh_dir(spark, purpose)).rstrip("/"), tables_dir)

    @property
    def runs(self) -> RunTable:
        base = table_path(self.tables_dir, "runs") if self.tables_dir else None
        return RunTable(self.spark, f"{self.root}/runs", base=base)

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    def dataset(self, layer: str, name: str, version: str | int | None = None) -> str:
        return dataset_path(f"{self.root}/data", layer, name, version)

    def load_feature_model(self, run_id: str) -> FeatureModel:
        """A feature model saved in this workspace, else the given feature model table."""
        from petaline.sources.datasets import path_exists

        if path_exists(self.spark, self.models.path(run_id, "feature_model")):
            return self.models.load_feature_model(run_id)
        if self.tables_dir is None:
            raise FileNotFoundError(f"no feature model for run {run_id}")
        fm = feature_model_from_table(read_table(self.spark, self.tables_dir, "feature_models"), run_id)
        if fm is None:
            raise FileNotFoundError(f"no feature model for run {run_id}")
        return fm

    def load_classifier(self, run_id: str) -> LinearClassifier:
        """A classifier saved in this workspace, else the given coefficient table."""
        from petaline.sources.datasets import path_exists

        if path_exists(self.spark, self.models.path(run_id, "classifier")):
            return self.models.load_classifier(run_id)
        if self.tables_dir is None:
            raise FileNotFoundError(f"no classifier for run {run_id}")
        runs = self.runs.read()
        clf = classifier_from_table(
            read_table(self.spark, self.tables_dir, "classifier_weights"),
            run_id,
            one_param(runs, run_id, "feature_run_id"),
        )
        if clf is None:
            raise FileNotFoundError(f"no classifier for run {run_id}")
        return clf
