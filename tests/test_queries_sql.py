"""Queries compared with the SQL that states their result, run by DuckDB on the same tables."""

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from petaline.plans import catalog, inspect

SQL_DIR = Path(inspect.__file__).parent / "sql"
TABLES = ["specimens", "feature_rows", "runs", "feature_models", "classifier_weights"]

CASES = {
    "specimen_preview": (inspect.preview_specimens, None),
    "specimen_validity": (inspect.validate_specimens, None),
    "assembled_measurements": (inspect.assemble_measurements, None),
    "scaling_statistics": (inspect.scaler_statistics, None),
    "feature_vector_elements": (inspect.feature_vector_elements, None),
    "run_params": (catalog.run_params_lookup, None),
    "run_metric_points": (catalog.run_metric_history, None),
    "latest_metric_points": (catalog.latest_metric_per_run, None),
    "run_durations": (catalog.run_durations, None),
    "feature_model_inputs": (catalog.feature_model_statistics, None),
    "model_compatibility": (catalog.check_model_compatibility, None),
    "best_runs_by_degree": (catalog.best_classifier_run, None),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, sql_name):
    tables = os.path.join(data_root, folder)
    fn, _ = CASES[sql_name]
    got_df = fn(spark, tables)
    got = _rows(tuple(r) for r in got_df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    rel = con.execute((SQL_DIR / f"{sql_name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    assert cols == got_df.columns
    assert got == want
