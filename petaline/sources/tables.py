"""The domain tables and their stored schemas.

Tables are read with a declared schema, never inferred.  ``read_table`` takes
the folder that holds the tables as an argument; nothing here knows where a
particular deployment keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from petaline.functions.vectors import VECTOR_STRUCT, with_vector_type

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


MEASUREMENT_FIELDS = [
    _f("sepal_length_cm", _D),
    _f("sepal_width_cm", _D),
    _f("petal_length_cm", _D),
    _f("petal_width_cm", _D),
]

RAW_SCHEMA = T.StructType(MEASUREMENT_FIELDS + [_f("class", _S)])
"""Headerless raw measurement files: four measurements and the label, by position."""

SPECIMENS_SCHEMA = T.StructType(
    [
        _f("specimen_id", _L),
        _f("site_code", _S),
        _f("collector", _S),
        _f("collected_at", _TS),
        _f("loaded_at", _TS),
        *MEASUREMENT_FIELDS,
        _f("class", _S),
        _f("notes", _S),
    ]
)

MEASUREMENT_LINES_SCHEMA = T.StructType(
    [_f("file_name", _S), _f("line_no", _L), _f("line", _S)]
)

FEATURE_ROWS_SCHEMA = T.StructType(
    [
        _f("row_id", _L),
        _f("feature_run_id", _S),
        _f("class", _S),
        *MEASUREMENT_FIELDS,
        _f("features", VECTOR_STRUCT),
    ]
)

FEATURE_ROWS_VECTOR_SCHEMA = with_vector_type(FEATURE_ROWS_SCHEMA)
"""The feature table with ``features`` restored as an ML vector."""

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        _f("request_id", _L),
        _f("received_at", _TS),
        _f("client_id", _S),
        _f("model_run_id", _S),
        _f("feature_run_id", _S),
        _f("rows", T.ArrayType(T.ArrayType(_D))),
    ]
)

REQUEST_LABELS_SCHEMA = T.StructType(
    [_f("request_id", _L), _f("row_no", _L), _f("confirmed_at", _TS), _f("class", _S)]
)

METRIC_POINT = T.StructType(
    [_f("key", _S), _f("value", _D), _f("timestamp", _TS), _f("step", _L)]
)

RUNS_SCHEMA = T.StructType(
    [
        _f("run_id", _S),
        _f("experiment_id", T.IntegerType()),
        _f("experiment", _S),
        _f("user_id", _S),
        _f("status", _S),
        _f("start_time", _TS),
        _f("end_time", _TS),
        _f("artifact_uri", _S),
        _f("params", T.MapType(_S, _S)),
        _f("metrics", T.ArrayType(METRIC_POINT)),
        _f("tags", T.MapType(_S, _S)),
    ]
)

FEATURE_MODELS_SCHEMA = T.StructType(
    [
        _f("run_id", _S),
        _f("degree", T.IntegerType()),
        _f("input_cols", T.ArrayType(_S)),
        _f("means", T.ArrayType(_D)),
        _f("stds", T.ArrayType(_D)),
        _f("fitted_rows", _L),
    ]
)

CLASSIFIER_WEIGHTS_SCHEMA = T.StructType(
    [
        _f("run_id", _S),
        _f("label", _S),
        _f("intercept", _D),
        _f("weights", T.ArrayType(_D)),
    ]
)

SCHEMAS = {
    "specimens": SPECIMENS_SCHEMA,
    "measurement_lines": MEASUREMENT_LINES_SCHEMA,
    "feature_rows": FEATURE_ROWS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "request_labels": REQUEST_LABELS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "feature_models": FEATURE_MODELS_SCHEMA,
    "classifier_weights": CLASSIFIER_WEIGHTS_SCHEMA,
}

FEATURE_EXPERIMENT = "specimen_features"
CLASSIFIER_EXPERIMENT = "specimen_classification"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
