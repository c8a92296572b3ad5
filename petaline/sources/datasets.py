"""Versioned datasets with a stored schema.

A dataset lives at ``<root>/<layer>/<name>[/<version>]``: the rows under
``data/`` and the Spark schema as JSON text under ``schema/``, both written
through Spark so that they land on the same file system.  It counts as
complete only when both carry Spark's ``_SUCCESS`` marker.  Reading always
applies the stored schema, never inference, so an ML vector column comes
back as a vector and nulls and types survive the round trip.

Writing refuses an existing path unless the caller asks to overwrite it, or
to skip the write when a complete output is already there (the behaviour of a
build that does not redo finished steps).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("raw", "interim", "processed")
"""Conventional layers: raw inputs, feature tables, predictions."""


def dataset_path(root: str, layer: str, name: str, version: str | int | None = None) -> str:
    parts = [root.rstrip("/"), layer, name]
    if version is not None:
        parts.append(str(version))
    return "/".join(parts)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    return _fs_exists(spark, path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Both the data and the schema of the dataset at ``path`` finished writing.

    Data that a stream appends to counts as written: its log names the files of finished batches.
    """
    written = any(_fs_exists(spark, f"{path}/data/{mark}") for mark in ("_SUCCESS", "_spark_metadata"))
    written = written and _fs_exists(spark, f"{path}/schema/_SUCCESS")
    return written and not spark.read.text(f"{path}/schema").isEmpty()


def write_schema(spark: SparkSession, schema: T.StructType, path: str, mode: str = "errorifexists") -> None:
    """Store ``schema`` as one line of JSON text under ``path``."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode(mode).text(path)


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    """Read a schema stored by :func:`write_schema`."""
    line = spark.read.text(path).first()
    if line is None:
        raise ValueError(f"no schema stored at {path}")
    return T.StructType.fromJson(json.loads(line[0]))


def write_dataset(
    df: DataFrame,
    path: str,
    mode: str = "error",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> bool:
    """Write ``df`` and its schema at ``path``; returns False when skipped.

    ``mode`` is ``"error"`` (fail if the path exists), ``"overwrite"``, or
    ``"skip"`` (do nothing when a complete dataset exists, fail on a partial
    one).  ``fmt`` is any file format Spark writes with the schema intact:
    ``parquet`` (default, columnar) or ``json`` (JSON lines).
    """
    spark = df.sparkSession
    if mode == "skip":
        if is_complete(spark, path):
            return False
        if path_exists(spark, path):
            raise FileExistsError(f"incomplete dataset at {path}; overwrite it explicitly")
        save_mode = "errorifexists"
    elif mode == "error":
        if path_exists(spark, path):
            raise FileExistsError(f"dataset already exists at {path}")
        save_mode = "errorifexists"
    elif mode == "overwrite":
        save_mode = "overwrite"
        # Without a schema line the dataset is incomplete until the new data and schema are both there.
        spark.createDataFrame([], "schema string").write.mode("overwrite").text(f"{path}/schema")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    writer = df.write.mode(save_mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/data")
    write_schema(spark, df.schema, f"{path}/schema", save_mode)
    return True


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the dataset at ``path`` through its stored schema."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete dataset at {path}")
    schema = read_schema(spark, f"{path}/schema")
    return spark.read.schema(schema).format(fmt).load(f"{path}/data")


def content_stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, total size and latest modification time of all files under ``path``.

    It changes with every file that is added to, replaced in or removed from a
    folder of partitions, which the folder's own modification time does not.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0, 0, 0
    files = fs.listFiles(hpath, True)
    count = size = latest = 0
    while files.hasNext():
        status = files.next()
        count, size = count + 1, size + status.getLen()
        latest = max(latest, status.getModificationTime())
    return count, size, latest
