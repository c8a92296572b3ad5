"""Folders of headerless CSV files, read through a stored schema.

The schema file names the columns and their types, in the order of the fields.
Nothing is inferred from the data, so that all folders read with one schema have the same
columns, whatever their files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.sources.csv_lines import parse_fields
from petaline.sources.datasets import read_schema


def read_csv_folder(spark: SparkSession, folder: str, schema_path: str) -> DataFrame:
    """One typed row per line of the files in ``folder`` and its subfolders, in no set order.

    A line ends at a newline; a carriage return before it belongs to the line end, and no
    quote reaches beyond it.  Large files are read in parts.  Lines of nothing but white space are
    skipped, all others give a row: headers, comments and repeated lines are for later steps to judge.
    Fields are read as :func:`~petaline.sources.csv_lines.parse_fields` says.
    """
    schema = read_schema(spark, schema_path)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return parse_fields(lines.where(F.col("value").rlike(r"(?U)\S")), "value", schema)
