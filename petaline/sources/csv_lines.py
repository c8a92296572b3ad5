"""Parse uploaded headerless CSV lines into typed raw measurement rows.

Each line is one record; fields bind by position to the four measurements
(double) and ``class`` (string).  One trailing carriage return is dropped and
double quotes enclosing a field are removed; a comma inside quotes does not
split.  Lines that are empty after that are skipped and every other line
gives one row, header and comment lines included.  A numeric field is read
after trimming outer spaces: a decimal number is its value, ``NaN`` is NaN
and anything else is null.  ``class`` keeps its case and spaces; an empty
one is null.  Missing trailing fields are null and fields past the fifth
are ignored.

All of it is built-in string expressions, so parsing is a narrow projection
that runs the same in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petaline.sources.tables import RAW_SCHEMA

FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
"""A comma and the field after it: all between two quotes if these enclose it, else up to the next comma."""

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
"""A plain decimal number such as ``5``, ``5.1``, ``-0.5`` or ``.5``."""


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def parse_number(field: Column) -> Column:
    """Double value of a text field: decimal number, ``NaN``, or null."""
    t = F.trim(_unquote(field))
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(DECIMAL), t.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_label(field: Column) -> Column:
    """Label text as written, quotes removed; empty is null."""
    v = _unquote(field)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def parse_value(field: Column, kind: T.DataType) -> Column:
    """A field as a value of the given type; null when it is none."""
    if isinstance(kind, T.StringType):
        return parse_label(field)
    if isinstance(kind, T.DoubleType):
        return parse_number(field)
    return F.trim(_unquote(field)).try_cast(kind)


def parse_fields(
    lines: DataFrame, line_col: str, schema: T.StructType, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``keep`` columns plus one typed column per field of ``schema``, bound by position.

    Missing fields are null and further ones are ignored.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    staged = lines.select(*keep, fields.alias("_f"))
    typed = [parse_value(F.get("_f", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return staged.select(*keep, *typed)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``keep`` columns plus the five typed fields, one row per non-empty line."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    return parse_fields(lines.where(~text.isin("", '""')), line_col, RAW_SCHEMA, keep)
