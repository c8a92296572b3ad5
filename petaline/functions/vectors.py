"""ML vector columns: stored form, dense arrays and positional columns.

A stored feature vector is Spark ML's vector layout,
``struct<type: tinyint, size: int, indices: array<int>, values: array<double>>``:
type 1 is dense (``values`` only) and type 0 is sparse (``size``, ``indices``,
``values``).  The helpers here read either form densely with built-in
expressions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_STRUCT = T.StructType(
    [
        T.StructField("type", T.ByteType(), False),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("indices", T.ArrayType(T.IntegerType(), False), True),
        T.StructField("values", T.ArrayType(T.DoubleType(), False), True),
    ]
)

VECTOR_TYPE = VectorUDT()


def dense_values(vector: Column) -> Column:
    """Dense ``array<double>`` of a stored vector struct; null stays null.

    Dense vectors give their values; sparse vectors give ``size`` elements with
    ``values[k]`` at ``indices[k]`` and 0.0 elsewhere.
    """
    indices = vector.getField("indices")
    values = vector.getField("values")
    sparse = F.transform(
        F.array_repeat(F.lit(0.0), vector.getField("size")),
        lambda _, i: F.coalesce(
            F.get(values, F.array_position(indices, i).cast("int") - 1),
            F.lit(0.0),
        ),
    )
    return (
        F.when(vector.isNull(), F.lit(None).cast("array<double>"))
        .when(vector.getField("type") == 1, values)
        .otherwise(sparse)
    )


def dense_width(vector: Column) -> Column:
    """Dense width of a stored vector struct (null for a null vector)."""
    return F.when(vector.getField("type") == 1, F.size(vector.getField("values"))).otherwise(
        vector.getField("size")
    )


def array_columns(values: Column, width: int, prefix: str = "f") -> list[Column]:
    """Spread an array into ``width`` positional columns ``f0 .. f{width-1}``.

    ``F.get`` returns null past the end instead of raising, so a null array
    gives null in every column.
    """
    return [F.get(values, i).alias(f"{prefix}{i}") for i in range(width)]


def require_width(values: Column, width: int, what: str = "feature vector") -> Column:
    """Pass ``values`` through, failing the job when a non-null array has another width."""
    return F.when(
        values.isNotNull() & (F.size(values) != width),
        F.raise_error(
            F.concat(
                F.lit(f"{what} has width "),
                F.size(values).cast("string"),
                F.lit(f", expected {width}"),
            )
        ),
    ).otherwise(values)


def with_vector_type(schema: T.StructType, column: str = "features") -> T.StructType:
    """Copy of ``schema`` with ``column`` typed as an ML vector (``VectorUDT``)."""
    fields = [
        T.StructField(f.name, VECTOR_TYPE, f.nullable) if f.name == column else f
        for f in schema.fields
    ]
    return T.StructType(fields)


def vector_values(vector: Column) -> Column:
    """Dense ``array<double>`` of an ML vector column; null stays null.

    ``vector_to_array`` itself fails on a null vector, so it is guarded.
    """
    from pyspark.ml.functions import vector_to_array

    return F.when(vector.isNotNull(), vector_to_array(vector))
