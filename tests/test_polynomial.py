import math

from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from petaline.functions.polynomial import (
    expand_columns,
    expansion_width,
    monomial_exponents,
    term_factor_lists,
    term_names,
)

# Products of the inputs 2, 3, 5, 7 in expansion order at degree 3.
PRIME_TERMS = [2, 4, 8, 3, 6, 12, 9, 18, 27, 5, 10, 20, 15, 30, 45, 25, 50, 75, 125,
               7, 14, 28, 21, 42, 63, 35, 70, 105, 175, 49, 98, 147, 245, 343]


def test_term_order_golden():
    x = [2, 3, 5, 7]
    assert [math.prod(x[i] for i in f) for f in term_factor_lists(4, 3)] == PRIME_TERMS


def test_widths():
    assert [expansion_width(4, d) for d in (1, 2, 3, 4)] == [4, 14, 34, 69]
    assert expansion_width(64, 2) == 2144
    assert expansion_width(64, 3) == 47904
    assert len(monomial_exponents(64, 3)) == 47904


def test_names_two_inputs():
    assert term_names(["a", "b"], 2) == ["a", "a^2", "b", "a*b", "b^2"]


def test_expand_columns_match_spark_ml(spark):
    rows = [(2.0, 3.0, 5.0, 7.0), (-1.5, 0.0, 0.25, 3.0), (0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    ours = df.select(F.array(*expand_columns([F.col(c) for c in "abcd"], 3)).alias("e")).collect()
    vec = df.select(F.array("a", "b", "c", "d").alias("v"))
    from pyspark.ml.functions import array_to_vector

    pe = PolynomialExpansion(inputCol="x", outputCol="y", degree=3)
    theirs = pe.transform(vec.select(array_to_vector("v").alias("x"))).select(vector_to_array("y").alias("y")).collect()
    for o, t in zip(ours, theirs):
        assert len(o.e) == 34
        for a, b in zip(o.e, t.y):
            assert abs(a - b) <= 1e-12 * max(1.0, abs(b))
