import math

import pytest
from pyspark.sql import functions as F

from petaline.functions.models import FeatureModel
from petaline.operators.validate import mark_valid, split_valid

COLS = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")
# Recorded fit statistics of a four-input standardization (150 rows).
MEANS = (5.843333333333333, 3.053999999999999, 3.758666666666667, 1.1986666666666665)
STDS = (0.8280661279778637, 0.43359431136217375, 1.764420419952262, 0.7631607417008414)


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLS))


def test_standardize_golden(spark):
    model = FeatureModel(COLS, MEANS, STDS, 3)
    df = _frame(spark, [(5.1, 3.5, 1.4, 0.2), (6.1, 2.8, 4.7, 1.2), (7.9, 3.8, 6.4, 2.0)])
    got = [r.z for r in df.select(F.array(*model.standardized()).alias("z")).collect()]
    want = [
        [-0.897673879, 1.028611281, -1.336794020, -1.308592819],
        [0.309959142, -0.585801043, 0.533508524, 0.001747120],
        [2.483698581, 1.720502277, 1.496997713, 1.050019071],
    ]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-8)


def test_validation_reasons(spark):
    nan = float("nan")
    rows = [
        (1.0, 2.0, 3.0, 4.0),
        (None, nan, 3.0, 4.0),
        (1.0, nan, None, 4.0),
        (1.0, 2.0, 3.0, None),
        (-1.0, 200.0, 3.0, 4.0),
    ]
    got = [(r.valid, r.reason) for r in mark_valid(_frame(spark, rows)).collect()]
    assert got == [
        (True, None),
        (False, "sepal_length_cm is null"),
        (False, "sepal_width_cm is NaN"),
        (False, "petal_width_cm is null"),
        (True, None),
    ]
    good, bad = split_valid(_frame(spark, rows))
    assert good.count() == 2 and bad.count() == 3
    assert not math.isnan(sum(v for r in good.collect() for v in r))
