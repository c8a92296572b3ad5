import numpy as np
import pytest
from pyspark.sql import functions as F


def _data(spark, n=240, seed=3):
    rng = np.random.default_rng(seed)
    centers = {"alpha": (0.0, 0.0, 0.0), "beta": (1.5, -1.0, 0.5), "gamma": (-1.0, 1.5, 1.0)}
    rows = []
    for i in range(n):
        label = list(centers)[i % 3]
        x = rng.normal(centers[label], 1.0).tolist()
        rows.append((i, label, [x[0], x[1], x[2], x[0] * x[1]]))
    return spark.createDataFrame(rows, "row_id bigint, class string, x array<double>"), rows


def test_ties_go_to_smallest_label(spark):
    from petaline.functions.models import LinearClassifier

    clf = LinearClassifier(("a", "b", "c"), (0.0, 1.0, 1.0), ((0.0,), (0.0,), (0.0,)))
    df = spark.createDataFrame([([5.0],)], "x array<double>")
    assert df.select(clf.predict_array(F.col("x")).alias("p")).first().p == "b"


def _far_out(spark, n=1500):
    """Cubic features with some rows entered at ten times their size."""
    rng = np.random.default_rng(4)
    z = rng.normal(size=(n, 2)) * np.where(rng.random(n) < 0.02, 10.0, 1.0)[:, None]
    names = np.array(["a", "b", "c", "d"])[(z[:, 0] + rng.normal(size=n) > 0) + 2 * (z[:, 1] + rng.normal(size=n) > 0)]
    x = np.column_stack([z, z**2, z**3, z[:, 0] * z[:, 1]])
    rows = [(i, str(names[i]), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "row_id bigint, class string, x array<double>").repartition(3), rows
