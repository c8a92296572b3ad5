"""Watching models in use, against plain Python on the small tables and on made-up values."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from petaline.functions.models import probabilities
from petaline.operators.medians import exact_medians
from petaline.plans import monitoring
from petaline.plans.serving import score_request_batches


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "one": [5.0],
        "two": [1.0, 4.0],
        "ties": [2.0] * 9 + [3.0] * 9,
        "hot": [round(rng.gauss(5, 2), 1) for _ in range(3000)],
        "wide": [-1e308, 1e308, 5e-324, 0.0, 1e-300, 7.0],
        "spread": [10.0 ** rng.randint(-200, 200) for _ in range(101)],
    }
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "g string, value double").repartition(4)
    found = dict(exact_medians(rows, ["g"], 64).collect())
    assert found == {k: pytest.approx(statistics.median(vs), rel=1e-15) for k, vs in groups.items()}
    assert exact_medians(rows.limit(0), ["g"]).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sites_beside_the_fit(spark, data_root, folder):
    specimens = spark.read.parquet(f"{data_root}/{folder}/specimens.parquet")
    names = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
    values = defaultdict(list)
    for site, *row in specimens.select("site_code", *names).collect():
        if all(v is not None and not math.isnan(v) for v in row):
            for name, v in zip(names, row):
                values[site, name].append(v)
    found = monitoring.drift_by_site(spark, f"{data_root}/{folder}").collect()
    assert {(r.site_code, r.input_col) for r in found} == set(values) and len(found) == len(values)
    models = {r.run_id: r for r in spark.read.parquet(f"{data_root}/{folder}/feature_models.parquet").collect()}
    for r in found:
        own, model = values[r.site_code, r.input_col], models[r.feature_run_id]
        mean, std = (model[c][list(model.input_cols).index(r.input_col)] for c in ("means", "stds"))
        spread = statistics.stdev(own) if len(own) > 1 else 0.0
        assert (r.rows, r["min"], r["max"], r["median"]) == (len(own), min(own), max(own), pytest.approx(statistics.median(own)))
        assert (r["mean"], r["std"]) == pytest.approx((statistics.fmean(own), spread), abs=1e-9)
        assert (r.mean_shift, r.std_ratio) == (pytest.approx((statistics.fmean(own) - mean) / std), pytest.approx(spread / std, abs=1e-9))


def test_probabilities_of_huge_scores(spark):
    row = spark.createDataFrame([([1e300, -1e300, 1e300],), ([0.0, math.log(3), -800.0],)], "s array<double>")
    found = [r[0] for r in row.select(probabilities(F.col("s"))).collect()]
    assert found == [[0.5, 0.0, 0.5], [pytest.approx(0.25), pytest.approx(0.75), 0.0]]


def test_served_requests_are_scored_once(spark, tiny):
    """The result is made from stored counts, so reading it scores nothing again."""
    files = monitoring.evaluate_served_requests(spark, tiny).inputFiles()
    assert files and not any("score_requests" in f for f in files)
