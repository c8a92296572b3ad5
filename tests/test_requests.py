from petaline.functions.models import FeatureModel, LinearClassifier
from petaline.functions.polynomial import term_factor_lists
from petaline.operators.requests import distinct_requests, prediction_mix, score_requests


def _models(spark):
    fm = FeatureModel(("a", "b", "c", "d"), (1.0, 1.0, 1.0, 1.0), (1.0, 2.0, 0.0, 1.0), 1)
    clf = LinearClassifier(("lo", "up"), (0.0, 0.0), ((-1.0, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0)))
    row = (
        "m1", "f1", 1, list(fm.input_cols), list(fm.means), list(fm.stds), 4, 4,
        term_factor_lists(4, 1), list(clf.labels), list(clf.intercepts), [list(w) for w in clf.weights],
        2, 4, 4, True,
    )
    schema = (
        "run_id string, feature_run_id string, degree int, input_cols array<string>, means array<double>, "
        "stds array<double>, n_inputs int, expected_width int, factors array<array<int>>, labels array<string>, "
        "intercepts array<double>, weights array<array<double>>, n_labels bigint, min_width int, max_width int, "
        "has_features boolean"
    )
    return spark.createDataFrame([row], schema)


def test_order_errors_and_copies(spark):
    nan = float("nan")
    # Requests made up for the test: a resent copy, an unknown model and each kind of bad row.
    reqs = [
        (1, "m1", [[3.0, 0, 0, 0], [-1.0, 0, 0, 0], [2.0, 5, 5, 5]]),
        (1, "m1", [[3.0, 0, 0, 0], [-1.0, 0, 0, 0], [2.0, 5, 5, 5]]),
        (2, "nope", [[1.0, 1, 1, 1]]),
        (3, "m1", []),
        (4, "m1", None),
        (5, "m1", [[1.0, 1, 1]]),
        (6, "m1", [[1.0, nan, 1, 1]]),
        (7, "m1", [None]),
        (8, "m1", [[1.0, None, 1, 1], [2.0, 2, 2, 2]]),
    ]
    reqs = [(i, m, None if rows is None else [None if r is None else [None if v is None else float(v) for v in r] for r in rows]) for i, m, rows in reqs]
    df = spark.createDataFrame(reqs, "request_id bigint, model_run_id string, rows array<array<double>>")
    out = {r.request_id: (r.labels, r.error) for r in score_requests(distinct_requests(df), _models(spark)).collect()}
    assert out[1] == (["up", "lo", "up"], None)
    assert out[2] == (None, "unknown_model")
    assert out[3] == (None, "no_rows")
    assert out[4] == (None, "no_rows")
    assert out[5] == (None, "bad_row")
    assert out[6] == (None, "bad_row")
    assert out[7] == (None, "bad_row")
    assert out[8] == (None, "bad_row")
    assert len(out) == 8
    mix = {(r.model_run_id, r.label): (r.rows, r.requests) for r in prediction_mix(score_requests(distinct_requests(df), _models(spark))).collect()}
    assert mix == {("m1", "up"): (2, 1), ("m1", "lo"): (1, 1)}
