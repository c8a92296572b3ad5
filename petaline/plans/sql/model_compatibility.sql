-- Whether each classifier run can score: finished, feature model present, weights of its width.
WITH c AS (
    SELECT run_id, status, params['feature_run_id'] AS feature_run_id
    FROM runs
    WHERE experiment = 'specimen_classification'
), f AS (
    SELECT run_id AS feature_run_id, CAST(degree AS INTEGER) AS degree,
        CAST(round(exp(lgamma(len(input_cols) + degree + 1) - lgamma(len(input_cols) + 1) - lgamma(degree + 1))) - 1 AS INTEGER) AS expected_width
    FROM feature_models
), w AS (
    SELECT run_id, count(DISTINCT label) AS n_labels,
        CAST(min(len(weights)) AS INTEGER) AS min_width, CAST(max(len(weights)) AS INTEGER) AS max_width
    FROM classifier_weights
    GROUP BY run_id
)
SELECT c.run_id, c.status, c.feature_run_id, f.degree, f.expected_width,
    coalesce(w.n_labels, 0) AS n_labels, w.min_width, w.max_width,
    coalesce(c.status = 'FINISHED' AND f.degree IS NOT NULL AND coalesce(w.n_labels, 0) >= 2
             AND w.min_width = f.expected_width AND w.max_width = f.expected_width, false) AS usable
FROM c
LEFT JOIN f ON f.feature_run_id = c.feature_run_id
LEFT JOIN w ON w.run_id = c.run_id
