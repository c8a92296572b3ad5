-- Per feature degree, the finished classifier run with the best latest F1 (ties to the smallest id).
WITH p AS (
    SELECT run_id, m.step AS step, m.timestamp AS ts, m.value AS value
    FROM (SELECT run_id, unnest(metrics) AS m FROM runs)
    WHERE m.key = 'f1_score'
), f1 AS (
    SELECT run_id, value AS f1_score,
        row_number() OVER (PARTITION BY run_id ORDER BY step DESC NULLS LAST, ts DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM p
), cand AS (
    SELECT r.run_id, r.params['feature_run_id'] AS feature_run_id, r.params['C'] AS c, f1.f1_score,
        CAST(fm.degree AS INTEGER) AS degree
    FROM runs r
    JOIN f1 ON f1.run_id = r.run_id AND f1.rn = 1
    LEFT JOIN feature_models fm ON fm.run_id = r.params['feature_run_id']
    WHERE r.experiment = 'specimen_classification' AND r.status = 'FINISHED'
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY degree ORDER BY f1_score DESC, run_id) AS rk,
        count(*) OVER (PARTITION BY degree) AS candidates
    FROM cand
)
SELECT degree, run_id, feature_run_id, c, f1_score, candidates
FROM ranked
WHERE rk = 1
