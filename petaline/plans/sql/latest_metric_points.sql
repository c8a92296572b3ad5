-- Latest point per run and metric: highest step, then latest time, then highest value.
WITH p AS (
    SELECT run_id, experiment, status, m.key AS key, m.step AS step, m.timestamp AS ts, m.value AS value
    FROM (SELECT run_id, experiment, status, unnest(metrics) AS m FROM runs)
), r AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, ts DESC NULLS LAST, value DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY run_id, key) AS n_points
    FROM p
)
SELECT run_id, experiment, status, key, step, ts AS timestamp, value, n_points
FROM r
WHERE rn = 1
