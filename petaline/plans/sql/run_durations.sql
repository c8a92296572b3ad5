-- Duration in whole milliseconds and latest iteration count of every run.
WITH p AS (
    SELECT run_id, m.step AS step, m.timestamp AS ts, m.value AS value
    FROM (SELECT run_id, unnest(metrics) AS m FROM runs)
    WHERE m.key = 'n_iter_'
), it AS (
    SELECT run_id, value,
        row_number() OVER (PARTITION BY run_id ORDER BY step DESC NULLS LAST, ts DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM p
)
SELECT r.run_id, r.experiment, r.status, r.start_time, r.end_time,
    CASE WHEN r.end_time IS NULL THEN NULL
         ELSE CAST(floor((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000) AS BIGINT) END AS duration_ms,
    it.value AS n_iter
FROM runs r
LEFT JOIN it ON it.run_id = r.run_id AND it.rn = 1
