-- Every recorded metric point of every run.
SELECT run_id, experiment, m.key AS key, m.step AS step, m.timestamp AS timestamp, m.value AS value
FROM (SELECT run_id, experiment, unnest(metrics) AS m FROM runs)
