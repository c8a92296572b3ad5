-- One row per run and recorded param, values as stored text.
SELECT run_id, experiment, status, unnest(map_keys(params)) AS key, unnest(map_values(params)) AS value
FROM runs
