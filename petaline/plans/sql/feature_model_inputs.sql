-- Per feature fit and input: run state, statistics, expanded width and zero-deviation flag.
SELECT f.run_id, r.status, r.start_time, CAST(f.degree AS INTEGER) AS degree, CAST(f.i - 1 AS INTEGER) AS position,
    f.input_cols[f.i] AS input_col, f.means[f.i] AS mean, f.stds[f.i] AS std, f.fitted_rows,
    CAST(round(exp(lgamma(len(f.input_cols) + f.degree + 1) - lgamma(len(f.input_cols) + 1) - lgamma(f.degree + 1))) - 1 AS INTEGER) AS width,
    f.stds[f.i] = 0.0 AS zero_std
FROM (SELECT *, unnest(range(1, len(input_cols) + 1)) AS i FROM feature_models) f
LEFT JOIN runs r ON r.run_id = f.run_id
