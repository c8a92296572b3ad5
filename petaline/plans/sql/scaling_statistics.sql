-- Mean and sample standard deviation per measurement over the valid specimens.
WITH s AS (
    SELECT count(*) AS n,
        avg(sepal_length_cm) AS m0, coalesce(stddev_samp(sepal_length_cm), 0.0) AS s0,
        avg(sepal_width_cm) AS m1, coalesce(stddev_samp(sepal_width_cm), 0.0) AS s1,
        avg(petal_length_cm) AS m2, coalesce(stddev_samp(petal_length_cm), 0.0) AS s2,
        avg(petal_width_cm) AS m3, coalesce(stddev_samp(petal_width_cm), 0.0) AS s3
    FROM specimens
    WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm) AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm) AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm) AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
)
SELECT 0 AS position, 'sepal_length_cm' AS input_col, n AS n_rows, m0 AS mean, s0 AS std FROM s
UNION ALL SELECT 1, 'sepal_width_cm', n, m1, s1 FROM s
UNION ALL SELECT 2, 'petal_length_cm', n, m2, s2 FROM s
UNION ALL SELECT 3, 'petal_width_cm', n, m3, s3 FROM s
