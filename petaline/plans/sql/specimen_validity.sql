-- Validity of every specimen row: the first null or NaN measurement names the reason.
SELECT specimen_id, loaded_at, reason IS NULL AS valid, reason
FROM (
    SELECT specimen_id, loaded_at,
        CASE
            WHEN sepal_length_cm IS NULL THEN 'sepal_length_cm is null'
            WHEN isnan(sepal_length_cm) THEN 'sepal_length_cm is NaN'
            WHEN sepal_width_cm IS NULL THEN 'sepal_width_cm is null'
            WHEN isnan(sepal_width_cm) THEN 'sepal_width_cm is NaN'
            WHEN petal_length_cm IS NULL THEN 'petal_length_cm is null'
            WHEN isnan(petal_length_cm) THEN 'petal_length_cm is NaN'
            WHEN petal_width_cm IS NULL THEN 'petal_width_cm is null'
            WHEN isnan(petal_width_cm) THEN 'petal_width_cm is NaN'
        END AS reason
    FROM specimens
)
