-- The four measurements of every valid specimen as one list, in table order.
SELECT specimen_id, loaded_at, [sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm] AS features
FROM specimens
WHERE sepal_length_cm IS NOT NULL AND NOT isnan(sepal_length_cm) AND sepal_width_cm IS NOT NULL AND NOT isnan(sepal_width_cm) AND petal_length_cm IS NOT NULL AND NOT isnan(petal_length_cm) AND petal_width_cm IS NOT NULL AND NOT isnan(petal_width_cm)
