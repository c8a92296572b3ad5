-- First 20 specimens by id, load time, then the other columns in table order, nulls first.
SELECT *
FROM specimens
ORDER BY specimen_id NULLS FIRST, loaded_at NULLS FIRST, site_code NULLS FIRST, collector NULLS FIRST,
         collected_at NULLS FIRST, sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST,
         petal_length_cm NULLS FIRST, petal_width_cm NULLS FIRST, class NULLS FIRST, notes NULLS FIRST
LIMIT 20
