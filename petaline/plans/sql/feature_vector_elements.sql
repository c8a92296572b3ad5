-- Every element of every stored vector in dense form; sparse positions not stored are 0.
SELECT row_id, feature_run_id, CAST(pos AS INTEGER) AS pos,
    CASE
        WHEN features.type = 1 THEN features.values[pos + 1]
        WHEN list_contains(features.indices, CAST(pos AS INTEGER))
            THEN features.values[list_position(features.indices, CAST(pos AS INTEGER))]
        ELSE 0.0
    END AS value
FROM (
    SELECT row_id, feature_run_id, features,
        unnest(range(0, CASE WHEN features.type = 1 THEN len(features.values) ELSE features.size END)) AS pos
    FROM feature_rows
    WHERE features IS NOT NULL
)
