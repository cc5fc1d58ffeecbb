-- Latest rated row per (user, recipe) over train, then warm, then cold validation.
WITH merged AS (
    SELECT *, 0 AS o, 'train' AS source FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION ALL SELECT *, 1, 'val' FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating)
    UNION ALL SELECT *, 2, 'val_cold' FROM interactions_val_cold WHERE rating IS NOT NULL AND NOT isnan(rating)
)
SELECT user_id, recipe_id, rating, "timestamp", seq, source FROM merged
QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY o DESC, seq DESC) = 1
