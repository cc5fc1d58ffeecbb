-- Latest rating per (user, recipe) in each validation split.
WITH warm AS (
    SELECT user_id, recipe_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, recipe_id
),
cold AS (
    SELECT user_id, recipe_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM interactions_val_cold WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, recipe_id
)
SELECT 'interactions_val' AS split, * FROM warm UNION ALL SELECT 'interactions_val_cold' AS split, * FROM cold
