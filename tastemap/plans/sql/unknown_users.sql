-- Interaction user ids that match no user, per split.
SELECT 'interactions_train' AS split, user_id, count(DISTINCT seq) AS rows, count(DISTINCT CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN seq END) AS rated_rows FROM interactions_train WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'interactions_val' AS split, user_id, count(DISTINCT seq) AS rows, count(DISTINCT CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN seq END) AS rated_rows FROM interactions_val WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'interactions_val_cold' AS split, user_id, count(DISTINCT seq) AS rows, count(DISTINCT CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN seq END) AS rated_rows FROM interactions_val_cold WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
