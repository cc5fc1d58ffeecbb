-- Distinct, rated, warm and unknown users per split.
WITH train_rated AS (SELECT DISTINCT user_id FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating))
SELECT 'interactions_train' AS split, count(*) AS users, count(*) FILTER (WHERE rated) AS rated_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM train_rated)) AS in_train_rated,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown
FROM (SELECT user_id, bool_or(rating IS NOT NULL AND NOT isnan(rating)) AS rated FROM interactions_train GROUP BY user_id)
UNION ALL
SELECT 'interactions_val' AS split, count(*) AS users, count(*) FILTER (WHERE rated) AS rated_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM train_rated)) AS in_train_rated,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown
FROM (SELECT user_id, bool_or(rating IS NOT NULL AND NOT isnan(rating)) AS rated FROM interactions_val GROUP BY user_id)
UNION ALL
SELECT 'interactions_val_cold' AS split, count(*) AS users, count(*) FILTER (WHERE rated) AS rated_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM train_rated)) AS in_train_rated,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown
FROM (SELECT user_id, bool_or(rating IS NOT NULL AND NOT isnan(rating)) AS rated FROM interactions_val_cold GROUP BY user_id)
