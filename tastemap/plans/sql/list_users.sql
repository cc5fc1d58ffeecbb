-- Every user with a cold-start flag.
SELECT u.user_id, NOT EXISTS (SELECT 1 FROM interactions_train t WHERE t.user_id = u.user_id AND t.rating IS NOT NULL AND NOT isnan(t.rating)) AS is_cold FROM users u
