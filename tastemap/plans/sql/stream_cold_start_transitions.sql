-- Per user, the first rated training event.
SELECT t.user_id, arg_min(t.seq, t.seq) AS first_seq, arg_min_null(t."timestamp", t.seq) AS first_rated_at,
       t.user_id IN (SELECT user_id FROM users) AS known_user
FROM interactions_train t WHERE t.rating IS NOT NULL AND NOT isnan(t.rating) GROUP BY t.user_id
