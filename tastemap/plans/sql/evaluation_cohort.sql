-- First 100 rated warm-validation users in arrival order.
SELECT user_id, first_seq, cast(row_number() OVER (ORDER BY first_seq, user_id) AS integer) AS cohort_rank FROM (SELECT user_id, min(seq) AS first_seq FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id ORDER BY first_seq, user_id LIMIT 100)
