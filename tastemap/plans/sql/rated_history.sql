-- Rated training events, one row per seq.
SELECT seq, user_id, recipe_id, rating, "timestamp" FROM (SELECT * FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) t
