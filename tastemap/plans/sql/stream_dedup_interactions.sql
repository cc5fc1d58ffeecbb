-- Each training event once, NaN ratings as NULL.
SELECT seq, user_id, recipe_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, "timestamp" FROM interactions_train QUALIFY row_number() OVER (PARTITION BY seq) = 1
