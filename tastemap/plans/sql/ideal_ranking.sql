-- Each warm-validation user's five best true ratings with discounted gains.
WITH truth AS (
    SELECT user_id, recipe_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, recipe_id
)
SELECT user_id, cast(rank AS integer) AS rank, recipe_id, rating, (rating / 5.0) / log2(rank + 1) AS gain FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id) AS rank FROM truth) WHERE rank <= 5
