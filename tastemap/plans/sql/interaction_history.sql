-- Rated training events of known recipes with recipe and time features.
WITH history AS (
    SELECT h.seq, h.user_id, h.recipe_id, h.rating, h."timestamp",
           cast(floor((epoch_us(TIMESTAMP '2025-01-01 09:00:00') - epoch_us(h."timestamp")) / 86400000000.0) as integer) AS age_days,
           CASE WHEN h."timestamp" IS NOT NULL THEN greatest(exp(-0.005 * cast(floor((epoch_us(TIMESTAMP '2025-01-01 09:00:00') - epoch_us(h."timestamp")) / 86400000000.0) as integer)), 0.1) END AS popularity_weight,
           CASE WHEN hour(h."timestamp") >= 6 AND hour(h."timestamp") < 12 THEN 0 WHEN hour(h."timestamp") >= 12 AND hour(h."timestamp") < 18 THEN 1 ELSE 2 END AS slot,
           CASE WHEN (CASE WHEN hour(h."timestamp") >= 6 AND hour(h."timestamp") < 12 THEN 0 WHEN hour(h."timestamp") >= 12 AND hour(h."timestamp") < 18 THEN 1 ELSE 2 END) = 0 THEN 1.5 ELSE 1.0 END AS context_weight,
           r.taste_bitterness AS bitterness, r.taste_sweetness AS sweetness, r.taste_acidity AS acidity,
           r.taste_body AS body, (r.strength - 1) / 4.0::DOUBLE AS strength_norm
    FROM (SELECT * FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) h JOIN recipes r USING (recipe_id)
)
SELECT * FROM history
