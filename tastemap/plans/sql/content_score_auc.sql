-- Exact ROC AUC (ties half) of the content score for likes on rated warm validation.
WITH rows AS (
    SELECT 1.0 / (1.0 + sqrt((r.taste_bitterness - coalesce(u.taste_pref_bitterness, 0.5)) ** 2
                           + (r.taste_sweetness - coalesce(u.taste_pref_sweetness, 0.5)) ** 2
                           + (r.taste_acidity - coalesce(u.taste_pref_acidity, 0.5)) ** 2
                           + (r.taste_body - coalesce(u.taste_pref_body, 0.5)) ** 2)) AS score,
           CASE WHEN v.rating >= 3.2 THEN 1 ELSE 0 END AS label
    FROM (SELECT * FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) v JOIN recipes r USING (recipe_id) JOIN users u USING (user_id)
    WHERE r.taste_bitterness IS NOT NULL AND r.taste_sweetness IS NOT NULL AND r.taste_acidity IS NOT NULL AND r.taste_body IS NOT NULL
),
ranked AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS r FROM rows),
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n, sum(r) FILTER (WHERE label = 1) AS rs FROM ranked)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc, p AS positives, n AS negatives FROM totals
