-- Mean NDCG@5 of history-profile rankings per weight trial on the first 100 rated validation users.
WITH req AS (SELECT recipe_id, list_sort(list_distinct(CASE WHEN regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(required_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$') THEN [required_equipment] END)) AS req FROM recipes),
own AS (SELECT user_id, list_sort(list_distinct(CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END)) AS own FROM users),
eligible AS (
    SELECT o.user_id, r.recipe_id FROM own o JOIN req r ON list_has_all(o.own, r.req)
    WHERE o.own IS NOT NULL AND r.req IS NOT NULL
),
history AS (
    SELECT h.seq, h.user_id, h.recipe_id, h.rating, h."timestamp",
           cast(floor((epoch_us(TIMESTAMP '2025-01-01 09:00:00') - epoch_us(h."timestamp")) / 86400000000.0) as integer) AS age_days,
           CASE WHEN h."timestamp" IS NOT NULL THEN greatest(exp(-0.005 * cast(floor((epoch_us(TIMESTAMP '2025-01-01 09:00:00') - epoch_us(h."timestamp")) / 86400000000.0) as integer)), 0.1) END AS popularity_weight,
           CASE WHEN hour(h."timestamp") >= 6 AND hour(h."timestamp") < 12 THEN 0 WHEN hour(h."timestamp") >= 12 AND hour(h."timestamp") < 18 THEN 1 ELSE 2 END AS slot,
           CASE WHEN (CASE WHEN hour(h."timestamp") >= 6 AND hour(h."timestamp") < 12 THEN 0 WHEN hour(h."timestamp") >= 12 AND hour(h."timestamp") < 18 THEN 1 ELSE 2 END) = 0 THEN 1.5 ELSE 1.0 END AS context_weight,
           r.taste_bitterness AS bitterness, r.taste_sweetness AS sweetness, r.taste_acidity AS acidity,
           r.taste_body AS body, (r.strength - 1) / 4.0::DOUBLE AS strength_norm
    FROM (SELECT * FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) h JOIN recipes r USING (recipe_id)
),
cohort AS (
    SELECT user_id FROM (SELECT user_id, min(seq) AS s FROM interactions_val WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id ORDER BY s, user_id LIMIT 100)
),
terms AS (
    SELECT t.trial_id, h.user_id, greatest(exp(-t.decay_lambda * h.age_days), 0.01) * h.context_weight AS w,
           h.bitterness, h.sweetness, h.acidity, h.body, h.strength_norm
    FROM history h JOIN cohort c USING (user_id) CROSS JOIN weight_trials t
    WHERE h."timestamp" IS NOT NULL
),
profiles AS (
    SELECT trial_id, user_id,
           sum(w * coalesce(bitterness, 0.0)) / sum(w) AS pb, sum(w * coalesce(sweetness, 0.0)) / sum(w) AS ps,
           sum(w * coalesce(acidity, 0.0)) / sum(w) AS pa, sum(w * coalesce(body, 0.0)) / sum(w) AS pbo,
           sum(w * coalesce(strength_norm, 0.0)) / sum(w) AS pst
    FROM terms GROUP BY trial_id, user_id
),
scored AS (
    SELECT p.trial_id, e.user_id, e.recipe_id,
           1.0 / (1.0 + sqrt(t.w_bitterness * (r.taste_bitterness - p.pb) * (r.taste_bitterness - p.pb)
                           + t.w_sweetness * (r.taste_sweetness - p.ps) * (r.taste_sweetness - p.ps)
                           + t.w_acidity * (r.taste_acidity - p.pa) * (r.taste_acidity - p.pa)
                           + t.w_body * (r.taste_body - p.pbo) * (r.taste_body - p.pbo)
                           + t.w_strength * ((r.strength - 1) / 4.0::DOUBLE - p.pst) * ((r.strength - 1) / 4.0::DOUBLE - p.pst))) AS score
    FROM eligible e JOIN profiles p USING (user_id) JOIN weight_trials t USING (trial_id) JOIN recipes r USING (recipe_id)
    WHERE r.taste_bitterness IS NOT NULL AND r.taste_sweetness IS NOT NULL AND r.taste_acidity IS NOT NULL
      AND r.taste_body IS NOT NULL AND r.strength IS NOT NULL
),
ranked AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trial_id, user_id ORDER BY round(score, 9) DESC, recipe_id) AS rank FROM scored)
    WHERE rank <= 5
),
truth AS (
    SELECT user_id, recipe_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM (SELECT * FROM interactions_val WHERE user_id IN (SELECT user_id FROM cohort)) WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, recipe_id
),
ideal AS (
    SELECT user_id, sum((rating / 5.0) / log2(rank + 1)) AS idcg FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id) AS rank FROM truth)
    WHERE rank <= 5 GROUP BY user_id
),
dcg AS (
    SELECT k.trial_id, k.user_id, sum(coalesce(t.rating / 5.0, 0.0) / log2(k.rank + 1)) AS dcg
    FROM ranked k LEFT JOIN truth t ON k.user_id = t.user_id AND k.recipe_id = t.recipe_id
    GROUP BY k.trial_id, k.user_id
),
per_user AS (
    SELECT d.trial_id, d.user_id, CASE WHEN i.idcg IS NULL OR i.idcg <= 0 THEN 0.0 ELSE d.dcg / i.idcg END AS ndcg
    FROM dcg d LEFT JOIN ideal i USING (user_id)
),
board AS (
    SELECT t.trial_id, coalesce(avg(p.ndcg), 0.0) AS mean_ndcg, count(p.user_id) AS users_scored
    FROM weight_trials t LEFT JOIN per_user p USING (trial_id) GROUP BY t.trial_id
)
SELECT trial_id, mean_ndcg, users_scored,
       trial_id = (SELECT trial_id FROM board ORDER BY mean_ndcg DESC, trial_id LIMIT 1) AS is_best
FROM board
