-- Popularity and hybrid NDCG@5 on the first 50 validation users against 0.4.
WITH req AS (SELECT recipe_id, list_sort(list_distinct(CASE WHEN regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(required_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$') THEN [required_equipment] END)) AS req FROM recipes),
own AS (SELECT user_id, list_sort(list_distinct(CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END)) AS own FROM users),
eligible AS (
    SELECT o.user_id, r.recipe_id FROM own o JOIN req r ON list_has_all(o.own, r.req)
    WHERE o.own IS NOT NULL AND r.req IS NOT NULL
),
prefs AS (
    SELECT user_id, coalesce(taste_pref_bitterness, 0.5) AS pb, coalesce(taste_pref_sweetness, 0.5) AS ps,
           coalesce(taste_pref_acidity, 0.5) AS pa, coalesce(taste_pref_body, 0.5) AS pbo
    FROM users
),
content_scored AS (
    SELECT e.user_id, e.recipe_id,
           1.0 / (1.0 + sqrt(1.0 * (r.taste_bitterness - p.pb) * (r.taste_bitterness - p.pb)
                           + 1.0 * (r.taste_sweetness - p.ps) * (r.taste_sweetness - p.ps)
                           + 1.0 * (r.taste_acidity - p.pa) * (r.taste_acidity - p.pa)
                           + 1.0 * (r.taste_body - p.pbo) * (r.taste_body - p.pbo))) AS score
    FROM eligible e JOIN recipes r USING (recipe_id) JOIN prefs p USING (user_id)
    WHERE r.taste_bitterness IS NOT NULL AND r.taste_sweetness IS NOT NULL
      AND r.taste_acidity IS NOT NULL AND r.taste_body IS NOT NULL
),
content AS (
    SELECT user_id, cast(rank AS integer) AS rank, recipe_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, recipe_id) AS rank
        FROM content_scored) WHERE rank <= 5
),
pop AS (
    SELECT recipe_id, coalesce(sum(CASE WHEN "timestamp" IS NOT NULL THEN greatest(exp(-0.005 * cast(floor((epoch_us(TIMESTAMP '2025-01-01 09:00:00') - epoch_us("timestamp")) / 86400000000.0) as integer)), 0.1) END), 0.0) AS score, count(*) AS rated_rows
    FROM (SELECT * FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) GROUP BY recipe_id
),
popular AS (
    SELECT user_id, cast(rank AS integer) AS rank, recipe_id, score FROM (
        SELECT e.user_id, e.recipe_id, coalesce(p.score, 0.0) AS score,
               row_number() OVER (PARTITION BY e.user_id ORDER BY round(coalesce(p.score, 0.0), 9) DESC, e.recipe_id) AS rank
        FROM eligible e LEFT JOIN pop p USING (recipe_id)) WHERE rank <= 5
),
cohort AS (SELECT user_id FROM (SELECT user_id, min(seq) AS s FROM interactions_val GROUP BY user_id ORDER BY s, user_id LIMIT 50)),
truth AS (
    SELECT user_id, recipe_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM (SELECT * FROM interactions_val WHERE user_id IN (SELECT user_id FROM cohort)) WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id, recipe_id
),
n_popular_ideal AS (
    SELECT user_id, sum((rating / 5.0) / log2(rank + 1)) AS idcg FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id) AS rank FROM truth)
    WHERE rank <= 5 GROUP BY user_id
),
n_popular_dcg AS (
    SELECT k.user_id, sum(coalesce(t.rating / 5.0, 0.0) / log2(k.rank + 1)) AS dcg
    FROM popular k LEFT JOIN truth t ON k.user_id = t.user_id AND k.recipe_id = t.recipe_id
    WHERE k.rank <= 5 GROUP BY k.user_id
),
n_popular AS (
    SELECT i.user_id, coalesce(d.dcg, 0.0) AS dcg, i.idcg,
           CASE WHEN d.dcg IS NULL OR i.idcg <= 0 THEN 0.0 ELSE d.dcg / i.idcg END AS ndcg
    FROM n_popular_ideal i LEFT JOIN n_popular_dcg d USING (user_id)
),
n_content_ideal AS (
    SELECT user_id, sum((rating / 5.0) / log2(rank + 1)) AS idcg FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id) AS rank FROM truth)
    WHERE rank <= 5 GROUP BY user_id
),
n_content_dcg AS (
    SELECT k.user_id, sum(coalesce(t.rating / 5.0, 0.0) / log2(k.rank + 1)) AS dcg
    FROM content k LEFT JOIN truth t ON k.user_id = t.user_id AND k.recipe_id = t.recipe_id
    WHERE k.rank <= 5 GROUP BY k.user_id
),
n_content AS (
    SELECT i.user_id, coalesce(d.dcg, 0.0) AS dcg, i.idcg,
           CASE WHEN d.dcg IS NULL OR i.idcg <= 0 THEN 0.0 ELSE d.dcg / i.idcg END AS ndcg
    FROM n_content_ideal i LEFT JOIN n_content_dcg d USING (user_id)
)
SELECT 'popularity' AS strategy, count(*) AS users, coalesce(avg(coalesce(n.ndcg, 0.0)), 0.0) AS mean_ndcg,
       coalesce(avg(coalesce(n.ndcg, 0.0)), 0.0) >= 0.4 AS meets_target
FROM cohort c LEFT JOIN n_popular n USING (user_id)
UNION ALL
SELECT 'hybrid_ml', count(*), coalesce(avg(coalesce(n.ndcg, 0.0)), 0.0), coalesce(avg(coalesce(n.ndcg, 0.0)), 0.0) >= 0.4
FROM cohort c LEFT JOIN n_content n USING (user_id)
