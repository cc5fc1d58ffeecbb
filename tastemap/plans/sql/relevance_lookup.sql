-- Relevance in warm validation of each content-ranked recipe, from the first matching row.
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
firsts AS (
    SELECT user_id, recipe_id, arg_min_null(CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END, seq) AS rating
    FROM interactions_val GROUP BY user_id, recipe_id
)
SELECT c.user_id, c.rank, c.recipe_id, coalesce(f.rating / 5.0, 0.0) AS relevance
FROM content c LEFT JOIN firsts f USING (user_id, recipe_id)
WHERE c.user_id IN (SELECT user_id FROM interactions_val)
