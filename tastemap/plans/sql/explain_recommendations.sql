-- Weighted-content top five with reason, flavour, strength and equipment.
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
           1.0 / (1.0 + sqrt(1.2 * (r.taste_bitterness - p.pb) * (r.taste_bitterness - p.pb)
                           + 1.5 * (r.taste_sweetness - p.ps) * (r.taste_sweetness - p.ps)
                           + 1.0 * (r.taste_acidity - p.pa) * (r.taste_acidity - p.pa)
                           + 0.8 * (r.taste_body - p.pbo) * (r.taste_body - p.pbo))) AS score
    FROM eligible e JOIN recipes r USING (recipe_id) JOIN prefs p USING (user_id)
    WHERE r.taste_bitterness IS NOT NULL AND r.taste_sweetness IS NOT NULL
      AND r.taste_acidity IS NOT NULL AND r.taste_body IS NOT NULL
),
content AS (
    SELECT user_id, cast(rank AS integer) AS rank, recipe_id, score FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, recipe_id) AS rank
        FROM content_scored) WHERE rank <= 5
),
d AS (
    SELECT c.user_id, c.rank, c.recipe_id,
           coalesce(r.taste_bitterness, 0.5) AS bitterness, coalesce(r.taste_sweetness, 0.5) AS sweetness,
           coalesce(r.taste_acidity, 0.5) AS acidity, coalesce(r.taste_body, 0.5) AS body,
           coalesce(cast(r.strength AS double), 5.0) AS strength,
           q.req AS equipment,
           abs(coalesce(r.taste_bitterness, 0.5) - p.pb) AS db, abs(coalesce(r.taste_sweetness, 0.5) - p.ps) AS ds,
           abs(coalesce(r.taste_acidity, 0.5) - p.pa) AS da, abs(coalesce(r.taste_body, 0.5) - p.pbo) AS dbo
    FROM content c JOIN recipes r USING (recipe_id) JOIN prefs p USING (user_id) JOIN req q USING (recipe_id)
)
SELECT user_id, rank, recipe_id,
       CASE WHEN dbo < 0.15 THEN 'body' WHEN ds < 0.15 THEN 'sweetness' WHEN da < 0.15 THEN 'acidity'
            ELSE 'profile:' || CASE WHEN db <= ds AND db <= da AND db <= dbo THEN 'bitterness'
                                    WHEN ds <= da AND ds <= dbo THEN 'sweetness'
                                    WHEN da <= dbo THEN 'acidity' ELSE 'body' END END AS reason,
       bitterness, sweetness, acidity, body, strength, equipment
FROM d
