-- The 15 model features of every eligible pair.
WITH req AS (SELECT recipe_id, list_sort(list_distinct(CASE WHEN regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(required_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$') THEN [required_equipment] END)) AS req FROM recipes),
own AS (SELECT user_id, list_sort(list_distinct(CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END)) AS own FROM users),
eligible AS (
    SELECT o.user_id, r.recipe_id FROM own o JOIN req r ON list_has_all(o.own, r.req)
    WHERE o.own IS NOT NULL AND r.req IS NOT NULL
)
SELECT e.user_id, e.recipe_id, r.taste_bitterness, r.taste_sweetness, r.taste_acidity, r.taste_body,
       (r.strength - 1) / 4.0::DOUBLE AS strength_norm,
       coalesce(u.taste_pref_bitterness, 0.5) AS taste_pref_bitterness, coalesce(u.taste_pref_sweetness, 0.5) AS taste_pref_sweetness,
       coalesce(u.taste_pref_acidity, 0.5) AS taste_pref_acidity, coalesce(u.taste_pref_body, 0.5) AS taste_pref_body,
       coalesce((u.preferred_strength - 1) / 4.0::DOUBLE, 0.5) AS pref_strength_norm,
       abs(r.taste_bitterness - coalesce(u.taste_pref_bitterness, 0.5)) AS delta_bitterness,
       abs(r.taste_sweetness - coalesce(u.taste_pref_sweetness, 0.5)) AS delta_sweetness,
       abs(r.taste_acidity - coalesce(u.taste_pref_acidity, 0.5)) AS delta_acidity,
       abs(r.taste_body - coalesce(u.taste_pref_body, 0.5)) AS delta_body,
       cast(CASE WHEN abs((r.strength - 1) / 4.0::DOUBLE - coalesce((u.preferred_strength - 1) / 4.0::DOUBLE, 0.5)) < 0.2 THEN 1 ELSE 0 END AS integer) AS strength_match
FROM eligible e JOIN recipes r USING (recipe_id) JOIN users u USING (user_id)
