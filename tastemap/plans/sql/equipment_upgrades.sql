-- Per user, every device that would unlock recipes on its own, with their number and the best content score.
WITH req AS (SELECT recipe_id, list_sort(list_distinct(CASE WHEN regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(required_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$') THEN [required_equipment] END)) AS req FROM recipes),
own AS (SELECT user_id, list_sort(list_distinct(CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END)) AS own FROM users),
away AS (
    SELECT o.user_id, r.recipe_id, list_filter(r.req, lambda d: NOT list_contains(o.own, d)) AS lacks
    FROM own o JOIN req r ON o.own IS NOT NULL AND r.req IS NOT NULL
),
gains AS (
    SELECT a.user_id, a.lacks[1] AS device, count(*) AS unlocked,
           max(1.0 / (1.0 + sqrt(power(r.taste_bitterness - coalesce(u.taste_pref_bitterness, 0.5), 2)
                               + power(r.taste_sweetness - coalesce(u.taste_pref_sweetness, 0.5), 2)
                               + power(r.taste_acidity - coalesce(u.taste_pref_acidity, 0.5), 2)
                               + power(r.taste_body - coalesce(u.taste_pref_body, 0.5), 2)))) AS best_score
    FROM away a JOIN recipes r USING (recipe_id) JOIN users u USING (user_id)
    WHERE len(a.lacks) = 1 GROUP BY ALL
)
SELECT user_id, device, unlocked, best_score,
       cast(row_number() OVER (PARTITION BY user_id ORDER BY unlocked DESC, device) AS integer) AS place
FROM gains
