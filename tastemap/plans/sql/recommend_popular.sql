-- Top five makeable recipes per user by decayed popularity.
WITH req AS (SELECT recipe_id, list_sort(list_distinct(CASE WHEN regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(required_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$') THEN [required_equipment] END)) AS req FROM recipes),
own AS (SELECT user_id, list_sort(list_distinct(CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END)) AS own FROM users),
eligible AS (
    SELECT o.user_id, r.recipe_id FROM own o JOIN req r ON list_has_all(o.own, r.req)
    WHERE o.own IS NOT NULL AND r.req IS NOT NULL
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
)
SELECT * FROM popular
