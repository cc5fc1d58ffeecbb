-- Every non-NULL list cell of recipes and users, parsed and flagged.
WITH cells AS (
    SELECT 'recipes' AS table_name, recipe_id AS id, 'required_equipment' AS column_name, required_equipment AS text FROM recipes WHERE required_equipment IS NOT NULL
    UNION ALL SELECT 'recipes' AS table_name, recipe_id AS id, 'required_products' AS column_name, required_products AS text FROM recipes WHERE required_products IS NOT NULL
    UNION ALL SELECT 'recipes' AS table_name, recipe_id AS id, 'tags' AS column_name, tags AS text FROM recipes WHERE tags IS NOT NULL
    UNION ALL SELECT 'users' AS table_name, user_id AS id, 'owned_equipment' AS column_name, owned_equipment AS text FROM users WHERE owned_equipment IS NOT NULL
    UNION ALL SELECT 'users' AS table_name, user_id AS id, 'available_products' AS column_name, available_products AS text FROM users WHERE available_products IS NOT NULL
    UNION ALL SELECT 'users' AS table_name, user_id AS id, 'dietary_restrictions' AS column_name, dietary_restrictions AS text FROM users WHERE dietary_restrictions IS NOT NULL
)
SELECT table_name, id, column_name, CASE WHEN regexp_full_match(text, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(text, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) END AS items, regexp_full_match(text, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') AS valid FROM cells
