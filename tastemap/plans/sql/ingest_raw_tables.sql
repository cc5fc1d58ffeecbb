-- Rows read, repeated, quarantined and kept per raw table.
SELECT 'recipes' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE bad) AS rows_kept
FROM (SELECT (required_equipment IS NOT NULL AND NOT (regexp_full_match(required_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') OR regexp_full_match(required_equipment, '^[A-Za-z0-9_]+$'))) OR (required_products IS NOT NULL AND NOT (regexp_full_match(required_products, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$'))) OR (tags IS NOT NULL AND NOT (regexp_full_match(tags, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$'))) AS bad FROM recipes)
UNION ALL
SELECT 'users' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated, count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) - count(*) FILTER (WHERE bad) AS rows_kept
FROM (SELECT (owned_equipment IS NOT NULL AND NOT (regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') OR regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$'))) OR (available_products IS NOT NULL AND NOT (regexp_full_match(available_products, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$'))) OR (dietary_restrictions IS NOT NULL AND NOT (regexp_full_match(dietary_restrictions, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$'))) AS bad FROM users)
UNION ALL
SELECT 'interactions_train', count(*), count(*) - count(DISTINCT seq), 0::BIGINT, count(DISTINCT seq) FROM interactions_train
UNION ALL
SELECT 'interactions_val', count(*), count(*) - count(DISTINCT seq), 0::BIGINT, count(DISTINCT seq) FROM interactions_val
UNION ALL
SELECT 'interactions_val_cold', count(*), count(*) - count(DISTINCT seq), 0::BIGINT, count(DISTINCT seq) FROM interactions_val_cold
