-- Missing values of every column and summary statistics of taste and rating columns.
SELECT 'recipes' AS table_name, 'recipe_id' AS column_name, count(*) FILTER (WHERE "recipe_id" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'taste_bitterness' AS column_name, count(*) FILTER (WHERE "taste_bitterness" IS NULL OR isnan("taste_bitterness")) AS null_count,
       count(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) AS n, avg(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) END AS std, min(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_bitterness" IS NULL OR isnan("taste_bitterness")) THEN "taste_bitterness" END) AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'taste_sweetness' AS column_name, count(*) FILTER (WHERE "taste_sweetness" IS NULL OR isnan("taste_sweetness")) AS null_count,
       count(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) AS n, avg(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) END AS std, min(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_sweetness" IS NULL OR isnan("taste_sweetness")) THEN "taste_sweetness" END) AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'taste_acidity' AS column_name, count(*) FILTER (WHERE "taste_acidity" IS NULL OR isnan("taste_acidity")) AS null_count,
       count(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) AS n, avg(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) END AS std, min(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_acidity" IS NULL OR isnan("taste_acidity")) THEN "taste_acidity" END) AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'taste_body' AS column_name, count(*) FILTER (WHERE "taste_body" IS NULL OR isnan("taste_body")) AS null_count,
       count(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) AS n, avg(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) END AS std, min(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_body" IS NULL OR isnan("taste_body")) THEN "taste_body" END) AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'strength' AS column_name, count(*) FILTER (WHERE "strength" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'required_equipment' AS column_name, count(*) FILTER (WHERE "required_equipment" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'required_products' AS column_name, count(*) FILTER (WHERE "required_products" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'recipes' AS table_name, 'tags' AS column_name, count(*) FILTER (WHERE "tags" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM recipes
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'taste_pref_bitterness' AS column_name, count(*) FILTER (WHERE "taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) AS null_count,
       count(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) AS n, avg(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) END AS std, min(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_pref_bitterness" IS NULL OR isnan("taste_pref_bitterness")) THEN "taste_pref_bitterness" END) AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'taste_pref_sweetness' AS column_name, count(*) FILTER (WHERE "taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) AS null_count,
       count(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) AS n, avg(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) END AS std, min(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_pref_sweetness" IS NULL OR isnan("taste_pref_sweetness")) THEN "taste_pref_sweetness" END) AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'taste_pref_acidity' AS column_name, count(*) FILTER (WHERE "taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) AS null_count,
       count(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) AS n, avg(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) END AS std, min(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_pref_acidity" IS NULL OR isnan("taste_pref_acidity")) THEN "taste_pref_acidity" END) AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'taste_pref_body' AS column_name, count(*) FILTER (WHERE "taste_pref_body" IS NULL OR isnan("taste_pref_body")) AS null_count,
       count(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) AS n, avg(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) AS mean, CASE WHEN count(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) > 1 THEN stddev_samp(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) END AS std, min(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) AS min,
       quantile_cont(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END, 0.75) AS q75, max(CASE WHEN NOT ("taste_pref_body" IS NULL OR isnan("taste_pref_body")) THEN "taste_pref_body" END) AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'preferred_strength' AS column_name, count(*) FILTER (WHERE "preferred_strength" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'owned_equipment' AS column_name, count(*) FILTER (WHERE "owned_equipment" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'available_products' AS column_name, count(*) FILTER (WHERE "available_products" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM users
UNION ALL
SELECT 'users' AS table_name, 'dietary_restrictions' AS column_name, count(*) FILTER (WHERE "dietary_restrictions" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM users
UNION ALL
SELECT 'interactions_train' AS table_name, 'seq' AS column_name, count(*) FILTER (WHERE "seq" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM interactions_train
UNION ALL
SELECT 'interactions_train' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM interactions_train
UNION ALL
SELECT 'interactions_train' AS table_name, 'recipe_id' AS column_name, count(*) FILTER (WHERE "recipe_id" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM interactions_train
UNION ALL
SELECT 'interactions_train' AS table_name, 'rating' AS column_name, count(*) FILTER (WHERE "rating" IS NULL OR isnan("rating")) AS null_count,
       count(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) AS n, avg(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) AS mean, CASE WHEN count(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) > 1 THEN stddev_samp(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) END AS std, min(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) AS min,
       quantile_cont(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END, 0.25) AS q25, quantile_cont(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END, 0.5) AS q50, quantile_cont(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END, 0.75) AS q75, max(CASE WHEN NOT ("rating" IS NULL OR isnan("rating")) THEN "rating" END) AS max FROM interactions_train
UNION ALL
SELECT 'interactions_train' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, NULL::bigint AS n, NULL::double AS mean, NULL::double AS std, NULL::double AS min, NULL::double AS q25, NULL::double AS q50, NULL::double AS q75, NULL::double AS max FROM interactions_train
