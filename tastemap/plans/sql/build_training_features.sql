-- Labelled 15-feature matrix of rated training events of known users and recipes.
SELECT h.seq, h.user_id, h.recipe_id, h.rating,
       r.taste_bitterness, r.taste_sweetness, r.taste_acidity, r.taste_body, (r.strength - 1) / 4.0::DOUBLE AS strength_norm,
       u.taste_pref_bitterness, u.taste_pref_sweetness, u.taste_pref_acidity, u.taste_pref_body,
       (u.preferred_strength - 1) / 4.0::DOUBLE AS pref_strength_norm,
       abs(r.taste_bitterness - u.taste_pref_bitterness) AS delta_bitterness,
       abs(r.taste_sweetness - u.taste_pref_sweetness) AS delta_sweetness,
       abs(r.taste_acidity - u.taste_pref_acidity) AS delta_acidity,
       abs(r.taste_body - u.taste_pref_body) AS delta_body,
       cast(CASE WHEN r.strength = u.preferred_strength THEN 1 ELSE 0 END AS integer) AS strength_match,
       cast(CASE WHEN h.rating >= 3.2 THEN 1 ELSE 0 END AS integer) AS "like"
FROM (SELECT * FROM interactions_train WHERE rating IS NOT NULL AND NOT isnan(rating) QUALIFY row_number() OVER (PARTITION BY seq) = 1) h JOIN recipes r USING (recipe_id) JOIN users u USING (user_id)
WHERE r.taste_bitterness IS NOT NULL AND r.taste_sweetness IS NOT NULL AND r.taste_acidity IS NOT NULL AND r.taste_body IS NOT NULL
  AND r.strength IS NOT NULL AND u.taste_pref_bitterness IS NOT NULL AND u.taste_pref_sweetness IS NOT NULL
  AND u.taste_pref_acidity IS NOT NULL AND u.taste_pref_body IS NOT NULL AND u.preferred_strength IS NOT NULL
