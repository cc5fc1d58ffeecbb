-- Per user: scoring preferences, 0.5 where missing.
SELECT user_id, coalesce(taste_pref_bitterness, 0.5) AS bitterness, coalesce(taste_pref_sweetness, 0.5) AS sweetness, coalesce(taste_pref_acidity, 0.5) AS acidity, coalesce(taste_pref_body, 0.5) AS body, coalesce((preferred_strength - 1) / 4.0::DOUBLE, 0.5) AS strength FROM users
