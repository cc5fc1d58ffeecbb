-- Per user: equipment as written and stated preferences.
SELECT user_id, CASE WHEN regexp_full_match(owned_equipment, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$') THEN list_transform(regexp_extract_all(owned_equipment, '''[^'']*''|"[^"]*"'), lambda q: q[2:-2]) WHEN regexp_full_match(owned_equipment, '^[A-Za-z0-9_]+$') THEN [owned_equipment] END AS owned_equipment, taste_pref_bitterness AS bitterness, taste_pref_sweetness AS sweetness, taste_pref_acidity AS acidity, taste_pref_body AS body, (preferred_strength - 1) / 4.0::DOUBLE AS strength FROM users
