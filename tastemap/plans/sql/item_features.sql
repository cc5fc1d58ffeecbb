-- Per recipe: tastes as stored and strength on a 0-1 scale.
SELECT recipe_id, taste_bitterness AS bitterness, taste_sweetness AS sweetness, taste_acidity AS acidity, taste_body AS body, (strength - 1) / 4.0::DOUBLE AS strength_norm FROM recipes
