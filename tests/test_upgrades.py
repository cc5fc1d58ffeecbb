"""Devices worth buying: buying one unlocks what was promised."""

import pytest
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set
from tastemap.operators.candidates import candidate_counts
from tastemap.operators.upgrades import equipment_upgrades
from tastemap.sources.tables import Tables


@pytest.mark.parametrize("place", [1, 3])
def test_a_bought_device_unlocks_its_recipes(spark, sf0001, place):
    t = Tables(spark, sf0001)
    best = equipment_upgrades(t.users, t.recipes).where(F.col("place") == place)
    bought = t.users.join(best.select("user_id", "device", "unlocked"), "user_id").cache()
    owned = F.to_json(F.concat(equipment_set(F.col("owned_equipment")), F.array("device")))
    before = candidate_counts(bought, t.recipes).select("user_id", F.col("eligible").alias("before"))
    after = candidate_counts(bought.withColumn("owned_equipment", owned), t.recipes)
    grown = after.join(before, "user_id").join(bought, "user_id").select(F.col("eligible") - F.col("before"), "unlocked").collect()
    assert grown and all(more == unlocked for more, unlocked in grown)


@pytest.mark.parametrize("limit", [1, 12])
def test_large_tables_give_the_same(spark, odd, limit):
    """Past the broadcast bound, sets are broadcast or meet by their devices."""
    t = Tables(spark, odd)
    want = {tuple(r) for r in equipment_upgrades(t.users, t.recipes).collect()}
    assert want == {tuple(r) for r in equipment_upgrades(t.users, t.recipes, max_broadcast_rows=limit).collect()}
