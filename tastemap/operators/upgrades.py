"""Which single device would open up the most recipes to a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.lists import set_key
from tastemap.functions.scoring import distance_score
from tastemap.operators.candidates import attach_users, distinct_sets, preference_side, recipe_side
from tastemap.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from tastemap.operators.prepare import recipe_equipment
from tastemap.settings import TASTE_AXES


def lacking_one(sets: DataFrame, needs: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``(set_key, need_key, device)`` for every owned set (set_key, owned) that
    covers a requirement (need_key, required) but for one device.

    Both sides hold each distinct set once.  The smaller one is broadcast if its
    size allows; otherwise they meet by their devices, and a set qualifies when it
    matches all but one.
    """
    lacks = F.array_except("required", "owned")
    one = F.size(lacks) == 1
    columns = ("set_key", "need_key", lacks[0].alias("device"))
    if fits_broadcast(needs, max_broadcast_rows):
        return sets.join(F.broadcast(needs), one).select(*columns)
    if fits_broadcast(sets, max_broadcast_rows):
        return needs.join(F.broadcast(sets), one).select(*columns)
    has = sets.select("set_key", "owned", F.explode("owned").alias("item"))
    several = needs.where(F.size("required") > 1).select("need_key", "required", F.explode("required").alias("item"))
    matched = several.join(has, "item").groupBy("set_key", "need_key").agg(
        F.count(F.lit(1)).alias("matched"), F.first("owned").alias("owned"), F.first("required").alias("required")
    )
    # Nothing of a single device can match; such needs are as few as there are devices.
    single = needs.where(F.size("required") == 1).join(sets, one).select(*columns)
    return matched.where(F.col("matched") == F.size("required") - 1).select(*columns).unionByName(single)


def equipment_upgrades(users: DataFrame, recipes: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per user and device they lack: how many recipes it would unlock on its
    own, the content score of the best of them, and the device's place.

    Recipes without all four tastes count, but have no score.  Users without an
    equipment set, or whom no single device helps, get no rows.
    """
    required = recipe_equipment(recipes).where(F.size("required") > 0).withColumn("need_key", set_key(F.col("required")))
    needs = required.select("need_key").distinct().select("need_key", F.from_json("need_key", "array<string>").alias("required"))
    sets = distinct_sets(users)
    away = lacking_one(sets, needs, max_broadcast_rows).join(required.select("need_key", "recipe_id"), "need_key")
    away = away.drop("need_key").join(recipe_side(recipes), "recipe_id")
    pairs = attach_users(preference_side(users), away, sets.count() * required.count())
    score = distance_score(
        {a: (F.col(f"taste_{a}"), F.col(f"taste_pref_{a}")) for a in TASTE_AXES}, {a: 1.0 for a in TASTE_AXES}
    )
    gains = pairs.groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("unlocked"), F.max(score).alias("best_score"))
    order = Window.partitionBy("user_id").orderBy(F.col("unlocked").desc(), F.col("device"))
    return gains.withColumn("place", F.row_number().over(order))
