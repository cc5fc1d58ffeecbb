"""Which recipes each user can make: the equipment containment join.

Containment is tested once per *distinct equipment set* rather than per user.
The number of distinct sets is bounded by the equipment vocabulary, not by the
number of users, so the theta join stays small; users are then attached to
their set's recipes with an equi-join on an exact set key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataclasses import dataclass, replace

from tastemap.functions.lists import equipment_set, set_key
from tastemap.functions.scoring import normalized_strength
from tastemap.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, salted_join
from tastemap.operators.prepare import recipe_equipment, user_equipment
from tastemap.settings import DEFAULT, TASTE_AXES, ensure_checkpoint_dir


def user_sets(users: DataFrame) -> DataFrame:
    """``(user_id, set_key)`` for users whose equipment parses to a set."""
    own = user_equipment(users).where(F.col("owned").isNotNull())
    return own.select("user_id", set_key(F.col("owned")).alias("set_key"))


def distinct_sets(users: DataFrame) -> DataFrame:
    """``(set_key, owned)``: each distinct owned set once.

    De-duplication runs on the text key alone (a hash aggregation); the set
    is read back from the key afterwards, so no array travels in the shuffle.
    The few set rows are spread over the configured shuffle partitions, since
    each of them fans out against the whole catalogue downstream.
    """
    keys = user_sets(users).select("set_key").distinct()
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = keys.repartition(parts)
    return spread.select("set_key", F.from_json("set_key", "array<string>").alias("owned"))


def set_eligibility(users: DataFrame, recipes: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``(set_key, recipe_id)`` for every owned set and recipe it can make."""
    needs = recipe_needs(recipes)
    return need_eligibility(users, needs, max_broadcast_rows).join(needs, "need_key").select("set_key", "recipe_id")


def recipe_needs(recipes: DataFrame) -> DataFrame:
    """``(recipe_id, need_key)`` for recipes whose equipment parses to a set."""
    required = recipe_equipment(recipes).where(F.col("required").isNotNull())
    return required.select("recipe_id", set_key(F.col("required")).alias("need_key"))


def need_eligibility(users: DataFrame, needs: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``(set_key, need_key)`` for every owned set and required set within it.

    Many recipes need the same equipment, so this has far fewer rows than there
    are recipes per owned set.  The containment test runs as a broadcast
    nested-loop join with whichever side is proven small streamed against the
    other.  When neither is, requirements are exploded and equi-joined to owned
    items (all items must match), and only the empty requirement is paired with
    every set, which is output the result must hold anyway.
    """
    sets = distinct_sets(users)
    required = needs.select("need_key").distinct()
    required = required.select("need_key", F.from_json("need_key", "array<string>").alias("required"))
    contains = F.size(F.array_except(F.col("required"), F.col("owned"))) == 0
    if fits_broadcast(required, max_broadcast_rows):
        return sets.join(F.broadcast(required), contains).select("set_key", "need_key")
    if fits_broadcast(sets, max_broadcast_rows):
        return required.join(F.broadcast(sets), contains).select("set_key", "need_key")

    items = required.where(F.size("required") > 0).select(
        "need_key", F.size("required").alias("needed"), F.explode("required").alias("item")
    )
    has = sets.select("set_key", F.explode("owned").alias("item"))
    matched = (
        items.join(has, "item")
        .groupBy("set_key", "need_key")
        .agg(F.count(F.lit(1)).alias("matched"), F.first("needed").alias("needed"))
        .where(F.col("matched") == F.col("needed"))
        .select("set_key", "need_key")
    )
    free = required.where(F.size("required") == 0)
    anyone = free.join(sets, contains).select("set_key", "need_key")
    return matched.unionByName(anyone)


def eligible_items(users: DataFrame, recipes: DataFrame) -> DataFrame:
    """Every (user, recipe) pair where the user owns all required equipment.

    NULL or malformed equipment on either side yields no pair.
    """
    elig = eligibility(users, recipes)
    return attach_users(user_sets(users), elig.by_set, elig.set_rows_bound).select("user_id", "recipe_id")


def candidate_counts(users: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per user: how many recipes they can make, and whether their equipment
    text parsed at all.  Counting happens per set, before users are attached."""
    per_set = set_eligibility(users, recipes).groupBy("set_key").agg(F.count(F.lit(1)).alias("eligible"))
    own = user_equipment(users).select(
        "user_id",
        F.col("owned").isNotNull().alias("owned_valid"),
        set_key(F.col("owned")).alias("set_key"),
    )
    return own.join(per_set, "set_key", "left").select(
        "user_id",
        F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible"),
        "owned_valid",
    )


def recipe_side(recipes: DataFrame) -> DataFrame:
    """Recipe columns carried onto candidates: tastes and normalised strength."""
    return recipes.select(
        "recipe_id",
        *[F.col(f"taste_{a}") for a in TASTE_AXES],
        normalized_strength(F.col("strength")).alias("strength_norm"),
    )


def preference_side(users: DataFrame, neutral: float = DEFAULT.neutral_preference) -> DataFrame:
    """User columns carried onto candidates: preferences (neutral when
    missing) and the key of the owned set, for users whose set parsed."""
    return users.select(
        "user_id",
        *[F.coalesce(F.col(f"taste_pref_{a}"), F.lit(neutral)).alias(f"taste_pref_{a}") for a in TASTE_AXES],
        F.coalesce(normalized_strength(F.col("preferred_strength")), F.lit(neutral)).alias("pref_strength_norm"),
        set_key(equipment_set(F.col("owned_equipment"))).alias("set_key"),
    ).where(F.col("set_key").isNotNull())


# Largest per-set table, in rows, that is broadcast to the user side.
MAX_SET_SIDE_ROWS = 1_000_000


@dataclass(frozen=True)
class Eligibility:
    """Eligibility computed once and shared by several rankings.

    ``by_need`` holds ``(set_key, need_key)``: the required sets within each owned
    one.  ``needs`` holds ``(recipe_id, need_key)`` and ``recipes`` adds the features.
    ``sets`` and ``catalogue`` are measured row counts, so ``sets * catalogue``
    bounds any per-set table and decides whether it may be broadcast.
    """

    by_need: DataFrame
    needs: DataFrame
    recipes: DataFrame
    sets: int
    catalogue: int

    @property
    def with_recipes(self) -> DataFrame:
        """Every owned set's recipes with their features."""
        return self._per_set(self.recipes)

    @property
    def by_set(self) -> DataFrame:
        """``(set_key, recipe_id)``."""
        return self._per_set(self.needs)

    def _per_set(self, recipes: DataFrame) -> DataFrame:
        small = self.catalogue <= MAX_BROADCAST_ROWS
        return self.by_need.join(F.broadcast(recipes) if small else recipes, "need_key").drop("need_key")

    @property
    def set_rows_bound(self) -> int:
        return self.sets * self.catalogue


def eligibility(users: DataFrame, recipes: DataFrame) -> Eligibility:
    needs = recipe_needs(recipes)
    return Eligibility(
        by_need=need_eligibility(users, needs),
        needs=needs,
        recipes=needs.join(recipe_side(recipes), "recipe_id"),
        sets=distinct_sets(users).count(),
        catalogue=needs.count(),
    )


def shared_eligibility(users: DataFrame, recipes: DataFrame) -> Eligibility:
    """Eligibility for plans that use it in several branches: the containment
    join runs once and its result is checkpointed."""
    ensure_checkpoint_dir(users.sparkSession)
    elig = eligibility(users, recipes)
    return replace(elig, by_need=elig.by_need.checkpoint())


def attach_users(user_side: DataFrame, set_side: DataFrame, set_rows_bound: int) -> DataFrame:
    """Join user rows (carrying ``set_key``) to per-set rows.

    Users are hash-partitioned by ``user_id`` first, into the configured
    number of shuffle partitions, so the fan-out to recipes runs in parallel
    and a per-user window afterwards needs no further shuffle.  The per-set
    side is broadcast only when its measured row bound is small; otherwise
    both sides shuffle on the set key, with the users of very common sets
    salted so that no task receives all of them.
    """
    parts = int(user_side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = user_side.repartition(parts, "user_id")
    if set_rows_bound <= MAX_SET_SIDE_ROWS:
        return spread.join(F.broadcast(set_side), "set_key")
    return salted_join(spread, set_side, "set_key", "user_id")


def candidates(users: DataFrame, recipes: DataFrame, elig: Eligibility | None = None) -> DataFrame:
    """Eligible pairs with user preferences and recipe features side by side."""
    elig = elig or eligibility(users, recipes)
    return attach_users(preference_side(users), elig.with_recipes, elig.set_rows_bound).drop("set_key")


def feature_columns(strength_match) -> list:
    """The deltas and strength match, given the joined feature columns."""
    deltas = [
        F.abs(F.col(f"taste_{a}") - F.col(f"taste_pref_{a}")).alias(f"delta_{a}") for a in TASTE_AXES
    ]
    return deltas + [strength_match.cast("int").alias("strength_match")]


def candidate_features(users: DataFrame, recipes: DataFrame) -> DataFrame:
    """The 15 model features for every eligible pair.

    Strength matches when the normalised strengths differ by less than 0.2,
    which on the integer 1-5 scale is exactly equal strength.
    """
    match = F.when(
        F.abs(F.col("strength_norm") - F.col("pref_strength_norm")) < F.lit(0.2), F.lit(1)
    ).otherwise(F.lit(0))
    pairs = candidates(users, recipes)
    return pairs.select(
        "user_id",
        "recipe_id",
        *[f"taste_{a}" for a in TASTE_AXES],
        "strength_norm",
        *[f"taste_pref_{a}" for a in TASTE_AXES],
        "pref_strength_norm",
        *feature_columns(match),
    )
