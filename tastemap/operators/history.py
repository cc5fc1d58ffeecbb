"""Rating history with time features, decayed popularity and taste profiles.

All aggregations here are sums, so Spark combines them map-side before the
shuffle: a hot recipe or a hot user costs one partial row per partition, not
one row per event, on the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.temporal import age_days, context_weight, decay_weight, time_slot
from tastemap.operators.candidates import recipe_side
from tastemap.operators.prepare import rated_history
from tastemap.settings import DEFAULT, TASTE_AXES, Params

PROFILE_AXES = (*TASTE_AXES, "strength")


def with_time_features(events: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Adds age in days, popularity weight, time-of-day slot and context weight."""
    age = age_days(F.col("timestamp"), params.as_of)
    return (
        events.withColumn("age_days", age)
        .withColumn(
            "popularity_weight",
            decay_weight(F.col("age_days"), params.popularity_decay, params.popularity_floor),
        )
        .withColumn("slot", time_slot(F.col("timestamp")))
        .withColumn("context_weight", context_weight(F.col("slot"), params.as_of, params.context_boost))
    )


def interaction_history(
    interactions: DataFrame, recipes: DataFrame, params: Params = DEFAULT, rated: DataFrame | None = None
) -> DataFrame:
    """Rated events of known recipes with recipe features and time features.

    ``rated`` may pass in already de-duplicated rated events, so several
    aggregations of one job share a single scan and shuffle of the events.
    """
    items = recipe_side(recipes).select(
        "recipe_id", *[F.col(f"taste_{a}").alias(a) for a in TASTE_AXES], "strength_norm"
    )
    rated = rated_history(interactions) if rated is None else rated
    joined = rated.join(items, "recipe_id")
    return with_time_features(joined, params).select(
        "seq",
        "user_id",
        "recipe_id",
        "rating",
        "timestamp",
        "age_days",
        "popularity_weight",
        "slot",
        "context_weight",
        *TASTE_AXES,
        "strength_norm",
    )


def decayed_popularity(interactions: DataFrame, params: Params = DEFAULT, rated: DataFrame | None = None) -> DataFrame:
    """Per recipe: sum of decay weights over rated events, and their count.

    The rating's value plays no part; an event without a timestamp counts in
    ``rated_rows`` but adds no weight.  Standing alone it de-duplicates only
    the three columns it needs; ``rated`` may pass in shared rated events.
    """
    if rated is None:
        rated = rated_history(interactions, ("seq", "recipe_id", "timestamp"))
    weight = decay_weight(
        age_days(F.col("timestamp"), params.as_of), params.popularity_decay, params.popularity_floor
    )
    return rated.groupBy("recipe_id").agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("score"),
        F.count(F.lit(1)).alias("rated_rows"),
    )


def profile_terms(history: DataFrame, decay: float, params: Params = DEFAULT) -> DataFrame:
    """Per event: weight ``w`` and the weighted values ``w * x`` of the five
    profile axes (a NULL value adds nothing but its weight still counts)."""
    w = decay_weight(F.col("age_days"), decay, params.profile_floor) * F.col("context_weight")
    values = {**{a: F.col(a) for a in TASTE_AXES}, "strength": F.col("strength_norm")}
    return history.where(F.col("timestamp").isNotNull()).select(
        "user_id",
        w.alias("w"),
        *[(w * F.coalesce(v, F.lit(0.0))).alias(f"wx_{a}") for a, v in values.items()],
    )


def profiles_from_sums(sums: DataFrame) -> DataFrame:
    """Divide per-user weighted sums into profile values."""
    return sums.select(
        "user_id",
        *[F.try_divide(F.col(f"sum_{a}"), F.col("weight_sum")).alias(a) for a in PROFILE_AXES],
        "weight_sum",
    )


def taste_profiles(
    interactions: DataFrame,
    recipes: DataFrame,
    decay: float | None = None,
    params: Params = DEFAULT,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Per user: recency- and time-of-day-weighted mean of the tastes and
    strength of the recipes they rated."""
    decay = params.profile_decay if decay is None else decay
    terms = profile_terms(interaction_history(interactions, recipes, params, rated), decay, params)
    sums = terms.groupBy("user_id").agg(
        F.sum("w").alias("weight_sum"), *[F.sum(f"wx_{a}").alias(f"sum_{a}") for a in PROFILE_AXES]
    )
    return profiles_from_sums(sums)
