"""Ranking strategies, top-N cuts, explanations and coverage.

Every strategy yields ``(user_id, rank, recipe_id, score)``.  The top-N cut is
a ``row_number`` window with a rank filter, which Catalyst turns into a
``WindowGroupLimit``: each partition keeps its best N rows per user before the
shuffle, so at most N rows per user and partition ever cross the network.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set
from tastemap.functions.scoring import rank_key, usable_rating
from tastemap.operators.candidates import (
    Eligibility,
    attach_users,
    eligibility,
    preference_side,
    shared_eligibility,
    user_sets,
)
from tastemap.operators.history import PROFILE_AXES, decayed_popularity, taste_profiles
from tastemap.operators.nearest import nearest_pairs
from tastemap.operators.prepare import rated_history
from tastemap.settings import DEFAULT, TASTE_AXES, Params

RANKING_COLUMNS = ("user_id", "rank", "recipe_id", "score")
# The recipe's and the user's column per axis, for stated and learned tastes.
STATED_AXES = {a: (f"taste_{a}", f"taste_pref_{a}") for a in TASTE_AXES}
LEARNED_AXES = {a: ("strength_norm" if a == "strength" else f"taste_{a}", a) for a in PROFILE_AXES}


def top_n(scored: DataFrame, n: int, key: str | list[str] = "user_id", item: str = "recipe_id") -> DataFrame:
    """The ``n`` best rows per ``key`` by score (rounded to 9 places)
    descending, then item ascending, numbered from 1."""
    if n < 0:
        raise ValueError("n must not be negative")
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*keys).orderBy(rank_key(F.col("score")).desc(), F.col(item).asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def recommend_content(
    users: DataFrame,
    recipes: DataFrame,
    weights: Mapping[str, float] | None = None,
    n: int = DEFAULT.top_n,
    elig: Eligibility | None = None,
) -> DataFrame:
    """Per user, the ``n`` makeable recipes closest to their stated taste."""
    weights = {a: 1.0 for a in TASTE_AXES} if weights is None else weights
    scored = nearest_pairs(preference_side(users), elig or eligibility(users, recipes), STATED_AXES, weights, n)
    return top_n(scored, n).select(*RANKING_COLUMNS)


def recommend_weighted_content(
    users: DataFrame,
    recipes: DataFrame,
    weights: Mapping[str, float] | None = None,
    n: int = DEFAULT.top_n,
    elig: Eligibility | None = None,
) -> DataFrame:
    """Content ranking under per-axis weights (preset weights by default)."""
    weights = DEFAULT.weights if weights is None else weights
    return recommend_content(users, recipes, weights, n, elig)


def recommend_popular(
    users: DataFrame,
    recipes: DataFrame,
    interactions: DataFrame | None = None,
    n: int = DEFAULT.top_n,
    popularity: DataFrame | None = None,
    params: Params = DEFAULT,
    elig: Eligibility | None = None,
) -> DataFrame:
    """Per user, the ``n`` most popular makeable recipes.

    Popularity depends on the recipe only, so the ranking is cut per distinct
    equipment set and users are attached afterwards.
    """
    if popularity is None:
        popularity = decayed_popularity(interactions, params)
    elig = elig or eligibility(users, recipes)
    scored = elig.needs.join(popularity.select("recipe_id", "score"), "recipe_id", "left")
    per_set = top_per_set(elig, scored.withColumn("score", F.coalesce("score", F.lit(0.0))), n)
    return attach_users(user_sets(users), per_set, elig.sets * n).select(*RANKING_COLUMNS)


def top_per_set(elig: Eligibility, scored: DataFrame, n: int, within: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` best makeable recipes per owned set, by scores that are the same
    for all users.  ``scored`` holds need_key, recipe_id, score and the columns
    ``within`` which to rank.  Recipes with the same requirement are cut first, so
    owned sets only meet the best of each."""
    per_need = top_n(scored, n, key=[*within, "need_key"]).drop("rank")
    return top_n(elig.by_need.join(per_need, "need_key"), n, key=[*within, "set_key"])


def recommend_from_history(
    users: DataFrame,
    recipes: DataFrame,
    interactions: DataFrame | None = None,
    decay: float | None = None,
    weights: Mapping[str, float] | None = None,
    n: int = DEFAULT.top_n,
    params: Params = DEFAULT,
    profiles: DataFrame | None = None,
    elig: Eligibility | None = None,
) -> DataFrame:
    """Per user with a learned profile, the ``n`` makeable recipes closest to
    it over five axes (four tastes and strength)."""
    weights = {a: 1.0 for a in PROFILE_AXES} if weights is None else weights
    if profiles is None:
        profiles = taste_profiles(interactions, recipes, decay, params)
    elig = elig or eligibility(users, recipes)
    scored = nearest_pairs(user_sets(users).join(profiles, "user_id"), elig, LEARNED_AXES, weights, n)
    return top_n(scored, n).select(*RANKING_COLUMNS)


def taste_rankings(
    users: DataFrame,
    recipes: DataFrame,
    stated: Mapping[str, Mapping[str, float]],
    learned: Mapping[str, Mapping[str, float]] | None = None,
    profiles: DataFrame | None = None,
    n: int = DEFAULT.top_n,
    elig: Eligibility | None = None,
) -> DataFrame:
    """Several distance rankings that share eligibility, tagged by strategy.

    ``stated`` maps a strategy name to axis weights over the four tastes,
    scored against the user's stated preferences; ``learned`` maps names to
    weights over the five profile axes, scored against ``profiles``.  Equal to
    running each strategy on its own.
    """
    elig = elig or eligibility(users, recipes)
    ranked = {name: recommend_content(users, recipes, weights, n, elig) for name, weights in stated.items()}
    for name, weights in (learned or {}).items():
        ranked[name] = recommend_from_history(users, recipes, None, weights=weights, n=n, profiles=profiles, elig=elig)
    tagged = [rows.select(F.lit(name).alias("strategy"), *RANKING_COLUMNS) for name, rows in ranked.items()]
    return reduce(DataFrame.unionByName, tagged)


STRATEGIES = ("content_only", "weighted_content", "popularity", "history")


def recommend_all_strategies(
    users: DataFrame,
    recipes: DataFrame,
    interactions: DataFrame,
    n: int = DEFAULT.top_n,
    params: Params = DEFAULT,
) -> DataFrame:
    """The four non-learned rankings in one plan, tagged by strategy.

    Eligibility is computed once for all of them.
    """
    elig = shared_eligibility(users, recipes)
    rated = rated_history(interactions)
    popularity = decayed_popularity(interactions, params, rated)
    profiles = taste_profiles(interactions, recipes, params.profile_decay, params, rated)
    by_taste = taste_rankings(
        users,
        recipes,
        stated={"content_only": {a: 1.0 for a in TASTE_AXES}, "weighted_content": params.weights},
        learned={"history": {a: 1.0 for a in PROFILE_AXES}},
        profiles=profiles,
        n=n,
        elig=elig,
    )
    popular = recommend_popular(users, recipes, None, n, popularity, params, elig)
    return by_taste.unionByName(popular.select(F.lit("popularity").alias("strategy"), *RANKING_COLUMNS))


def cold_users(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """``(user_id, is_cold)`` for every user: cold means no rated training row."""
    warm = interactions.where(usable_rating(F.col("rating"))).select("user_id").distinct()
    flagged = users.select("user_id").join(warm.withColumn("warm", F.lit(True)), "user_id", "left")
    return flagged.select("user_id", F.col("warm").isNull().alias("is_cold"))


def recommend_by_name(
    strategy: str,
    users: DataFrame,
    recipes: DataFrame,
    interactions: DataFrame,
    n: int = DEFAULT.top_n,
    params: Params = DEFAULT,
    model=None,
) -> tuple[DataFrame, str]:
    """Dispatch a strategy by name; returns the ranking and the strategy used.

    ``hybrid_ml`` needs a fitted like model and falls back to the content
    ranking without one; unknown names fall back to content as well.
    """
    if strategy == "hybrid_ml":
        if model is not None:
            from tastemap.operators.training import recommend_ml

            return recommend_ml(model, users, recipes, n), "hybrid_ml"
        warnings.warn("no like model given; hybrid_ml ranks by content", stacklevel=2)
        return recommend_content(users, recipes, None, n), "content_only"
    if strategy == "popularity":
        return recommend_popular(users, recipes, interactions, n, params=params), "popularity"
    if strategy == "weighted_content":
        return recommend_weighted_content(users, recipes, params.weights, n), "weighted_content"
    if strategy == "history":
        return recommend_from_history(users, recipes, interactions, params.profile_decay, None, n, params), "history"
    if strategy != "content_only":
        warnings.warn(f"unknown strategy {strategy!r}; ranking by content", stacklevel=2)
    return recommend_content(users, recipes, None, n), "content_only"


def recommend_with_cold_fallback(
    users: DataFrame,
    recipes: DataFrame,
    interactions: DataFrame,
    warm_strategy: str = "hybrid_ml",
    n: int = DEFAULT.top_n,
    params: Params = DEFAULT,
    model=None,
) -> DataFrame:
    """Cold users (no rated history) get popularity; warm users the warm
    strategy.  Both rankings are filtered by a join on the cold flag."""
    flags = cold_users(users, interactions)
    warm_rank, warm_used = recommend_by_name(warm_strategy, users, recipes, interactions, n, params, model)
    if warm_strategy == "hybrid_ml" and model is None:
        warm_used = "hybrid_ml"
    popular = recommend_popular(users, recipes, interactions, n, params=params)
    cold_part = popular.join(flags.where("is_cold").select("user_id"), "user_id").withColumn(
        "strategy_used", F.lit("popularity")
    )
    warm_part = warm_rank.join(flags.where(~F.col("is_cold")).select("user_id"), "user_id").withColumn(
        "strategy_used", F.lit(warm_used)
    )
    return cold_part.unionByName(warm_part).select(*RANKING_COLUMNS, "strategy_used")


REASON_THRESHOLD = 0.15


def explain_recommendations(
    ranking: DataFrame, users: DataFrame, recipes: DataFrame, params: Params = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Attach a reason code, the flavour profile, strength and the required
    equipment to each ranked row.  Runs after the top-N cut, so only N rows
    per user are enriched.  ``keep`` names further columns to carry along."""
    neutral = F.lit(params.neutral_preference)
    item = recipes.select(
        "recipe_id",
        *[F.coalesce(F.col(f"taste_{a}"), neutral).alias(a) for a in TASTE_AXES],
        F.coalesce(F.col("strength").cast("double"), F.lit(5.0)).alias("strength"),
        equipment_set(F.col("required_equipment")).alias("equipment"),
    )
    prefs = users.select(
        "user_id", *[F.coalesce(F.col(f"taste_pref_{a}"), neutral).alias(f"pref_{a}") for a in TASTE_AXES]
    )
    joined = ranking.select("user_id", "rank", "recipe_id", *keep).join(item, "recipe_id").join(prefs, "user_id")
    delta = {a: F.abs(F.col(a) - F.col(f"pref_{a}")) for a in TASTE_AXES}
    closest = F.array_min(
        F.array(*[F.struct(delta[a].alias("d"), F.lit(i).alias("pos"), F.lit(a).alias("axis")) for i, a in enumerate(TASTE_AXES)])
    )["axis"]
    limit = F.lit(REASON_THRESHOLD)
    reason = (
        F.when(delta["body"] < limit, F.lit("body"))
        .when(delta["sweetness"] < limit, F.lit("sweetness"))
        .when(delta["acidity"] < limit, F.lit("acidity"))
        .otherwise(F.concat(F.lit("profile:"), closest))
    )
    return joined.select(
        "user_id", "rank", "recipe_id", reason.alias("reason"), *TASTE_AXES, "strength", "equipment", *keep
    )


# Display wording for each reason code.
REASON_TEXT = {
    "body": "Its body is just how you like it.",
    "sweetness": "Its sweetness sits right at your preference.",
    "acidity": "Its acidity is close to what you enjoy.",
    "profile": "Closest to your taste on {axis}.",
}


def reason_text(reason) -> F.Column:
    """Human-readable wording for a reason code column."""
    generic = F.format_string(REASON_TEXT["profile"].replace("{axis}", "%s"), F.substring_index(reason, ":", -1))
    return (
        F.when(reason == "body", F.lit(REASON_TEXT["body"]))
        .when(reason == "sweetness", F.lit(REASON_TEXT["sweetness"]))
        .when(reason == "acidity", F.lit(REASON_TEXT["acidity"]))
        .otherwise(generic)
    )


def recommendation_coverage(all_rankings: DataFrame) -> DataFrame:
    """Per (strategy, recipe): users who got it in their top N, and their share
    of the users the strategy ranked anything for."""
    per_recipe = all_rankings.groupBy("strategy", "recipe_id").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("rank") == 1, 1)).alias("first_places")
    )
    # Each user reached has one first place; the catalogue's rows are few.
    reached = F.sum("first_places").over(Window.partitionBy("strategy"))
    return per_recipe.select("strategy", "recipe_id", "users", (F.col("users") / reached).alias("share"))


__all__ = [
    "top_n",
    "recommend_content",
    "recommend_weighted_content",
    "recommend_popular",
    "recommend_from_history",
    "recommend_all_strategies",
    "recommend_with_cold_fallback",
    "recommend_by_name",
    "explain_recommendations",
    "recommendation_coverage",
    "cold_users",
    "preference_side",
]


def enrich_recommendations(
    ranking: DataFrame, users: DataFrame, recipes: DataFrame, flags: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Ranked rows with the recipe's display name, the score rounded half-even
    to two places for display, the user's cold-start flag and the explained
    details (reason wording, flavour profile with raw strength, equipment).
    Runs after the top-N cut, so only N rows per user are enriched."""
    explained = explain_recommendations(ranking, users, recipes, params, keep=("score",))
    names = recipes.select("recipe_id", F.coalesce(F.trim(F.col("name")), F.lit("Unnamed recipe")).alias("name"))
    return (
        explained.join(names, "recipe_id")
        .join(flags, "user_id")
        .select(
            "user_id",
            "rank",
            "recipe_id",
            "name",
            F.bround("score", 2).alias("score"),
            F.col("is_cold").alias("is_cold_start"),
            F.struct(
                reason_text(F.col("reason")).alias("justification"),
                F.struct(*TASTE_AXES, "strength").alias("flavor"),
                "equipment",
            ).alias("details"),
        )
    )


def nest_recommendations(enriched: DataFrame, flags: DataFrame) -> DataFrame:
    """One record per user: ``user_id``, ``is_cold_start`` and the ranked
    recommendations as an array (empty for users with none).  The per-user
    collection holds at most N rows."""
    item = F.struct("rank", "recipe_id", "name", "score", "is_cold_start", "details")
    lists = enriched.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
    empty = F.array().cast(lists.schema["items"].dataType)
    return flags.join(lists, "user_id", "left").select(
        "user_id",
        F.col("is_cold").alias("is_cold_start"),
        F.transform(F.coalesce("items", empty), lambda r: r.dropFields("rank")).alias("recommendations"),
    )
