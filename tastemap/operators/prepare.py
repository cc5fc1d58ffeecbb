"""Cleaning and per-entity features: events, recipes, users and list columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set, is_list_text, items_or_bare_word, list_items
from tastemap.functions.scoring import clean_rating, normalized_strength, usable_rating
from tastemap.settings import DEFAULT, TASTE_AXES

RECIPE_LIST_COLUMNS = ("required_equipment", "required_products", "tags")
USER_LIST_COLUMNS = ("owned_equipment", "available_products", "dietary_restrictions")


EVENT_COLUMNS = ("seq", "user_id", "recipe_id", "rating", "timestamp")


def distinct_events(interactions: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per ``seq``, keeping ``columns`` (which must include ``seq``).

    Re-delivered rows are exact copies of an earlier row with the same
    ``seq``, so de-duplicating whole rows equals de-duplicating by ``seq``.
    Whole-row ``distinct`` is a hash aggregation with every column as key.
    It combines map-side, so even an event re-delivered so often that its
    copies are a third of the table leaves each input partition as one row,
    and no task downstream receives the whole group.
    """
    if "seq" not in columns:
        raise ValueError("columns must include seq")
    return interactions.select(*columns).distinct()


def rated_history(interactions: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """Events that carry a usable rating, one row per ``seq``.

    The rating filter runs before the de-duplicating shuffle so unrated rows
    never cross the network.
    """
    rated = interactions.where(usable_rating(F.col("rating")))
    return distinct_events(rated, columns)


def clean_events(interactions: DataFrame) -> DataFrame:
    """Every event once, with NaN ratings written as NULL."""
    return distinct_events(interactions).select(
        "seq", "user_id", "recipe_id", clean_rating(F.col("rating")).alias("rating"), "timestamp"
    )


def item_features(recipes: DataFrame) -> DataFrame:
    """Per recipe: the four tastes as stored and strength on a 0-1 scale."""
    return recipes.select(
        "recipe_id",
        *[F.col(f"taste_{a}").alias(a) for a in TASTE_AXES],
        normalized_strength(F.col("strength")).alias("strength_norm"),
    )


def resolve_preferences(users: DataFrame, neutral: float = DEFAULT.neutral_preference) -> DataFrame:
    """Per user: the preferences used for scoring, neutral where missing."""
    return users.select(
        "user_id",
        *[F.coalesce(F.col(f"taste_pref_{a}"), F.lit(neutral)).alias(a) for a in TASTE_AXES],
        F.coalesce(normalized_strength(F.col("preferred_strength")), F.lit(neutral)).alias("strength"),
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """Per user: equipment as written and the five stated preferences."""
    return users.select(
        "user_id",
        items_or_bare_word(F.col("owned_equipment")).alias("owned_equipment"),
        *[F.col(f"taste_pref_{a}").alias(a) for a in TASTE_AXES],
        normalized_strength(F.col("preferred_strength")).alias("strength"),
    )


def _long_list_cells(df: DataFrame, table: str, key: str, columns: tuple[str, ...]) -> DataFrame:
    stacked = df.select(
        F.col(key).alias("id"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
                    for c in columns
                ]
            )
        ).alias("cell"),
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        "id",
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.text").alias("text"),
    ).where(F.col("text").isNotNull())


def parse_list_columns(recipes: DataFrame, users: DataFrame) -> DataFrame:
    """Every non-NULL list cell of recipes and users as an array of strings.

    ``valid`` flags text that is not a list; such cells get NULL items.
    """
    cells = _long_list_cells(recipes, "recipes", "recipe_id", RECIPE_LIST_COLUMNS).unionByName(
        _long_list_cells(users, "users", "user_id", USER_LIST_COLUMNS)
    )
    return cells.select(
        "table_name",
        "id",
        "column_name",
        list_items(F.col("text")).alias("items"),
        is_list_text(F.col("text")).alias("valid"),
    )


def recipe_equipment(recipes: DataFrame) -> DataFrame:
    """``(recipe_id, required)``: the set of equipment a recipe needs."""
    return recipes.select("recipe_id", equipment_set(F.col("required_equipment")).alias("required"))


def user_equipment(users: DataFrame) -> DataFrame:
    """``(user_id, owned)``: the set of equipment a user owns."""
    return users.select("user_id", equipment_set(F.col("owned_equipment")).alias("owned"))


def normalize_equipment(recipes: DataFrame, users: DataFrame) -> DataFrame:
    """Equipment sets of every recipe (required) and user (owned)."""
    req = recipe_equipment(recipes).select(
        F.lit("required").alias("kind"), F.col("recipe_id").alias("id"), F.col("required").alias("equipment")
    )
    own = user_equipment(users).select(
        F.lit("owned").alias("kind"), F.col("user_id").alias("id"), F.col("owned").alias("equipment")
    )
    return req.unionByName(own)


def known_users(requested: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requested ``user_id`` values into those present in ``users``
    (exact text match) and those that are not, each listed once."""
    ids = requested.select("user_id").distinct()
    keys = users.select("user_id")
    return ids.join(keys, "user_id", "left_semi"), ids.join(keys, "user_id", "left_anti")


# Names under which exports hold a user's taste for an axis, first choice first.
PREFERENCE_PREFIXES = ("taste_pref_", "pref_", "preferred_")


def standard_users(users: DataFrame) -> DataFrame:
    """Users with their preferences in ``taste_pref_<axis>``, whatever an export
    calls them: of the accepted columns that exist, the first with a value."""
    present = set(users.columns)
    read, resolved = set(), {}
    for axis in TASTE_AXES:
        names = [p + axis for p in PREFERENCE_PREFIXES if p + axis in present]
        read |= set(names)
        value = F.coalesce(*map(F.col, names)) if names else F.lit(None)
        resolved[f"taste_pref_{axis}"] = value.cast("double")
    kept = [c for c in users.columns if c not in read]
    return users.select(*kept, *[value.alias(name) for name, value in resolved.items()])


def standard_recipes(recipes: DataFrame) -> DataFrame:
    """Recipes with their tastes in ``taste_<axis>`` (else from ``<axis>``), and
    their equipment in ``required_equipment``, which a column ``equipment``
    overrides."""
    present = set(recipes.columns)
    tastes = {a: f"taste_{a}" if f"taste_{a}" in present else a for a in TASTE_AXES}
    values = {f"taste_{a}": (F.col(c) if c in present else F.lit(None)).cast("double") for a, c in tastes.items()}
    equipment = "equipment" if "equipment" in present else "required_equipment"
    values["required_equipment"] = F.col(equipment)
    read = {*tastes.values(), *values, equipment}
    return recipes.select(*[c for c in recipes.columns if c not in read], *[v.alias(c) for c, v in values.items()])


def resolved_entities(users: DataFrame, recipes: DataFrame, neutral: float = DEFAULT.neutral_preference) -> DataFrame:
    """Tastes, strength and equipment of all users and recipes, as scoring sees
    them, from tables under any accepted column names."""
    users, recipes = standard_users(users), standard_recipes(recipes)
    strength = F.coalesce(normalized_strength(F.col("preferred_strength")), F.lit(neutral))
    of_users = users.select(
        F.lit("user").alias("kind"),
        F.col("user_id").alias("id"),
        *[F.coalesce(F.col(f"taste_pref_{a}"), F.lit(neutral)).alias(a) for a in TASTE_AXES],
        strength.alias("strength"),
        equipment_set(F.col("owned_equipment")).alias("equipment"),
    )
    of_recipes = recipes.select(
        F.lit("recipe").alias("kind"),
        F.col("recipe_id").alias("id"),
        *[F.col(f"taste_{a}").alias(a) for a in TASTE_AXES],
        normalized_strength(F.col("strength")).alias("strength"),
        equipment_set(F.col("required_equipment")).alias("equipment"),
    )
    return of_users.unionByName(of_recipes)


def resolve_item_features(candidates: DataFrame) -> DataFrame:
    """Item features for scoring a candidate table whose columns may vary.

    Tastes are read from ``taste_<axis>`` or a bare ``<axis>`` column;
    ``strength_norm`` is used when present, else ``strength / 10`` (the
    fallback scale for tables that skipped normalisation), else 0.5; any other
    absent taste becomes 0.0.  Columns are resolved against the schema while
    the plan is built, so the result is plain column expressions.
    """
    cols = set(candidates.columns)
    out = []
    for axis in TASTE_AXES:
        if f"taste_{axis}" in cols:
            out.append(F.col(f"taste_{axis}"))
        elif axis in cols:
            out.append(F.col(axis).alias(f"taste_{axis}"))
        else:
            out.append(F.lit(0.0).alias(f"taste_{axis}"))
    if "strength_norm" in cols:
        out.append(F.col("strength_norm"))
    elif "strength" in cols:
        out.append((F.col("strength").cast("double") / F.lit(10.0)).alias("strength_norm"))
    else:
        out.append(F.lit(0.5).alias("strength_norm"))
    keep = [c for c in candidates.columns if c not in {f"taste_{a}" for a in TASTE_AXES} | set(TASTE_AXES) | {"strength_norm"}]
    return candidates.select(*keep, *out)
