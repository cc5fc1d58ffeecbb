"""Recommendation jobs: one ranking per user for the whole user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import collaborative, ranking, upgrades
from tastemap.sources.models import latest_path, load_model
from tastemap.sources.tables import Tables


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user by unweighted taste distance."""
    t = Tables(spark, data_dir)
    return ranking.recommend_content(t.users, t.recipes)


def recommend_weighted_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user under the preset axis weights."""
    t = Tables(spark, data_dir)
    return ranking.recommend_weighted_content(t.users, t.recipes)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user by decayed popularity."""
    t = Tables(spark, data_dir)
    return ranking.recommend_popular(t.users, t.recipes, t.interactions_train)


def recommend_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user closest to their learned profile."""
    t = Tables(spark, data_dir)
    return ranking.recommend_from_history(t.users, t.recipes, t.interactions_train)


def recommend_all_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four non-learned rankings in one job, tagged by strategy."""
    t = Tables(spark, data_dir)
    return ranking.recommend_all_strategies(t.users, t.recipes, t.interactions_train)


def recommend_with_cold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity for cold users, weighted content for everyone else."""
    t = Tables(spark, data_dir)
    return ranking.recommend_with_cold_fallback(
        t.users, t.recipes, t.interactions_train, warm_strategy="weighted_content"
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-content top five with reasons, flavours and equipment."""
    t = Tables(spark, data_dir)
    ranked = ranking.recommend_weighted_content(t.users, t.recipes)
    return ranking.explain_recommendations(ranked, t.users, t.recipes)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each recipe reaches under each strategy."""
    t = Tables(spark, data_dir)
    return ranking.recommendation_coverage(
        ranking.recommend_all_strategies(t.users, t.recipes, t.interactions_train)
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with a cold-start flag."""
    t = Tables(spark, data_dir)
    return ranking.cold_users(t.users, t.interactions_train)


def user_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user by ratings of similar users."""
    t = Tables(spark, data_dir)
    return collaborative.user_user_cf(t.users, t.recipes, t.interactions_train)


def equipment_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the missing devices by the number of recipes each would unlock."""
    t = Tables(spark, data_dir)
    return upgrades.equipment_upgrades(t.users, t.recipes)


def export_recommendations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The serving export: one nested record per user with the cold-start
    flag and the explained top five of the hybrid strategy (the like model
    when one has been saved for this data, the content ranking otherwise).
    Users without recommendations keep an empty list.  With ``out_path`` the
    records are also written there as JSON; the path must not exist yet."""
    t = Tables(spark, data_dir)
    path = latest_path(spark, data_dir)
    model = load_model(path) if path else None
    ranked, _ = ranking.recommend_by_name("hybrid_ml", t.users, t.recipes, t.interactions_train, model=model)
    flags = ranking.cold_users(t.users, t.interactions_train)
    enriched = ranking.enrich_recommendations(ranked, t.users, t.recipes, flags)
    records = ranking.nest_recommendations(enriched, flags)
    if out_path:
        records.write.mode("errorifexists").json(out_path)
    return records
