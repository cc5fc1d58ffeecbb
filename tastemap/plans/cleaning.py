"""Jobs over the raw tables: parsing, per-entity features and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import candidates as cand
from tastemap.operators import history as hist
from tastemap.operators import prepare
from tastemap.sources.tables import Tables


def parse_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list cell of recipes and users as an array, flagged valid or not."""
    t = Tables(spark, data_dir)
    return prepare.parse_list_columns(t.recipes, t.users)


def normalize_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment sets of every recipe and user."""
    t = Tables(spark, data_dir)
    return prepare.normalize_equipment(t.recipes, t.users)


def resolve_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring preferences per user, neutral where missing."""
    return prepare.resolve_preferences(Tables(spark, data_dir).users)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tastes and normalised strength per recipe."""
    return prepare.item_features(Tables(spark, data_dir).recipes)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed equipment and stated preferences per user."""
    return prepare.user_profiles(Tables(spark, data_dir).users)


def rated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated training events, one row per event."""
    return prepare.rated_history(Tables(spark, data_dir).interactions_train)


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, recipe) pair the user has the equipment for."""
    t = Tables(spark, data_dir)
    return cand.eligible_items(t.users, t.recipes)


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many recipes each user can make."""
    t = Tables(spark, data_dir)
    return cand.candidate_counts(t.users, t.recipes)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 model features of every eligible pair."""
    t = Tables(spark, data_dir)
    return cand.candidate_features(t.users, t.recipes)


def interaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated training events with recipe and time features."""
    t = Tables(spark, data_dir)
    return hist.interaction_history(t.interactions_train, t.recipes)


def decayed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-decayed popularity per recipe."""
    return hist.decayed_popularity(Tables(spark, data_dir).interactions_train)


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned taste profile per user with history."""
    t = Tables(spark, data_dir)
    return hist.taste_profiles(t.interactions_train, t.recipes)
