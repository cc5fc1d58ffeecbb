"""Profiling and data-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import profiling
from tastemap.sources.tables import SPLITS, Tables

RECIPE_STATS = ("taste_bitterness", "taste_sweetness", "taste_acidity", "taste_body")
USER_STATS = ("taste_pref_bitterness", "taste_pref_sweetness", "taste_pref_acidity", "taste_pref_body")


def profile_dataset(spark: SparkSession, data_dir: str, show_preview: bool = True) -> DataFrame:
    """Missing values of every column and summary statistics of the taste
    and rating columns of recipes, users and training rows.  Also shows the
    first three rows of each table by its key (a distributed top three, not a
    sort of the table)."""
    t = Tables(spark, data_dir)
    if show_preview:
        for name, rows in previews(spark, data_dir).items():
            print(f"first rows of {name}:")
            rows.show(truncate=40)
    return profiling.profile_dataset(
        {
            "recipes": (t.recipes, RECIPE_STATS),
            "users": (t.users, USER_STATS),
            "interactions_train": (t.interactions_train, ("rating",)),
        }
    )


def previews(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The first three rows of each profiled table, by key."""
    t = Tables(spark, data_dir)
    return {
        "recipes": profiling.preview(t.recipes, "recipe_id"),
        "users": profiling.preview(t.users, "user_id"),
        "interactions_train": profiling.preview(t.interactions_train, "seq"),
    }


def split_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per split, rated users, overlap with rated training users and
    ids unknown to the users table."""
    t = Tables(spark, data_dir)
    return profiling.split_user_overlap(t.users, {s: t.split(s) for s in SPLITS}, t.interactions_train)


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction user ids that match no user, per split."""
    t = Tables(spark, data_dir)
    return profiling.unknown_users(t.users, {s: t.split(s) for s in SPLITS})


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per recipe over the training history."""
    return profiling.approx_rating_quantiles(Tables(spark, data_dir).interactions_train)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters per recipe over the training history."""
    return profiling.approx_distinct_raters(Tables(spark, data_dir).interactions_train)
