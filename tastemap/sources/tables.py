"""Declared schemas and readers for the five raw tables and the trial tables.

Tables are read with an explicit schema, never inferred, so a job's plan is
fixed before any file is opened and column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


RECIPES = _schema(
    ("recipe_id", StringType()),
    ("name", StringType()),
    ("taste_bitterness", DoubleType()),
    ("taste_sweetness", DoubleType()),
    ("taste_acidity", DoubleType()),
    ("taste_body", DoubleType()),
    ("strength", IntegerType()),
    ("required_equipment", StringType()),
    ("required_products", StringType()),
    ("tags", StringType()),
)

USERS = _schema(
    ("user_id", StringType()),
    ("taste_pref_bitterness", DoubleType()),
    ("taste_pref_sweetness", DoubleType()),
    ("taste_pref_acidity", DoubleType()),
    ("taste_pref_body", DoubleType()),
    ("preferred_strength", IntegerType()),
    ("owned_equipment", StringType()),
    ("available_products", StringType()),
    ("dietary_restrictions", StringType()),
)

INTERACTIONS = _schema(
    ("seq", LongType()),
    ("user_id", StringType()),
    ("recipe_id", StringType()),
    ("rating", DoubleType()),
    ("timestamp", TimestampNTZType()),
)

WEIGHT_TRIALS = _schema(
    ("trial_id", LongType()),
    ("decay_lambda", DoubleType()),
    ("w_bitterness", DoubleType()),
    ("w_sweetness", DoubleType()),
    ("w_acidity", DoubleType()),
    ("w_body", DoubleType()),
    ("w_strength", DoubleType()),
)

MODEL_TRIALS = _schema(
    ("trial_id", LongType()),
    ("learning_rate", DoubleType()),
    ("num_leaves", IntegerType()),
    ("max_depth", IntegerType()),
    ("min_child_samples", IntegerType()),
    ("subsample", DoubleType()),
    ("colsample_bytree", DoubleType()),
    ("reg_alpha", DoubleType()),
    ("reg_lambda", DoubleType()),
)

SCHEMAS = {
    "recipes": RECIPES,
    "users": USERS,
    "interactions_train": INTERACTIONS,
    "interactions_val": INTERACTIONS,
    "interactions_val_cold": INTERACTIONS,
    "weight_trials": WEIGHT_TRIALS,
    "model_trials": MODEL_TRIALS,
}

# The three interaction splits, in the order they are merged.
SPLITS = ("interactions_train", "interactions_val", "interactions_val_cold")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def split(self, name: str) -> DataFrame:
        if name not in SPLITS:
            raise ValueError(f"unknown split {name!r}")
        return read_table(self.spark, self.data_dir, name)
