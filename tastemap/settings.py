"""Shared parameters and session helpers.

Every constant the recommender depends on lives in ``Params`` so callers can
override it per job; the defaults are the recommender's standard settings.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Taste axes in their canonical order: bitterness, sweetness, acidity, body.
TASTE_AXES = ("bitterness", "sweetness", "acidity", "body")

# Preset axis weights of the weighted content strategy.
PRESET_WEIGHTS = {"bitterness": 1.2, "sweetness": 1.5, "acidity": 1.0, "body": 0.8}

# The 15 like-model features, in the order the model sees them.
MODEL_FEATURES = (
    "taste_bitterness",
    "taste_sweetness",
    "taste_acidity",
    "taste_body",
    "strength_norm",
    "taste_pref_bitterness",
    "taste_pref_sweetness",
    "taste_pref_acidity",
    "taste_pref_body",
    "pref_strength_norm",
    "delta_bitterness",
    "delta_sweetness",
    "delta_acidity",
    "delta_body",
    "strength_match",
)


@dataclass(frozen=True)
class Params:
    """Tunable constants of the recommender.

    ``as_of`` replaces the wall clock: ages, decay weights and the current
    time-of-day slot are all measured against it, so results are repeatable.
    """

    as_of: str = "2025-01-01 09:00:00"
    top_n: int = 5
    popularity_decay: float = 0.005
    popularity_floor: float = 0.1
    profile_decay: float = 0.005
    profile_floor: float = 0.01
    context_boost: float = 1.5
    like_threshold: float = 3.2
    neutral_preference: float = 0.5
    seed: int = 42
    holdout_fraction: float = 0.2
    weights: dict = field(default_factory=lambda: dict(PRESET_WEIGHTS))


DEFAULT = Params()


def as_of_literal(as_of: str) -> Column:
    """The as-of instant as a zone-less timestamp literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def folder_key(address: str) -> str:
    """A short key for a data folder, the same from every working directory.
    Only plain local paths are made absolute; an address with a scheme is
    complete as it is."""
    full = address if "://" in address or address.startswith("file:") else os.path.abspath(address)
    return hashlib.sha1(full.rstrip("/").encode("utf-8")).hexdigest()[:16]


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Streaming checkpoints, saved models and lineage-cutting tables live there,
    never on a machine-local disk.  The location comes from the session's
    ``spark.checkpoint.dir``.
    """
    return os.path.join(_checkpoint_root(spark), "tastemap", purpose, uuid.uuid4().hex)


def stable_folder(spark: SparkSession, purpose: str) -> str:
    """A fixed folder under the shared checkpoint location, for state that a
    later run must find again (saved models, stream checkpoints)."""
    return os.path.join(_checkpoint_root(spark), "tastemap", purpose)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    return _checkpoint_root(spark)


def _checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is the setting to use; a folder given to
    ``SparkContext.setCheckpointDir`` serves as well.  A local session without
    either falls back to a folder under the warehouse location; on a cluster
    that could be a machine's own disk, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if not root and spark.sparkContext.getCheckpointDir():
        # Spark keeps each session's checkpoints in a folder of their own below it.
        root = os.path.dirname(spark.sparkContext.getCheckpointDir())
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tastemap_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root
