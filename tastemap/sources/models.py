"""Saving, publishing and loading fitted like models and their records.

Everything a job saves goes to a fresh folder, and an append-only log says
which one is current.  The log tells jobs apart by name and knows the input
each result came from, so a tuned model never stands in for the preset one
and changed tables are noticed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.settings import folder_key, stable_folder

PRESET, TUNED, TRIALS = "like_model", "tuned_like_model", "model_trials"


def model_home(spark: SparkSession, data_dir: str) -> str:
    """The folder holding every model trained on one data folder, under the
    shared checkpoint location."""
    return os.path.join(stable_folder(spark, "models"), folder_key(data_dir))


def new_model_path(spark: SparkSession, data_dir: str, name: str = PRESET) -> str:
    """A fresh folder for something saved by this run.  Earlier ones are never
    removed; the log says which one is current."""
    return os.path.join(model_home(spark, data_dir), uuid.uuid4().hex, name)


def save_model(model: PipelineModel, path: str) -> str:
    """Persist a fitted model at ``path``, a folder this run created (saving
    again to it in the same run replaces the earlier save)."""
    model.write().overwrite().save(path)
    return path


def publish(spark: SparkSession, data_dir: str, path: str, name: str, input_state: str) -> str:
    """Record ``path`` as the current result called ``name``."""
    log = os.path.join(model_home(spark, data_dir), "_results")
    row = [(name, input_state, path, time.time_ns())]
    df = spark.createDataFrame(row, "name string, input_state string, path string, published_ns bigint")
    df.coalesce(1).write.mode("append").parquet(log)
    return path


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.  Any
    other failure to read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_path(spark: SparkSession, data_dir: str, name: str = PRESET, input_state: str | None = None) -> str | None:
    """The newest result called ``name``, if any; with ``input_state``, only
    one made from that state of the input."""
    log = read_if_there(spark, os.path.join(model_home(spark, data_dir), "_results"))
    if log is None:
        return None
    found = log.where(F.col("name") == name)
    if input_state is not None:
        found = found.where(F.col("input_state") == input_state)
    row = found.orderBy(F.col("published_ns").desc()).first()
    return row["path"] if row else None


def load_model(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Restore a saved model, optionally through another session; a missing
    or unreadable model is an error."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)
