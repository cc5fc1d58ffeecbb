"""Ingest the raw tables into clean ones, and keep a keyed table of the
latest rating per (user, recipe) by merging batches of interactions."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set, is_bare_word, is_list_text, list_items
from tastemap.functions.scoring import normalized_strength, usable_rating
from tastemap.operators.prepare import RECIPE_LIST_COLUMNS, USER_LIST_COLUMNS, clean_events
from tastemap.settings import folder_key, stable_folder
from tastemap.sources.models import read_if_there
from tastemap.sources.tables import SPLITS, Tables

EQUIPMENT_COLUMNS = ("required_equipment", "owned_equipment")


def _valid_list(column: str):
    text = F.col(column)
    ok = is_list_text(text)
    if column in EQUIPMENT_COLUMNS:
        ok = ok | is_bare_word(text)
    return text.isNull() | ok


def _parsed(column: str):
    if column in EQUIPMENT_COLUMNS:
        return equipment_set(F.col(column)).alias(column)
    return list_items(F.col(column)).alias(column)


def _entity_table(df: DataFrame, columns: tuple[str, ...], strength: str, norm_name: str):
    bad = [F.when(~_valid_list(c), F.lit(c)) for c in columns]
    flagged = df.withColumn("_bad", F.coalesce(*bad))
    clean = flagged.where(F.col("_bad").isNull()).select(
        *[_parsed(c) if c in columns else F.col(c) for c in df.columns],
        normalized_strength(F.col(strength)).alias(norm_name),
    )
    quarantine = flagged.where(F.col("_bad").isNotNull()).withColumnRenamed("_bad", "bad_column")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count(F.col("_bad")).alias("rows_quarantined")
    ).select("rows_read", F.lit(0).cast("bigint").alias("rows_repeated"), "rows_quarantined")
    return clean, quarantine, counts


def _home(spark: SparkSession, data_dir: str, purpose: str, out_dir: str | None) -> str:
    return out_dir or os.path.join(stable_folder(spark, purpose), folder_key(data_dir))


def clean_tables_path(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str | None:
    """The folder with the clean tables of the last finished ingest."""
    runs = read_if_there(spark, os.path.join(_home(spark, data_dir, "clean", out_dir), "finished"))
    return runs.orderBy(F.col("finished_ns").desc()).first()["path"] if runs else None


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the five raw tables with declared schemas, write clean tables
    (lists as arrays, normalised strengths, one row per interaction ``seq``
    with NaN ratings as NULL) and quarantined rows with the offending column,
    and report counts per table.

    Each run writes into a fresh folder below ``out_dir`` (by default one for
    the data folder under the shared checkpoint location) and, once finished,
    takes the earlier one's place: ``clean_tables_path`` names it.  A run that
    was stopped is never read."""
    home = _home(spark, data_dir, "clean", out_dir)
    out_dir = os.path.join(home, f"run={uuid.uuid4().hex}")
    t = Tables(spark, data_dir)
    reports = []
    for name, df, columns, strength, norm in (
        ("recipes", t.recipes, RECIPE_LIST_COLUMNS, "strength", "strength_norm"),
        ("users", t.users, USER_LIST_COLUMNS, "preferred_strength", "pref_strength_norm"),
    ):
        clean, quarantine, counts = _entity_table(df, columns, strength, norm)
        clean.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
        quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine", name))
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    for name in SPLITS:
        df = t.split(name)
        clean = clean_events(df)
        clean.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
        counts = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct("seq").alias("distinct_seq")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (F.col("rows_read") - F.col("distinct_seq")).alias("rows_repeated"),
            F.lit(0).cast("bigint").alias("rows_quarantined"),
        )
        reports.append(counts)
    done = spark.createDataFrame([(out_dir, time.time_ns())], "path string, finished_ns bigint")
    done.coalesce(1).write.mode("append").parquet(os.path.join(home, "finished"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name",
        F.col("rows_read").cast("bigint"),
        F.col("rows_repeated").cast("bigint"),
        F.col("rows_quarantined").cast("bigint"),
        (F.col("rows_read") - F.col("rows_repeated") - F.col("rows_quarantined")).cast("bigint").alias("rows_kept"),
    )


# ----------------------------------------------------------- latest ratings

SOURCES = {"interactions_train": "train", "interactions_val": "val", "interactions_val_cold": "val_cold"}


def _split_state(split: DataFrame) -> str:
    """Tells whether rows have arrived in a split since it was last merged."""
    return "-".join(str(v) for v in split.agg(F.count(F.lit(1)), F.max("seq"), F.bit_xor(F.xxhash64("seq"))).first())


def merge_batch(table: DataFrame | None, batch: DataFrame, order: int, source: str) -> DataFrame:
    """Insert or replace rows of a keyed (user, recipe) table with a batch's
    latest rated row per key.  A row replaces the stored one when it comes
    from a later merge order, or the same order and a larger ``seq``; merging
    the same batch twice therefore changes nothing."""
    rated = batch.where(usable_rating(F.col("rating")))
    latest = rated.groupBy("user_id", "recipe_id").agg(
        F.max_by(F.struct("rating", "timestamp", "seq"), "seq").alias("r")
    )
    incoming = latest.select(
        "user_id",
        "recipe_id",
        F.col("r.rating").alias("rating"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.seq").alias("seq"),
        F.lit(source).alias("source"),
        F.lit(order).alias("merge_order"),
    )
    if table is None:
        return incoming
    both = table.unionByName(incoming)
    return both.groupBy("user_id", "recipe_id").agg(
        F.max_by(F.struct("rating", "timestamp", "seq", "source", "merge_order"), F.struct("merge_order", "seq")).alias("r")
    ).select("user_id", "recipe_id", "r.*")


def upsert_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge train, then warm validation, then cold validation into a table
    keyed by (user, recipe), where the latest rated row wins.

    A batch is a split as it stands.  After a batch is merged, the new table
    version is written to a fresh folder and then recorded in an append-only
    commit log.  A rerun skips what is committed; a split that has received
    rows since is merged again, which changes only what the new rows decide.
    An uncommitted attempt is never read.
    """
    out_dir = _home(spark, data_dir, "latest_ratings", out_dir)
    log = os.path.join(out_dir, "merged")
    committed = read_if_there(spark, log)
    commits = committed.orderBy("committed_ns").collect() if committed else []
    merged = {r["batch"] for r in commits}
    table = spark.read.parquet(commits[-1]["path"]) if commits else None
    t = Tables(spark, data_dir)
    for order, (name, source) in enumerate(SOURCES.items()):
        split = t.split(name)
        batch = f"{name}:{_split_state(split)}"
        if batch in merged:
            continue
        path = os.path.join(out_dir, f"version={uuid.uuid4().hex}")
        merge_batch(table, split, order, source).write.mode("errorifexists").parquet(path)
        commit = spark.createDataFrame([(batch, path, time.time_ns())], "batch string, path string, committed_ns bigint")
        commit.coalesce(1).write.mode("append").parquet(log)
        table = spark.read.parquet(path)
    return table.select("user_id", "recipe_id", "rating", "timestamp", "seq", "source")
