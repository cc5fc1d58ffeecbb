"""Data profiling and data checks over the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tastemap.functions.scoring import usable_rating
from tastemap.operators.joins import salted_join
from tastemap.operators.prepare import rated_history

QUANTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame, table: str, stats_columns: Sequence[str]) -> DataFrame:
    """One row per column: missing values (NULL, and NaN for doubles) and, for
    ``stats_columns``, count, mean, sample std, min, interpolated quartiles and
    max over the non-missing values.

    All of it is one aggregation over the table.  The exact quartiles use
    ``percentile``, whose buffer is a map from distinct value to count, so its
    size follows the number of distinct values, not the number of rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str):
        col = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    aggs = [F.count(F.when(missing(c), 1)).alias(f"null__{c}") for c in df.columns]
    for c in stats_columns:
        v = F.when(~missing(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"std__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.percentile(v, list(QUANTILES)).alias(f"q__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in df.columns:
        if c in stats_columns:
            n = F.col(f"n__{c}")
            q = F.col(f"q__{c}")
            some = n > 0
            stats = [
                n.cast("bigint").alias("n"),
                F.when(some, F.col(f"mean__{c}")).alias("mean"),
                F.when(n > 1, F.col(f"std__{c}")).alias("std"),
                F.when(some, F.col(f"min__{c}")).alias("min"),
                F.when(some, q[0]).alias("q25"),
                F.when(some, q[1]).alias("q50"),
                F.when(some, q[2]).alias("q75"),
                F.when(some, F.col(f"max__{c}")).alias("max"),
            ]
        else:
            stats = [F.lit(None).cast("bigint").alias("n")] + [
                F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")
            ]
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"null__{c}").cast("bigint").alias("null_count"),
                *stats,
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_dataset(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    parts = [column_profile(df, name, cols) for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows ordered by the table's key."""
    return df.orderBy(key).limit(n)


def split_user_overlap(users: DataFrame, splits: Mapping[str, DataFrame], train: DataFrame) -> DataFrame:
    """Per split: distinct users, rated users, how many have a rated training
    row, and how many are unknown to the users table."""
    known = users.select("user_id").withColumn("known", F.lit(True))
    train_rated = train.where(usable_rating(F.col("rating"))).select("user_id").distinct().withColumn(
        "in_train", F.lit(True)
    )
    parts = []
    for name, split in splits.items():
        per_user = split.groupBy("user_id").agg(F.max(usable_rating(F.col("rating")).cast("int")).alias("rated"))
        flagged = per_user.join(known, "user_id", "left").join(train_rated, "user_id", "left")
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("users"),
                F.count(F.when(F.col("rated") == 1, 1)).alias("rated_users"),
                F.count(F.when(F.col("in_train"), 1)).alias("in_train_rated"),
                F.count(F.when(F.col("known").isNull(), 1)).alias("unknown"),
            ).select(F.lit(name).alias("split"), *[F.col(c).cast("bigint") for c in ("users", "rated_users", "in_train_rated", "unknown")])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_users(users: DataFrame, splits: Mapping[str, DataFrame]) -> DataFrame:
    """Interaction user ids that match no user (exact text), per split, with
    their distinct event counts."""
    parts = []
    for name, split in splits.items():
        orphans = salted_join(split, users.select("user_id"), "user_id", "seq", how="left_anti")
        per_seq = orphans.groupBy("user_id", "seq").agg(F.max(usable_rating(F.col("rating")).cast("int")).alias("rated"))
        parts.append(
            per_seq.groupBy("user_id").agg(
                F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("rated") == 1, 1)).alias("rated_rows")
            ).select(F.lit(name).alias("split"), "user_id", F.col("rows").cast("bigint"), F.col("rated_rows").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_rating_quantiles(interactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per recipe: exact rated count and approximate rating quartiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot recipe
    costs one sketch per partition rather than all its ratings in one task.
    """
    rated = rated_history(interactions, ("seq", "recipe_id", "rating"))
    q = F.percentile_approx("rating", list(QUANTILES), accuracy)
    return rated.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "recipe_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_distinct_raters(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per recipe: approximate distinct raters (HyperLogLog++) and the exact
    number of distinct rated events."""
    rated = rated_history(interactions, ("seq", "user_id", "recipe_id"))
    return rated.groupBy("recipe_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters"),
        F.count(F.lit(1)).alias("rated_rows"),
    )
