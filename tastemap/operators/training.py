"""The like classifier: features, a reproducible stratified split, boosted
trees with class weighting and early stopping, scoring and diagnostics.

Training uses MLlib's distributed gradient-boosted trees; the feature matrix
is built with native expressions and assembled into vectors on the
executors.  Only trial settings, metrics and the model reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tastemap.functions.scoring import like_label, normalized_strength
from tastemap.operators.candidates import candidate_features, feature_columns
from tastemap.operators.evaluation import roc_auc
from tastemap.operators.joins import salted_join
from tastemap.operators.prepare import rated_history
from tastemap.operators.ranking import RANKING_COLUMNS, top_n
from tastemap.settings import DEFAULT, MODEL_FEATURES, TASTE_AXES, Params, ensure_checkpoint_dir

SPLIT_BUCKETS = 4096
# Each training task reads at most about so many rows (some 100 MB).
ROWS_IN_TASK = 500_000


def build_training_features(
    interactions: DataFrame, recipes: DataFrame, users: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """The labelled 15-feature matrix: one row per rated event of a known
    user and recipe with every feature present.

    Unrated and repeated rows are dropped before the joins.  Strength matches
    when the recipe's strength equals the user's preferred strength.
    """
    rated = rated_history(interactions, ("seq", "user_id", "recipe_id", "rating"))
    items = recipes.select(
        "recipe_id",
        *[F.col(f"taste_{a}") for a in TASTE_AXES],
        "strength",
        normalized_strength(F.col("strength")).alias("strength_norm"),
    )
    prefs = users.select(
        "user_id",
        *[F.col(f"taste_pref_{a}") for a in TASTE_AXES],
        "preferred_strength",
        normalized_strength(F.col("preferred_strength")).alias("pref_strength_norm"),
    )
    # The catalogue is small and broadcast; users are a large dimension and
    # one user may hold a large share of the events, hence the salted join.
    joined = salted_join(rated.join(items, "recipe_id"), prefs, "user_id", "seq", detect_on=interactions)
    match = F.when(F.col("strength") == F.col("preferred_strength"), F.lit(1)).otherwise(F.lit(0))
    out = joined.select(
        "seq",
        "user_id",
        "recipe_id",
        "rating",
        *[f"taste_{a}" for a in TASTE_AXES],
        "strength_norm",
        *[f"taste_pref_{a}" for a in TASTE_AXES],
        "pref_strength_norm",
        *feature_columns(match),
        like_label(F.col("rating"), params.like_threshold).alias("like"),
    )
    return out.na.drop(subset=list(MODEL_FEATURES))


def class_balance(features: DataFrame) -> DataFrame:
    """Likes, dislikes and the positive-class weight negatives / positives
    (1.0 when there are no positives)."""
    counts = features.agg(
        F.count(F.when(F.col("like") == 1, 1)).alias("positives"),
        F.count(F.when(F.col("like") == 0, 1)).alias("negatives"),
    )
    weight = F.coalesce(F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")), F.lit(1.0))
    return counts.select(
        F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), weight.alias("scale_pos_weight")
    )


def stratified_split(features: DataFrame, fraction: float = DEFAULT.holdout_fraction, seed: int = DEFAULT.seed) -> DataFrame:
    """Adds ``holdout``: per label, exactly round(fraction * rows) rows.

    Rows are ordered by a seeded hash of ``seq``, so membership depends only on
    the seed and ``seq``.  To take an exact share without a global sort, rows
    fall into hash buckets; a small (label, bucket) count table gives each
    bucket's offset, and rows are ranked only within their bucket.
    """
    h = F.xxhash64(F.lit(seed), F.col("seq"))
    keyed = features.withColumn("_h", h).withColumn(
        "_b", F.pmod(F.shiftrightunsigned(F.col("_h"), 52), F.lit(SPLIT_BUCKETS))
    )
    counts = keyed.groupBy("like", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("like").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy("like")
    offsets = counts.select(
        "like",
        "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.round(F.sum("_n").over(totals) * F.lit(fraction)).alias("_target"),
    )
    within = Window.partitionBy("like", "_b").orderBy("_h", "seq")
    ranked = keyed.join(F.broadcast(offsets), ["like", "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    return ranked.withColumn("holdout", F.col("_rank") <= F.col("_target")).drop("_h", "_b", "_offset", "_target", "_rank")


def with_class_weight(split: DataFrame, balance: Row | None = None) -> tuple[DataFrame, float]:
    """Adds ``weight``: negatives / positives for likes, 1 otherwise.

    Returns the frame and the positive weight (the counts are one small
    aggregate row, which may be given).
    """
    weight = float((balance or class_balance(split).first())["scale_pos_weight"])
    framed = split.withColumn("weight", F.when(F.col("like") == 1, F.lit(weight)).otherwise(F.lit(1.0)))
    return framed, weight


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings.  The defaults are the preset classifier:
    learning rate 0.05, depth 7, 50 rows per leaf, up to 2,000 rounds."""

    learning_rate: float = 0.05
    max_depth: int = 7
    min_rows_per_leaf: int = 50
    max_rounds: int = 2000
    subsample: float = 1.0
    feature_fraction: float = 1.0
    validation_tol: float = 0.001
    seed: int = DEFAULT.seed


def like_pipeline(settings: TreeSettings = TreeSettings()) -> Pipeline:
    """Vector assembly plus class-weighted boosted trees that stop early on
    the holdout rows (``holdout`` marks the validation set)."""
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features", handleInvalid="error")
    strategy = "all" if settings.feature_fraction >= 1.0 else str(settings.feature_fraction)
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="like",
        weightCol="weight",
        validationIndicatorCol="holdout",
        maxIter=settings.max_rounds,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=strategy,
        validationTol=settings.validation_tol,
        seed=settings.seed,
    )
    return Pipeline(stages=[assembler, gbt])


def training_frame(features: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Split and class weights, ready for fitting (label as double).

    The frame is checkpointed to the shared checkpoint folder: every boosting
    round and every trial re-reads it, and a lost executor then recovers
    from the written copy instead of recomputing the joins.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    split = stratified_split(features, params.holdout_fraction, params.seed)
    balance = class_balance(split).first()
    framed, _ = with_class_weight(split, balance)
    # Spread the rows over every core: each boosting round is a pass over
    # the whole frame, so its parallelism is the number of partitions.
    rows = balance["positives"] + balance["negatives"]
    parts = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_IN_TASK))
    framed = framed.withColumn("like", F.col("like").cast("double")).repartition(parts)
    return framed.checkpoint(eager=True)


def fit_like_model(frame: DataFrame, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    return like_pipeline(settings).fit(frame)


def rounds_used(model: PipelineModel) -> int:
    return int(model.stages[-1].getNumTrees)


def predict_like(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``probability`` (of a like) and ``predicted`` (probability above
    the threshold) to rows holding the 15 features."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability", prob).withColumn(
        "predicted", (F.col("probability") > F.lit(threshold)).cast("int")
    ).drop("features", "rawPrediction", "prediction")


def holdout_auc(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Exact holdout ROC AUC of a fitted model."""
    held = predict_like(model, frame.where("holdout"))
    return roc_auc(held.select(F.col("probability").alias("score"), F.col("like").cast("int").alias("label")))


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Share of total split gain per feature (sums to 1), best first."""
    imp = model.stages[-1].featureImportances.toArray()
    pairs = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(MODEL_FEATURES)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def candidate_likes(model: PipelineModel, users: DataFrame, recipes: DataFrame) -> DataFrame:
    """``(user_id, recipe_id, probability)`` of a like for all makeable recipes
    that have every feature."""
    cands = candidate_features(users, recipes).na.drop(subset=list(MODEL_FEATURES))
    return predict_like(model, cands).select("user_id", "recipe_id", "probability")


def recommend_ml(model: PipelineModel, users: DataFrame, recipes: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """Per user, the ``n`` makeable recipes most likely to be liked."""
    scored = candidate_likes(model, users, recipes).withColumnRenamed("probability", "score")
    return top_n(scored, n).select(*RANKING_COLUMNS)
