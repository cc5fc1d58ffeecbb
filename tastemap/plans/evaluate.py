"""Evaluation jobs: ground truth, NDCG leaderboards and score AUCs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.scoring import distance_score, like_label
from tastemap.operators import backtest
from tastemap.operators import evaluation as ev
from tastemap.operators import ranking, tuning
from tastemap.operators.candidates import recipe_side, shared_eligibility
from tastemap.operators.collaborative import predicted_ratings
from tastemap.operators.joins import salted_join
from tastemap.operators.prepare import rated_history
from tastemap.settings import DEFAULT, TASTE_AXES
from tastemap.sources.models import new_model_path, publish
from tastemap.sources.tables import Tables

VALIDATION_SPLITS = ("interactions_val", "interactions_val_cold")


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, recipe) in each validation split."""
    t = Tables(spark, data_dir)
    parts = [ev.ground_truth(t.split(s)).select(F.lit(s).alias("split"), "*") for s in VALIDATION_SPLITS]
    return parts[0].unionByName(parts[1]).select("split", "user_id", "recipe_id", "rating", "seq")


def ideal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warm-validation user's five best true ratings with gains."""
    t = Tables(spark, data_dir)
    return ev.ideal_ranking(ev.ground_truth(t.interactions_val))


def _judged(users: DataFrame, *truths: DataFrame) -> DataFrame:
    """The users with validation ratings; no others need a ranking."""
    wanted = truths[0].select("user_id")
    for truth in truths[1:]:
        wanted = wanted.union(truth.select("user_id"))
    return users.join(wanted.distinct(), "user_id", "left_semi")


def ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@5 of the content ranking for every warm-validation truth user."""
    t = Tables(spark, data_dir)
    truth = ev.ground_truth(t.interactions_val)
    return ev.ndcg_per_user(ranking.recommend_content(_judged(t.users, truth), t.recipes), truth)


def mean_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG@5 of the four non-learned strategies on both validation splits."""
    t = Tables(spark, data_dir)
    truths = {s: ev.ground_truth(t.split(s)) for s in VALIDATION_SPLITS}
    users = _judged(t.users, *truths.values())
    rankings = ranking.recommend_all_strategies(users, t.recipes, t.interactions_train)
    return ev.mean_ndcg(rankings, truths, list(ranking.STRATEGIES))


# Leaderboard names and the ranking each one uses.  The hybrid classifier ranks
# by content when no model is supplied; user_hybrid has no ranking of its own.
LEADERBOARD = {
    "hybrid_ml": "content_only",
    "popularity": "popularity",
    "weighted_content": "weighted_content",
    "content_only": "content_only",
    "user_hybrid": "content_only",
}


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of mean NDCG@5 on warm validation, best first.

    Each distinct ranking is computed once (popularity once for all users)
    and its score reported under every name that uses it.
    """
    t = Tables(spark, data_dir)
    truth = ev.ground_truth(t.interactions_val)
    users = _judged(t.users, truth)
    elig = shared_eligibility(users, t.recipes)
    unit = {a: 1.0 for a in TASTE_AXES}
    by_taste = ranking.taste_rankings(
        users, t.recipes, stated={"content_only": unit, "weighted_content": DEFAULT.weights}, elig=elig
    )
    popular = ranking.recommend_popular(users, t.recipes, t.interactions_train, elig=elig)
    tagged = by_taste.unionByName(popular.select(F.lit("popularity").alias("strategy"), *ranking.RANKING_COLUMNS))
    rankings = ("content_only", "weighted_content", "popularity")
    means = ev.mean_ndcg(tagged, {"interactions_val": truth}, list(rankings))
    names = spark.createDataFrame(list(LEADERBOARD.items()), "strategy string, ranking string")
    board = names.join(
        F.broadcast(means.select(F.col("strategy").alias("ranking"), "mean_ndcg")), "ranking"
    ).select("strategy", F.round("mean_ndcg", 4).alias("ndcg_at_5"))
    place = F.row_number().over(Window.orderBy(F.col("ndcg_at_5").desc(), F.col("strategy")))
    return board.select(place.cast("int").alias("place"), "strategy", "ndcg_at_5").orderBy("place")


def evaluation_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 warm-validation users with a rated row, in arrival order."""
    return ev.evaluation_cohort(Tables(spark, data_dir).interactions_val, 100, rated_only=True)


def cohort_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity against the hybrid ranking on the first 50 validation users,
    compared with a 0.4 NDCG@5 target."""
    t = Tables(spark, data_dir)
    cohort = ev.evaluation_cohort(t.interactions_val, 50, rated_only=False).select("user_id")
    truth = ev.ground_truth(t.interactions_val.join(cohort, "user_id", "left_semi"))
    users = t.users.join(cohort, "user_id", "left_semi")
    rankings = {
        "popularity": ranking.recommend_popular(users, t.recipes, t.interactions_train),
        "hybrid_ml": ranking.recommend_content(users, t.recipes),
    }
    parts = []
    for name, ranked in rankings.items():
        scores = ev.ndcg_per_user(ranked, truth)
        per_user = cohort.join(scores, "user_id", "left").select(F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"))
        parts.append(
            per_user.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("mean_ndcg"))
            .select(F.lit(name).alias("strategy"), "users", "mean_ndcg", (F.col("mean_ndcg") >= 0.4).alias("meets_target"))
        )
    return parts[0].unionByName(parts[1])


def relevance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance in warm validation of each content-ranked recipe."""
    t = Tables(spark, data_dir)
    ranked = ranking.recommend_content(_judged(t.users, t.interactions_val), t.recipes)
    return ev.relevance_lookup(ranked, t.interactions_val)


def content_scored_validation(t: Tables) -> DataFrame:
    """Rated warm-validation events of known users and fully tasted recipes,
    with the content score and the like label."""
    rows = rated_history(t.interactions_val, ("seq", "user_id", "recipe_id", "rating"))
    items = recipe_side(t.recipes).where(
        F.col("taste_bitterness").isNotNull()
        & F.col("taste_sweetness").isNotNull()
        & F.col("taste_acidity").isNotNull()
        & F.col("taste_body").isNotNull()
    )
    prefs = t.users.select(
        "user_id",
        *[F.coalesce(F.col(f"taste_pref_{a}"), F.lit(DEFAULT.neutral_preference)).alias(f"taste_pref_{a}") for a in TASTE_AXES],
    )
    joined = salted_join(rows.join(items, "recipe_id"), prefs, "user_id", "seq", detect_on=t.interactions_val)
    score = distance_score(
        {a: (F.col(f"taste_{a}"), F.col(f"taste_pref_{a}")) for a in TASTE_AXES}, {a: 1.0 for a in TASTE_AXES}
    )
    return joined.select(score.alias("score"), like_label(F.col("rating"), DEFAULT.like_threshold).alias("label"))


def content_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the content score for likes on warm validation."""
    return ev.roc_auc(content_scored_validation(Tables(spark, data_dir)))


def approx_content_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram ROC AUC of the content score for likes on warm validation."""
    return ev.approx_roc_auc(content_scored_validation(Tables(spark, data_dir)))


def tune_profile_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG@5 of history-profile rankings for every weight_trials setting
    on the first 100 rated warm-validation users, best marked.  The trial table
    is written with all settings."""
    t = Tables(spark, data_dir)
    cohort = ev.evaluation_cohort(t.interactions_val, 100, rated_only=True)
    scores = tuning.tune_profile_weights(
        t.weight_trials, t.interactions_train, t.interactions_val, t.recipes, t.users, cohort
    )
    written = _written_trials(spark, data_dir, scores.join(t.weight_trials, "trial_id"), "weight_trials")
    return written.select(*scores.columns)


def search_profile_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty settings of the history-profile ranking, chosen from the results of
    earlier ones, with their mean NDCG@5 over all rated warm-validation users.
    The trial table is written; its best row is marked."""
    t = Tables(spark, data_dir)
    found = tuning.search_profile_weights(t.interactions_train, t.interactions_val, t.recipes, t.users)
    return _written_trials(spark, data_dir, found, "weight_search")


def _written_trials(spark: SparkSession, data_dir: str, trials: DataFrame, name: str) -> DataFrame:
    """The trial table, written to a fresh shared folder and read back."""
    path = new_model_path(spark, data_dir, name)
    trials.coalesce(1).write.parquet(path)
    publish(spark, data_dir, path, name, "")
    return spark.read.schema(trials.schema).parquet(path)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@5 of three strategies at six quarter starts, each ranked with what
    was known by then and judged on the three months after."""
    t = Tables(spark, data_dir)
    return backtest.rolling_backtest(t.users, t.recipes, t.interactions_train)


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of predicted against actual warm-validation ratings.

    Two predictors: user-user collaborative filtering over training ratings,
    and the training mean rating as a baseline.  ``pairs`` counts truth
    pairs, ``predicted`` those the predictor could score.
    """
    t = Tables(spark, data_dir)
    truth = ev.ground_truth(t.interactions_val).select("user_id", "recipe_id", "rating")
    cf = predicted_ratings(truth.select("user_id", "recipe_id"), t.recipes, t.interactions_train)
    mean = rated_history(t.interactions_train, ("seq", "rating")).agg(F.avg("rating").alias("predicted"))
    scored = {
        "user_user_cf": truth.join(cf, ["user_id", "recipe_id"], "left"),
        "train_mean": truth.withColumn("predicted", F.lit(mean.first()["predicted"]).cast("double")),
    }
    parts = []
    for name, df in scored.items():
        err = F.col("predicted") - F.col("rating")
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("pairs"),
                F.count("predicted").alias("predicted"),
                F.avg(F.abs(err)).alias("mae"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
            ).select(F.lit(name).alias("predictor"), "*")
        )
    return parts[0].unionByName(parts[1])
