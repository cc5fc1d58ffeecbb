"""Like-classifier jobs: features, split, training, tuning, scoring and
diagnostics.  Models live under the shared checkpoint folder, keyed by the
data folder they were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.operators import blend
from tastemap.operators import evaluation as ev
from tastemap.operators import training as tr
from tastemap.operators.collaborative import user_user_cf
from tastemap.operators.history import decayed_popularity
from tastemap.operators.ranking import (
    RANKING_COLUMNS,
    recommend_content,
    recommend_popular,
    recommend_weighted_content,
)
from tastemap.settings import TASTE_AXES, ensure_checkpoint_dir
from tastemap.sources.models import (
    PRESET,
    TRIALS,
    TUNED,
    latest_path,
    load_model,
    new_model_path,
    publish,
    save_model,
)
from tastemap.sources.tables import Tables

# Rounds allowed per tuning trial and for the final refit.
TRIAL_ROUNDS = 1000
REFIT_ROUNDS = 2000


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Tells whether the tables a model learns from have changed: the number of
    their rows and a sum of hashes over the columns that make its features."""
    t = Tables(spark, data_dir)
    learned = {
        t.interactions_train: ("seq", "user_id", "recipe_id", "rating"),
        t.recipes: ("recipe_id", *[f"taste_{a}" for a in TASTE_AXES], "strength"),
        t.users: ("user_id", *[f"taste_pref_{a}" for a in TASTE_AXES], "preferred_strength"),
    }
    states = []
    for table, columns in learned.items():
        hashes = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        states += table.agg(F.count(F.lit(1)), F.coalesce(hashes, F.lit(0))).first()
    return "_".join(map(str, states))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tr.build_training_features(t.interactions_train, t.recipes, t.users)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 15-feature matrix of rated training events, written to a
    fresh shared folder and read back."""
    path = new_model_path(spark, data_dir, "training_features")
    return spark.read.parquet(write_training_features(spark, data_dir, path))


def write_training_features(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Build the feature matrix and write it as Parquet to ``out_path``,
    which must not exist yet (nothing already there is replaced)."""
    _features(spark, data_dir).write.mode("errorifexists").parquet(out_path)
    return out_path


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes and the positive weight, before any split."""
    return tr.class_balance(_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split, stratified on the like label."""
    return tr.stratified_split(_features(spark, data_dir)).select("seq", "like", "holdout")


def _train(spark: SparkSession, data_dir: str, settings: tr.TreeSettings = tr.TreeSettings()):
    state = input_state(spark, data_dir)
    frame = tr.training_frame(_features(spark, data_dir))
    model = tr.fit_like_model(frame, settings)
    save_like_model(spark, data_dir, model, frame, PRESET, state)
    return model, frame


def save_like_model(spark: SparkSession, data_dir: str, model, frame: DataFrame, name: str, state: str) -> str:
    """Save a model with its class counts and positive weight beside it, in
    ``<path>_class_balance``, and make it the current one of its name."""
    path = save_model(model, new_model_path(spark, data_dir, name))
    tr.class_balance(frame).coalesce(1).write.parquet(f"{path}_class_balance")
    return publish(spark, data_dir, path, name, state)


def _saved_or_trained(spark: SparkSession, data_dir: str):
    """The preset model of these tables, training and saving one first when
    there is none or the tables have changed."""
    path = latest_path(spark, data_dir, PRESET, input_state(spark, data_dir))
    return load_model(path) if path else _train(spark, data_dir)[0]


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stratified_split(_features(spark, data_dir)).where("holdout")


def train_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preset classifier with class weights and early stopping on the
    holdout, save it (overwriting), and return holdout probabilities."""
    model, frame = _train(spark, data_dir)
    held = tr.predict_like(model, frame.where("holdout"))
    return held.select("seq", F.col("like").cast("int").alias("like"), "probability")


def predict_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and hard label of a like for every holdout row."""
    model = _saved_or_trained(spark, data_dir)
    held = tr.predict_like(model, _holdout(spark, data_dir))
    return held.select("seq", F.col("like").cast("int").alias("like"), "probability", "predicted")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session, and score the holdout with both."""
    frame = tr.training_frame(_features(spark, data_dir))
    model = tr.fit_like_model(frame)
    path = new_model_path(spark, data_dir)
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path, spark.newSession())
    held = frame.where("holdout")
    a = tr.predict_like(model, held).select("seq", F.col("probability").alias("probability_fitted"))
    b = tr.predict_like(loaded, held).select("seq", F.col("probability").alias("probability_loaded"))
    return a.join(b, "seq")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages."""
    return ev.classification_report(predict_like(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout counts by actual and predicted like label."""
    return ev.confusion_matrix(predict_like(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features ranked by their share of split gain."""
    model = _saved_or_trained(spark, data_dir)
    ranked = tr.feature_importance(model)
    rows = [(name, imp, i + 1) for i, (name, imp) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, place int")


def diagnose_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, classification report, confusion matrix and importances of the
    saved model on the rebuilt holdout, as long (metric, label, value) rows.
    The holdout is scored once and checkpointed, as every metric starts from it.
    A missing model is an error."""
    path = latest_path(spark, data_dir)
    if path is None:
        raise FileNotFoundError(f"no saved like model for {data_dir}")
    ensure_checkpoint_dir(spark)
    model = load_model(path)
    preds = tr.predict_like(model, _holdout(spark, data_dir)).select(
        F.col("like").cast("int").alias("like"), "probability", "predicted"
    ).checkpoint()
    auc = ev.roc_auc(preds.select(F.col("probability").alias("score"), F.col("like").alias("label"))).select(
        F.lit("auc").alias("metric"), F.lit("all").alias("label"), F.col("auc").alias("value")
    )
    report = ev.classification_report(preds)
    per_class = report.where(F.col("label").isin("0", "1")).select(
        "label",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("precision", "recall", "f1", "support")]
            )
        ).alias("m"),
    ).select("m.metric", "label", "m.value")
    averages = report.where(F.col("label").isin("macro avg", "weighted avg")).select(
        "label",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("precision", "recall", "f1")])
        ).alias("m"),
    ).select("m.metric", "label", "m.value")
    accuracy = report.where(F.col("label") == "accuracy").select(
        F.lit("accuracy").alias("metric"), F.lit("all").alias("label"), F.col("precision").alias("value")
    )
    cells = ev.confusion_matrix(preds).select(
        F.lit("cm").alias("metric"),
        F.concat_ws("_", F.col("actual").cast("string"), F.col("predicted").cast("string")).alias("label"),
        F.col("count").cast("double").alias("value"),
    )
    importance = spark.createDataFrame(
        [("importance", name, imp) for name, imp in tr.feature_importance(model)], "metric string, label string, value double"
    )
    out = auc
    for part in (per_class, averages, accuracy, cells, importance):
        out = out.unionByName(part)
    return out


def _trial_settings(row, rounds: int) -> tr.TreeSettings:
    return tr.TreeSettings(
        learning_rate=float(row["learning_rate"]),
        max_depth=int(row["max_depth"]),
        min_rows_per_leaf=int(row["min_child_samples"]),
        max_rounds=rounds,
        subsample=float(row["subsample"]),
        feature_fraction=float(row["colsample_bytree"]),
    )


def _auc_value(model, frame) -> float:
    return float(tr.holdout_auc(model, frame).first()["auc"] or 0.0)


def _trials(spark: SparkSession, data_dir: str):
    """Fit every model_trials setting on one checkpointed split and measure
    its holdout AUC.  Returns the split, the trial rows, the (trial_id, auc)
    results and the best trial row (highest AUC, ties to the lowest id)."""
    t = Tables(spark, data_dir)
    frame = tr.training_frame(_features(spark, data_dir))
    trials = t.model_trials.orderBy("trial_id").collect()
    results = []
    for row in trials:
        model = tr.fit_like_model(frame, _trial_settings(row, TRIAL_ROUNDS))
        results.append((int(row["trial_id"]), _auc_value(model, frame)))
    best = None
    if results:
        best_id = min(results, key=lambda r: (-r[1], r[0]))[0]
        best = next(r for r in trials if int(r["trial_id"]) == best_id)
    return frame, results, best


def _refit(spark: SparkSession, data_dir: str, frame, best, state: str):
    model = tr.fit_like_model(frame, _trial_settings(best, REFIT_ROUNDS))
    save_like_model(spark, data_dir, model, frame, TUNED, state)
    return model


def _tuning_state(spark: SparkSession, data_dir: str) -> str:
    trials = Tables(spark, data_dir).model_trials
    settings = trials.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*trials.columns))).first()
    return f"{input_state(spark, data_dir)}-{settings[0]}-{settings[1]}"


def tune_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every model_trials setting on one checkpointed split, keep the best
    holdout AUC (ties to the lowest trial id), refit it with more rounds and
    save it.  The trial table is written with all settings, those that the
    learner lacks (leaf count, L1/L2 penalties) included."""
    state = _tuning_state(spark, data_dir)
    frame, results, best = _trials(spark, data_dir)
    if best is not None:
        _refit(spark, data_dir, frame, best, state)
    best_id = int(best["trial_id"]) if best is not None else None
    rows = [(tid, auc, tid == best_id) for tid, auc in results]
    results = spark.createDataFrame(rows, "trial_id bigint, auc double, is_best boolean")
    path = new_model_path(spark, data_dir, TRIALS)
    results.join(Tables(spark, data_dir).model_trials, "trial_id").coalesce(1).write.parquet(path)
    publish(spark, data_dir, path, TRIALS, state)
    return spark.read.parquet(path).select("trial_id", "auc", "is_best")


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best tuned setting on the same 80% with up to 2,000 rounds,
    save it, and report its holdout AUC and the rounds it kept.  The best
    setting comes from the trial table; without one for these tables the
    trials are run first."""
    state = _tuning_state(spark, data_dir)
    if latest_path(spark, data_dir, TRIALS, state) is None:
        tune_like_model(spark, data_dir)
    best = spark.read.parquet(latest_path(spark, data_dir, TRIALS, state)).where("is_best").first()
    if best is None:
        return spark.createDataFrame([], "trial_id bigint, auc double, rounds int")
    frame = tr.training_frame(_features(spark, data_dir))
    model = _refit(spark, data_dir, frame, best, state)
    return spark.createDataFrame(
        [(int(best["trial_id"]), _auc_value(model, frame), tr.rounds_used(model))],
        "trial_id bigint, auc double, rounds int",
    )


def recommend_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user by predicted like probability;
    the content ranking when no model has been trained."""
    t = Tables(spark, data_dir)
    return tr.recommend_ml(_saved_or_trained(spark, data_dir), t.users, t.recipes)


def recommend_hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makeable recipes per user by a blend of like probability and
    popularity.  Its weight is the best of eleven on warm validation; the mean
    NDCG@5 of each is written as a table."""
    t = Tables(spark, data_dir)
    popularity = blend.relative_popularity(t.recipes, decayed_popularity(t.interactions_train))
    model, truth = _saved_or_trained(spark, data_dir), ev.ground_truth(t.interactions_val)
    # The model scores every pair once; tuning and ranking start from the best ones.
    ensure_checkpoint_dir(spark)
    likes = tr.candidate_likes(model, t.users, t.recipes)
    candidates = blend.contenders(blend.with_popularity(likes, popularity)).checkpoint()
    path = new_model_path(spark, data_dir, "blend_weights")
    blend.weight_results(candidates, truth).coalesce(1).write.parquet(path)
    publish(spark, data_dir, path, "blend_weights", input_state(spark, data_dir))
    return blend.recommend_blend(candidates, blend.best_weight(spark.read.parquet(path)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG@5 on warm validation of all five strategies, with the fitted
    like model as hybrid_ml and collaborative filtering as user_hybrid.

    The model and the user similarities learn from training events only.  Users
    with validation ratings count with 0 where a strategy ranks nothing."""
    t = Tables(spark, data_dir)
    truth = ev.ground_truth(t.interactions_val)
    judged = truth.select("user_id").distinct()
    users = t.users.join(judged, "user_id", "left_semi")
    rankings = {
        "hybrid_ml": tr.recommend_ml(_saved_or_trained(spark, data_dir), users, t.recipes),
        "popularity": recommend_popular(users, t.recipes, t.interactions_train),
        "weighted_content": recommend_weighted_content(users, t.recipes),
        "content_only": recommend_content(users, t.recipes),
        "user_hybrid": user_user_cf(users, t.recipes, t.interactions_train),
    }
    tagged = None
    for name, ranked in rankings.items():
        part = ranked.select(F.lit(name).alias("strategy"), *RANKING_COLUMNS)
        tagged = part if tagged is None else tagged.unionByName(part)
    means = ev.mean_ndcg(tagged, {"interactions_val": truth}, list(rankings))
    place = F.row_number().over(Window.orderBy(F.col("ndcg_at_5").desc(), "strategy")).cast("int")
    board = means.select("strategy", F.round("mean_ndcg", 4).alias("ndcg_at_5")).withColumn("place", place)
    return board.select("place", "strategy", "ndcg_at_5", F.lit(judged.count()).cast("bigint").alias("users")).orderBy("place")


def recommend_ml_or_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving path: the model ranking when a saved model exists, else the
    content ranking."""
    t = Tables(spark, data_dir)
    path = latest_path(spark, data_dir)
    if path is None:
        return recommend_content(t.users, t.recipes)
    return tr.recommend_ml(load_model(path), t.users, t.recipes)
