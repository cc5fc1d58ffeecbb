"""Like-model checks on the sf0.001 tables: split sizes, quality, save and load."""

import os

import pytest
from pyspark.sql import functions as F

from tastemap.operators import evaluation as ev
from tastemap.operators import training as tr
from tastemap.sources.models import PRESET, TUNED, latest_path, load_model, model_home, save_model
from tastemap.sources.tables import Tables


@pytest.fixture(scope="module")
def features(spark, sf0001):
    t = Tables(spark, sf0001)
    return tr.build_training_features(t.interactions_train, t.recipes, t.users).cache()


@pytest.fixture(scope="module")
def fitted(features):
    frame = tr.training_frame(features)
    model = tr.fit_like_model(frame, tr.TreeSettings(max_rounds=30))
    return model, frame


def test_split_is_exact_and_stable(features):
    split = tr.stratified_split(features)
    per_label = {r["like"]: (r["n"], r["held"]) for r in split.groupBy("like").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("holdout"), 1)).alias("held")).collect()}
    for n, held in per_label.values():
        assert abs(held - round(0.2 * n)) <= 1
    again = tr.stratified_split(features.repartition(3).orderBy(F.rand(7)))
    a = {r["seq"] for r in split.where("holdout").collect()}
    b = {r["seq"] for r in again.where("holdout").collect()}
    assert a == b
    assert split.select("seq").distinct().count() == features.count()


def test_holdout_auc_is_useful(fitted):
    model, frame = fitted
    auc = tr.holdout_auc(model, frame).first()["auc"]
    assert auc >= 0.70


def test_probabilities_and_labels_agree(fitted):
    model, frame = fitted
    preds = tr.predict_like(model, frame.where("holdout"))
    bad = preds.where(
        (F.col("probability") < 0) | (F.col("probability") > 1) | ((F.col("probability") > 0.5).cast("int") != F.col("predicted"))
    ).count()
    assert bad == 0


def test_save_and_load_give_same_scores(spark, fitted, tmp_path):
    model, frame = fitted
    path = str(tmp_path / "like_model")
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path)
    held = frame.where("holdout")
    a = tr.predict_like(model, held).select("seq", F.col("probability").alias("a"))
    b = tr.predict_like(loaded, held).select("seq", F.col("probability").alias("b"))
    assert a.join(b, "seq").where(F.col("a") != F.col("b")).count() == 0


def test_missing_model_and_unreadable_log(spark, tmp_path):
    data_dir = str(tmp_path)
    assert latest_path(spark, data_dir) is None
    with pytest.raises(Exception, match="nothing"):
        load_model(str(tmp_path / "nothing"))
    log = os.path.join(model_home(spark, data_dir), "_results")
    os.makedirs(log)
    with open(os.path.join(log, "part-0.parquet"), "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        latest_path(spark, data_dir)


def test_importances_cover_all_features(fitted):
    model, _ = fitted
    ranked = tr.feature_importance(model)
    assert len(ranked) == 15
    assert abs(sum(v for _, v in ranked) - 1.0) < 1e-9
    assert all(v >= 0 for _, v in ranked)


def test_report_and_matrix_agree(fitted):
    model, frame = fitted
    preds = tr.predict_like(model, frame.where("holdout")).withColumn("like", F.col("like").cast("int"))
    cells = {(r["actual"], r["predicted"]): r["count"] for r in ev.confusion_matrix(preds).collect()}
    assert len(cells) == 4
    report = {r["label"]: r for r in ev.classification_report(preds).collect()}
    total = sum(cells.values())
    assert report["accuracy"]["precision"] == pytest.approx((cells[(0, 0)] + cells[(1, 1)]) / total)
    assert report["1"]["support"] == cells[(1, 0)] + cells[(1, 1)]
    assert report["1"]["recall"] == pytest.approx(cells[(1, 1)] / (cells[(1, 0)] + cells[(1, 1)]))


def test_ml_ranking_is_eligible(spark, sf0001, fitted):
    from tastemap.operators.candidates import eligible_items

    model, _ = fitted
    t = Tables(spark, sf0001)
    ranked = tr.recommend_ml(model, t.users, t.recipes)
    outside = ranked.join(eligible_items(t.users, t.recipes), ["user_id", "recipe_id"], "left_anti").count()
    assert outside == 0
    assert ranked.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_tuning_marks_one_best_trial(spark, sf0001):
    from tastemap.plans.model import input_state, predict_like, refit_best_model, tune_like_model

    before = {r["seq"]: r["probability"] for r in predict_like(spark, sf0001).collect()}
    preset = latest_path(spark, sf0001, input_state=input_state(spark, sf0001))
    balance = spark.read.parquet(f"{preset}_class_balance").first()
    assert balance["scale_pos_weight"] == balance["negatives"] / balance["positives"]
    rows = tune_like_model(spark, sf0001).collect()
    assert len(rows) == Tables(spark, sf0001).model_trials.count()
    assert sum(r["is_best"] for r in rows) == 1
    best = next(r for r in rows if r["is_best"])
    assert all(0.5 <= r["auc"] <= 1.0 for r in rows)
    assert best["auc"] == max(r["auc"] for r in rows)
    refitted = refit_best_model(spark, sf0001).first()
    assert refitted["trial_id"] == best["trial_id"] and abs(refitted["auc"] - best["auc"]) < 0.02
    assert latest_path(spark, sf0001, TUNED) != preset
    after = {r["seq"]: r["probability"] for r in predict_like(spark, sf0001).collect()}
    assert after == before
    assert latest_path(spark, sf0001, input_state="other tables") is None


def test_leaderboard_uses_the_fitted_model(spark, sf0001):
    from tastemap.plans.evaluate import compare_strategies
    from tastemap.plans.model import model_leaderboard, recommend_ml

    board = {r["strategy"]: r for r in model_leaderboard(spark, sf0001).collect()}
    without = {r["strategy"]: r["ndcg_at_5"] for r in compare_strategies(spark, sf0001).collect()}
    for name in ("popularity", "weighted_content", "content_only"):
        assert board[name]["ndcg_at_5"] == without[name]
    truth = ev.ground_truth(Tables(spark, sf0001).interactions_val)
    scores = ev.ndcg_per_user(recommend_ml(spark, sf0001), truth)
    judged = truth.select("user_id").distinct().count()
    total = scores.agg(F.sum("ndcg")).first()[0]
    assert board["hybrid_ml"]["ndcg_at_5"] == pytest.approx(total / judged, abs=1e-4)
    assert {r["users"] for r in board.values()} == {judged} and sorted(r["place"] for r in board.values()) == [1, 2, 3, 4, 5]


def test_changed_values_need_a_new_model(spark, sf0001, tmp_path):
    from tastemap.plans.model import input_state

    t = Tables(spark, sf0001)
    for name in ("recipes", "users", "interactions_train"):
        getattr(t, name).write.parquet(str(tmp_path / "same" / f"{name}.parquet"))
        changed = getattr(t, name)
        if name == "recipes":
            changed = changed.withColumn("taste_body", F.lit(1.0) - F.col("taste_body"))
        changed.write.parquet(str(tmp_path / "changed" / f"{name}.parquet"))
    state = input_state(spark, sf0001)
    assert input_state(spark, str(tmp_path / "same")) == state
    assert input_state(spark, str(tmp_path / "changed")) != state


def test_training_tasks_read_a_bounded_number_of_rows(features, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_IN_TASK", 100)
    sizes = tr.training_frame(features).groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] <= 110


def test_diagnosis_scores_the_holdout_once(spark, sf0001, fitted, tmp_path):
    from tastemap.plans.model import diagnose_like_model, save_like_model

    t, folder = Tables(spark, sf0001), str(tmp_path)
    for name in ("recipes", "users", "interactions_train"):
        getattr(t, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    model, frame = fitted
    save_like_model(spark, folder, model, frame, PRESET, "")
    diagnosed = diagnose_like_model(spark, folder)
    # The metrics start from the scored rows, not from the tables.
    assert diagnosed.inputFiles() == []
    values = {(r["metric"], r["label"]): r["value"] for r in diagnosed.collect()}
    assert sum(v for (metric, _), v in values.items() if metric == "cm") == frame.where("holdout").count()
    assert values["auc", "all"] == pytest.approx(tr.holdout_auc(model, frame).first()["auc"])
