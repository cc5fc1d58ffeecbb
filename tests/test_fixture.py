"""Hand-sized cases with values worked out by hand from the formulas.

Three made-up users and six made-up recipes; the as-of instant is
2025-01-01 09:00 (a morning slot).
"""

import datetime as dt

import pytest

from tastemap.operators import candidates as cand
from tastemap.operators import evaluation as ev
from tastemap.operators import history as hist
from tastemap.operators import ranking
from tastemap.operators import training as tr
from tastemap.sources.tables import INTERACTIONS, RECIPES, USERS, Tables

RECIPE_ROWS = [
    ("r1", "Exact", 0.8, 0.2, 0.4, 0.9, 5, "['machine', 'grinder']", "[]", "[]"),
    ("r2", "Subset", 0.3, 0.7, 0.3, 0.6, 2, "['machine']", "[]", "[]"),
    ("r3", "Dripper", 0.4, 0.4, 0.8, 0.3, 3, "['dripper']", "[]", "[]"),
    ("r4", "Free", 0.5, 0.5, 0.5, 0.5, 3, "[]", "[]", "[]"),
    ("r5", "Tie", 0.5, 0.5, 0.5, 0.5, 1, "[]", "[]", "[]"),
    ("r6", "Blank", 0.1, 0.9, 0.1, 0.2, 1, None, "[]", "[]"),
]
USER_ROWS = [
    ("u1", 0.8, 0.2, 0.4, 0.9, 5, "['machine', 'grinder']", "[]", "[]"),
    ("u2", 0.3, 0.6, 0.7, 0.1, 3, "['dripper']", "[]", "[]"),
    ("u3", None, 0.9, 0.9, 0.9, 1, "[]", "[]", "[]"),
]


def ts(text):
    return dt.datetime.fromisoformat(text)


TRAIN_ROWS = [
    (1, "u1", "r1", 5.0, ts("2025-01-01 08:00")),
    (2, "u1", "r2", 2.0, ts("2024-09-22 20:00")),
    (3, "u2", "r3", 3.2, ts("2023-01-01 13:00")),
    (4, "u2", "r4", 3.1, ts("2024-12-31 23:00")),
    (5, "u3", "r4", None, ts("2024-12-01 10:00")),
    (6, "u2", "r4", 4.0, ts("2025-01-01 10:00")),
]
VAL_ROWS = [
    (1, "u1", "r1", 2.0, None),
    (2, "u1", "r1", 5.0, None),
    (3, "u1", "r2", 4.0, None),
    (4, "u1", "r3", 3.0, None),
    (5, "u2", "r4", 4.0, None),
    (6, "u2", "r5", None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "recipes": spark.createDataFrame(RECIPE_ROWS, RECIPES),
        "users": spark.createDataFrame(USER_ROWS, USERS),
        "train": spark.createDataFrame(TRAIN_ROWS, INTERACTIONS),
        "val": spark.createDataFrame(VAL_ROWS, INTERACTIONS),
    }


def ranked(df):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["recipe_id"], round(r["score"], 6)))
    return out


def test_eligibility(tables):
    pairs = {(r["user_id"], r["recipe_id"]) for r in cand.eligible_items(tables["users"], tables["recipes"]).collect()}
    assert pairs == {
        ("u1", "r1"), ("u1", "r2"), ("u1", "r4"), ("u1", "r5"),
        ("u2", "r3"), ("u2", "r4"), ("u2", "r5"),
        ("u3", "r4"), ("u3", "r5"),
    }


def test_content_ranking(tables):
    got = ranked(ranking.recommend_content(tables["users"], tables["recipes"]))
    assert got == {
        "u1": [("r1", 1.0), ("r4", 0.628295), ("r5", 0.628295), ("r2", 0.563508)],
        "u2": [("r3", 0.759747), ("r4", 0.666667), ("r5", 0.666667)],
        "u3": [("r4", 0.59073), ("r5", 0.59073)],
    }


def test_weighted_ranking(tables):
    got = ranked(ranking.recommend_weighted_content(tables["users"], tables["recipes"]))
    assert got == {
        "u1": [("r1", 1.0), ("r4", 0.618333), ("r5", 0.618333), ("r2", 0.534743)],
        "u2": [("r3", 0.747586), ("r4", 0.675391), ("r5", 0.675391)],
        "u3": [("r4", 0.579161), ("r5", 0.579161)],
    }


def test_unit_weights_equal_content(tables):
    unit = {a: 1.0 for a in ("bitterness", "sweetness", "acidity", "body")}
    a = ranked(ranking.recommend_weighted_content(tables["users"], tables["recipes"], unit))
    b = ranked(ranking.recommend_content(tables["users"], tables["recipes"]))
    assert a == b


def test_popularity_ranking(tables):
    got = ranked(ranking.recommend_popular(tables["users"], tables["recipes"], tables["train"]))
    assert got == {
        "u1": [("r4", 2.005013), ("r1", 1.0), ("r2", 0.606531), ("r5", 0.0)],
        "u2": [("r4", 2.005013), ("r3", 0.1), ("r5", 0.0)],
        "u3": [("r4", 2.005013), ("r5", 0.0)],
    }


def test_history_ranking(tables):
    got = ranked(ranking.recommend_from_history(tables["users"], tables["recipes"], tables["train"]))
    assert got == {
        "u1": [("r1", 0.763101), ("r4", 0.669212), ("r2", 0.565691), ("r5", 0.531277)],
        "u2": [("r4", 0.996042), ("r3", 0.722896), ("r5", 0.66666)],
    }


def test_taste_profiles(tables):
    rows = {r["user_id"]: r for r in hist.taste_profiles(tables["train"], tables["recipes"]).collect()}
    axes = ("bitterness", "sweetness", "acidity", "body", "strength")
    assert [round(rows["u1"][a], 6) for a in axes] == [0.656036, 0.343964, 0.371207, 0.813621, 0.784053]
    assert [round(rows["u2"][a], 6) for a in axes] == [0.498974, 0.498974, 0.503078, 0.497948, 0.5]
    assert "u3" not in rows


def test_time_features(tables):
    rows = {r["seq"]: r for r in hist.interaction_history(tables["train"], tables["recipes"]).collect()}
    assert {s: rows[s]["age_days"] for s in rows} == {1: 0, 2: 100, 3: 730, 4: 0, 6: -1}
    assert round(rows[2]["popularity_weight"], 6) == 0.606531
    assert rows[3]["popularity_weight"] == 0.1
    assert round(rows[6]["popularity_weight"], 6) == 1.005013
    assert {s: rows[s]["context_weight"] for s in rows} == {1: 1.5, 2: 1.0, 3: 1.0, 4: 1.0, 6: 1.5}


def test_cold_flags(tables):
    flags = {r["user_id"]: r["is_cold"] for r in ranking.cold_users(tables["users"], tables["train"]).collect()}
    assert flags == {"u1": False, "u2": False, "u3": True}


@pytest.mark.parametrize(
    "strategy,u1,u2",
    [("content", 0.745004, 0.630930), ("popular", 0.571233, 1.0), ("history", 0.775733, 1.0)],
)
def test_ndcg(tables, strategy, u1, u2):
    make = {
        "content": lambda: ranking.recommend_content(tables["users"], tables["recipes"]),
        "popular": lambda: ranking.recommend_popular(tables["users"], tables["recipes"], tables["train"]),
        "history": lambda: ranking.recommend_from_history(tables["users"], tables["recipes"], tables["train"]),
    }[strategy]
    scores = {r["user_id"]: round(r["ndcg"], 6) for r in ev.ndcg_per_user(make(), ev.ground_truth(tables["val"])).collect()}
    assert scores == {"u1": u1, "u2": u2}


def test_truth_and_relevance(tables):
    truth = {(r["user_id"], r["recipe_id"]): r["rating"] for r in ev.ground_truth(tables["val"]).collect()}
    assert truth[("u1", "r1")] == 5.0
    assert ("u2", "r5") not in truth
    content = ranking.recommend_content(tables["users"], tables["recipes"])
    rel = {(r["user_id"], r["recipe_id"]): r["relevance"] for r in ev.relevance_lookup(content, tables["val"]).collect()}
    assert rel[("u1", "r1")] == 0.4
    assert rel[("u2", "r5")] == 0.0
    assert not any(u == "u3" for u, _ in rel)


def test_class_balance(tables):
    feats = tr.build_training_features(tables["train"], tables["recipes"], tables["users"])
    row = tr.class_balance(feats).first()
    assert (row["positives"], row["negatives"]) == (3, 2)
    assert abs(row["scale_pos_weight"] - 2 / 3) < 1e-12


def test_explanations(tables):
    pairs = tables["users"].sparkSession.createDataFrame(
        [("u1", 1, "r1"), ("u2", 1, "r4"), ("u1", 2, "r2"), ("u3", 1, "r4")], "user_id string, rank int, recipe_id string"
    )
    got = {(r["user_id"], r["recipe_id"]): r["reason"] for r in ranking.explain_recommendations(pairs, tables["users"], tables["recipes"]).collect()}
    assert got == {
        ("u1", "r1"): "body",
        ("u2", "r4"): "sweetness",
        ("u1", "r2"): "acidity",
        ("u3", "r4"): "profile:bitterness",
    }


def test_roc_auc(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.6, 1), (0.4, 1), (0.6, 0), (0.2, 0)], "score double, label int"
    )
    assert ev.roc_auc(scored).first()["auc"] == 0.75
    assert abs(ev.approx_roc_auc(scored).first()["auc"] - 0.75) < 1e-9


def test_roc_auc_one_class(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.6, 1)], "score double, label int")
    row = ev.roc_auc(scored).first()
    assert row["auc"] is None and row["positives"] == 2 and row["negatives"] == 0


def test_negative_n_is_rejected(tables):
    with pytest.raises(ValueError):
        ranking.recommend_content(tables["users"], tables["recipes"], n=-1)


def test_nested_export_keeps_users_without_results(tables):
    spark = tables["users"].sparkSession
    users = tables["users"].unionByName(
        spark.createDataFrame([("u9", 0.5, 0.5, 0.5, 0.5, 3, None, None, None)], USERS)
    )
    flags = ranking.cold_users(users, tables["train"])
    ranked = ranking.recommend_content(users, tables["recipes"])
    records = {
        r["user_id"]: r
        for r in ranking.nest_recommendations(ranking.enrich_recommendations(ranked, users, tables["recipes"], flags), flags).collect()
    }
    assert set(records) == {"u1", "u2", "u3", "u9"}
    assert records["u9"]["recommendations"] == []
    assert records["u3"]["is_cold_start"] is True
    first = records["u1"]["recommendations"][0]
    assert (first["recipe_id"], first["score"], first["name"]) == ("r1", 1.0, "Exact")
    assert first["details"]["flavor"]["strength"] == 5.0
    assert first["details"]["equipment"] == ["grinder", "machine"]
    assert [r["recipe_id"] for r in records["u1"]["recommendations"]] == ["r1", "r4", "r5", "r2"]


def test_known_users(tables):
    from tastemap.operators.prepare import known_users

    spark = tables["users"].sparkSession
    asked = spark.createDataFrame([("u1",), ("u1",), (" u2",), ("U3",), ("u3",)], "user_id string")
    known, unknown = known_users(asked, tables["users"])
    assert sorted(r[0] for r in known.collect()) == ["u1", "u3"]
    assert sorted(r[0] for r in unknown.collect()) == [" u2", "U3"]


def test_latest_ratings_merge_laws(tables):
    from functools import reduce

    from tastemap.plans.ingest import merge_batch

    train, val = tables["train"], tables["val"]
    whole = merge_batch(merge_batch(None, train, 0, "train"), val, 1, "val")
    again = merge_batch(whole, val, 1, "val")
    cols = ["user_id", "recipe_id", "rating", "seq", "source"]
    assert sorted(whole.select(cols).collect()) == sorted(again.select(cols).collect())
    pieces = [val.where(f"seq <= {k}").where(f"seq > {k - 2}") for k in (2, 4, 6)]
    batched = reduce(lambda acc, part: merge_batch(acc, part, 1, "val"), pieces, merge_batch(None, train, 0, "train"))
    assert sorted(whole.select(cols).collect()) == sorted(batched.select(cols).collect())
    kept = {(r["user_id"], r["recipe_id"]): (r["rating"], r["source"]) for r in whole.collect()}
    assert kept[("u1", "r1")] == (5.0, "val")
    assert kept[("u2", "r4")] == (4.0, "val")
    assert kept[("u2", "r3")] == (3.2, "train")


def test_item_features_resolve_absent_columns(spark):
    from tastemap.operators.prepare import resolve_item_features

    bare = spark.createDataFrame([("r1", 0.2, 0.3, 4)], "recipe_id string, bitterness double, body double, strength int")
    row = resolve_item_features(bare).first()
    assert (row["taste_bitterness"], row["taste_sweetness"], row["taste_body"]) == (0.2, 0.0, 0.3)
    assert row["strength_norm"] == 0.4
    none = resolve_item_features(spark.createDataFrame([("r2",)], "recipe_id string")).first()
    assert none["strength_norm"] == 0.5


def test_shuffled_fan_out_matches_broadcast(tables, monkeypatch):
    """Past the broadcast bound, users join their sets through the salted
    shuffle; the rankings do not change."""
    from tastemap.operators import candidates as candidates_module

    want = ranked(ranking.recommend_content(tables["users"], tables["recipes"]))
    monkeypatch.setattr(candidates_module, "MAX_SET_SIDE_ROWS", 0)
    got = ranked(ranking.recommend_content(tables["users"], tables["recipes"]))
    assert got == want


@pytest.mark.parametrize("limit", [1, 5])
def test_large_catalogue_paths_match(tables, sf0001, limit):
    """Past the catalogue broadcast bound, containment runs as a broadcast of
    the sets or as an item-by-item equi-join; the pairs do not change."""
    spark = tables["users"].sparkSession
    for users, recipes in ((tables["users"], tables["recipes"]), (Tables(spark, sf0001).users, Tables(spark, sf0001).recipes)):
        want = {tuple(r) for r in cand.set_eligibility(users, recipes).collect()}
        got = {tuple(r) for r in cand.set_eligibility(users, recipes, max_broadcast_rows=limit).collect()}
        assert got == want
