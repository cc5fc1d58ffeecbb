"""Property checks: list text round trips, NDCG bounds, ranking laws."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set, list_items
from tastemap.operators import evaluation as ev
from tastemap.operators import ranking
from tastemap.sources.tables import Tables

ITEM = st.text(alphabet=st.characters(blacklist_characters="'\"\\", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=40, deadline=None)
@given(items=st.lists(ITEM, max_size=6), double=st.booleans(), space=st.sampled_from(["", " ", "  "]))
def test_list_text_round_trip(spark, items, double, space):
    quote = '"' if double else "'"
    text = "[" + ("," + space).join(f"{quote}{i}{quote}" for i in items) + "]"
    row = spark.createDataFrame([(text,)], "t string").select(
        list_items(F.col("t")).alias("items"), equipment_set(F.col("t")).alias("eq")
    ).first()
    assert row["items"] == items
    assert row["eq"] == sorted(set(items))


def test_ndcg_bounds_and_ideal(spark, sf0001):
    t = Tables(spark, sf0001)
    truth = ev.ground_truth(t.interactions_val)
    ranked = ranking.recommend_content(t.users, t.recipes)
    scores = ev.ndcg_per_user(ranked, truth)
    assert scores.where((F.col("ndcg") < 0) | (F.col("ndcg") > 1 + 1e-12)).count() == 0
    ideal = ev.ideal_ranking(truth).select("user_id", "rank", "recipe_id", F.col("rating").alias("score"))
    perfect = ev.ndcg_per_user(ideal, truth)
    assert perfect.where(F.abs(F.col("ndcg") - 1.0) > 1e-12).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rankings_ignore_partitioning(spark, sf0001, parts):
    t = Tables(spark, sf0001)
    base = {tuple(r) for r in ranking.recommend_content(t.users, t.recipes).collect()}
    moved = {tuple(r) for r in ranking.recommend_content(t.users.repartition(parts), t.recipes.repartition(parts)).collect()}
    assert base == moved


def test_ranks_are_dense_and_scores_fall(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = ranking.recommend_all_strategies(t.users, t.recipes, t.interactions_train).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r["strategy"], r["user_id"]), []).append((r["rank"], r["score"]))
    for ranks in by_key.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert len(ranks) <= 5
        assert all(round(a, 9) >= round(b, 9) for (_, a), (_, b) in zip(ranks, ranks[1:]))
