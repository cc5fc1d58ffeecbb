"""Approximate aggregates stay within their stated error of the exact values."""

import math

import duckdb
import pytest

from tastemap.plans import checks, evaluate, reference_sql
from tests.compare import duckdb_result


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rating_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["recipe_id"]: r for r in checks.approx_rating_quantiles(spark, data_dir).collect()}
    path = f"{data_dir}/interactions_train.parquet"
    rows = duckdb.sql(
        f"SELECT recipe_id, list(rating ORDER BY rating) FROM (SELECT DISTINCT seq, recipe_id, rating FROM '{path}' "
        "WHERE rating IS NOT NULL AND NOT isnan(rating)) GROUP BY recipe_id"
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for recipe_id, ratings in rows:
        n = len(ratings)
        row = got[recipe_id]
        assert row["n"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        slack = max(1, math.ceil(0.01 * n))
        for p, value in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ratings) if v == value]
            assert ranks, (recipe_id, value)
            assert min(abs(r - exact_rank) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_distinct_raters_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["recipe_id"]: r for r in checks.approx_distinct_raters(spark, data_dir).collect()}
    path = f"{data_dir}/interactions_train.parquet"
    exact = duckdb.sql(
        f"SELECT recipe_id, count(DISTINCT user_id), count(DISTINCT seq) FROM '{path}' "
        "WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY recipe_id"
    ).fetchall()
    errors = []
    for recipe_id, raters, events in exact:
        row = got[recipe_id]
        assert row["rated_rows"] == events
        assert abs(row["raters"] - raters) <= 0.05 * raters + 1
        errors.append(abs(row["raters"] - raters) / raters)
    assert sum(errors) / len(errors) <= 0.02


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_histogram_auc_close_to_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = evaluate.approx_content_score_auc(spark, data_dir).first()
    exact = duckdb_result(reference_sql("content_score_auc"), data_dir)[0]
    assert approx["positives"] == exact["positives"] and approx["negatives"] == exact["negatives"]
    assert abs(approx["auc"] - exact["auc"]) <= 0.005
