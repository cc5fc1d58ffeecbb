"""Plan shape: rankings cut with WindowGroupLimit, no Python UDFs in the
native jobs, and filters and column pruning reaching the Parquet scan."""

import contextlib
import io

import pytest

from tastemap.plans import cleaning, evaluate, recommend


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [recommend.recommend_content, recommend.recommend_popular, recommend.recommend_from_history, evaluate.ideal_ranking],
)
def test_top_n_uses_window_group_limit(spark, sf0001, job):
    assert "WindowGroupLimit" in plan_text(job(spark, sf0001))


@pytest.mark.parametrize(
    "job",
    [
        recommend.recommend_all_strategies,
        evaluate.mean_ndcg,
        evaluate.tune_profile_weights,
        cleaning.candidate_features,
        cleaning.taste_profiles,
    ],
)
def test_no_python_in_native_jobs(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = cleaning.rated_history(spark, sf0001)
    assert "PushedFilters: [IsNotNull(rating)" in plan_text(df)
    pop = cleaning.decayed_popularity(spark, sf0001)
    scan = plan_text(pop)
    assert "ReadSchema: struct<seq:bigint,recipe_id:string,rating:double,timestamp:timestamp_ntz>" in scan
