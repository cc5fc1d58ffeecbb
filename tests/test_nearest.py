"""Shortlists give the same ranking as scoring every pair, with less work."""

import random

import pytest
from pyspark.sql import functions as F

from tastemap.operators.candidates import eligibility
from tastemap.operators.ranking import top_n
from tastemap.settings import TASTE_AXES

AXES = {a: (f"taste_{a}", f"taste_pref_{a}") for a in TASTE_AXES}


@pytest.fixture(scope="module")
def made(spark):
    """Users and recipes made up for the test, with ties and odd tastes."""
    rng = random.Random(3)
    odd = [None, float("nan"), float("inf"), -0.4, 1.7]
    taste = lambda: rng.choice(odd) if rng.random() < 0.02 else round(rng.random(), rng.choice((1, 6)))
    sets = ['["scale"]', '["scale", "kettle"]', "[]", None]
    recipes = [(k, *(taste() for _ in AXES), 3, rng.choice(sets[:3])) for k in range(300)]
    users = [(k, *(taste() for _ in AXES), 3, rng.choice(sets)) for k in range(2000)]
    recipe_columns = ", ".join(f"taste_{a} double" for a in TASTE_AXES)
    user_columns = ", ".join(f"taste_pref_{a} double" for a in TASTE_AXES)
    return (
        spark.createDataFrame(users, f"user_id long, {user_columns}, preferred_strength int, owned_equipment string"),
        spark.createDataFrame(recipes, f"recipe_id long, {recipe_columns}, strength int, required_equipment string"),
    )


def test_eligibility_grows_with_requirements_not_recipes(made):
    users, recipes = made
    elig = eligibility(users, recipes)
    assert elig.by_need.count() == 6 < elig.by_set.count()
