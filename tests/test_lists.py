"""List-text parsing and equipment sets, including malformed text."""

import pytest
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set, is_list_text, items_or_bare_word, list_items

CASES = [
    # text, list items, valid list, equipment set
    ("['machine', 'grinder']", ["machine", "grinder"], True, ["grinder", "machine"]),
    ('["machine", "grinder"]', ["machine", "grinder"], True, ["grinder", "machine"]),
    ("[]", [], True, []),
    ("[ 'a' ,'b' ]", ["a", "b"], True, ["a", "b"]),
    ("['b', 'a', 'b']", ["b", "a", "b"], True, ["a", "b"]),
    ("[' Machine', 'kettle']", [" Machine", "kettle"], True, [" Machine", "kettle"]),
    ("['it\"s', \"o'k\"]", ['it"s', "o'k"], True, ['it"s', "o'k"]),
    ("dripper", None, False, ["dripper"]),
    ("['aeropress'],", None, False, None),
    ("[],", None, False, None),
    ("['machine'", None, False, None),
    ("['a' 'b']", None, False, None),
    ("[a, b]", None, False, None),
    ("drip per", None, False, None),
    ("", None, False, None),
]


def test_long_lists(spark):
    text = "[" + ", ".join(f"'item {i}'" for i in range(50_000)) + "]"
    df = spark.createDataFrame([(text,), (text[:-1],)], "t string")
    got = [r["n"] for r in df.select(F.size(list_items(F.col("t"))).alias("n")).collect()]
    assert got[0] == 50_000 and got[1] in (None, -1)


@pytest.mark.parametrize("text,items,valid,equipment", CASES)
def test_parsing(spark, text, items, valid, equipment):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(
            list_items(F.col("t")).alias("items"),
            is_list_text(F.col("t")).alias("valid"),
            equipment_set(F.col("t")).alias("equipment"),
        )
        .first()
    )
    assert row["items"] == items
    assert row["valid"] == valid
    assert row["equipment"] == equipment


def test_null_text(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        list_items(F.col("t")).alias("items"), items_or_bare_word(F.col("t")).alias("loose"), equipment_set(F.col("t")).alias("eq")
    ).first()
    assert row["items"] is None and row["loose"] is None and row["eq"] is None
