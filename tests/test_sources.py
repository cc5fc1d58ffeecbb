"""Reading header CSV exports with declared schemas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tastemap.functions.lists import equipment_set
from tastemap.settings import folder_key
from tastemap.sources.csv_tables import load_csv_folder, read_csv_table
from tastemap.sources.tables import SPLITS

# Made-up rows in the layout of the CSV exports, with quoted list cells.
RECIPES_CSV = """recipe_id,name,taste_bitterness,taste_sweetness,taste_acidity,taste_body,strength,required_equipment,required_products,tags
r1,"Mocha, dark",0.8,0.2,0.4,0.9,5,"['machine', 'grinder']",[],"['hot']"
r2,Plain,0.3,,0.3,0.6,,"[""kettle""]",,[]
"""

TRAIN_CSV = """seq,user_id,recipe_id,rating,timestamp
1,u1,r1,5.0,2025-01-01 08:00:00
2,u1,r2,,2024-09-22 20:00:00
3,u2,r1,NaN,
"""


def test_recipes_csv(spark, tmp_path):
    path = tmp_path / "recipes.csv"
    path.write_text(RECIPES_CSV, encoding="utf-8")
    rows = {
        r["recipe_id"]: r
        for r in read_csv_table(spark, str(path), "recipes")
        .withColumn("equipment", equipment_set(F.col("required_equipment")))
        .collect()
    }
    assert rows["r1"]["name"] == "Mocha, dark"
    assert rows["r1"]["equipment"] == ["grinder", "machine"]
    assert rows["r2"]["equipment"] == ["kettle"]
    assert rows["r2"]["taste_sweetness"] is None and rows["r2"]["strength"] is None
    assert rows["r2"]["required_products"] is None


def test_interactions_csv(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text(TRAIN_CSV, encoding="utf-8")
    rows = {r["seq"]: r for r in read_csv_table(spark, str(path), "interactions_train").collect()}
    assert rows[1]["timestamp"] == dt.datetime(2025, 1, 1, 8, 0)
    assert rows[2]["rating"] is None
    assert rows[3]["rating"] != rows[3]["rating"]
    assert rows[3]["timestamp"] is None


EVENT = "user_id,recipe_id,rating,timestamp\n"


def test_files_in_order_each_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "train.csv"
    folder.mkdir()
    time = "2025-01-01 08:00:00.000001"
    (folder / "a.csv").write_text(f"{EVENT}u1,r1,5.0,{time}\n\nu2,r1,,\n")
    # The larger file would be read first by its size.
    later = "".join(f"4.0,u{i},x,r{i}\r\n" for i in range(3, 500))
    (folder / "b.csv").write_text(f"\ufeffrating,user_id,more,recipe_id,timestamp\r\n{later}", newline="")
    rows = read_csv_table(spark, str(folder), "interactions_train").orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 500))
    assert tuple(rows[0]) == (1, "u1", "r1", 5.0, dt.datetime(2025, 1, 1, 8, 0, 0, 1))
    assert [tuple(r) for r in rows[2:]] == [(i, f"u{i}", f"r{i}", 4.0, None) for i in range(3, 500)]


@pytest.mark.parametrize("block", [37, 150, 1 << 20])
def test_cells_with_line_breaks_across_blocks(spark, tmp_path, block):
    """Every block size finds the same records, also where a block starts
    inside a quoted cell.  The cells are made up for the test."""
    cells = ["a", ' "b" ', "c,\nd", "\n\n", "", "é\r\n\n\nü" * 40, '"', "\"\n\"", " x"]
    rows = [(f"u{i}", cells[i % len(cells)], i / 2) for i in range(120)]
    quote = lambda text: '"' + text.replace('"', '""') + '"'
    (tmp_path / "val.csv").write_text(
        "recipe_id,user_id,timestamp,rating\n" + "".join(f"{quote(r)},{u},,{v}\n" for u, r, v in rows), newline=""
    )
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_csv_table(spark, str(tmp_path / "val.csv"), "interactions_val").orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in got] == [(i, u, r or None, v, None) for i, (u, r, v) in enumerate(rows, 1)]


def test_missing_columns_and_open_quotes(spark, tmp_path):
    for name in ("users", "recipes", *SPLITS):
        (tmp_path / f"{name}.csv").write_text(EVENT.replace("rating,", ""))
    with pytest.raises(ValueError, match="recipes: .*recipes.csv has no column recipe_id, name|recipes: .*name"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="has no column rating"):
        read_csv_table(spark, str(tmp_path / "interactions_val.csv"), "interactions_val")
    (tmp_path / "open.csv").write_text(EVENT + 'u1,"r1,,\n')
    with pytest.raises(ValueError, match="still open"):
        read_csv_table(spark, str(tmp_path / "open.csv"), "interactions_val")
    (tmp_path / "none.csv").write_text(EVENT)
    assert read_csv_table(spark, str(tmp_path / "none.csv"), "interactions_val").collect() == []


def test_state_keys_do_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    keys = set()
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        monkeypatch.chdir(tmp_path / folder)
        keys.add((folder_key("hdfs://store/data"), folder_key("/data/x"), folder_key("/data/x/")))
    assert len(keys) == 1
