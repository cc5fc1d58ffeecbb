"""Jobs that keep tables between runs: reruns, and rows that arrive later."""

import os

import pytest

from tastemap.plans.ingest import clean_tables_path, ingest_raw_tables, upsert_latest_ratings
from tastemap.sources.tables import SCHEMAS, SPLITS, Tables


@pytest.fixture
def growing(spark, sf0001, tmp_path):
    """A data folder that starts with half of the training events."""
    t = Tables(spark, sf0001)
    for name in SCHEMAS:
        df = getattr(t, name)
        if name == "interactions_train":
            df = df.where("seq % 2 = 0")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_later_rows_are_merged(spark, sf0001, growing, tmp_path):
    out = str(tmp_path / "latest")
    first = upsert_latest_ratings(spark, growing, out).count()
    rest = Tables(spark, sf0001).interactions_train.where("seq % 2 = 1")
    rest.write.mode("append").parquet(os.path.join(growing, "interactions_train.parquet"))
    second = _rows(upsert_latest_ratings(spark, growing, out))
    assert len(second) > first
    assert second == _rows(upsert_latest_ratings(spark, sf0001, str(tmp_path / "at_once")))
    versions = len(os.listdir(out))
    assert _rows(upsert_latest_ratings(spark, growing, out)) == second and len(os.listdir(out)) == versions


def test_ingest_can_be_repeated(spark, sf0001, tmp_path):
    out, found = str(tmp_path / "clean"), []
    assert clean_tables_path(spark, sf0001, out) is None
    for _ in range(2):
        counts = _rows(ingest_raw_tables(spark, sf0001, out))
        path = clean_tables_path(spark, sf0001, out)
        found.append((counts, {name: spark.read.parquet(f"{path}/{name}").count() for name in SPLITS}))
    assert found[0] == found[1]
