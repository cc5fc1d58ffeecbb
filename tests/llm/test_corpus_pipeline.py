"""The credentials here are made up for the tests."""

import os
import shutil

import pytest

import corpus_pipeline
from tests.conftest import data_root

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_stages_take_effect(spark, tmp_path):
    source = f"{data_root()}/sf0.01"
    shutil.copytree(source, tmp_path / "data", ignore=lambda _, names: [n for n in names if n[:6] not in ("docume", "labels")])
    folder = str(tmp_path / "data")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        kept[name] = result
        if place < 4:
            assert result.schema.names == docs.schema.names
            path = str(tmp_path / str(place))
            result.write.parquet(path)
            docs = spark.read.parquet(path)
            kept[name] = docs
    counts = [df.count() for df in kept.values()]
    assert 1000 > counts[0] > 700 and counts[0] > counts[1] == counts[2] < counts[3]
    assert kept["secret scans"].where("text rlike 'AKIA[A-Z0-9]{14}'").isEmpty()
    assert kept["packing"].select("doc_id").distinct().count() == counts[2]
    assert corpus_pipeline.run(spark, folder).count() == counts[4]


def test_odd_rows(spark, tmp_path):
    rows = [(1, "a b c d e f", "en", "s", 11), (1, "a b c d e f", "en", "s", 11), (None, "a b c d e f", None, None, None), (2, None, "en", "s", None), (3, "", None, "s", 0), (4, "token = abcdefghijklmnop", "de", "s", 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for some in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            some = stage(spark, some, str(tmp_path))
            some.collect()
