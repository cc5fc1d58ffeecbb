import zlib

import pytest

from tastemap.llm.language import identify_languages
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")


def test_held_out_accuracy(documents):
    langs = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    got = identify_languages(documents).collect()
    assert len(got) == len(langs)
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i in langs if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in got) and sum(r.is_far for r in got) < 0.05 * len(got)


def test_odd_texts(spark, documents):
    rows = [(-1, None, "en"), (-2, "", None), (-3, "123 !!", "en"), (-4, "语言 语言 识别", None), (None, "the and of", None), (-5, "Ω" * 300_000, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(documents.select("doc_id", "text", "lang").union(odd)).collect()}
    assert [got[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3 and got[-1].score == 0
    assert got[-4].is_far and got[-4].lang_pred != "und" and got[None].lang_pred != "und"


def test_empty_table(spark):
    assert identify_languages(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
