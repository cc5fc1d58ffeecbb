import os
import random

import pytest

from tastemap.llm.mixing import fit_rates, mix_documents, mixing_rates
from tastemap.llm.tokens import tokenizer_file, word_ids
from tests.conftest import data_root

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_rates_reach_the_targets(spark):
    r = random.Random(2)
    rows = []
    for k in range(2000):
        p = r.choice([0.95, 0.9, 0.5, 0.1])
        rows.append((k, r.randint(1, 400), [p, (1 - p) / 2, (1 - p) / 2] if k % 3 else [0.02, 0.08, 0.9]))
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, membership array<double>")
    for targets, least in (({"a": 1, "b": 1, "c": 2}, 0.0), (None, 0.0), (None, 1.0)):
        rated, report = fit_rates(members, ["a", "b", "c"], targets, least)
        mixed = [0.0] * 3
        for row in rated.collect():
            assert least <= row.rate <= 8
            mixed = [m + row.rate * row.n_tokens * p for m, p in zip(mixed, row.membership)]
        for m, line in zip(mixed, report.collect()):
            assert abs(m - line.mixed_tokens) < 1e-6 * m
            # Overlapping domains cannot all be met when no rate may fall.
            assert abs(m - line.target_tokens) < (0.2 if least else 0.03) * line.target_tokens


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")


@needs_vocabulary
def test_languages_are_told_apart_and_mixed(documents):
    labelled = documents.where("doc_id % 4 = 0").selectExpr("text", "lang as domain")
    rates, report = mixing_rates(documents, labelled)
    told = rates.join(documents.where("doc_id % 4 != 0").select("doc_id", "lang"), "doc_id")
    assert told.where("domain = lang").count() > 0.93 * told.count()
    assert all(abs(r.mixed_tokens - r.target_tokens) < 0.03 * r.target_tokens for r in report.collect())
    mixed = mix_documents(documents, labelled)
    assert mixed.columns == documents.columns and mixed.select("doc_id").distinct().count() == documents.count()
    before, after = (d.selectExpr("avg(cast(lang = 'en' as int))").first()[0] for d in (documents, mixed))
    assert after < before - 0.05


@needs_vocabulary
def test_rates_count_tokens_of_the_vocabulary(spark):
    texts = ["the cat sat on the mat", "extraordinariamente desafortunadamente", "今天天气很好我们去公园散步吧", "a\tb\n c", " \n\t "]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, domain string")
    rates, report = mixing_rates(docs, docs)
    got = {r.doc_id: r.n_tokens for r in rates.collect()}
    encode = word_ids(tokenizer_file()).tokenizer.encode
    assert got == {i: len(encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert got[2] > 5 and got[4] == 0
    assert abs(sum(r.tokens for r in report.collect()) - sum(got.values())) < 1e-6


@needs_vocabulary
def test_odd_rows(spark):
    rows = [(1, None, "a", 1), (None, "x y", None, 2), (2, "", "b", 3), (2, "", "b", 3), (3, "one two", "a", 4), (4, "ö ö", "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate int")
    rates, _ = mixing_rates(docs, docs)
    assert rates.count() == 6 and rates.where("n_tokens = 0 and rate = 1 and domain is null").count() == 3
    assert mix_documents(docs, docs).distinct().count() == 5
    assert mix_documents(docs, docs.limit(0)).count() == 6
    assert mix_documents(docs.limit(0), docs).collect() == []
