import pytest
from pyspark.sql import functions as F

from tastemap.llm.quality import assess_documents, keep_good_documents
from tests.conftest import data_root


@pytest.mark.parametrize("folder, most_wrong", [("sf0.1", 0.04)])
def test_held_out_labels(spark, folder, most_wrong):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet")
    labels = spark.read.parquet(f"{data_root()}/{folder}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    got = assess_documents(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    good = F.expr("quality_label = 1 and toxic = 0")
    got = got.select("is_kept", F.col("toxic"), labels["quality"].alias("quality_label"))
    counts = {(r.good, r.toxic, r.is_kept): r["count"] for r in got.groupBy(good.alias("good"), "toxic", "is_kept").count().collect()}
    wrong = sum(n for (good, _, kept), n in counts.items() if good != kept)
    assert wrong / sum(counts.values()) < most_wrong, counts


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, None), (1, "", "a"), (None, "word " * 50_000, "b"), (2, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(1, None, None), (None, 1, 0), (2, 1, None)], "doc_id long, quality int, toxic int")
    for labels in (marks, marks.limit(0)):
        got = assess_documents(docs, labels).collect()
        assert len(got) == 4 and all(r.is_kept and r.quality == 1 for r in got)
    assert assess_documents(docs.limit(0), marks).collect() == []
    both = marks.union(spark.createDataFrame([(1, 0, 1)], marks.schema))
    assert all(0 <= r.quality <= 1 for r in assess_documents(docs, both).collect())


def test_same_scores_from_any_partitioning_and_with_any_columns(spark):
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    one, two = ({r.doc_id: r.quality for r in assess_documents(docs.repartition(n), labels).collect()} for n in (2, 5))
    assert one == pytest.approx(two, abs=1e-5)
    clashing = docs.withColumns({"is_good": F.lit("x"), "key": F.lit("y"), "quality": F.lit("z")}).drop("n_chars")
    kept = keep_good_documents(clashing, labels)
    assert kept.columns == clashing.columns and 0.7 < kept.count() / docs.count() < 1
