"""Bounded broadcasts and the salted join for hot keys."""

from pyspark.sql import functions as F

from tastemap.operators.joins import fits_broadcast, hot_keys, salted_join


def _skewed(spark):
    # Made up for the test: one key holds a third of 30,000 fact rows.
    facts = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
    )
    dim = spark.range(0, 400).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), F.col("id").alias("v"))
    dim = dim.unionByName(spark.createDataFrame([("hot", -1)], "key string, v long"))
    return facts, dim


def test_hot_key_is_found(spark):
    facts, _ = _skewed(spark)
    assert hot_keys(facts, "key") == ["hot"]


def test_salted_join_equals_plain_join(spark):
    facts, dim = _skewed(spark)
    for how in ("inner", "left", "left_anti"):
        salted = salted_join(facts, dim, "key", "seq", how=how)
        plain = facts.join(dim, "key", how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).count() == 0


def test_fits_broadcast(spark):
    assert fits_broadcast(spark.range(10), 10)
    assert not fits_broadcast(spark.range(11), 10)
