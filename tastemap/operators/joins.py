"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, copied to every executor.  Catalogue rows are a
# few hundred bytes, so this keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The limit stops the scan after ``max_rows + 1`` rows, so the check is
    cheap even on a large table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


# A key is hot when it holds more than this share of a detection sample.
HOT_SHARE = 0.01
DETECTION_FRACTION = 0.01
SALT_BUCKETS = 64


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE, fraction: float = DETECTION_FRACTION, seed: int = 42) -> list:
    """Keys holding more than ``share`` of the rows, found on a seeded sample.

    The sample only *detects* hot keys; every row still takes part in the
    join.  At most ``1 / share`` keys can qualify, so the list is bounded.
    """
    sample = facts.select(key).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("n") > F.lit(share * total)).select(key).collect()
    return [r[0] for r in rows if r[0] is not None]


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    salt_source: str,
    how: str = "inner",
    buckets: int = SALT_BUCKETS,
    detect_on: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a dimension keyed by ``key`` when a few
    keys may hold a large share of the facts.

    Facts of hot keys are spread over ``buckets`` salts (a hash of
    ``salt_source``), and only the dimension rows of hot keys are repeated
    once per salt, so no single task receives a hot key's facts whole.  Other
    keys join as usual (salt 0).  Adaptive skew handling stays on as a second
    line for keys that turn hot below the detection threshold.

    ``detect_on`` names a cheaper source for detection with the same key
    distribution, such as the raw table the facts were derived from, so the
    facts' own plan is not run twice.
    """
    hot = hot_keys(facts if detect_on is None else detect_on, key)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(salt_source)), F.lit(buckets))).otherwise(F.lit(0))
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn("_salt", F.explode(salts))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
