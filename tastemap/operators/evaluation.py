"""Ranking and classification metrics as distributed aggregations.

Nothing here collects rows to the driver: NDCG is joins and grouped sums; ROC
AUC is a rank-sum over per-score counts whose running totals come from small
per-bucket offset tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.scoring import usable_rating
from tastemap.settings import DEFAULT


def ground_truth(split: DataFrame) -> DataFrame:
    """One rating per (user, recipe): the rated row with the largest ``seq``.

    ``max_by`` is a plain aggregate, so it combines map-side and a hot user or
    recipe never lands whole in one task.
    """
    rated = split.where(usable_rating(F.col("rating")))
    return rated.groupBy("user_id", "recipe_id").agg(
        F.max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
    )


def first_rows(split: DataFrame) -> DataFrame:
    """Per (user, recipe): the rating of the row with the smallest ``seq``,
    NULL when that row is unrated (even if a later row is rated)."""
    clean = split.select(
        "user_id", "recipe_id", "seq", F.when(usable_rating(F.col("rating")), F.col("rating")).alias("rating")
    )
    first = clean.groupBy("user_id", "recipe_id").agg(
        F.min_by(F.struct("rating"), "seq").alias("first")
    )
    return first.select("user_id", "recipe_id", F.col("first.rating").alias("rating"))


def relevance_lookup(ranking: DataFrame, split: DataFrame) -> DataFrame:
    """Relevance of each ranked recipe: the first validation row's rating over
    five, 0 when absent or unrated.  Only users present in the split."""
    present = split.select("user_id").distinct()
    firsts = first_rows(split)
    return (
        ranking.join(present, "user_id", "left_semi")
        .join(firsts, ["user_id", "recipe_id"], "left")
        .select(
            "user_id",
            "rank",
            "recipe_id",
            F.coalesce(F.col("rating") / F.lit(5.0), F.lit(0.0)).alias("relevance"),
        )
    )


def discounted_gain(rating, rank):
    """Linear gain rating / 5, discounted by log2(rank + 1)."""
    return (rating / F.lit(5.0)) / F.log2(rank.cast("double") + F.lit(1.0))


def ideal_ranking(truth: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """Each user's ``n`` highest true ratings with their discounted gains."""
    order = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("recipe_id").asc())
    top = truth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select("user_id", "rank", "recipe_id", "rating", discounted_gain(F.col("rating"), F.col("rank")).alias("gain"))


def ndcg_per_user(ranking: DataFrame, truth: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """NDCG@n of every truth user, with linear gain rating / 5.

    The ideal list is the user's best ``n`` true ratings whether or not those
    recipes were rankable; a user with no ranked rows, or no positive ideal
    gain, scores 0.
    """
    ranked = ranking.where(F.col("rank") <= n)
    hits = ranked.join(truth.select("user_id", "recipe_id", "rating"), ["user_id", "recipe_id"], "left")
    dcg = hits.groupBy("user_id").agg(
        F.sum(F.coalesce(discounted_gain(F.col("rating"), F.col("rank")), F.lit(0.0))).alias("dcg")
    )
    idcg = ideal_ranking(truth, n).groupBy("user_id").agg(F.sum("gain").alias("idcg"))
    scored = idcg.join(dcg, "user_id", "left")
    ndcg = F.when(F.col("dcg").isNull() | (F.col("idcg") <= 0), F.lit(0.0)).otherwise(F.col("dcg") / F.col("idcg"))
    return scored.select(
        "user_id", F.coalesce(F.col("dcg"), F.lit(0.0)).alias("dcg"), "idcg", ndcg.alias("ndcg")
    )


def tagged_ndcg(rankings: DataFrame, truth: DataFrame, names: list[str], n: int = DEFAULT.top_n) -> DataFrame:
    """NDCG@n per (strategy, split, truth user).

    ``rankings`` holds tagged rankings ``(strategy, user_id, rank, recipe_id)``
    and ``truth`` the truth rows of one or more splits ``(split, user_id,
    recipe_id, rating)``.  Only ranked rows that hit a truth row add gain, so
    the join is an inner one; every truth user is then scored for every named
    strategy, 0 where the strategy ranked nothing of theirs.
    """
    ranked = rankings.where(F.col("rank") <= n)
    hits = ranked.join(truth.select("split", "user_id", "recipe_id", "rating"), ["user_id", "recipe_id"])
    dcg = hits.groupBy("strategy", "split", "user_id").agg(F.sum(discounted_gain(F.col("rating"), F.col("rank"))).alias("dcg"))
    order = Window.partitionBy("split", "user_id").orderBy(F.col("rating").desc(), F.col("recipe_id").asc())
    ideal = truth.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    idcg = ideal.groupBy("split", "user_id").agg(F.sum(discounted_gain(F.col("rating"), F.col("rank"))).alias("idcg"))
    per_strategy = idcg.withColumn("strategy", F.explode(F.array(*[F.lit(s) for s in names])))
    scored = per_strategy.join(dcg, ["strategy", "split", "user_id"], "left")
    ndcg = F.when(F.col("dcg").isNull() | (F.col("idcg") <= 0), F.lit(0.0)).otherwise(F.col("dcg") / F.col("idcg"))
    return scored.select("strategy", "split", "user_id", ndcg.alias("ndcg"))


def mean_ndcg(
    rankings: DataFrame, truths: Mapping[str, DataFrame], names: list[str], n: int = DEFAULT.top_n
) -> DataFrame:
    """Mean NDCG@n per (strategy, split) over every truth user of the split;
    0 for a split without truth users.  All splits are scored in one pass."""
    truth = None
    for split, rows in truths.items():
        part = rows.select(F.lit(split).alias("split"), "user_id", "recipe_id", "rating")
        truth = part if truth is None else truth.unionByName(part)
    scores = tagged_ndcg(rankings, truth, names, n)
    agg = scores.groupBy("strategy", "split").agg(
        F.count(F.lit(1)).alias("truth_users"), F.avg("ndcg").alias("mean_ndcg")
    )
    spark = rankings.sparkSession
    grid = spark.createDataFrame([(s, p) for s in names for p in truths], "strategy string, split string")
    return grid.join(agg, ["strategy", "split"], "left").select(
        "strategy",
        "split",
        F.coalesce(F.col("truth_users"), F.lit(0)).cast("bigint").alias("truth_users"),
        F.coalesce(F.col("mean_ndcg"), F.lit(0.0)).alias("mean_ndcg"),
    )


def evaluation_cohort(split: DataFrame, n: int, rated_only: bool) -> DataFrame:
    """The first ``n`` distinct users of a split in arrival (``seq``) order."""
    rows = split.where(usable_rating(F.col("rating"))) if rated_only else split
    first = rows.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    top = first.orderBy("first_seq", "user_id").limit(n)
    order = Window.orderBy("first_seq", "user_id")
    return top.select("user_id", "first_seq", F.row_number().over(order).cast("int").alias("cohort_rank"))


# ---------------------------------------------------------------- ROC AUC


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )


def _auc_from_counts(counts: DataFrame, bucket) -> DataFrame:
    """AUC from per-value positive and negative counts ``(s, pos, neg)``.

    Values are grouped into ordered buckets; a small per-bucket table gives the
    negatives below each bucket, and a window inside each bucket adds the
    negatives below each value.  Equal values count half.
    """
    with_b = counts.withColumn("b", bucket)
    per_bucket = with_b.groupBy("b").agg(F.sum("neg").alias("bneg"))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("b", F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("below"))
    inner = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    with_b = with_b.withColumn("within", F.coalesce(F.sum("neg").over(inner), F.lit(0)))
    joined = with_b.join(F.broadcast(offsets), "b")
    credit = F.col("pos") * (F.col("below") + F.col("within") + F.lit(0.5) * F.col("neg"))
    totals = joined.agg(
        F.sum(credit.cast("double")).alias("credit"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return totals.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("credit") / pairs).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC (ties count half) of ``score`` for a 0/1 ``label``.

    Rows are first reduced to counts per distinct score; those are spread over
    ``buckets`` ordered ranges (a monotone squash of the score onto [0, 1]) so
    no task orders them all.  One row: auc (NULL when a class is empty),
    positives, negatives.
    """
    counts = _score_counts(scored, score, label)
    squashed = F.atan(F.col("s")) / F.lit(3.141592653589793) + F.lit(0.5)
    bucket = F.least(F.floor(squashed * F.lit(buckets)), F.lit(buckets - 1))
    return _auc_from_counts(counts, bucket)


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 100_000) -> DataFrame:
    """ROC AUC from a fixed histogram of a score in [0, 1]: pairs within one
    bin count half, so the error is at most the share of pairs sharing a bin.
    The histogram has at most ``bins`` rows whatever the input size."""
    binned = scored.select(
        F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).alias("s"), F.col(label).alias("label")
    )
    counts = _score_counts(binned, "s", "label")
    return _auc_from_counts(counts, F.floor(F.col("s") / F.lit(256)))


# ------------------------------------------------------ classification


def confusion_matrix(predictions: DataFrame, label: str = "like", predicted: str = "predicted") -> DataFrame:
    """Counts for all four (actual, predicted) cells, empty cells 0."""
    spark = predictions.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = predictions.groupBy(F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(predictions: DataFrame, label: str = "like", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and
    weighted averages; divisions by zero give 0."""
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    c = predictions.agg(
        *[F.count(F.when((y == a) & (p == b), 1)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)]
    )

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    rows = []
    for k, other in ((0, 1), (1, 0)):
        tp = F.col(f"c{k}{k}")
        support = tp + F.col(f"c{k}{other}")
        predicted_k = tp + F.col(f"c{other}{k}")
        prec, rec = div(tp, predicted_k), div(tp, support)
        f1 = div(F.lit(2.0) * prec * rec, prec + rec)
        rows.append((str(k), prec, rec, f1, support))
    acc = div(F.col("c00") + F.col("c11"), total)
    macro = [(rows[0][i] + rows[1][i]) / F.lit(2.0) for i in (1, 2, 3)]
    weighted = [div(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total) for i in (1, 2, 3)]
    structs = [F.struct(F.lit(r[0]).alias("label"), r[1].alias("precision"), r[2].alias("recall"), r[3].alias("f1"), r[4].cast("bigint").alias("support")) for r in rows]
    structs.append(F.struct(F.lit("macro avg").alias("label"), macro[0].alias("precision"), macro[1].alias("recall"), macro[2].alias("f1"), total.cast("bigint").alias("support")))
    structs.append(F.struct(F.lit("weighted avg").alias("label"), weighted[0].alias("precision"), weighted[1].alias("recall"), weighted[2].alias("f1"), total.cast("bigint").alias("support")))
    structs.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), total.cast("bigint").alias("support")))
    return c.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
