"""Mixing documents so that domains reach target shares of all tokens.

A document may belong to several domains in part.  A classifier learned from
labelled documents says how likely each domain is; a rate for every document,
how often it enters the mix, is then fitted so that the expected token totals
of the domains match their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.ngrams import BUCKETS, fit_softmax_to, normalised, softmax, trigram_counts
from tastemap.llm.tables import in_slices, release_memory, written
from tastemap.llm.tokens import tokenizer_file, word_ids

SAMPLED_PER_DOMAIN = 1000
FLATTENING = 0.7
STEPS = 40
MOST = 8.0


def _features(text: str) -> np.ndarray:
    return normalised(np.log1p(trigram_counts(text)).astype(np.float32)) * 8


def fit_domains(labelled: DataFrame, per_domain: int = SAMPLED_PER_DOMAIN) -> dict:
    """Learns to tell domains by their texts, from at most about
    ``per_domain`` documents (text, domain) of each; priors are those of all."""
    labelled = labelled.where("domain is not null and text is not null").select("text", "domain")
    totals = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    domains = sorted(totals)
    if not domains:
        return {"domains": [], "weights": None}
    sample = labelled.sampleBy("domain", {d: min(1.0, per_domain / n) for d, n in totals.items()}, seed=5)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [_features(t) for t in batch.column("text").to_pylist()]
            # Most features of a text are 0; only the others travel.
            places = [np.flatnonzero(r).astype(np.uint16) for r in rows]
            values = [r[p].tobytes() for r, p in zip(rows, places)]
            columns = [pa.array([p.tobytes() for p in places], pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), *columns], ["domain", "places", "values"])

    rows = sample.mapInArrow(describe, "domain string, places binary, values binary").toArrow()
    classes = np.searchsorted(domains, np.array(rows.column("domain").to_pylist()))
    features = np.zeros((len(classes), BUCKETS + 1), np.float32)
    features[:, -1] = 1
    for row, places, values in zip(features, rows.column("places"), rows.column("values")):
        row[np.frombuffer(places.as_buffer(), np.uint16)] = np.frombuffer(values.as_buffer(), np.float32)
    weights = fit_softmax_to(features, classes, len(domains))
    del rows, features
    release_memory()
    # The sample holds every domain equally; this restores their true shares.
    seen = np.bincount(classes, minlength=len(domains)) + 1
    weights[-1] += np.log(np.array([totals[d] for d in domains]) / seen).astype(np.float32)
    return {"domains": domains, "weights": weights}


def predict_domains(docs: DataFrame, model: dict, tokenizer: str) -> DataFrame:
    """The documents with n_tokens, counted with the vocabulary in the file
    ``tokenizer``, and ``membership``, the chance of each domain; a text
    without tokens has none."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in in_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [len(table.encode(t, None)) // 4 for t in texts]
            chances = np.zeros((len(texts), len(model["domains"])))
            for row, text in enumerate(texts):
                if sizes[row] and model["domains"]:
                    scores = _features(text) @ model["weights"][:-1] + model["weights"][-1]
                    chances[row] = softmax(scores[None].astype(float))[0]
            columns = [batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(list(chances), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_key", "n_tokens", "membership"])
        table.forget()

    return docs.select("doc_key", "text").mapInArrow(predict, "doc_key struct<doc_id:%s,text_hash:long>, n_tokens long, membership array<double>" % docs.schema["doc_id"].dataType.simpleString())


def flattened(totals: np.ndarray, power: float = FLATTENING) -> np.ndarray:
    """Shares between the domains' own and equal ones."""
    shares = np.where(totals > 0, totals, 0) ** power
    return shares / max(shares.sum(), 1e-300)


def _rate(slopes: list[np.ndarray], least: float, most: float) -> Column:
    """A document's rate after the given steps: it starts at 1, and each step
    moves it against the slope and back between the limits."""
    rate = F.lit(max(least, min(1.0, most)))
    if not slopes:
        return rate
    steps = F.array(*(F.array(*map(F.lit, s.tolist())) for s in slopes))
    slope = lambda step: F.aggregate(
        F.zip_with("membership", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x
    )
    moved = lambda r, step: F.greatest(F.lit(least), F.least(F.lit(most), r - slope(step)))
    return F.aggregate(steps, rate, moved)


def fit_rates(
    members: DataFrame, domains: list[str], targets: dict[str, float] | None = None, least: float = 0.0, most: float = MOST, steps: int = STEPS
) -> tuple[DataFrame, DataFrame]:
    """Fits every document's rate by projected gradient descent on the squared
    differences between the domains' expected token totals and their targets,
    weighed by how far the documents can move them.

    A step needs only the domains' totals, which Spark sums over all documents;
    a document's rate follows from the slopes so far.  The mix keeps the number
    of tokens, or, where ``least`` is 1 or more, grows until no domain has to
    lose any.  Returns the documents with ``rate``, and per domain its tokens,
    target_tokens and mixed_tokens.
    """

    def totals(rate: Column) -> np.ndarray:
        mass = [F.sum(F.col("membership")[d] * F.col("n_tokens") * F.col("rate")) for d in range(len(domains))]
        row = members.withColumn("rate", rate).agg(*mass).first() if domains else []
        return np.array([x or 0.0 for x in row])

    def overlap() -> np.ndarray:
        """How many tokens each two domains share."""
        of = lambda d: F.col("membership")[d]
        pairs = [(a, b) for a in range(len(domains)) for b in range(a + 1)]
        sums = members.agg(*(F.sum(of(a) * of(b) * F.col("n_tokens")) for a, b in pairs)).first()
        shared = np.zeros((len(domains),) * 2)
        for (a, b), value in zip(pairs, sums):
            shared[a, b] = shared[b, a] = value
        return shared

    own = totals(F.lit(1.0))
    shares = np.array([targets.get(d, 0.0) for d in domains]) if targets else flattened(own)
    shares = shares / max(shares.sum(), 1e-300)
    size = own.sum()
    if least >= 1 and (shares > 0).any():
        size = least * (own[shares > 0] / shares[shares > 0]).max()
    wanted = shares * size
    slopes: list[np.ndarray] = []
    mixed = own
    weighed = np.linalg.pinv(overlap() + np.eye(len(domains)) * 1e-6 * size) if size else None
    for _ in range(steps if size else 0):
        if np.abs(mixed - wanted).sum() <= 1e-3 * size:
            break
        slopes.append(weighed @ (mixed - wanted))
        mixed = totals(_rate(slopes, least, most))
    spark = members.sparkSession
    rows = [(d, float(a), float(b), float(c)) for d, a, b, c in zip(domains, own, wanted, mixed)]
    report = spark.createDataFrame(rows, "domain string, tokens double, target_tokens double, mixed_tokens double")
    return members.withColumn("rate", _rate(slopes, least, most)), report


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] | None = None,
    least: float = 0.0,
    most: float = MOST,
    tokenizer: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rates for all documents, and the report of ``fit_rates``.

    ``labelled`` (text, domain) teaches the domains.  ``targets`` gives their
    shares; by default they lie between the domains' own and equal shares.
    Returns doc_id, n_tokens, domain (the likeliest), membership and rate.  A
    text without tokens, or null, belongs to no domain and keeps rate 1.
    Repeated rows keep a row each; other columns are left out.
    """
    model = fit_domains(labelled)
    keyed = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key"))
    members = written(predict_domains(keyed, model, tokenizer or tokenizer_file()), "domain_members")
    rated, report = fit_rates(members, model["domains"], targets, least, most)
    names = F.array(*map(F.lit, model["domains"])) if model["domains"] else F.array(F.lit(None).cast("string"))
    likeliest = F.array_position("membership", F.array_max("membership")).cast("int") - 1
    domain = F.when((F.col("n_tokens") > 0) & (F.size("membership") > 0), names[likeliest])
    return rated.select("doc_key.*", "n_tokens", domain.alias("domain"), "membership", "rate"), report


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least: float = 1.0, most: float = MOST) -> DataFrame:
    """The mix itself: each document as often as its rate says, with all its
    columns.  A rate's fraction becomes one more copy with that chance, decided
    by a hash of the document.  With the default ``least`` none is left out."""
    rates, _ = mixing_rates(docs, labelled, targets, least, most)
    rates = rates.groupBy("doc_id", "text_hash").agg(F.first("rate").alias("mixing_rate"))
    keys = docs.withColumn("text_hash_", F.xxhash64("text")).alias("d")
    same = F.expr("d.doc_id <=> r.doc_id and d.text_hash_ = r.text_hash")
    chance = F.pmod(F.xxhash64("d.doc_id", "d.text_hash_", F.lit(3)), F.lit(1_000_003)) / 1_000_003
    times = (F.floor("r.mixing_rate") + (chance < F.col("r.mixing_rate") % 1).cast("int")).cast("int")
    mixed = keys.join(rates.alias("r"), same).withColumn("times_", times).where("times_ > 0")
    copies = mixed.withColumn("copy_", F.explode(F.sequence(F.lit(1), "times_")))
    return copies.select(*(F.col(f"d.`{c}`") for c in docs.columns))
