"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.ngrams import BUCKETS, has_letter, normalised, trigram_counts
from tastemap.llm.tables import written

UNKNOWN = "und"
SAMPLED_PER_LANGUAGE = 2000
CENTROIDS = 4
REACH = 0.999


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` centroids of length one for rows of length one, starting
    from rows that lie far apart."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centroids = rows[chosen]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([rows[nearest == c].sum(axis=0) for c in range(len(centroids))])
        centroids = normalised(sums[sizes > 0])
    return centroids


def fit_languages(labelled: DataFrame, per_language: int = SAMPLED_PER_LANGUAGE, centroids: int = CENTROIDS) -> dict:
    """Learns from at most about ``per_language`` texts of each language.

    Returns the weight of each trigram bucket (inverse document frequency) and
    per centroid its language, place and reach: the distance within which
    nearly all of its own texts lie.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    totals = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, per_language / n) for lang, n in totals.items()}
    sample = written(labelled.sampleBy("lang", shares, seed=7), "language_sample")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held += trigram_counts(text) > 0
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([held], pa.list_(pa.int64()))], ["texts", "held"])

    counted = sample.repartition(8).mapInArrow(frequencies, "texts long, held array<long>").collect()
    texts, held = sum(r.texts for r in counted), np.sum([r.held for r in counted], axis=0)
    weights = np.log((1 + texts) / (1 + held)).astype(np.float32)

    def learn(table: pa.Table) -> pa.Table:
        texts = [t for t in table.column("text").to_pylist() if has_letter(t)]
        rows = [normalised(np.log1p(trigram_counts(t)) * weights).astype(np.float32) for t in texts]
        found, reach = np.zeros((0, BUCKETS), np.float32), []
        if rows:
            rows = np.stack(rows)
            found = cluster(rows, centroids)
            closeness = rows @ found.T
            nearest = closeness.argmax(axis=1)
            distance = 1 - closeness.max(axis=1)
            reach = [float(np.quantile(distance[nearest == c], REACH)) if (nearest == c).any() else 0.0 for c in range(len(found))]
        lang = [table.column("lang")[0].as_py()] * len(reach)
        columns = [pa.array(lang, pa.string()), pa.array(list(found), pa.list_(pa.float32())), pa.array(reach, pa.float64())]
        return pa.table(columns, ["lang", "centroid", "reach"])

    learned = sample.groupBy("lang").applyInArrow(learn, "lang string, centroid array<float>, reach double")
    learned = sorted(learned.collect(), key=lambda r: (r.lang, r.centroid))
    return {
        "weights": weights,
        "langs": [r.lang for r in learned],
        "centroids": np.array([r.centroid for r in learned], np.float32).reshape(-1, BUCKETS),
        "reach": np.array([r.reach for r in learned]),
    }


def predict_languages(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred, score and is_far of every document.

    lang_pred is the language of the centroid with the largest cosine, and
    score that cosine.  is_far rejects the finding: the text lies out of its
    centroid's reach, so it may be in a language that was not learned.  A text
    that is null or has no letter is ``und``, with score 0, as are all texts if
    no language was learned.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                if not model["langs"] or not has_letter(text):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                vector = normalised(np.log1p(trigram_counts(text)) * model["weights"]).astype(np.float32)
                cosines = model["centroids"] @ vector
                best = int(cosines.argmax())
                score = float(np.clip(cosines[best], 0, 1))
                found.append((model["langs"][best], score, bool(1 - score > model["reach"][best])))
            lang, score, far = zip(*found) if found else ([], [], [])
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(far, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "is_far"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, is_far boolean")


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learns from the texts and languages of the documents that are not held
    out, and predicts the language of all: doc_id, held_out, lang_pred, score
    and is_far (see ``predict_languages``).  Rows without doc_id are not held
    out.  Other columns are left out."""
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = predict_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "is_far")
