"""Quality scores by co-training on a page's text and on its metadata.

Two classifiers see different things: one the text, by its words, word stems and
layout; the other only what is recorded about the page, its source, language and
length.  Each labels the pages it is sure of for the other, round by round.  Their
scores are then calibrated on labelled pages and combined.  Samples are drawn by
hashes of the documents, so results don't depend on how these are dealt.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.ngrams import fit_softmax, softmax
from tastemap.llm.tables import in_slices, release_memory, written

SAMPLED_LABELLED = 12_000
SAMPLED_OTHERS = 12_000
VOCABULARY = 400
LEAST_PAGES = 8
LEAST_LIFT = 4.5
STEM = 5
OFTEN = (2, 4)
COTRAINING_ROUNDS = 3
SURE = 0.97
BUCKETS = 16
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]{2,}")
RECORDED = {"source": "string", "lang": "string", "n_chars": "double"}


def page_tokens(text: str | None) -> set[str]:
    """The distinct words, runs of signs and word stems of the whole text, and
    the stems that several of its words share."""
    tokens = TOKEN.findall((text or "").lower())
    stems = Counter(t[:STEM] for t in tokens if len(t) > STEM)
    often = {f"{stem}-{least}" for stem, n in stems.items() for least in OFTEN if n >= least}
    return {*tokens, *(f"{stem}-" for stem in stems), *often}


def page_layout(text: str | None) -> list[float]:
    """How long and how evenly built a text is, and the shares of its signs."""
    text = text or ""
    words, lines = text.split(), text.count("\n") + 1
    n, size = max(len(words), 1), max(len(text), 1)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256) / size
    upper, lower, digits = raw[65:91].sum(), raw[97:123].sum(), raw[48:58].sum()
    signs = raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()
    repeats = sum(map(eq, words, words[1:])) / n
    layout = [np.log1p(n) / 8, np.log1p(n / lines) / 5, min(size / n, 30) / 15, len(set(words)) / n]
    shares = [upper * 3, lower, digits * 10, signs * 5, repeats * 2, float(upper > lower), float(repeats > 0.2), float(signs > 0.08)]
    return [float(v) for v in (*layout, *shares)]


def page_record(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """What is known of a page without reading it."""
    record = [0.0] * (2 * BUCKETS + 2)
    for place, value in enumerate((source, lang)):
        if value is not None:
            record[place * BUCKETS + zlib.crc32(value.encode("utf-8", "surrogatepass")) % BUCKETS] = 0.3
    record[-2:] = [float(np.log1p(max(n_chars or 0.0, 0.0)) / 10), float(n_chars is None)]
    return record


def _pages(docs: DataFrame, *more: Column | str) -> DataFrame:
    """The text and what is recorded of each page; missing columns are null."""
    recorded = [F.col(c).cast(t).alias(c) if c in docs.columns else F.lit(None).cast(t).alias(c) for c, t in RECORDED.items()]
    return docs.select("text", *recorded, *more)


def telling_tokens(labelled: DataFrame, count: int = VOCABULARY) -> list[str]:
    """The tokens whose pages' labels differ most from what chance allows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            tokens = pa.array([list(page_tokens(t)) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("is_good"), tokens], ["is_good", "tokens"])

    share = labelled.agg(F.avg("is_good")).first()[0]
    if share is None:
        return []
    pages = labelled.select("text", "is_good").mapInArrow(split, "is_good int, tokens array<string>")
    tokens = pages.select("is_good", F.explode("tokens").alias("token")).groupBy("token")
    seen = tokens.agg(F.count("*").alias("n"), F.sum("is_good").alias("good")).where(F.col("n") >= LEAST_PAGES)
    spread = F.sqrt(F.col("n") * max(share * (1 - share), 1e-6))
    ranked = seen.withColumn("lift", F.round(F.abs(F.col("good") - F.col("n") * share) / spread, 6))
    ranked = ranked.where(F.col("lift") >= LEAST_LIFT)
    return [r.token for r in ranked.orderBy(F.desc("lift"), "token").limit(count).collect()]


def _views(batch: pa.RecordBatch, vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    texts = batch.column("text").to_pylist()
    words = np.zeros((len(texts), len(vocabulary)), np.float32)
    for row, text in enumerate(texts):
        words[row, [vocabulary[t] for t in vocabulary.keys() & page_tokens(text)]] = 1
    layout = np.array([page_layout(t) for t in texts], np.float32).reshape(len(texts), 12)
    missing = [None] * len(texts)
    records = zip(*(batch.column(c).to_pylist() if c in batch.schema.names else missing for c in RECORDED))
    return np.hstack([words, layout]), np.array([page_record(*r) for r in records], np.float32).reshape(len(texts), 2 * BUCKETS + 2)


def _logit(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = np.hstack([view, np.ones((len(view), 1), view.dtype)]) @ weights
    return scores[:, 1] - scores[:, 0]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = COTRAINING_ROUNDS) -> list[np.ndarray]:
    """Weights for both views.  ``labels`` is 1, 0, or -1 where there is none."""
    known = [labels.copy(), labels.copy()]
    weights: list[np.ndarray] = []
    for turn in range(rounds + 1):
        weights = [fit_softmax(v[k >= 0], k[k >= 0], 2, steps=250) for v, k in zip(views, known)]
        if turn == rounds or not (labels < 0).any():
            break
        for teacher, learner in ((0, 1), (1, 0)):
            chance = 1 / (1 + np.exp(-_logit(views[teacher], weights[teacher])))
            sure = (labels < 0) & ((chance >= SURE) | (chance <= 1 - SURE))
            known[learner] = np.where(sure, chance >= 0.5, labels).astype(np.int64)
    return weights


def _sampled(rows: DataFrame, most: int, total: int) -> DataFrame:
    """About ``most`` of the rows, by the hash in their column ``key``."""
    return rows.where(F.pmod("key", F.lit(1_000_003)) < 1_000_003 * min(1.0, most / max(total, 1)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_labelled: int = SAMPLED_LABELLED, most_others: int = SAMPLED_OTHERS
) -> dict:
    """Learns from at most about ``most_labelled`` labelled and ``most_others``
    other documents.

    A document is good if its quality is 1 and it isn't toxic; a missing label
    of the two counts as harmless, and one without either isn't used.
    """
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    marks = (
        labels.where("doc_id is not null and (quality is not null or toxic is not null)")
        .groupBy("doc_id")
        .agg(F.min(good.cast("int")).alias("is_good"))
        .withColumn("key", F.xxhash64("doc_id", F.lit(11)))
    )
    marks = F.broadcast(_sampled(marks, most_labelled, marks.count()).drop("key"))
    pages = _pages(docs, "doc_id", F.xxhash64("doc_id", "text").alias("key"))
    labelled = written(pages.join(marks, "doc_id").drop("doc_id"), "quality_sample")
    others = _sampled(pages.drop("doc_id").withColumn("is_good", F.lit(-1)), most_others, docs.count())
    vocabulary = {t: i for i, t in enumerate(telling_tokens(labelled))}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            views = [pa.array([row.tobytes() for row in view], pa.binary()) for view in _views(batch, vocabulary)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("is_good"), *views], ["key", "is_good", "seen", "recorded"])

    rows = labelled.union(others).mapInArrow(describe, "key long, is_good int, seen binary, recorded binary").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("is_good", "ascending")])
    marked = rows.column("is_good").to_numpy().astype(np.int64)
    if len(set(marked[marked >= 0])) < 2:
        return {"vocabulary": vocabulary, "weights": None}
    views = []
    for c in ("seen", "recorded"):
        views.append(np.frombuffer(b"".join(v.as_buffer() for v in rows.column(c)), np.float32).reshape(len(marked), -1))
        rows = rows.drop_columns(c)
    # A fifth of the labelled pages is kept for calibration.
    kept = (marked >= 0) & (rows.column("key").to_numpy() % 5 == 0)
    if len(set(marked[kept])) < 2 or len(set(marked[(marked >= 0) & ~kept])) < 2:
        kept = np.zeros(len(marked), bool)
    judged = kept if kept.any() else marked >= 0
    judged_views = [v[judged] for v in views]
    views = [v[~kept] for v in views]
    weights = co_train((views[0], views[1]), marked[~kept])
    logits = np.stack([_logit(v, w) for v, w in zip(judged_views, weights)], axis=1)
    del views, judged_views
    release_memory()
    calibration = [fit_softmax(np.clip(v, -12, 12) / 4, marked[judged], 2, steps=400) for v in (logits[:, :1], logits[:, 1:], logits)]
    return {"vocabulary": vocabulary, "weights": weights, "calibration": calibration}


def _chances(batch: pa.RecordBatch, model: dict) -> np.ndarray:
    """Rows for quality, text_quality and metadata_quality of a batch."""
    chances = np.ones((3, batch.num_rows))
    if model["weights"] and batch.num_rows:
        logits = np.stack([_logit(v, w) for v, w in zip(_views(batch, model["vocabulary"]), model["weights"])], axis=1)
        sides = np.clip(logits, -12, 12) / 4
        one = np.ones((batch.num_rows, 1))
        for row, side in enumerate((sides, sides[:, :1], sides[:, 1:])):
            chances[row] = softmax(np.hstack([side, one]) @ model["calibration"][row - 1])[:, 1]
    return chances


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, quality (the chance, 0 to 1, that a document is good), and the
    calibrated chances by text and by metadata alone.  Without both good and bad
    examples to learn from, all are 1."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["quality", "text_quality", "metadata_quality"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = [batch.column("doc_id"), *map(pa.array, _chances(batch, model))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    schema = f"doc_id {id_type}, " + ", ".join(f"{n} double" for n in names)
    return _pages(docs, "doc_id").mapInArrow(score, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality reaches ``least``, with all their columns;
    each row is judged where it is read, without a shuffle."""
    model = fit_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array(_chances(batch, model)[0] >= least))

    return docs.mapInArrow(keep, docs.schema)


def assess_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Scores all documents; ``is_kept`` says whether quality reaches ``least``.

    Null texts are scored like empty ones, and very long ones as a whole.  Repeated
    rows keep a row each.  Columns other than those in ``RECORDED`` don't matter."""
    return score_quality(docs, fit_quality(docs, labels)).withColumn("is_kept", F.col("quality") >= least)
