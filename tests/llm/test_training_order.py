import os
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tastemap.llm.tokens import WordIds, tokenizer_file
from tastemap.llm.training_order import order_sequences, permuted, read_records, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 65_537])
def test_every_number_gets_its_own_slot(size):
    slots = permuted(np.arange(size), size, key=5)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 100:
        assert (slots != permuted(np.arange(size), size, key=6)).mean() > 0.9
        assert abs(np.corrcoef(slots, np.arange(size))[0, 1]) < 0.1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_shards_hold_all_tokens_in_order(spark, tmp_path):
    texts = [f"document {k} says " + "more and more, " * (k * 13 % 90) for k in range(400)] + [None, "", "x"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(5)
    ordered = order_sequences(docs, length=64, per_shard=50)
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert all((r.shard, r.record) == divmod(r.slot, 50) and len(r.token_ids) == 128 for r in rows)

    table = WordIds(tokenizer_file())
    ids = {k: np.frombuffer(table.encode(t), "<u4").tolist() for k, t in enumerate(texts)}
    for r in rows:
        # A sequence goes on where its first document does.
        held = np.frombuffer(r.token_ids, "<u2").tolist()
        own = ids[r.first_doc_id][r.first_start :][:64]
        assert own and held[: len(own)] == own
    total = sum(np.frombuffer(r.token_ids, "<u2").astype(int).sum() for r in rows)
    padding = len(rows) * 64 - sum(map(len, ids.values()))
    assert total == sum(map(sum, ids.values())) + 2 * padding and 0 <= padding < 64 * 5

    places = write_shards(docs, str(tmp_path / "shards"), length=64, per_shard=50).collect()
    assert len({r.file for r in places}) == len({r.shard for r in rows})
    shards = {r.file: Path(urlparse(r.file).path).read_bytes() for r in places}
    for want, r in zip(sorted(rows), sorted(places), strict=True):
        assert (r.slot, r.shard, r.record, r.first_doc_id, r.first_start) == (*want[:3], want.first_doc_id, want.first_start)
        assert shards[r.file][r.byte_offset :][: r.n_bytes] == bytes(want.token_ids) + b"\n"
        if r.record == 3:
            resumed = [np.frombuffer(x.token_ids, "<u2").tolist() for x in sorted(rows) if x.shard == r.shard and x.record >= 3]
            assert read_records(shards[r.file], 64, first=3).tolist() == resumed


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_order_follows_from_documents_and_key(spark):
    rows = [(k % 18_000, f"text {k % 18_000} of many") for k in range(18_500)] + [(None, "no id"), (None, None), (7, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = lambda parts, key: [bytes(r.token_ids) for r in order_sequences(docs.repartition(parts), key, length=64).sort("slot").collect()]
    first = ordered(1, 5)
    assert ordered(7, 5) == first
    other = ordered(7, 6)
    assert other != first and sorted(other) == sorted(first)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert order_sequences(docs).collect() == []
    assert write_shards(docs, str(tmp_path / "shards")).collect() == []
