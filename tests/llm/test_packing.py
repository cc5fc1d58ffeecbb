import os
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm.packing import best_fit_decreasing, pack_documents
from tastemap.llm.tokens import WordIds, tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

TEXTS = ["", " ", "a  b\t\tc", "don't STOP <|endoftext|> x", "ΑΣ. İx, é", "12,5. ...,", "\x1c a\x85b", "éte, É.", "ﬁn é", "word\nword.\r\nWORD!!"]


@pytest.fixture(scope="module")
def table():
    return WordIds(tokenizer_file(), limit=50)


def whole(table, text):
    return b"".join(struct.pack("<I", i) for i in table.tokenizer.encode(text, add_special_tokens=False).ids)


def test_word_ids_equal_whole_text_ids(table):
    for text in TEXTS * 2:
        assert table.encode(text, None) == whole(table, text), text
    assert table.encode(None) == struct.pack("<I", 2)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=40))
def test_any_text_has_the_ids_of_the_tokenizer(table, text):
    assert table.encode(text, None) == whole(table, text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_matches_a_search_of_all_windows(lengths):
    windows, offsets = best_fit_decreasing(lengths, 16)
    room: list[int] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        expected = min(fits) if fits else 16
        assert 16 - offsets[i] == expected
        if fits:
            assert room[windows[i]] == expected
            room[windows[i]] -= lengths[i]
        else:
            assert windows[i] == len(room)
            room.append(16 - lengths[i])


def test_every_id_lies_in_one_piece(spark, table):
    long = "The quick brown fox jumps. " * 400
    rows = [(1, "one two three", "x"), (2, None, "x"), (3, "", None), (4, long, "y"), (4, long, "y"), (None, "no key", "z"), (5, "a b", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack_documents(docs, window=512, keep_ids=True, documents_per_group=3).collect()
    by_document: dict = {}
    for r in got:
        assert r.length * 4 == len(r.token_ids) and r.ids_crc32 == zlib.crc32(r.token_ids)
        by_document.setdefault(r.doc_id, []).append((r.start, r.doc_tokens, bytes(r.token_ids)))
    for key, text, _ in rows:
        pieces = sorted(by_document[key])
        copies = 2 if key == 4 else 1
        joined = b"".join(p for _, _, p in pieces[::copies])
        assert joined == table.encode(text) and pieces[0][1] == len(joined) // 4
        assert len(pieces) == copies * -(-len(joined) // 4 // 512)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs).collect() == []
