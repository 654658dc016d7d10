"""Tests for SentencePiece encoding, checked against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from catchment.llm import queries, vocabulary
from catchment.llm.pieces import PieceEncoder, decode_documents, encode_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

MODEL_PATH = vocabulary.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
ENCODER = PieceEncoder(Path(MODEL_PATH).read_bytes())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁aeht.\n-="), min_size=1, max_size=5))
def test_token_ids_match_reference_library(texts):
    assert ENCODER.encode(texts).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "-", "漢"])
def test_tied_pairs_merge_left_to_right_for_any_run_length(unit):
    texts = [unit * length for length in [*range(40), 50_001]]
    assert ENCODER.encode(texts).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 1000)
    for seed in range(3):
        assert ENCODER.encode([generate_text(seed, 200)]).to_pylist() == [
            REFERENCE_PROCESSOR.encode(generate_text(seed, 200))
        ]


def test_mismatch_with_reference_library_raises():
    encoder = PieceEncoder(Path(MODEL_PATH).read_bytes())
    encoder.library = SentencePieceProcessor(model_file=MODEL_PATH, add_bos=True)
    with pytest.raises(ValueError, match="differ"):
        encoder.encode(["a text"])


def test_edge_cases_round_trip_without_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "one"),
        (99, generate_text(3, 400_000)),
    ]
    encoded = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), MODEL_PATH
    )
    assert [tuple(row) for row in encoded.collect()] == [
        (doc_id, REFERENCE_PROCESSOR.encode(text or "")) for doc_id, text in rows
    ]
    decoded = decode_documents(encoded, MODEL_PATH)
    assert [row.decoded for row in decoded.collect()] == [
        (text or "").replace("▁", " ") for _, text in rows
    ]
    assert "Exchange" not in get_executed_plan(decoded)


def test_null_token_ids_decode_to_empty_string(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, *REFERENCE_PROCESSOR.encode("word")])],
        "doc_id int, ids array<int>",
    )
    assert collect_sorted_rows(decode_documents(encoded, MODEL_PATH)) == [
        (1, ""),
        (2, "word"),
    ]


def test_query_hashes_token_ids_and_decoded_text(spark, corpus):
    result = collect_by_doc_id(queries.piece_round_trip(spark, corpus))
    for doc in read_documents(corpus):
        ids = REFERENCE_PROCESSOR.encode(doc["text"] or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        ]
        assert result.pop(doc["doc_id"])[1:] == (len(ids), *digests)
    assert not result
