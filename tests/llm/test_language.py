"""Tests for language identification, checked against a byte-by-byte reference PPM coder and held-out labels."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from catchment.llm import ppm, queries
from catchment.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    write_documents_dataset,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "zü gro pf eck schw"}
LABELLED_DOCS = [
    (n, generate_text(n, 60, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 15)
]


def build_context_tree(texts: list[bytes], order: int) -> ppm.ContextTree:
    ngrams, counts = map(np.concatenate, zip(*ppm.count_ngrams(texts, order)))
    return ppm.ContextTree(ngrams, counts, order)


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    def iter_contexts(data: bytes):
        padded = b"\xff" * order + data
        return (
            (byte, [padded[pos + offset : pos + order] for offset in range(order + 1)])
            for pos, byte in enumerate(data)
        )

    context_counts = defaultdict(Counter)
    for byte, suffixes in (
        pair for sample in training_texts for pair in iter_contexts(sample)
    ):
        for context in suffixes:
            context_counts[context][byte] += 1
    bits = 0.0
    for byte, suffixes in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, suffixes)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(st.text("abcé ", min_size=1).map(str.encode), min_size=1, max_size=4),
    st.lists(st.text("abcdé ").map(str.encode), min_size=1, max_size=4),
    st.integers(0, ppm.MAX_ORDER),
)
def test_code_lengths_match_reference_coder(training_texts, texts, order):
    lengths = ppm.compute_code_lengths(
        texts, [build_context_tree(training_texts, order)], order
    )[:, 0]
    assert lengths == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts], abs=1e-5
    )


@pytest.mark.parametrize("context", [b"kal", b"zka", b"zzz", b"\xff\xff\xff"])
def test_context_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -build_context_tree([generate_text(0, 300).encode()], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_code_lengths_are_independent_of_slice_boundaries(monkeypatch):
    texts = [generate_text(1, 40).encode(), b"", generate_text(2, 90).encode()]
    trees = [build_context_tree([generate_text(0, 300).encode()], 4)]
    expected = ppm.compute_code_lengths(texts, trees, 4)
    monkeypatch.setattr(ppm, "SLICE_BYTES", 7)
    assert ppm.compute_code_lengths(texts, trees, 4).tolist() == expected.tolist()


def test_edge_cases_get_valid_predictions_without_shuffle(spark):
    mixed_language_text = f"{generate_text(1, 100_000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kalo miren"),
        (None, "kalo miren"),
        (99, mixed_language_text, "aa"),
    ]
    model = fit_language_model(
        with_conflicting_columns(
            make_documents_df(
                spark, [*LABELLED_DOCS, (50, None, "cc"), (51, "text", None)]
            )
        )
    )
    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    result = predictions.collect()
    assert model.languages == ("aa", "bb")
    assert [row.lang_pred == "und" for row in result] == [
        not any(map(str.isalpha, doc[1] or "")) for doc in rows
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in result
    )
    assert [row.lang_pred for row in result[-3:]] == ["aa", "aa", "bb"]
    assert "Exchange" not in get_executed_plan(predictions)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = make_documents_df(
        spark, [(1, "same text", "yy"), (2, "same text", "xx")]
    )
    assert {
        row[1:3]
        for row in identify_languages(
            tied_docs, fit_language_model(tied_docs)
        ).collect()
    } == {("xx", 0.5)}
    assert {
        row[1:]
        for row in identify_languages(
            tied_docs, fit_language_model(tied_docs.limit(0))
        ).collect()
    } == {("und", 0, None)}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        [
            *LABELLED_DOCS,
            (99, generate_text(1, 50_000), "cc"),
            *[(100, "one text only", "dd")] * 5000,
        ],
    )
    models = [
        fit_language_model(df, sample_bytes=90) for df in (docs, docs.repartition(5))
    ]
    assert models[0].languages == ("aa", "bb", "cc", "dd")
    assert all(len(tree._levels[-1].grams) <= 30 for tree in models[0].trees)
    assert collect_sorted_rows(
        identify_languages(docs, models[0])
    ) == collect_sorted_rows(identify_languages(docs, models[1]))


def test_filter_drops_documents_in_no_known_language(spark, cluster_plans):
    model = fit_language_model(make_documents_df(spark, LABELLED_DOCS))
    unrecognised_rows = [(7, None), (8, "123"), (9, "漢字かな"), (None, "")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*LABELLED_DOCS[:2], *unrecognised_rows])
    )
    assert sorted(filter_by_language(docs, model).collect()) == docs.collect()[:2]
    assert set(
        collect_by_doc_id(filter_by_language(docs, model, col("lang_pred") == "und"))
    ) == {7, 8, None}


def test_filter_evaluates_each_row_once_and_independently_without_shuffle(
    spark, cluster_plans
):
    model = fit_language_model(make_documents_df(spark, LABELLED_DOCS))
    recognised_rows = [
        (1, "kalo miren"),
        (None, "kalo miren"),
        (None, "kalo miren"),
        (2, generate_text(1, 400_000, SYLLABLES["aa"])),
    ]
    filtered = filter_by_language(
        make_documents_df(
            spark, [(1, "123"), (None, None), *recognised_rows, (2, "")], partitions=1
        ),
        model,
    )
    assert [row[:2] for row in filtered.collect()] == recognised_rows
    plan = get_executed_plan(filtered)
    assert "Exchange" not in plan and plan.count("of_texts(") == 1


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    result = collect_by_doc_id(queries.language_predictions(spark, corpus))
    docs = read_documents(corpus)
    assert {doc_id: row.held_out for doc_id, row in result.items()} == {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs
    }
    held_out = [doc for doc in docs if doc["lang"] and result[doc["doc_id"]].held_out]
    assert (
        np.mean([result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 3 == 1 else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    result = collect_by_doc_id(
        queries.language_predictions(spark, write_documents_dataset(tmp_path, rows))
    )
    assert [result[n].lang_pred for n, _, _ in LABELLED_DOCS] == [
        lang for _, _, lang in LABELLED_DOCS
    ]
