"""Tests for each stage of the corpus pipeline, and for all queries on an empty corpus."""

import inspect
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from catchment.llm import queries
from catchment.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "kalo miren tusha"
    texts = [generate_text(n, 100_000 if n == 7 else 80) for n in range(40)]
    valid_rows = [
        (n, f"{text}\n{footer}", "aa" if n % 5 else None, "abcdefg"[n % 7])
        for n, text in enumerate(texts)
    ]
    non_alphabetic_rows = list(enumerate([*EDGE_CASE_TEXTS[:5], "12 34"], 100))
    duplicate_rows = [
        valid_rows[0],
        (50, texts[1], "aa", None),
        (51, f"{footer}\n{texts[2].capitalize()}", "aa", "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *valid_rows,
                *non_alphabetic_rows,
                *duplicate_rows,
                (52, footer, "aa", "a"),
            ],
        )
    )

    outputs, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs)
    language_filtered, cleaned, deduplicated, mixed, encoded = outputs

    assert sorted(row.doc_id for row in language_filtered.collect()) == [
        0,
        *range(40),
        50,
        51,
        52,
    ]
    assert sorted(row.doc_id for row in cleaned.collect()) == [0, *range(40), 50, 51]
    assert {
        n: (row.text, row.n_chars) for n, row in collect_by_doc_id(deduplicated).items()
    } == {
        n: (text, len(text))
        for n, text in enumerate([f"{texts[0]}\n{footer}", *texts[1:]])
    }
    assert all(row in deduplicated.collect() for row in mixed.limit(3).collect())
    assert set(Counter(row.doc_id for row in mixed.collect()).values()) == {1, 2}
    reference_processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = sorted(
        (row.doc_id, reference_processor.encode(row.text)) for row in mixed.collect()
    )
    assert collect_sorted_rows(encoded.select("doc_id", "ids")) == expected


def test_keeps_one_copy_of_text_duplicated_across_sources(spark, tmp_path):
    text = "\n".join(generate_text(n, 30) for n in range(4))
    docs = make_documents_df(
        spark, [(n, text, "aa", source) for n, source in enumerate("abcdefg", 3)]
    )
    cleaned = corpus_pipeline.remove_shared_lines(spark, docs, str(tmp_path))
    assert collect_sorted_rows(cleaned) == [(3, text, "aa", "a", len(text))]


def test_full_pipeline_keeps_most_documents_with_at_most_two_copies_each(spark, corpus):
    copies = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus).where("n_tokens > 0").collect()
    )
    assert len(copies) > 750 and max(copies.values()) == 2


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert result.columns[0] == "doc_id" and result.collect() == []
