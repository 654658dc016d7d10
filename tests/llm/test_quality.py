"""Tests for quality filtering, checked against a pure Python reference and held-out labels."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col, lit

from catchment.llm import queries
from catchment.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    mark_trusted,
)
from catchment.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def grams(text: str) -> list:
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\s]+", text, re.ASCII)
    return [*tokens, *pairwise([*tokens, None])]


def test_score_is_mean_log_ratio_of_trusted_to_raw_ngram_probabilities(spark):
    texts = [
        "the cat sat, the cat ran.",
        "the dog sat.",
        "BUY!! BUY!! $$$ the",
        "cat $$$",
    ]
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(
        mark_trusted(docs, docs.where("doc_id < 2")), smoothing=0.5
    )
    trusted_counts, raw_counts = (
        Counter(gram for text in subset for gram in grams(text))
        for subset in (texts[:2], texts)
    )
    epsilon = 0.5 / trusted_counts.total()
    ratios = {
        gram: (trusted_counts[gram] / trusted_counts.total() + epsilon)
        / (n / raw_counts.total() + epsilon)
        for gram, n in raw_counts.items()
    }
    expected = [
        sum(math.log(ratios[gram]) for gram in grams(text)) / len(grams(text))
        for text in texts
    ]
    assert [
        row.log_ratio for row in score_quality(docs, model).collect()
    ] == pytest.approx(expected, abs=1e-6)


def test_scores_edge_cases_and_threshold_boundaries_without_python_udfs(
    spark, cluster_plans
):
    distinct_words = [f"w{n}" for n in range(50)]
    half_repeated, over_half_repeated = (
        " ".join(["x"] * count + distinct_words) for count in (50, 51)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n a\na\n\n\n \n \na",
        "ho " * 100_000,
        " ".join(distinct_words[1:]),
        over_half_repeated,
    ]
    texts += [
        half_repeated,
        half_repeated,
        " ".join(distinct_words),
        generate_text(6, 100_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    untrained_model = fit_quality_model(mark_trusted(docs, docs))
    scored = score_quality(
        docs.withColumn("KEPT", lit("old")), untrained_model, min_log_ratio=0.0
    )
    result = scored.collect()
    assert [[row[name] for name in METRIC_COLUMNS] for row in result] == list(
        map(measures, texts)
    )
    assert [row.kept for row in result] == [False] * (len(texts) - 4) + [True] * 4
    assert [row[: len(docs.columns)] for row in result] == docs.collect()
    assert_no_python_udfs(scored)


def test_filter_on_kept_column_does_not_shuffle_or_recompute_metrics(spark):
    scored = score_quality(
        make_documents_df(spark, [(1, generate_text(1, 60))]), QualityModel((0.0,))
    )
    plan = get_executed_plan(scored.where("kept").select("doc_id", "n_words"))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == get_executed_plan(scored).count(
        "regexp_extract_all"
    )


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_root):
    docs, labels = (
        load_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        mark_trusted(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    )
    held_out = score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_query_computes_metrics_for_every_document(spark, corpus):
    result = collect_by_doc_id(queries.quality_verdicts(spark, corpus))
    for doc in read_documents(corpus):
        row = result.pop(doc["doc_id"])
        assert [row[name] for name in METRIC_COLUMNS] == measures(doc["text"])
        assert not (row.kept and row.base_failed)
    assert not result
