"""Tests for source mixing, checked against a reference budget redistribution that uses exact fractions."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from catchment.llm import queries
from catchment.llm.mixing import apply_mix, plan_mix, compute_source_sizes, with_weights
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
from tests.support import collect_sorted_rows


def compute_standard_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, Fraction(3 * sum(sizes.values()), 2)
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def build_mix_plan(spark, docs, weights: list[tuple], **options):
    weights_df = spark.createDataFrame(weights, "source string, weight double")
    return plan_mix(with_weights(compute_source_sizes(docs), weights_df), **options)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_documents_df(
        spark,
        [
            (n, "w " * size, None, name)
            for n, (name, size) in enumerate(zip("abc", (10, 40, 150)))
        ],
    )
    plan = build_mix_plan(
        spark, docs, [("a", 6.0), ("b", 1.0), ("c", 1.0)], budget=1.0, max_repeats=2
    )
    assert collect_sorted_rows(plan.rows) == [
        ("a", 10, 20, 2),
        ("b", 40, 80, 2),
        ("c", 150, 100, pytest.approx(2 / 3)),
    ]
    saturated_plan = build_mix_plan(
        spark,
        docs,
        [("a", 1.0), ("a", 1.0), ("b", 1.0), ("z", 9.0)],
        budget=9.0,
        max_repeats=2,
    )
    assert collect_sorted_rows(saturated_plan.rows.select("source", "rate")) == [
        ("a", 2),
        ("b", 2),
        ("c", 0),
    ]
    with pytest.raises(ValueError, match="negative"):
        build_mix_plan(spark, docs, [("a", -1.0)])


def test_copy_count_is_floor_or_ceil_of_sampling_rate(spark, cluster_plans):
    docs = make_documents_df(
        spark, [(n, "word", None, "hot" if n % 3 else None) for n in range(6000)]
    )
    plan = build_mix_plan(
        spark, docs, [("hot", 9.0), (None, 1.0)], budget=10_000 / 6000
    )
    mixed = apply_mix(docs, plan)
    emitted = collect_sorted_rows(mixed.select("doc_id", "copy"))
    copies = Counter(doc_id for doc_id, _ in emitted)
    assert emitted == [(n, copy) for n in range(6000) for copy in range(copies[n])]
    for is_hot_source, rate in ((True, 2.25), (False, 0.5)):
        source_copies = [copies[n] for n in range(6000) if bool(n % 3) == is_hot_source]
        assert set(source_copies) == {math.floor(rate), math.ceil(rate)}
        assert sum(source_copies) / len(source_copies) == pytest.approx(rate, abs=0.04)
    assert (
        collect_sorted_rows(
            apply_mix(docs.repartition(5), plan).select("doc_id", "copy")
        )
        == emitted
    )
    assert (
        collect_sorted_rows(apply_mix(docs, plan, seed=1).select("doc_id", "copy"))
        != emitted
    )
    assert_no_python_udfs(mixed)


def test_upsampling_edge_cases_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (5, "one"),
        (99, generate_text(7, 100_000)),
        (98, None, None, "wordless"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    mixed = apply_mix(
        docs, build_mix_plan(spark, docs, [(None, 1.0), ("wordless", 1.0)], budget=2.0)
    )
    expected = docs.where("source IS NULL").drop("target").collect() * 2
    assert sorted(
        map(repr, mixed.drop("source_size", "target", "copy").collect())
    ) == sorted(map(repr, expected))


def test_query_meets_every_source_target_within_tolerance(spark, corpus):
    mixed = queries.source_mix(spark, corpus)
    result = collect_by_doc_id(mixed)
    docs = read_documents(corpus)
    assert {doc_id: row.size for doc_id, row in result.items()} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    rows_by_source = {doc["source"]: [] for doc in docs}
    for doc in docs:
        rows_by_source[doc["source"]].append(result[doc["doc_id"]])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_standard_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= 2 * math.hypot(
            *(row.size for row in rows)
        )
    assert_no_python_udfs(mixed)
