"""Tests for exact deduplication, checked against a Python dict and reference SQL."""

from hashlib import sha256
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from catchment.llm import exact_dedup, queries, queries_sql
from catchment.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from catchment.llm.exact_dedup import (
    delete_digests,
    drop_duplicates,
    find_duplicates,
    insert_documents,
    lookup_documents,
)
from catchment.settings import BROADCAST_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents_dataset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    configured,
    collect_sorted_rows,
    run_duckdb_sql,
    measure_shuffle_bytes,
)


def digest(value) -> bytes:
    return sha256(str(value).encode()).digest()


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=200))
def test_cuckoo_filter_behaves_like_dict(operations):
    cuckoo, expected = CuckooFilter(buckets=1), {}
    for is_insert, value in operations:
        if not is_insert:
            cuckoo.delete(digest(value))
            expected.pop(value, None)
        elif value not in expected:
            cuckoo.insert(digest(value), value)
            expected[value] = value
    assert [cuckoo.get(digest(value)) for value in range(61)] == [
        expected.get(value) for value in range(61)
    ]
    assert sorted(record for _, _, record in cuckoo) == sorted(expected)


def test_cuckoo_filter_resizes_only_at_high_load_and_has_few_false_positives():
    cuckoo = CuckooFilter()
    for value in range(14_000):
        cuckoo.insert(digest(value), value)
    assert cuckoo.buckets * SLOTS_PER_BUCKET == 16_384
    assert all(cuckoo.get(digest(value)) == value for value in range(14_000))
    false_positives = [
        value for value in range(-60_000, 0) if cuckoo.hits(digest(value))
    ]
    assert 0 < len(false_positives) < 30
    assert all(cuckoo.get(digest(value)) is None for value in false_positives)


def test_delete_preserves_other_digest_with_same_fingerprint():
    cuckoo = CuckooFilter()
    stored_digest = bytes(32)
    colliding_digest = bytes(31) + b"\x01"
    cuckoo.insert(stored_digest, "one")
    cuckoo.delete(colliding_digest)
    assert cuckoo.hits(colliding_digest) and (
        cuckoo.get(stored_digest),
        cuckoo.get(colliding_digest),
    ) == ("one", None)


def test_deduplicates_edge_cases_and_hot_key_when_task_memory_limit_is_exceeded(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_TASK_BYTES", 3000)
    long_text = generate_text(10, 400_000)
    groups = [
        [(2, None), (3, "")],
        [(4, " "), (5, "\n\t\x0b\x0c\r ")],
        [(6, "a b"), (6, "a b"), (7, "a \r\n b"), (None, "a\tb")],
        [(8, "a b ")],
        [(9, "A b")],
        [(10, "a\u00a0b")],
        [(11, long_text), (12, long_text.replace(" ", "  "))],
        [(13, f"{long_text}!")],
        [(n, "hot") for n in range(100, 400)],
        *([(n, f"rare {n}"), (n + 100, f"rare\n{n}")] for n in range(500, 560)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [row for group in groups for row in group]
        ).repartition(3)
    )
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in groups
        for doc_id, _ in group
    ]
    assert sorted(
        map(repr, collect_sorted_rows(find_duplicates(docs).drop("text_sha256")))
    ) == sorted(map(repr, expected))
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        group[0] for group in groups
    ]


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_saved_index_supports_inserts_and_deletes(spark, tmp_path, partitions):
    initial_docs = make_documents_df(
        spark, [(n, f"text {n % 900}") for n in range(1000)]
    )
    new_docs = make_documents_df(
        spark, [(-1, "text  5"), (2000, "text 6"), (2001, "text 7"), (2002, "new")]
    )
    digests_to_delete = [
        (digest("text 7").hex(),),
        (digest("never seen").hex(),),
        (None,),
        ("not hexadecimal",),
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        insert_documents(initial_docs).write.parquet(str(tmp_path / "index"))
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        saved = spark.read.parquet(str(tmp_path / "index"))
        pruned = delete_digests(
            saved, spark.createDataFrame(digests_to_delete * 2, "text_sha256 string")
        )
        extended = insert_documents(new_docs, pruned)
    assert (pruned.count(), extended.count()) == (899, 901)
    before, after = (
        collect_sorted_rows(lookup_documents(new_docs, index).drop("text_sha256"))
        for index in (pruned, extended)
    )
    assert before == [
        (-1, 5, 2, False),
        (2000, 6, 2, False),
        (2001, None, 0, False),
        (2002, None, 0, False),
    ]
    assert after == [
        (-1, -1, 3, True),
        (2000, 6, 3, False),
        (2001, 2001, 1, True),
        (2002, 2002, 1, True),
    ]


def test_digest_match_is_verified_against_stored_content(spark):
    docs = make_documents_df(spark, [(1, "a text")])
    # Simulate a hash collision by changing the content stored under a digest.
    tampered_index = insert_documents(docs).withColumn("content", lit(b"another text"))
    with pytest.raises(PythonException, match="same digest"):
        insert_documents(docs, tampered_index)


@pytest.mark.parametrize("broadcast_rows", ["1000000", "-1"])
@pytest.mark.parametrize("tasks", [1, 2])
def test_hash_collision_raises_instead_of_merging_texts(
    spark, monkeypatch, tasks, broadcast_rows
):
    # Simulate a hash collision by giving every text the same digest.
    monkeypatch.setattr(F, "sha2", lambda content, bits: lit(digest("any").hex()))
    docs = spark.range(0, 2, 1, tasks).selectExpr(
        "nullif(id, 0) AS doc_id", "concat('text ', id) AS text"
    )
    with configured(spark, {BROADCAST_ROWS.key: broadcast_rows}), pytest.raises(
        PythonException, match="same digest"
    ):
        find_duplicates(docs)


@pytest.mark.parametrize("broadcast_rows", ["1000000", "20"])
def test_unique_texts_are_not_shuffled(spark, broadcast_rows):
    texts = [generate_text(n, 1500) for n in range(600)]
    docs = make_documents_df(spark, enumerate([*texts, *texts[:40], *["hot"] * 2000]))
    _, full_shuffle_bytes = measure_shuffle_bytes(
        spark, docs.repartition("doc_id").collect
    )
    with configured(
        spark,
        {
            BROADCAST_ROWS.key: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_rows(
                find_duplicates(docs).select("doc_id", "keep_id")
            ),
        )
    assert result == list(enumerate([*range(600), *range(40), *[640] * 2000]))
    assert shuffle_bytes < full_shuffle_bytes / 3


@pytest.mark.parametrize("broadcast_rows", ["1000000", "-1"])
@pytest.mark.parametrize("copies", [0, 1, 2])
def test_edge_cases_and_duplicate_rows_match_reference_sql(
    spark, tmp_path, copies, broadcast_rows
):
    data_dir = write_documents_dataset(
        tmp_path, list(enumerate(EDGE_CASE_TEXTS)) * copies
    )
    with configured(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        result = queries.exact_duplicate_groups(spark, data_dir).toArrow()
    assert_tables_equal(
        result, run_duckdb_sql(queries_sql.EXACT_DUPLICATE_GROUPS, data_dir)
    )


@pytest.mark.parametrize("limit", [1, 7, 100])
def test_every_digest_match_is_verified_regardless_of_broadcast_limit(
    spark, monkeypatch, limit
):
    verify_spy = Mock(wraps=exact_dedup._verify)
    broadcast_spy = Mock(wraps=broadcast)
    monkeypatch.setattr(exact_dedup, "_verify", verify_spy)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    duplicate_rows = [
        (None, None),
        (-1, ""),
        *((n, f"text{' ' * (n % 2 + 1)}{n // 2}") for n in range(400)),
    ]
    with configured(spark, {BROADCAST_ROWS.key: str(limit)}):
        find_duplicates(make_documents_df(spark, [*duplicate_rows, (400, "once")]))
    assert set(duplicate_rows) <= set(
        collect_sorted_rows(verify_spy.call_args.args[0].select("doc_id", "text"))
    )
    assert max(call.args[0].count() for call in broadcast_spy.call_args_list) <= limit


def test_keeps_all_documents_when_texts_are_unique(spark):
    result = find_duplicates(
        make_documents_df(spark, [(None, "a"), (1, None), (1, "b")])
    )
    assert collect_sorted_rows(result.drop("text_sha256")) == [
        (None, None, 1, True),
        (1, 1, 1, True),
        (1, 1, 1, True),
    ]


def test_query_matches_reference_sql(spark, corpus):
    expected = run_duckdb_sql(queries_sql.EXACT_DUPLICATE_GROUPS, corpus)
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, corpus).toArrow(), expected
    )
