"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from catchment.llm import queries
from catchment.llm.bit_slices import find_pairs_within_radius, find_spanning_edges
from catchment.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def generate_near_duplicate_fingerprints(count: int, seed: int = 0) -> list[int]:
    """Generate fingerprints, most of them within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.97
            else rng.getrandbits(64)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 63])
def test_find_pairs_within_radius_matches_brute_force(radius):
    sizes = np.array([1, 2, 61, 64, 65, 1, 200, 3])
    fingerprints = generate_near_duplicate_fingerprints(sizes.sum())
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    pairs = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), sizes, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, right in combinations(range(len(fingerprints)), 2)
        if bucket_ids[left] == bucket_ids[right]
        and (fingerprints[left] ^ fingerprints[right]).bit_count() <= radius
    ]


def test_dense_bucket_yields_spanning_tree_instead_of_all_pairs():
    nodes, roots = find_spanning_edges(
        np.arange(2048, dtype=np.uint64)[::-1], np.array([2048]), 3
    )
    assert nodes.tolist() == list(range(1, 2048)) and not roots.any()


@pytest.mark.parametrize(("radius", "bucket_limit"), [(3, 2048), (3, 30), (1, 10)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_limit):
    fingerprints = dict(enumerate(generate_near_duplicate_fingerprints(600, radius)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    grouped_df = group_fingerprints(fingerprints_df, radius, bucket_limit)
    assert dict(
        collect_sorted_rows(grouped_df.drop("fingerprint"))
    ) == reference_components(fingerprints, radius)


def test_groups_transitive_chain_and_hot_fingerprint_with_cluster_plans(
    spark, cluster_plans
):
    chain = [(100 - step, 2 ** (3 * step) - 1) for step in range(12)]
    rows = [*chain, *((n, 0) for n in range(200, 400)), (1, 2**37 - 1)]
    grouped_df = group_fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    )
    assert collect_sorted_rows(grouped_df) == sorted(
        (doc_id, fingerprint, 1 if doc_id == 1 else 89) for doc_id, fingerprint in rows
    )


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    docs_df = make_documents_df(
        spark, enumerate(["one", "twö words", "now three words"])
    )
    assert collect_sorted_rows(compute_fingerprints(docs_df)) == collect_sorted_rows(
        docs_df.select("doc_id", xxhash64("text"))
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(8, 5000)
    rows = [
        (9, text),
        (4, text.upper()),
        (4, text.upper()),
        (6, f"{text} more"),
        (None, text),
        (20, generate_text(9, 99)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS[:5], 30)])
    )
    groups = collect_sorted_rows(find_near_duplicates(docs_df).drop("fingerprint"))
    assert groups == [
        (None, 4),
        (4, 4),
        (4, 4),
        (6, 4),
        (9, 4),
        (20, 20),
        *((n, 30) for n in range(30, 35)),
    ]
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        docs_df.collect()[i] for i in (1, 5, 6)
    ]


def test_near_duplicate_groups_query_matches_brute_force(spark, corpus):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in read_documents(corpus)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_components(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, corpus)) == expected
