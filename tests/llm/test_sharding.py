"""Tests for sharding: exact shard sizes, uniformity, and independence from Spark's input splits."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from catchment.llm import queries
from catchment.llm.sharding import (
    ShuffleConfig,
    sample_hypergeometric,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_documents,
    with_conflicting_columns,
)
from tests.support import configured, get_executed_plan, collect_sorted_rows


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    for shard in range(num_shards):
        expected_size = len(rows) // num_shards + (shard < len(rows) % num_shards)
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(expected_size)
        )


def chi_square_statistic(observed: Counter, probabilities: dict) -> float:
    assert observed.keys() <= probabilities.keys()
    return sum(
        (observed[key] - observed.total() * p) ** 2 / (observed.total() * p)
        for key, p in probabilities.items()
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 0, 3, 4])
    observed = Counter(
        tuple(sample_hypergeometric(rng, population, 4).tolist()) for _ in range(5000)
    )
    outcomes = [(a, 0, b, 4 - a - b) for a in range(3) for b in range(4) if a + b <= 4]
    probabilities = {
        outcome: math.prod(map(math.comb, population.tolist(), outcome))
        / math.comb(9, 4)
        for outcome in outcomes
    }
    assert chi_square_statistic(observed, probabilities) < 29.6


def test_shard_assignments_are_uniformly_distributed():
    configs = (ShuffleConfig(2, seed, block_rows=2) for seed in range(2000))
    observed = Counter(
        tuple(np.concatenate([config.destinations(5, block) for block in range(3)]))
        for config in configs
    )
    assert len(observed) == math.comb(5, 2)
    assert chi_square_statistic(observed, dict.fromkeys(observed, 0.1)) < 27.9


def test_separately_sampled_matrix_rows_have_exact_marginals():
    config = ShuffleConfig(7, block_rows=100, cell_rows=40)
    matrix = np.array([config.matrix_row(1234, block) for block in range(13)])
    assert matrix.sum(axis=1).tolist() == [100] * 12 + [34]
    assert matrix.sum(axis=0).tolist() == config.cell_sizes(1234).ravel().tolist()
    assert config.cell_sizes(1234).max() <= 40


def test_matrix_row_scales_to_thirty_billion_documents():
    config = ShuffleConfig(40, cell_rows=1 << 22)
    assert config.matrix_row(30 * 10**9, 123_456).sum() == config.block_rows


def test_shard_table_shuffles_once_and_is_independent_of_input_splits(spark, tmp_path):
    path = str(tmp_path / "table")
    config = ShuffleConfig(3, block_rows=700, cell_rows=400)
    spark.range(0, 3001, 1, 2).write.option("parquet.block.size", 1024).parquet(path)
    sharded_df = shard_table(spark, path, config)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert abs(np.corrcoef(rows, rowvar=False)[0, 1:]).max() < 0.07
    assert get_executed_plan(sharded_df).count(" Exchange ") == 1
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_sorted_rows(shard_table(spark, path, config)) == sorted(rows)
    assert collect_sorted_rows(
        shard_table(spark, path, ShuffleConfig(3, 1, 700, 400))
    ) != sorted(rows)

    assert collect_sorted_rows(
        write_shards(sharded_df, str(tmp_path / "out")).select(*sharded_df.columns)
    ) == sorted(rows)
    part_files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    assert [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ] == list(range(1000))


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_shard_rows_preserves_all_columns_of_edge_case_rows(
    spark, cluster_plans, shards
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (99, generate_text(5, 100_000)),
        *[(7, "copy", "en", "hot")] * 25,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "_metadata", lit(0)
    )
    result = shard_rows(
        docs_df.withColumn("Shard", lit("old")), ShuffleConfig(shards, block_rows=8)
    ).collect()
    assert_shards_balanced_and_contiguous(result, shards)
    assert sorted(repr(row[:-2]) for row in result) == sorted(
        repr(row[:]) for row in docs_df.collect()
    )


def test_shuffled_shards_query_assigns_every_document(spark, corpus):
    result = collect_by_doc_id(queries.shuffled_shards(spark, corpus))
    assert_shards_balanced_and_contiguous(result.values(), 40)
    for doc in read_documents(corpus):
        row = result.pop(doc["doc_id"])
        text_bytes = (doc["text"] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "rows",
            None,
        )
    assert not result
