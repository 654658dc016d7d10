"""Tests for joins, row numbering and list aggregation, including their handling of key skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from catchment.operators import bags, joins, ordering
from catchment.operators.averages import find_zscore_outliers
from catchment.plans.lineage import CountedFrame
from catchment.plans.skew import find_hot_keys
from catchment.settings import SLICE_ROWS
from tests.support import configured, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 3,000 rows, 2,000 of which are duplicates of the row with key 0."""
    return spark.range(3_000, numPartitions=30).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "-key AS v"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_inner_join_returns_all_matching_pairs_and_drops_null_keys(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, l string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "w")], "key int, r string"
    )
    assert collect_sorted_rows(joins.inner_join(left_df, right_df, "key")) == [
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b", "x"),
        (1, "b", "y"),
    ]


@pytest.mark.parametrize(("lefts", "rights"), [(900, 1), (1, 900), (30, 30)])
def test_inner_join_salts_hot_key_on_either_or_both_sides(
    spark, cluster_plans, lefts, rights
):
    left_df = spark.range(lefts).selectExpr("7 AS key", "id AS l")
    right_df = spark.range(rights).selectExpr("7 AS key", "id AS r")
    joined_df = joins.inner_join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.5


def test_high_fanout_key_is_salted_even_when_inputs_could_be_broadcast(spark):
    left_df, right_df = (
        spark.range(40, numPartitions=1).selectExpr("7 AS key", f"id AS {name}")
        for name in "lr"
    )
    with configured(spark, {SLICE_ROWS.key: "20"}):
        assert max_partition_fraction(joins.inner_join(left_df, right_df, "key")) < 0.5


def test_sorted_join_shuffles_only_inputs_and_salts_hot_key(
    spark, cluster_plans, skewed
):
    boundary_df = spark.sql(
        f"SELECT explode(array({-(2**63)}L, {2**63 - 2}L, {2**63 - 1}L, NULL)) AS key, 0L AS v"
    )
    left_df = skewed.union(boundary_df)
    right_df = (
        spark.range(600).selectExpr("id DIV 2 AS key", "id AS w").union(boundary_df)
    )
    joined_df = joins.sorted_join(left_df, right_df, "key")
    rows = joined_df.collect()
    assert sorted(rows) == collect_sorted_rows(
        left_df.join(right_df, "key")
    ) and rows == sorted(rows, key=lambda row: row.key)
    plan_above_join, plan_below_join = get_executed_plan(joined_df).split(
        "SortMergeJoin"
    )
    assert (
        "Exchange" not in plan_above_join and plan_below_join.count(" Exchange ") == 2
    )
    assert max_partition_fraction(joined_df) < 0.5


def test_sort_with_row_number_is_ordered_without_extra_shuffle(
    spark, cluster_plans, skewed
):
    numbered_df = ordering.sort_with_row_number(skewed, ["key"])
    keys = sorted(row.key for row in skewed.collect())
    assert numbered_df.select("position", "key").collect() == list(
        enumerate(keys, start=1)
    )
    assert "Exchange" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_lookup_uses_sort_merge_join_and_salts_hot_key(
    spark, cluster_plans, skewed, how
):
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "id + 1 AS found")
    joined_df = joins.lookup_join(skewed, CountedFrame(lookup_df, 1_500), "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max_partition_fraction(joined_df) < 0.5


def test_small_lookup_uses_broadcast_join_without_shuffle(spark, skewed):
    plan = get_executed_plan(
        joins.lookup_join(skewed, CountedFrame(spark.range(9).toDF("key"), 9), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_hot_key_table_is_bounded_by_partition_count(spark, cluster_plans):
    assert not find_hot_keys(spark.range(5_000), "id")
    hot_keys = find_hot_keys(spark.range(50_000).selectExpr("id % 50 AS key"), "key")
    assert [num_salts for _, num_salts in hot_keys.table.collect()] == [16] * 4


def test_salting_is_deterministic_when_task_retry_reorders_rows(cluster_plans, skewed):
    df = skewed.withColumn("v", monotonically_increasing_id() % 5)
    hot_keys = find_hot_keys(df, "key")
    assert collect_sorted_rows(hot_keys.scatter(df, "slice")) == collect_sorted_rows(
        hot_keys.scatter(df.sortWithinPartitions(desc("v")), "slice")
    )


def test_sort_balanced_spreads_hot_key_across_partitions(spark, cluster_plans, skewed):
    sorted_df = ordering.sort_balanced(skewed, ["key"])
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max_partition_fraction(sorted_df) < 0.5


def test_row_numbers_are_consecutive_without_single_partition_shuffle(
    spark, cluster_plans, skewed
):
    numbered_df = ordering.add_row_number(skewed, [desc("key")])
    keys = sorted((row.key for row in skewed.collect()), reverse=True)
    assert collect_sorted_rows(numbered_df.select("position", "key")) == list(
        enumerate(keys, start=1)
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_row_numbers_start_at_one_for_hot_null_and_regular_groups(spark, cluster_plans):
    df = spark.range(300).selectExpr(
        "CASE WHEN id >= 200 THEN id DIV 2 WHEN id >= 100 THEN 0 END AS key", "id"
    )
    numbered_df = ordering.add_row_number_per_group(df, "key", ["id"])
    assert collect_sorted_rows(numbered_df.select("id", "position")) == [
        (n, n % (100 if n < 200 else 2) + 1) for n in range(300)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(ordering.get_top_n_per_group(skewed, ["key"], ["v"], 10))
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_top_n_per_group_is_correct_above_window_group_limit_threshold(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        top_n_df = ordering.get_top_n_per_group(df, ["key"], [desc("id")], 2)
        assert collect_sorted_rows(top_n_df) == [
            (96, 0, 2),
            (97, 1, 2),
            (98, 0, 1),
            (99, 1, 1),
        ]


def test_chunks_are_filled_to_size_and_concatenate_to_sorted_lists(
    spark, cluster_plans
):
    values_by_key = {1: [n % 7 for n in range(95)], 2: [5, 3]}
    pairs = [(key, value) for key, values in values_by_key.items() for value in values]
    df = spark.createDataFrame([*pairs, (2, None), (3, None)], "key int, v int")
    chunks_df = bags.collect_sorted_chunks(df, "key", "v", 10)
    assert [len(chunk) for _, _, chunk in collect_sorted_rows(chunks_df)] == [
        10
    ] * 9 + [5, 2]
    expected_lists = [(key, sorted(values)) for key, values in values_by_key.items()]
    assert (
        collect_sorted_rows(bags.concat_chunks(chunks_df, "key", "v"))
        == collect_sorted_rows(bags.collect_sorted_lists(df, "key", "v"))
        == expected_lists
    )


def test_cogroup_returns_empty_list_for_missing_side(spark):
    left_df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "a"), (None, "c")], "key int, l string"
    )
    right_df = spark.createDataFrame([(1, "x"), (2, "y")], "key int, r string")
    assert collect_sorted_rows(bags.cogroup(left_df, right_df, "key")) == [
        (1, ["a", "a", "b"], ["x"]),
        (2, [], ["y"]),
    ]
    expected_chunks = [(1, 0, ["a", "a"], ["x"]), (1, 1, ["b"], []), (2, 0, [], ["y"])]
    assert (
        collect_sorted_rows(bags.cogroup_chunks(left_df, right_df, "key", 2))
        == expected_chunks
    )


def test_zscores_are_invariant_to_large_constant_offset(spark):
    values = [n % 3 / 64 for n in range(40)] + [0.5]
    rows = [
        (key, offset + value)
        for key, offset in enumerate([0.0, 2.0**40])
        for value in values
    ]
    baseline_outlier, shifted_outlier = find_zscore_outliers(
        spark.createDataFrame(rows, "key_id long, val double")
    ).collect()
    assert shifted_outlier.score == pytest.approx(baseline_outlier.score, rel=1e-12)
