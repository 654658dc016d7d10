"""Tests for checkpoint storage, snapshots, versioned tables and running sums."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from catchment import folders
from catchment.operators.averages import sums_per_delivery
from catchment.operators.running_sums import RunningSums
from catchment.plans import lineage
from catchment.settings import BROADCAST_ROWS
from catchment.sources.history import BucketedAppendTable
from catchment.sources.snapshots import SnapshotStore
from catchment.sources.versioned import AppendTable, UpsertTable
from tests.support import (
    configured,
    mock_fail_once,
    get_executed_plan,
    collect_sorted_rows,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with configured(spark, checkpoint_conf):
        first = lineage.materialize(spark.range(5), top=F.max("id"))
        second = lineage.materialize_and_release(first, first.rows.where("id > 2"))
    assert (first.count, first.metrics["top"]) == (5, 4)
    assert collect_sorted_rows(second.rows) == [(3,), (4,)]
    assert list(tmp_path.glob("*/rows-*")) == [Path(second.folder.path)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(mock_session)


def test_uncommitted_snapshot_is_ignored_and_overwritten(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), "id bigint", "round")
    assert snapshots.latest() is None
    snapshots.save(0, spark.range(2), {"origin": "test"})
    spark.range(99).write.parquet(snapshots.path(1))
    assert snapshots.latest() == 0
    with pytest.raises(FileNotFoundError):
        snapshots.load(1)

    snapshots.save(1, spark.range(3))
    assert (snapshots.latest(), snapshots.load(1).count()) == (1, 3)
    assert snapshots.notes(0) == {"origin": "test", "count": 2}
    with pytest.raises(FileExistsError):
        snapshots.save(1, spark.range(4))


def test_append_table_is_idempotent_and_requires_consecutive_versions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.read(0)) == [(0,)]
    with pytest.raises(ValueError, match="precedes"):
        table.append(spark.range(1), 3)


def test_bucketed_table_is_joined_without_shuffle_and_spreads_hot_key(
    spark, tmp_path, cluster_plans
):
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS value")
    table = BucketedAppendTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"]
    )
    for version in range(5):
        table.append(df.where(f"value % 5 = {version}"), version)
    probe_df = spark.range(0, 300, 2).toDF("key")

    joined_df = table.join(lineage.CountedFrame(probe_df.distinct(), 150), 4)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(probe_df, "key")
    )
    join_to_scan_segments = re.findall(
        r"SortMergeJoin(.*?)FileScan", get_executed_plan(joined_df), re.DOTALL
    )
    assert len(join_to_scan_segments) == 2 and not any(
        "Exchange" in segment for segment in join_to_scan_segments
    )
    partition_sizes = Counter(
        joined_df.where("key = 0").select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 500
    assert not spark.catalog.listTables(pattern="catchment_buckets*")

    with configured(spark, {BROADCAST_ROWS.key: "10"}):
        hot_key_df, rare_key_df, missing_key_df = (
            table.join(lineage.CountedFrame(probe_df.where(f"key = {key}"), 1), 4)
            for key in (0, 4, 1)
        )
        assert (
            hot_key_df.count(),
            rare_key_df.collect(),
            missing_key_df.collect(),
        ) == (1_000, [(4, 4)], [])
        assert len(rare_key_df.inputFiles()) == 2 < len(table.read().inputFiles())


def test_upsert_table_returns_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, seen int", ["id"])
    expected = {}
    for version in range(11):
        keys = {version % 3, 10 + version}
        table.upsert(
            spark.range(30)
            .where(col("id").isin(keys))
            .withColumn("seen", lit(version)),
            version,
        )
        expected |= dict.fromkeys(keys, version)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 8
    assert not any(
        directory in file
        for directory in table.superseded()
        for file in table.read().inputFiles()
    )


def make_batch_df(spark, batch_no, *readings):
    rows = [(batch_no, *reading) for reading in readings]
    return spark.createDataFrame(rows, "batch_no int, key_id long, val double")


def test_running_sums_merge_each_batch_exactly_once_in_any_order(spark, tmp_path):
    table = RunningSums(spark, str(tmp_path), "key_id", ["total"])
    later_batch_df = make_batch_df(spark, 5, (1, 10.0), (2, 1.0))
    earlier_batch_df = make_batch_df(spark, 4, (1, 2.0), (1, 2.0), (3, 7.0))
    assert table.merge(later_batch_df, sums_per_delivery) == [5]
    assert table.merge(later_batch_df.union(earlier_batch_df), sums_per_delivery) == [4]
    assert table.merge(earlier_batch_df, sums_per_delivery) == []
    assert collect_sorted_rows(table.read()) == [
        (1, 14.0, 3, 5),
        (2, 1.0, 1, 5),
        (3, 7.0, 1, 4),
    ]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = RunningSums(spark, str(tmp_path), "key_id", ["total"])
    table.merge(make_batch_df(spark, 1, (1, 10.0)), sums_per_delivery)
    monkeypatch.setattr(folders, "write_note", mock_fail_once(folders.write_note))
    with pytest.raises(InterruptedError):
        table.merge(make_batch_df(spark, 2, (1, 5.0)), sums_per_delivery)
    assert collect_sorted_rows(table.read()) == [(1, 10.0, 1, 1)]
    table.merge(make_batch_df(spark, 2, (1, 5.0)), sums_per_delivery)
    assert collect_sorted_rows(table.read()) == [(1, 15.0, 2, 2)]
