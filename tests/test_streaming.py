"""Streaming results must match batch results for any micro-batch split and after a failure before the commit."""

import random
from datetime import UTC, date, datetime
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from catchment import folders
from catchment.operators.clustering.centroids import Centroids
from catchment.sources.tables import LINES_SCHEMA, SCHEMAS
from catchment.streaming.edges import (
    DailyTopNodes,
    DistinctEdges,
    InDegrees,
    PartitionLabels,
)
from catchment.streaming.points import OnlineKMeans, PointLabeller
from catchment.streaming.readings import HourlyAverages
from catchment.streaming.runner import read_parquet_stream
from catchment.streaming.staff import StaffStreamJoin
from tests import brute_force
from tests.support import mock_fail_once, collect_sorted_rows

MONDAY = datetime(2025, 3, 3, 23, 30, tzinfo=UTC)
TUESDAY = datetime(2025, 3, 4, tzinfo=UTC)
TWO_CENTROIDS = Centroids(np.array([0, 1]), np.array([(0.0, 0.0), (10.0, 0.0)]))


class FileStreamSource:
    """A Parquet source directory that tests append to one file at a time, streamed as one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema

    def deliver(self, *rows):
        self._spark.createDataFrame(list(rows), self._schema).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)
        return read_parquet_stream(
            self._spark, self._folder, self._schema, files_per_batch=1
        )


@pytest.fixture
def edges(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", SCHEMAS["graph_edges"])


@pytest.fixture(params=["before the marker", "after the marker"])
def die_and_restart(request, monkeypatch):
    """Fail a stream just before or after a marker write, before Spark commits the batch, and then restart it."""

    def run(start_query, fail_after_writes=0):
        failing_write = mock_fail_once(
            folders.write_note,
            after=fail_after_writes,
            completes=request.param == "after the marker",
        )
        monkeypatch.setattr(folders, "write_note", failing_write)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_in_degrees_count_each_row_once(spark, tmp_path, edges, die_and_restart):
    stream = InDegrees(spark, str(tmp_path / "stream"))
    stream.start(
        edges.deliver((1, 5, TUESDAY, 1), (None, 6, None, 1), (1, None, MONDAY, 1))
    ).awaitTermination()
    edges.deliver((2, 5, MONDAY, 2))
    edges_df = edges.deliver((2, 5, MONDAY, 3))
    die_and_restart(lambda: stream.start(edges_df))
    result_df = stream.table.read().selectExpr(
        "node", "cnt", "unix_seconds(last_seen_at)"
    )
    assert collect_sorted_rows(result_df) == [(5, 3, TUESDAY.timestamp()), (6, 1, None)]


def test_late_readings_update_hourly_average_without_changing_session_conf(
    spark, tmp_path
):
    readings = FileStreamSource(spark, tmp_path / "inbox", SCHEMAS["readings"])
    stream = HourlyAverages(spark, str(tmp_path / "stream"))
    original_conf = spark.conf.getAll
    query = stream.start(
        readings.deliver((1, 2.0, MONDAY, 1), (1, 9.0, TUESDAY, 1)),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(stream.table.read().select("n", "mean")) == [
            (1, 2.0),
            (1, 9.0),
        ]
        readings.deliver((1, 4.0, MONDAY, 12), (1, 5.0, None, 12))
        query.processAllAvailable()
        assert collect_sorted_rows(stream.table.read().select("n", "mean")) == [
            (1, 9.0),
            (2, 3.0),
        ]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_late_edges_update_previous_day_ranking(spark, tmp_path, edges):
    stream = DailyTopNodes(spark, str(tmp_path / "stream"), n=2)
    edges.deliver(
        *[(0, node, MONDAY, 1) for node in (1, 1, 2, 2, 3)], (0, 7, TUESDAY, 1)
    )
    stream.start(edges.deliver(*[(0, 3, MONDAY, 9)] * 2)).awaitTermination()
    assert collect_sorted_rows(stream.table.read()) == [
        (date(2025, 3, 3), 1, 3, 3),
        (date(2025, 3, 3), 2, 1, 2),
        (date(2025, 3, 4), 1, 7, 1),
    ]


def test_distinct_edges_deduplicates_across_batches(
    spark, tmp_path, edges, die_and_restart
):
    stream = DistinctEdges(spark, str(tmp_path / "stream"))
    edges.deliver((1, 2, None, 2), (1, 2, MONDAY, 1), (1, None, None, 1))
    edges_df = edges.deliver((1, 2, TUESDAY, 3), (2, 1, None, 3), (3, 3, None, 4))
    die_and_restart(lambda: stream.start(edges_df), fail_after_writes=1)
    assert collect_sorted_rows(stream.table.read()) == [(1, 2, 1), (2, 1, 3), (3, 3, 4)]


def test_partition_labels_match_reference_after_every_batch(
    spark, tmp_path, edges, die_and_restart
):
    batches = [
        [(10, 11), (11, 12), (12, 13), (13, 14)],
        [(2, 10)],
        [(1, 10), (1, 1)],
        [(2, 12)],
    ]
    stream = PartitionLabels(
        spark, str(tmp_path / "stream"), spark.range(1, 4), rounds=3
    )
    for batch in batches:
        edges_df = edges.deliver(*[(src, dst, None, 1) for src, dst in batch])
    die_and_restart(lambda: stream.start(edges_df), fail_after_writes=3)
    for version in range(len(batches)):
        cumulative_edges = [edge for batch in batches[: version + 1] for edge in batch]
        assert collect_sorted_rows(
            stream.table.read(version)
        ) == brute_force.compute_labels(cumulative_edges, [1, 2, 3], 3)


def test_stream_join_appends_each_match_once_regardless_of_arrival_order(
    spark, tmp_path, die_and_restart
):
    # The employee records are synthetic.
    employees, departments = (
        FileStreamSource(spark, tmp_path / name, "line string")
        for name in ("employees", "departments")
    )
    stream = StaffStreamJoin(spark, str(tmp_path / "stream"))
    stream.start(
        employees.deliver(("Ann,1,Road",), ("bad",)), departments.deliver(("Stores,2",))
    ).awaitTermination()
    assert stream.table.read().collect() == []
    input_dfs = employees.deliver(
        ("Bo,02,Quay",), ("Ann,1,Road",)
    ), departments.deliver(("Sales,1",))
    die_and_restart(lambda: stream.start(*input_dfs), fail_after_writes=1)
    assert collect_sorted_rows(stream.table.read()) == [
        (1, "Ann", "Sales", "Road")
    ] * 2 + [(2, "Bo", "Stores", "Quay")]


def test_point_lines_are_labelled_or_quarantined_exactly_once(spark, tmp_path):
    lines = FileStreamSource(spark, tmp_path / "inbox", LINES_SCHEMA)
    stream = PointLabeller(spark, str(tmp_path / "stream"), TWO_CENTROIDS)
    for file_id in (1, 2):
        for query in stream.start(
            lines.deliver((file_id, 0, f"{4 + file_id},0"), (file_id, 1, "NaN,0"))
        ):
            query.awaitTermination()
    assert collect_sorted_rows(stream.labelled()) == [
        (1, 0, 5.0, 0.0, 0),
        (2, 0, 6.0, 0.0, 1),
    ]
    assert collect_sorted_rows(stream.quarantined()) == [
        (1, 1, "NaN,0", "bad_number"),
        (2, 1, "NaN,0", "bad_number"),
    ]


def test_online_kmeans_applies_each_delivery_once_when_batch_is_replayed(
    spark, tmp_path, die_and_restart
):
    points = FileStreamSource(spark, tmp_path / "inbox", SCHEMAS["points"])
    stream = OnlineKMeans(spark, str(tmp_path / "stream"), TWO_CENTROIDS)
    # The second point is assigned to centroid 0 only because the first delivery has moved that centroid.
    points_df = points.deliver((1, 4.0, 0.0, 1), (2, 6.0, 0.0, 2), (3, 2.0, 0.0, 3))
    die_and_restart(lambda: stream.start(points_df), fail_after_writes=1)
    assert collect_sorted_rows(stream.centroids()) == [
        (0, 4.0, 0.0, 3),
        (1, 10.0, 0.0, 0),
    ]


def test_online_kmeans_result_is_unchanged_when_delivery_spans_batches(
    spark, tmp_path, die_and_restart
):
    points = FileStreamSource(spark, tmp_path / "inbox", SCHEMAS["points"])
    stream = OnlineKMeans(spark, str(tmp_path / "stream"), TWO_CENTROIDS)
    # The point at x=6 would be assigned to centroid 0 if the first part of its delivery had moved that centroid to x=4.
    points.deliver((1, 4.0, 0.0, 1))
    points_df = points.deliver((2, 6.0, 0.0, 1), (3, 2.0, 0.0, 2))
    die_and_restart(lambda: stream.start(points_df), fail_after_writes=1)
    assert collect_sorted_rows(stream.centroids()) == [
        (0, 3.0, 0.0, 2),
        (1, 6.0, 0.0, 1),
    ]

    stream.start(points.deliver((4, 4.5, 0.0, 1))).awaitTermination()
    assert collect_sorted_rows(stream.centroids()) == [
        (0, 3.5, 0.0, 3),
        (1, 6.0, 0.0, 1),
    ]


def test_twelve_micro_batches_match_batch_results_and_are_compacted(
    spark, tmp_path, cluster_plans
):
    rng = random.Random(3)
    pairs = [
        (rng.choice([0, rng.randrange(150)]), rng.randrange(150)) for _ in range(360)
    ]
    sources = [
        FileStreamSource(spark, tmp_path / "inbox" / str(index), schema)
        for index, schema in enumerate(
            [SCHEMAS["graph_edges"], "line string", "line string"]
        )
    ]
    for day, batch in enumerate(batched(pairs, 30)):
        edges_df = sources[0].deliver(*[(src, dst, None, day) for src, dst in batch])
        employees_df = sources[1].deliver(
            *[(f"e{dst},{src},Road",) for src, dst in batch]
        )
        departments_df = sources[2].deliver(*[(f"d{src},{dst}",) for src, dst in batch])

    distinct = DistinctEdges(spark, str(tmp_path / "distinct"))
    staff = StaffStreamJoin(spark, str(tmp_path / "staff"))
    labels = PartitionLabels(spark, str(tmp_path / "labels"), spark.range(3), rounds=3)
    for query in [
        distinct.start(edges_df),
        labels.start(edges_df),
        staff.start(employees_df, departments_df),
    ]:
        query.awaitTermination()

    assert collect_sorted_rows(distinct.table.read()) == sorted(
        (*pair, pairs.index(pair) // 30) for pair in set(pairs)
    )
    assert collect_sorted_rows(labels.table.read()) == brute_force.compute_labels(
        pairs, range(3), 3
    )
    assert collect_sorted_rows(labels.edges.read()) == sorted(
        {(src, dst) for src, dst in pairs if src != dst}
    )
    matches = [
        (dno, f"e{name}", f"d{dept_name}", "Road")
        for dno, name in pairs
        for dept_name, dept_dno in pairs
        if dept_dno == dno
    ]
    assert collect_sorted_rows(staff.table.read()) == sorted(matches)
    for table in (distinct.table, labels.table, labels.edges, staff.table):
        assert (
            table.version() == 11
            and len({Path(file).parent for file in table.read().inputFiles()}) == 3
        )
