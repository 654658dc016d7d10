"""Queries that replay a stored table through a streaming job, restart it halfway, and return the final result."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from catchment.queries.dataset import Dataset
from catchment.streaming.edges import (
    DailyTopNodes,
    DistinctEdges,
    InDegrees,
    PartitionLabels,
)
from catchment.streaming.points import OnlineKMeans, PointLabeller
from catchment.streaming.readings import HourlyAverages
from catchment.streaming.replay import replay_as_stream
from catchment.streaming.staff import StaffStreamJoin


def _replay_table(
    dataset: Dataset, table: str, order: str = "batch_no"
) -> Iterator[DataFrame]:
    return replay_as_stream(dataset.table(table), order, dataset.new_folder("inbox"))


def stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a table of in-degrees from the edge stream."""
    dataset = Dataset(spark, data_dir)
    stream = InDegrees(spark, dataset.new_folder("stream"))
    for edges in _replay_table(dataset, "graph_edges"):
        stream.start(edges).awaitTermination()
    return stream.table.read()


def stream_daily_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top ten nodes by in-degree, updating past days for late-arriving edges."""
    dataset = Dataset(spark, data_dir)
    stream = DailyTopNodes(spark, dataset.new_folder("stream"))
    for edges in _replay_table(dataset, "graph_edges"):
        stream.start(edges).awaitTermination()
    return stream.table.read()


def stream_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream that may deliver the same edge more than once."""
    dataset = Dataset(spark, data_dir)
    stream = DistinctEdges(spark, dataset.new_folder("stream"))
    for edges in _replay_table(dataset, "graph_edges"):
        stream.start(edges).awaitTermination()
    return stream.table.read()


def stream_graph_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update partition labels from the edge stream."""
    dataset = Dataset(spark, data_dir)
    stream = PartitionLabels(spark, dataset.new_folder("stream"), dataset.seeds())
    for edges in _replay_table(dataset, "graph_edges"):
        stream.start(edges).awaitTermination()
    return stream.table.read()


def stream_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages per key, updating past hours for late-arriving readings."""
    dataset = Dataset(spark, data_dir)
    stream = HourlyAverages(spark, dataset.new_folder("stream"))
    for readings in _replay_table(dataset, "readings"):
        stream.start(readings).awaitTermination()
    return stream.table.read()


def stream_employee_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the employee and department file streams, regardless of which side arrives first."""
    dataset = Dataset(spark, data_dir)
    stream = StaffStreamJoin(spark, dataset.new_folder("stream"))
    inputs = (
        _replay_table(dataset, table, "file_id")
        for table in ("employee_lines", "department_lines")
    )
    for employees, departments in zip(*inputs, strict=True):
        stream.start(employees, departments).awaitTermination()
    return stream.table.read()


def stream_label_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each well-formed point line with its nearest centroid, appending the results as files arrive."""
    dataset = Dataset(spark, data_dir)
    stream = PointLabeller(spark, dataset.new_folder("stream"), dataset.centroids())
    for lines in _replay_table(dataset, "point_lines", "file_id"):
        for query in stream.start(lines):
            query.awaitTermination()
    return stream.labelled()


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the centroids after each batch of points, without reassigning earlier points."""
    dataset = Dataset(spark, data_dir)
    stream = OnlineKMeans(spark, dataset.new_folder("stream"), dataset.centroids())
    for points in _replay_table(dataset, "points"):
        stream.start(points).awaitTermination()
    return stream.centroids()
