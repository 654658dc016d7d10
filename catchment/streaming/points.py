"""Streaming jobs that label and cluster points."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from catchment.operators.clustering import lloyd
from catchment.operators.clustering.assignment import assign_clusters
from catchment.operators.clustering.blocks import PointBlocks, filter_finite_points
from catchment.operators.clustering.centroids import Centroids, ModelHistory, SavedModel
from catchment.plans.lineage import cached
from catchment.sources.layouts import OK, POINT
from catchment.streaming.runner import for_each_batch, create_stream_writer


class PointLabeller:
    """Validates input lines (``file_id``, ``line_no``, ``line``) and labels each point with its nearest centroid.

    Both outputs are file sinks, whose metadata logs provide exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str, centroids: Centroids):
        self._spark = spark
        self._folder = folder
        self._centroids = centroids

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume two streaming queries, one per output."""
        outputs = {
            "labelled": assign_clusters(POINT.accepted(lines), self._centroids).drop(
                "distance"
            ),
            "quarantine": POINT.check(lines)
            .where(col("verdict") != OK)
            .drop(*POINT.columns),
        }
        return [
            create_stream_writer(
                df, f"{self._folder}/checkpoint/{name}", interval
            ).start(f"{self._folder}/{name}", "parquet")
            for name, df in outputs.items()
        ]

    def labelled(self) -> DataFrame:
        """Return ``file_id``, ``line_no``, ``x``, ``y`` and ``cid`` for the lines accepted so far."""
        schema = "file_id bigint, line_no bigint, x double, y double, cid bigint"
        return self._spark.read.schema(schema).parquet(f"{self._folder}/labelled")

    def quarantined(self) -> DataFrame:
        """``file_id``, ``line_no``, ``line`` and ``verdict`` of the rejected lines so far."""
        schema = "file_id bigint, line_no bigint, line string, verdict string"
        return self._spark.read.schema(schema).parquet(f"{self._folder}/quarantine")


class OnlineKMeans:
    """Updates each centroid to the running mean of its assigned points after every input batch (``batch_no``).

    Each point is assigned once, using the centroid positions from before its input batch. The model retains
    those positions until a higher ``batch_no`` arrives, so an input batch may span any number of micro-batches.
    A late point that arrives after a later input batch has started is treated as part of that later batch.
    """

    def __init__(self, spark: SparkSession, folder: str, start: Centroids):
        self._spark = spark
        self._folder = folder
        self._start = start
        self._history = ModelHistory(spark, f"{folder}/models")

    def start(self, points: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return for_each_batch(
            filter_finite_points(points).select("batch_no", "x", "y"),
            self._folder,
            self._learn,
            interval,
        )

    def centroids(self) -> DataFrame:
        """Return the current centroids as ``cid``, ``x``, ``y`` and the assigned point count ``n``."""
        model = self._current()
        return model.centroids.to_frame(self._spark, n=model.counts)

    def _current(self) -> SavedModel:
        positions = self._start.positions
        initial_metadata = {
            "delivery": None,
            "assigning": positions.tolist(),
            "sums": np.zeros_like(positions).tolist(),
        }
        return self._history.latest() or SavedModel(
            0, self._start, np.zeros(len(self._start), np.int64), initial_metadata
        )

    def _learn(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self._current()
        with cached(batch_df.sortWithinPartitions("batch_no")) as points:
            for (batch_no,) in (
                points.select("batch_no")
                .distinct()
                .orderBy("batch_no")
                .toLocalIterator()
            ):
                # When a micro-batch is replayed after a restart, skip the input batches it already applied.
                if model.number == 0 or [batch_id, batch_no] > model.notes["progress"]:
                    model = _update_model(
                        model,
                        points.where(col("batch_no") == batch_no),
                        batch_id,
                        batch_no,
                    )
                    self._history.save(model)


def _update_model(
    model: SavedModel, points: DataFrame, batch_id: int, batch_no: int
) -> SavedModel:
    """Return the model updated with ``points``, which may be only part of input batch ``batch_no``."""
    ids = model.centroids.ids
    positions = model.centroids.positions
    metadata = model.notes
    if metadata["delivery"] is None or batch_no > metadata["delivery"]:
        metadata = metadata | {"delivery": batch_no, "assigning": positions.tolist()}
    step = lloyd.step(
        PointBlocks.of(points),
        Centroids(ids, np.reshape(metadata["assigning"], positions.shape)),
    )
    counts = model.counts + step.counts
    sums = np.reshape(metadata["sums"], step.sums.shape) + step.sums
    means = np.divide(
        sums, counts[:, None], out=positions.copy(), where=counts[:, None] > 0
    )
    metadata = metadata | {"progress": [batch_id, batch_no], "sums": sums.tolist()}
    return SavedModel(model.number + 1, Centroids(ids, means), counts, metadata)
