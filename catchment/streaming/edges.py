"""Streaming jobs over edges with columns ``src``, ``dst``, ``seen_at`` and ``batch_no``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc
from pyspark.sql.streaming import StreamingQuery

from catchment.functions.times import utc_day
from catchment.operators.graph import traversal
from catchment.operators.graph.edges import drop_incomplete_edges
from catchment.operators.joins import lookup_join
from catchment.operators.ordering import get_top_n_per_group
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    is_broadcastable,
    materialize,
    materialize_and_release,
)
from catchment.sources.history import BucketedAppendTable
from catchment.sources.versioned import UpsertTable
from catchment.streaming.runner import for_each_batch, for_each_update

_EDGE_KEY_COLUMNS = ["src", "dst"]


class InDegrees:
    """Maintains the in-degree (``cnt``) and latest incoming edge time (``last_seen_at``) per ``node`` in ``table``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = UpsertTable(
            spark,
            f"{folder}/table",
            "node bigint, cnt bigint, last_seen_at timestamp",
            ["node"],
        )

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        in_degrees = (
            edges.where("dst IS NOT NULL")
            .groupBy(col("dst").alias("node"))
            .agg(count("*").alias("cnt"), F.max("seen_at").alias("last_seen_at"))
        )
        return for_each_update(in_degrees, self._folder, self.table.upsert, interval)


class DailyTopNodes:
    """Maintains the top ``n`` nodes by in-degree per UTC ``day`` in ``table``, including late-arriving edges."""

    def __init__(self, spark: SparkSession, folder: str, n: int = 10):
        self._folder = folder
        self._n = n
        schema = "day date, position int, node bigint, cnt bigint"
        self.table = UpsertTable(spark, f"{folder}/table", schema, ["day", "position"])

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        daily_counts = (
            edges.where("dst IS NOT NULL AND seen_at IS NOT NULL")
            .groupBy(utc_day("seen_at").alias("day"), col("dst").alias("node"))
            .agg(count("*").alias("cnt"))
        )
        return for_each_update(daily_counts, self._folder, self._rerank, interval)

    def _rerank(self, updates: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so a day's new top N comes from its previous top N and the top N updated nodes.
        previous_top = self.table.read(batch_id - 1).join(
            updates.select("day").distinct(), "day", "semi"
        )
        candidates = (
            self._best(updates)
            .unionByName(previous_top)
            .groupBy("day", "node")
            .agg(F.max("cnt").alias("cnt"))
        )
        self.table.upsert(self._best(candidates), batch_id)

    def _best(self, counts: DataFrame) -> DataFrame:
        return get_top_n_per_group(counts, ["day"], [desc("cnt"), "node"], self._n)


def _filter_unseen_edges(
    edges: DataFrame,
    history: BucketedAppendTable,
    bucket_keys: list[str],
    batch_id: int,
) -> MaterializedFrame:
    """Return the ``edges`` that no earlier micro-batch has written to ``history``.

    ``edges`` must already be deduplicated, and ``history`` must be bucketed by ``bucket_keys``.
    """
    batch = materialize(edges)
    if batch_id == 0:
        return batch
    lookup_keys = batch.rows.select(*bucket_keys)
    existing_edges = history.join(
        CountedFrame(
            lookup_keys if bucket_keys == _EDGE_KEY_COLUMNS else lookup_keys.distinct(),
            batch.count,
        ),
        batch_id - 1,
    )
    if is_broadcastable(edges.sparkSession, batch.count):
        existing_edges = existing_edges.join(
            broadcast(batch.rows), _EDGE_KEY_COLUMNS, "semi"
        )
    return materialize_and_release(
        batch, batch.rows.join(existing_edges, _EDGE_KEY_COLUMNS, "anti")
    )


class DistinctEdges:
    """Deduplicates edges, appending each new (``src``, ``dst``) pair to ``table`` with its ``first_batch_no``.

    The output table doubles as the deduplication state. ``dropDuplicates`` would copy it into the state store,
    shuffle every duplicate of a hot key, and pick an arbitrary ``batch_no`` within a micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = BucketedAppendTable(
            spark,
            f"{folder}/table",
            "src bigint, dst bigint, first_batch_no int",
            _EDGE_KEY_COLUMNS,
        )

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return for_each_batch(
            edges.dropna(subset=_EDGE_KEY_COLUMNS),
            self._folder,
            self._add_unseen,
            interval,
        )

    def _add_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        distinct_edges = batch_df.groupBy(*_EDGE_KEY_COLUMNS).agg(
            F.min("batch_no").alias("first_batch_no")
        )
        new_edges = _filter_unseen_edges(
            distinct_edges, self.table, _EDGE_KEY_COLUMNS, batch_id
        )
        self.table.append(new_edges.rows, batch_id)
        new_edges.discard()


class PartitionLabels:
    """Maintains ``id``, ``centroid`` and ``depth`` in ``table`` for vertices reachable from the seeds so far.

    ``edges`` stores the deduplicated edges. Updates are incremental: each micro-batch looks up only the labels
    and edges affected by its own edges, and writes only the labels that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seeds: DataFrame,
        rounds: int = traversal.DEFAULT_ROUNDS,
    ):
        self._folder = folder
        self._seeds = seeds
        self._rounds = rounds
        self.edges = BucketedAppendTable(
            spark, f"{folder}/edges", "src bigint, dst bigint", ["src"]
        )
        self.table = BucketedAppendTable(
            spark,
            f"{folder}/table",
            traversal.STATE_SCHEMA,
            ["id"],
            traversal.closest_label,
        )

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return for_each_batch(
            drop_incomplete_edges(edges).where("src != dst"),
            self._folder,
            self._extend,
            interval,
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        new_edges = _filter_unseen_edges(
            batch_df.distinct(), self.edges, ["src"], batch_id
        )
        self.edges.append(new_edges.rows, batch_id)
        if batch_id == 0:
            self.table.append(
                traversal.propagate_labels(
                    new_edges.rows, self._seeds, self._rounds
                ).rows,
                batch_id,
            )
        else:
            updates = self._improvements(new_edges.rows, batch_id)
            self.table.append(updates.rows, batch_id)
            updates.discard()
        new_edges.discard()

    def _improvements(self, new_edges: DataFrame, batch_id: int) -> MaterializedFrame:
        lookup_labels = partial(self.table.join, version=batch_id - 1)
        src_ids = materialize(new_edges.selectExpr("src AS id").distinct())
        src_labels = materialize_and_release(
            src_ids,
            traversal.closest_label(lookup_labels(src_ids)).withColumnRenamed(
                "id", "src"
            ),
        )
        candidates = lookup_join(new_edges, src_labels, "src").selectExpr(
            "dst AS id", "centroid", "depth + 1 AS depth"
        )
        updates = traversal.compute_label_updates(
            candidates,
            lookup_labels,
            partial(self.edges.join, version=batch_id),
            self._rounds,
        )
        src_labels.discard()
        return updates
