"""Locality-aware block partitioning of large graphs, for iterative algorithms that send wide values along every edge.

A join shuffles a vertex's value once per edge. Here it is shuffled once per block that holds a neighbour, and each task
aggregates within its block. A few rounds of label propagation assign the blocks, so that most edges stay inside one.
The assignment affects only shuffle volume, never the result: at worst a value is still shuffled once per edge.

Each edge is stored in both directions in its receiver's *home* block, where each vertex also has a self-loop. A *hub*
has too many edges for that. They are stored in their senders' blocks, and each block emits a partial sum for the hub.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from catchment.plans.lineage import cached, is_broadcastable, materialize
from catchment.plans.parcels import (
    MESSAGE_SCHEMA,
    encode_messages,
    decode_messages,
    serialize_arrays,
    find_run_starts,
    unpack,
)
from catchment.settings import BLOCK_EDGES, SHUFFLE_PARTITIONS, SLICE_ROWS

# Additional rounds barely reduce the edge cut.
_LABEL_PROPAGATION_ROUNDS = 4
_LABELS_PER_BLOCK = 1024

# Vertices are assigned to a block by label up to this multiple of the mean load.
_MAX_LOAD_FACTOR = 1.25

# The minimum degree of a hub, and the expected sample count of a vertex exactly at the hub threshold.
_MIN_HUB_EDGES = 1000
_SAMPLES_PER_HUB = 20

# The number of edges a task buffers before partitioning them.
_PARTITION_BATCH_ROWS = 250_000


class EdgeBlock(NamedTuple):
    """The edges of one block in a CSR-like format, grouped by receiver at the offsets ``starts``.

    Per edge, ``slots`` is the index of its sender in ``senders``, ``weights`` is its multiplicity (0 only for
    a self-loop), and ``outward`` is whether an input edge points from the receiver to the sender. The routing
    table pairs the receiver indices in ``routed`` with the blocks that need them in ``routes``.
    """

    senders: np.ndarray
    receivers: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    outward: np.ndarray
    routes: np.ndarray
    routed: np.ndarray

    def per_link(self, values: np.ndarray) -> np.ndarray:
        """Repeat each receiver's value once for each of its edges."""
        return values.repeat(np.diff(self.starts, append=len(self.slots)))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-edge values by receiver."""
        return np.add.reduceat(values, self.starts)

    def send(self, values: np.ndarray) -> pa.Table:
        """Build the messages that route each receiver's row of ``values`` to the blocks that need it."""
        return encode_messages(
            self.routes, self.receivers[self.routed], values[self.routed]
        )


@dataclass(frozen=True, eq=False)
class BlockLayout:
    """The number of blocks, and the sorted hub ids with their degrees."""

    count: int
    hubs: np.ndarray
    hub_degrees: np.ndarray

    def is_hub(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ``ids`` that are hubs, whose edges are split across blocks."""
        return pd.Index(ids).isin(self.hubs)

    def degrees(self, block: EdgeBlock) -> np.ndarray:
        """Return each receiver's number of neighbours in the whole graph."""
        degrees = block.sums(block.weights > 0)
        is_hub = self.is_hub(block.receivers)
        degrees[is_hub] = self.hub_degrees[
            self.hubs.searchsorted(block.receivers[is_hub])
        ]
        return degrees

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per ``block``."""
        return df.repartitionById(self.count, "block")


@dataclass(frozen=True)
class CachedEdgeBlocks:
    """Cached edge blocks. Only the messages between them are shuffled."""

    layout: BlockLayout
    rows: DataFrame

    def each(
        self, func: Callable[[int, EdgeBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's id and edges, and return the resulting rows."""
        return _map_messages(
            self.rows,
            lambda block_id, *arrays: func(block_id, EdgeBlock(*arrays)),
            schema,
        )

    def vertices(self) -> DataFrame:
        """Return each vertex's ``id``, ``degree`` and home ``block``."""
        layout = self.layout

        def get_home_vertices(block_id, block):
            is_home = block.sums(block.weights == 0) > 0
            home_blocks = np.full(is_home.sum(), block_id, np.int32)
            return pa.table(
                {
                    "id": block.receivers[is_home],
                    "degree": layout.degrees(block)[is_home],
                    "block": home_blocks,
                }
            )

        return self.each(get_home_vertices, "id bigint, degree bigint, block int")

    def post(self, values: DataFrame) -> DataFrame:
        """Build messages to all neighbours from each ``id``, home ``block`` and value columns of one numeric type."""

        def build_messages(block, table):
            matrix = np.column_stack(
                [
                    column.to_numpy()
                    for column in table.drop_columns(["id", "block"]).columns
                ]
            )
            return block.send(
                _sum_by_id(block.receivers, table["id"].to_numpy(), matrix).T.astype(
                    matrix.dtype
                )
            )

        return self._meet(values, build_messages, MESSAGE_SCHEMA)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[EdgeBlock, np.ndarray], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each block and its message matrix (a column per sender), returning rows or new messages."""
        return self._meet(
            messages,
            lambda block, table: func(
                block, _sum_by_id(block.senders, *decode_messages(table))
            ),
            schema,
        )

    def _meet(
        self,
        df: DataFrame,
        func: Callable[[EdgeBlock, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def apply_to_cogroup(block_table, incoming_table):
            return (
                func(EdgeBlock(*unpack(block_table["links"][0])), incoming_table)
                if len(block_table)
                else pa.table({})
            )

        # Rename the columns to avoid ambiguous references, since the messages derive from the same table.
        blocks = self.rows.toDF("number", "links").groupBy("number")
        return blocks.cogroup(self.layout.deal(df).groupBy("block")).applyInArrow(
            apply_to_cogroup, schema
        )


@dataclass(frozen=True)
class EdgePlacement:
    """All edges, encoded in ``parcels`` as messages to their assigned blocks."""

    layout: BlockLayout
    parcels: DataFrame

    @contextmanager
    def blocks(self) -> Iterator[CachedEdgeBlocks]:
        """Build the edge blocks and cache them for the duration of the ``with`` block."""
        blocks_df = (
            self.layout.deal(self.parcels)
            .groupBy("block")
            .applyInArrow(_make_block_builder(self.layout), MESSAGE_SCHEMA)
        )
        with cached(
            self.layout.deal(blocks_df).sortWithinPartitions("block")
        ) as cached_df:
            # Spark only uses a cache's partitioning once the cache is materialized.
            cached_df.count()
            yield CachedEdgeBlocks(self.layout, cached_df)

    def edges(self) -> DataFrame:
        """Return ``src``, ``dst`` and ``block`` for every distinct edge, plus a self-loop for every vertex.

        All edges of a source are in the same block, unless ``is_hub`` is true.
        """
        layout = self.layout

        def to_directed_edges(block_id, senders, receivers, weights, outward, _):
            mask = outward | (weights == 0)
            src = receivers[mask]
            block_ids = np.full(mask.sum(), block_id, np.int32)
            return pa.table(
                {
                    "src": src,
                    "dst": senders[mask],
                    "block": block_ids,
                    "is_hub": layout.is_hub(src),
                }
            )

        return _map_messages(
            self.parcels,
            to_directed_edges,
            "src bigint, dst bigint, block int, is_hub boolean",
        )


def should_use_blocks(edges: DataFrame) -> bool:
    """Return whether the graph is large enough to justify the cost of block partitioning."""
    return not is_broadcastable(edges.sparkSession, 2 * edges.count())


@contextmanager
def placed(
    listed: DataFrame, edges: DataFrame, finer: int = 1
) -> Iterator[EdgePlacement]:
    """Assign the ``listed`` vertices and the ``edges`` to blocks for the duration of the ``with`` block.

    Algorithms that use a lot of memory per edge can request up to ``finer`` times as many, smaller blocks.
    """
    layout = _plan_block_layout(listed, edges)
    # Smaller blocks save memory but increase the edge cut, so their size limit is not reduced below SLICE_ROWS.
    max_split_factor = max(
        BLOCK_EDGES.of(edges.sparkSession) // SLICE_ROWS.of(edges.sparkSession), 1
    )
    final_layout = replace(layout, count=min(finer, max_split_factor) * layout.count)
    edges_with_loops = (
        edges.select("src", "dst")
        .union(listed.select("id", "id"))
        .selectExpr("bigint(src)", "bigint(dst)")
    )
    with EdgePlacement(
        layout,
        edges_with_loops.dropna().mapInArrow(
            partial(_partition_by_hash, layout), MESSAGE_SCHEMA
        ),
    ).blocks() as blocks:
        messages = blocks.each(
            lambda _, block: _propagate_majority_labels(
                layout, block, _init_labels(layout, block.senders)
            ),
            MESSAGE_SCHEMA,
        )
        for _ in range(_LABEL_PROPAGATION_ROUNDS - 1):
            messages = blocks.deliver(
                messages, partial(_propagate_majority_labels, layout)
            )
        labels = materialize(messages)
        try:
            partial_loads = blocks.deliver(
                labels.rows,
                partial(_compute_block_loads, final_layout),
                "place bigint, links bigint",
            )
            indices, edge_counts = (
                partial_loads.groupBy("place").sum("links").toArrow().columns
            )
            loads = np.zeros(final_layout.count + len(final_layout.hubs), np.int64)
            loads[indices.to_numpy()] = edge_counts.to_numpy()
            block_loads, hub_degrees = np.split(loads, [final_layout.count])
            repartition_func = partial(
                _repartition_edges,
                final_layout,
                _MAX_LOAD_FACTOR * block_loads.mean() / block_loads.clip(min=1),
            )
            yield EdgePlacement(
                replace(final_layout, hub_degrees=hub_degrees),
                blocks.deliver(labels.rows, repartition_func),
            )
        finally:
            labels.discard()


def merge_hub_partials(partials: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per ``id`` with the columns named by ``aggregations``, which merge each hub's partial results."""
    hubs = (
        partials.where("is_hub")
        .groupBy("id")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    return partials.where("NOT is_hub").select("id", *aggregations).union(hubs)


def _plan_block_layout(listed: DataFrame, edges: DataFrame) -> BlockLayout:
    """Choose enough blocks to bound their size and keep the cluster busy, and detect hubs by sampling.

    A hub's partial sums are sent from every block to every block, so its degree must exceed the number of block pairs.
    Hence there are fewer hubs than a block has edges.
    """
    spark = edges.sparkSession
    num_stored_edges = 2 * edges.count() + listed.count()
    num_tasks = min(
        SHUFFLE_PARTITIONS.of(spark),
        2 * spark.sparkContext.defaultParallelism,
        num_stored_edges // SLICE_ROWS.of(spark),
    )
    num_blocks = max(num_stored_edges // BLOCK_EDGES.of(spark) + 1, num_tasks)
    hub_threshold = min(
        max(num_blocks * num_blocks, _MIN_HUB_EDGES), BLOCK_EDGES.of(spark)
    )
    sample_rate = min(1.0, _SAMPLES_PER_HUB / hub_threshold)
    sampled_endpoints = (
        edges.where("src != dst")
        .sample(sample_rate, seed=0)
        .selectExpr("explode(array(src, dst)) AS id")
    )
    hub_counts = (
        sampled_endpoints.groupBy("id")
        .count()
        .where(col("count") >= sample_rate * hub_threshold)
    )
    hubs = np.sort(hub_counts.toArrow()["id"].to_numpy()).astype(np.int64)
    return BlockLayout(num_blocks, hubs, np.zeros_like(hubs))


def _map_messages(
    messages: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches):
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["cells"]):
                yield from func(block_id, *unpack(payload)).to_batches()

    return messages.mapInArrow(map_batches, schema)


def _sum_by_id(
    target_ids: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` by id, returning one column for each of the sorted ``target_ids``."""
    indices = target_ids.searchsorted(ids)
    indices[target_ids.take(indices, mode="clip") != ids] = len(target_ids)
    return np.stack(
        [np.bincount(indices, column, len(target_ids) + 1)[:-1] for column in values.T]
    )


def _hash_to_buckets(ids: np.ndarray, num_buckets: int, salt: int = 0) -> np.ndarray:
    return (
        pd.util.hash_array(pd.util.hash_array(ids) + np.uint64(salt))
        % np.uint64(num_buckets)
    ).astype(np.int32)


def _build_edge_messages(
    layout: BlockLayout,
    endpoints: tuple,
    home_blocks: tuple,
    weights: np.ndarray,
    outward: np.ndarray,
) -> pa.Table:
    """Route edges by the ``home_blocks`` of their (sender, receiver) ``endpoints``, with each reverse edge's block."""
    blocks = np.where(layout.is_hub(endpoints[1]), *home_blocks)
    reverse_blocks = np.where(layout.is_hub(endpoints[0]), *reversed(home_blocks))
    order = np.lexsort((endpoints[1], blocks))
    return encode_messages(
        *(
            column[order]
            for column in (blocks, *endpoints, weights, outward, reverse_blocks)
        )
    )


def _partition_by_hash(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    for first_batch in batches:
        buffered_batches, num_rows = [first_batch], len(first_batch)
        while (
            num_rows < _PARTITION_BATCH_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered_batches.append(batch)
            num_rows += len(batch)
        src, dst = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        endpoints = np.concatenate([dst, src, layout.hubs]), np.concatenate(
            [src, dst, layout.hubs]
        )
        home_blocks = tuple(_hash_to_buckets(ids, layout.count) for ids in endpoints)
        weights = (endpoints[0] != endpoints[1]).astype(np.uint8)
        outward = np.arange(len(endpoints[0])) < len(src)
        yield from _build_edge_messages(
            layout, endpoints, home_blocks, weights, outward
        ).to_batches()


def _make_block_builder(layout: BlockLayout) -> Callable[[pa.Table], pa.Table]:
    """Return a function that builds an :class:`EdgeBlock`, merging duplicate edges and adding missing self-loops."""

    def build_block(messages):
        block_id, edge_arrays = messages["block"][0].as_py(), decode_messages(messages)
        home_ids = pd.unique(edge_arrays[1])
        home_ids = home_ids[~layout.is_hub(home_ids)]
        edge_arrays = [
            np.append(*pair)
            for pair in zip(
                edge_arrays, np.broadcast_arrays(home_ids, home_ids, 0, False, block_id)
            )
        ]
        (sender_idx, senders), (receiver_idx, receivers) = (
            pd.factorize(ids, sort=True) for ids in edge_arrays[:2]
        )
        order = np.argsort(receiver_idx * len(senders) + sender_idx)
        run_starts = find_run_starts(receiver_idx[order], sender_idx[order])
        weights = np.add.reduceat(edge_arrays[2][order], run_starts)
        outward = np.logical_or.reduceat(edge_arrays[3][order], run_starts)
        receiver_idx, sender_idx, reverse_blocks = (
            column[order[run_starts]]
            for column in (receiver_idx, sender_idx, edge_arrays[4])
        )

        hub_route_keys = np.add.outer(
            np.arange(layout.count) * len(receivers),
            np.flatnonzero(layout.is_hub(receivers)),
        )
        route_keys = np.sort(
            np.append(reverse_blocks * len(receivers) + receiver_idx, hub_route_keys)
        )
        routing_table = (
            part.astype(np.int32)
            for part in np.divmod(
                route_keys[find_run_starts(route_keys)], len(receivers)
            )
        )
        weights = weights.astype(np.min_scalar_type(weights.max()))
        block = EdgeBlock(
            senders,
            receivers,
            find_run_starts(receiver_idx),
            sender_idx.astype(np.int32),
            weights,
            outward,
            *routing_table,
        )
        return pa.table(
            {
                "block": pa.array([block_id], pa.int32()),
                "cells": [serialize_arrays(*block)],
            }
        )

    return build_block


def _init_labels(layout: BlockLayout, ids: np.ndarray) -> np.ndarray:
    """Return pseudo-random initial labels. Hubs always have label 0, which is excluded from voting."""
    return np.where(
        layout.is_hub(ids),
        0,
        _hash_to_buckets(ids, layout.count * _LABELS_PER_BLOCK, salt=1),
    )[None]


def _propagate_majority_labels(
    layout: BlockLayout, block: EdgeBlock, heard: np.ndarray
) -> pa.Table:
    """Send each receiver's most frequent incoming label, breaking ties by highest label."""
    num_labels = layout.count * _LABELS_PER_BLOCK
    votes = np.sort(
        block.per_link(np.arange(len(block.receivers)) * num_labels)
        + heard[0].astype(np.int64)[block.slots]
    )
    run_starts = find_run_starts(votes)
    receiver_idx, labels = np.divmod(votes[run_starts], num_labels)
    scores = np.diff(run_starts, append=len(votes)) * (labels > 0) * num_labels + labels
    majority_labels = (
        np.maximum.reduceat(scores, find_run_starts(receiver_idx)) % num_labels
    )
    return block.send(
        np.where(layout.is_hub(block.receivers), 0, majority_labels).astype(np.int32)[
            :, None
        ]
    )


def _assign_blocks(
    layout: BlockLayout, admitted: np.ndarray, block: EdgeBlock, heard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the senders' and receivers' home blocks: by label for each block's ``admitted`` fraction, else by hash."""

    def assign_home_blocks(ids, labels):
        preferred_blocks = labels.astype(np.int32) % layout.count
        is_admitted = (labels > 0) & (
            _hash_to_buckets(ids, 1 << 30, salt=2)
            < admitted[preferred_blocks] * (1 << 30)
        )
        return np.where(
            is_admitted, preferred_blocks, _hash_to_buckets(ids, layout.count)
        )

    return assign_home_blocks(block.senders, heard[0]), assign_home_blocks(
        block.receivers, _sum_by_id(block.receivers, block.senders, heard.T)[0]
    )


def _compute_block_loads(
    layout: BlockLayout, block: EdgeBlock, heard: np.ndarray
) -> pa.Table:
    """Return this block's partial edge counts for each prospective home block, followed by those for each hub."""
    _, home_blocks = _assign_blocks(layout, np.ones(layout.count), block, heard)
    indices = np.where(
        layout.is_hub(block.receivers),
        layout.count + layout.hubs.searchsorted(block.receivers),
        home_blocks,
    )
    edge_counts = np.bincount(indices, block.sums(block.weights > 0)).astype(np.int64)
    return pa.table(
        {"place": np.flatnonzero(edge_counts), "links": edge_counts[edge_counts > 0]}
    )


def _repartition_edges(
    layout: BlockLayout, admitted: np.ndarray, block: EdgeBlock, heard: np.ndarray
) -> pa.Table:
    sender_blocks, receiver_blocks = _assign_blocks(layout, admitted, block, heard)
    endpoints = block.senders[block.slots], block.per_link(block.receivers)
    home_blocks = sender_blocks[block.slots], block.per_link(receiver_blocks)
    return _build_edge_messages(
        layout, endpoints, home_blocks, block.weights, block.outward
    )
