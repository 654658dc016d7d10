"""Conversions between edge tables and adjacency lists (``id``, ``adjacent``)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, size, struct

from catchment.operators.bags import (
    CHUNK_SIZE,
    collect_sorted_chunks,
    concat_chunks,
    collect_sorted_lists,
)
from catchment.plans.lineage import materialize

# Maximum neighbours per adjacency list chunk: about 2 MB as a line of text.
MAX_NEIGHBOURS_PER_LINE = 100_000


def explode_adjacency_lists(adjacency: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per neighbour, with ``extra_columns``, its 1-based list ``position``, ``src`` and ``dst``."""
    exploded = adjacency.select(*extra_columns, "id", posexplode("adjacent"))
    return exploded.selectExpr(
        *extra_columns, "pos + 1 AS position", "id AS src", "col AS dst"
    )


def merge_adjacency_lists(adjacency: DataFrame) -> DataFrame:
    """Return one row per ``id``, with its lists concatenated in ``file_id`` and ``line_no`` order.

    Also returns ``degree`` and ``line_count``. Graph jobs do not need this step, as they accept duplicate ids.
    """
    lines = adjacency.select(
        "id", struct("file_id", "line_no", "adjacent").alias("lines")
    )
    return (
        collect_sorted_lists(lines, "id", "lines")
        .selectExpr(
            "id",
            "flatten(lines.adjacent) AS adjacent",
            "bigint(size(lines)) AS line_count",
        )
        .selectExpr("id", "adjacent", "bigint(size(adjacent)) AS degree", "line_count")
    )


def build_adjacency_chunks(
    edges: DataFrame, chunk_size: int = MAX_NEIGHBOURS_PER_LINE
) -> DataFrame:
    """Return each vertex's sorted out-neighbours in chunks of bounded size, as ``id``, ``piece`` and ``adjacent``.

    A sink vertex (one with only incoming edges) gets a single empty chunk.
    """
    chunks = materialize(
        collect_sorted_chunks(edges, "src", "dst", chunk_size).toDF(
            "id", "piece", "adjacent"
        )
    ).rows
    sinks = materialize(
        edges.selectExpr("dst AS id")
        .distinct()
        .join(chunks.where("piece = 0"), "id", "anti")
    ).rows
    return chunks.union(sinks.selectExpr("id", "0L AS piece", "array() AS adjacent"))


def concat_adjacency_chunks(
    chunks: DataFrame, chunk_size: int = MAX_NEIGHBOURS_PER_LINE
) -> DataFrame:
    """Merge :func:`build_adjacency_chunks` output into one row per vertex, shuffling only lists that fill a chunk."""
    is_complete = (col("piece") == 0) & (size("adjacent") < chunk_size)
    return (
        chunks.where(is_complete)
        .drop("piece")
        .union(concat_chunks(chunks.where(~is_complete), "id", "adjacent"))
    )


def build_in_neighbour_chunks(
    edges: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each node's sorted in-neighbours in chunks, as ``node``, ``piece`` and ``sources``."""
    return collect_sorted_chunks(edges, "dst", "src", chunk_size).toDF(
        "node", "piece", "sources"
    )
