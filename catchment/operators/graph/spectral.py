"""Spectral clustering: embed vertices using the graph's leading eigenvectors, then run k-means. Needs no seed vertices."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from catchment.operators.clustering.assignment import assign_clusters
from catchment.operators.clustering.blocks import PointBlocks
from catchment.operators.clustering.seeding import fit_kmeans_parallel
from catchment.operators.graph.degrees import compute_directed_degrees
from catchment.operators.graph.edges import (
    EdgeIndex,
    get_listed_and_self_loop_ids,
    materialize_neighbour_table,
)
from catchment.operators.graph.link_blocks import (
    CachedEdgeBlocks,
    should_use_blocks,
    placed,
    merge_hub_partials,
)
from catchment.plans.lineage import (
    CountedFrame,
    materialize,
    materialized,
    materialize_and_release,
)

# Fraction of the mean degree added to every degree. Without it, each small component or dangling chain
# would get its own leading eigenvector.
_REGULARIZATION = 0.2

# Weight of a vertex's own coordinates in each update. Damps eigenvectors that alternate in sign along edges.
_INERTIA = 0.3

# Iterations between orthonormalizations. The columns take longer than this to become nearly collinear.
_ORTHONORMALIZE_EVERY = 12


@dataclass(frozen=True)
class Embedding:
    """A vertex embedding. ``rows`` holds ``id``, ``degree`` and a unit vector in the columns named by ``axes``."""

    rows: DataFrame
    axes: list[str]


def compute_embedding(
    vertices: DataFrame,
    neighbours: CountedFrame,
    edge_index: EdgeIndex,
    dimensions: int,
    rounds: int = 12,
    seed: int = 0,
) -> Embedding:
    """Embed ``vertices`` and the vertices of an indexed neighbour table so that well-connected ones are close.

    Uses subspace iteration: random coordinates are multiplied by the regularized, normalized adjacency matrix
    ``rounds`` times. Each multiplication sends the coordinates along the edges and sums them per vertex.
    """
    axes, init_exprs = _init_random_coordinates(dimensions, seed)
    state = materialize(
        compute_directed_degrees(vertices, neighbours.rows, "src").selectExpr(
            "id", "degree", *init_exprs
        )
    )
    degree_offset = _REGULARIZATION * neighbours.count / max(state.count, 1)

    coords = state.rows
    for iteration in range(1, rounds + 1) if neighbours.count else ():
        state = materialize_and_release(
            state,
            _multiply_by_adjacency(
                CountedFrame(coords, state.count), axes, edge_index, degree_offset
            ),
        )
        should_orthonormalize = (
            iteration == rounds or iteration % _ORTHONORMALIZE_EVERY == 0
        )
        coords = (
            _orthonormalize(state.rows, axes) if should_orthonormalize else state.rows
        )
    return Embedding(_normalize_rows(coords, axes), axes)


def _multiply_by_adjacency(
    coords: CountedFrame, axes: list[str], edge_index: EdgeIndex, degree_offset: float
) -> DataFrame:
    """Sum the coordinates of each vertex's neighbours, normalized by the square root of both endpoints' degrees."""
    scale = f"sqrt(degree + {degree_offset}D)"
    scaled_exprs = [f"{axis} / {scale} AS {axis}" for axis in axes]
    equivalent_row_count = coords.count * math.ceil(len(axes) / 4)
    messages = edge_index.follow(
        coords.rows.selectExpr("id", *scaled_exprs), equivalent_row_count
    ).select("id", *axes)
    self_terms = coords.rows.selectExpr(
        "id", "degree", *(f"{_INERTIA}D * {axis} * {scale} AS {axis}" for axis in axes)
    )
    return (
        self_terms.unionByName(messages, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("max(degree) AS degree"),
            *(F.expr(f"sum({axis}) AS {axis}") for axis in axes),
        )
        .selectExpr("id", "degree", *scaled_exprs)
    )


def compute_embedding_in_blocks(
    vertices: CountedFrame,
    blocks: CachedEdgeBlocks,
    dimensions: int,
    rounds: int = 12,
    seed: int = 0,
) -> Embedding:
    """Variant of :func:`compute_embedding` for a large graph, given as edge ``blocks`` and their ``vertices``.

    Initialization and iterations are the same. Sums are computed in double precision and shuffled in single precision.
    """
    axes, init_exprs = _init_random_coordinates(dimensions, seed)
    (total_degree,) = vertices.rows.agg(F.expr("coalesce(sum(degree), 0)")).first()
    layout = blocks.layout
    degree_offset = _REGULARIZATION * total_degree / max(vertices.count, 1)
    scale = f"sqrt(degree + {degree_offset}D)"
    schema = ", ".join(
        [
            "id bigint, degree bigint, is_hub boolean",
            *(f"{axis} float" for axis in axes),
        ]
    )

    # Messages are already divided by the scale, so the square roots at both endpoints reduce to one division.
    def multiply_block(block, incoming):
        factors = np.where(
            block.weights > 0,
            block.per_link(1 / (layout.degrees(block) + degree_offset)),
            _INERTIA,
        )
        return np.column_stack(
            [block.sums(axis[block.slots] * factors) for axis in incoming]
        ).astype(np.float32)

    def multiply_to_table(block, incoming):
        vertex_columns = {
            "id": block.receivers,
            "degree": layout.degrees(block),
            "is_hub": layout.is_hub(block.receivers),
        }
        return pa.table(
            vertex_columns | dict(zip(axes, multiply_block(block, incoming).T))
        )

    coords = vertices.rows.selectExpr("id", "degree", "block", *init_exprs)
    partial_sums = []
    for completed_rounds in (
        range(0, rounds, _ORTHONORMALIZE_EVERY) if total_degree else ()
    ):
        coords_with_block = (
            coords.join(vertices.rows.drop("degree"), "id")
            if completed_rounds
            else coords
        )
        messages = blocks.post(
            coords_with_block.selectExpr(
                "id", "block", *(f"float({axis} / {scale}) AS {axis}" for axis in axes)
            )
        )
        for _ in range(min(rounds - completed_rounds, _ORTHONORMALIZE_EVERY) - 1):
            messages = blocks.deliver(
                messages,
                lambda block, incoming: block.send(multiply_block(block, incoming)),
            )
        partial_sums = materialize_and_release(
            partial_sums, blocks.deliver(messages, multiply_to_table, schema)
        )
        totals = merge_hub_partials(
            partial_sums.rows,
            degree=F.max("degree"),
            **{axis: F.sum(axis) for axis in axes},
        )
        unscaled = totals.selectExpr(
            "id", "degree", *(f"{axis} * {scale} AS {axis}" for axis in axes)
        )
        coords = _orthonormalize(unscaled, axes)
    return Embedding(_normalize_rows(coords, axes), axes)


def _init_random_coordinates(dimensions: int, seed: int) -> tuple[list[str], list[str]]:
    """Return the axis column names and the SQL expressions for each ``id``'s initial coordinates."""
    axes = [f"axis_{axis}" for axis in range(dimensions)]
    return axes, [
        f"xxhash64({seed}, '{axis}', id) / pow(2, 63) AS {axis}" for axis in axes
    ]


def _normalize_rows(coords: DataFrame, axes: list[str]) -> DataFrame:
    norm = sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in axes)))
    normalized_exprs = [
        f"if(length > 0, {axis} / length, 0) AS {axis}" for axis in axes
    ]
    return coords.withColumn("length", norm).selectExpr(
        "id", "degree", *normalized_exprs
    )


def _orthonormalize(coords: DataFrame, axes: list[str]) -> DataFrame:
    """Replace the ``axes`` columns with an orthonormal basis of their span. Columns in excess of the rank become 0."""
    gram = PointBlocks.of(coords, axes).total(
        lambda block: block.T @ block, (len(axes), len(axes))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    transform = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    basis_exprs = (
        " + ".join(f"{weight!r}D * {axis}" for weight, axis in zip(weights, axes))
        for weights in transform.T.tolist()
    )
    return coords.selectExpr(
        "id", "degree", *(f"{expr} AS {axis}" for expr, axis in zip(basis_exprs, axes))
    )


def cluster_embedding(embedding: Embedding, k: int, seed: int = 0) -> DataFrame:
    """Return the embedding's rows with a ``community`` column ranging from 0 to ``k`` - 1.

    Isolated vertices carry no community information, so they are excluded from fitting but still assigned.
    """
    with PointBlocks.of(
        embedding.rows.where("degree > 0"), embedding.axes
    ).cached() as blocks:
        centroids = fit_kmeans_parallel(blocks, k, steps=5, seed=seed).start
    assignments = assign_clusters(embedding.rows, centroids, columns=embedding.axes)
    return assignments.select(
        *embedding.rows.columns, F.expr("int(coalesce(cid, 0)) AS community")
    )


def compute_spectral_clusters(
    listed_vertices: DataFrame,
    edges: DataFrame,
    k: int = 10,
    rounds: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Return each vertex's ``id`` and ``community`` (0 to ``k`` - 1), ignoring edge direction and duplicate edges."""
    if should_use_blocks(edges):
        with placed(
            listed_vertices, edges
        ) as graph, graph.blocks() as blocks, materialized(
            blocks.vertices()
        ) as vertices:
            embedding = compute_embedding_in_blocks(vertices, blocks, k, rounds, seed)
    else:
        with materialize_neighbour_table(edges) as neighbours, EdgeIndex(
            neighbours.rows.drop("weight")
        ) as edge_index:
            embedding = compute_embedding(
                get_listed_and_self_loop_ids(listed_vertices, edges),
                neighbours,
                edge_index,
                k,
                rounds,
                seed,
            )
    return cluster_embedding(embedding, k, seed).select("id", "community")
