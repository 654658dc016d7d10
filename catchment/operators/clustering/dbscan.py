"""Exact grid-based DBSCAN (Gunawan, 2013).

Duplicate positions are merged first. Cells are small enough that all points in a cell are within the radius of each
other, so a *full* cell, one with at least ``min_points`` points, belongs entirely to one cluster. Only positions
outside full cells are paired with their neighbours, and the number of such positions near any point is bounded.
Whether two full cells are connected can usually be decided from a few of their points.

The points are shuffled once, into tiles of many cells with a margin of two radii. Each tile is clustered within one
task, so no point pairs are shuffled, and clusters that share a core point are then merged. Skewed tiles that are too
large for one task fall back to sliced joins.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    struct,
    xxhash64,
)

from catchment.operators.clustering.density import cell_index
from catchment.operators.clustering.tiles import CELL_SEARCH_RADIUS, cluster_tile
from catchment.operators.graph.components import compute_component_labels
from catchment.operators.graph.edges import join_endpoint_labels
from catchment.operators.joins import inner_join, lookup_join
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    materialize,
    materialized,
    materialize_and_release,
)
from catchment.settings import SLICE_ROWS

# Tile width in cells. At this size the margins add about 20% more rows.
_TILE_CELLS = 128

# A tile is skewed if it exceeds either limit: slices of points in total, or distinct positions in any one cell.
_MAX_SLICES_PER_TILE = 2
_MAX_POSITIONS_PER_CELL = 2_500

# Expected number of sampled rows per slice of points.
_SAMPLES_PER_SLICE = 2_500


def run_dbscan(
    points: DataFrame, squared_radius: float, min_points: int = 5
) -> DataFrame:
    """Cluster finite points with DBSCAN and return ``point_id``, ``kind`` and ``cluster_id`` for each.

    A point is ``core`` if at least ``min_points`` points, itself included, are within the radius. Neighbouring core
    points share a cluster, whose id is its smallest core ``point_id``. Any other point within the radius of a core
    point is ``border`` and gets the smallest such cluster id. The rest are ``noise`` and have a null ``cluster_id``.
    """
    # Division by a power of two is exact, so rounding cannot assign a point to the wrong cell.
    side = 2.0 ** math.floor(math.log2(0.999 * math.sqrt(squared_radius / 2)))
    located = points.selectExpr("point_id", "struct(x + 0D AS x, y + 0D AS y) AS at")
    margins = (-2 * CELL_SEARCH_RADIUS * side, 2 * CELL_SEARCH_RADIUS * side)
    tile_keys = array_distinct(
        array(*(_tile_key(side, dx, dy) for dx in margins for dy in margins))
    )
    located = located.withColumns({"home": _tile_key(side), "tiles": tile_keys})
    skewed_tiles = _find_skewed_tiles(located, side)
    local_labels = _cluster_tiles_locally(
        located, skewed_tiles, side, squared_radius, min_points
    )
    if not skewed_tiles:
        return _merge_local_clusters(materialize(local_labels).rows)

    skewed_points = located.where(exists("tiles", lambda tile: tile.isin(skewed_tiles)))
    position_labels = _cluster_by_joins(skewed_points, side, squared_radius, min_points)
    skewed_labels = lookup_join(
        skewed_points.withColumn("own", col("home").isin(skewed_tiles)),
        position_labels,
        "at",
        "left",
    )
    skewed_labels = skewed_labels.selectExpr(
        "point_id",
        "own",
        "core",
        "names",
        "if(core AND size(tiles) > 1, at, NULL) AS seam",
    )
    return _merge_local_clusters(
        materialize_and_release(
            position_labels, local_labels.unionByName(skewed_labels)
        ).rows
    )


def _tile_key(side: float, dx: float = 0.0, dy: float = 0.0) -> Column:
    """Return the hash of the tile at an offset from ``at``. Tiles whose hashes collide are treated as one tile."""
    tile_width = _TILE_CELLS * side
    return xxhash64(
        cell_index(col("at.x") + dx, tile_width),
        cell_index(col("at.y") + dy, tile_width),
    )


def _find_skewed_tiles(located: DataFrame, side: float) -> list[int]:
    """Estimate from a sample which tiles are too large for one task. This affects the plan, never the result."""
    slice_rows = SLICE_ROWS.of(located.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    sample = located.sample(fraction, seed=0).select(
        "at", explode("tiles").alias("tile")
    )
    cell_counts = sample.groupBy("tile", _cell_key(side)).agg(
        count("*").alias("n"), count_distinct("at").alias("positions")
    )
    is_skewed_sql = f"sum(n) > {fraction * _MAX_SLICES_PER_TILE * slice_rows} OR max(positions) > {fraction * _MAX_POSITIONS_PER_CELL} AS too_many"
    return [
        row.tile
        for row in cell_counts.groupBy("tile")
        .agg(expr(is_skewed_sql))
        .where("too_many")
        .collect()
    ]


def _cluster_tiles_locally(
    located: DataFrame,
    skewed_tiles: list[int],
    side: float,
    squared_radius: float,
    min_points: int,
) -> DataFrame:
    """Cluster each non-skewed tile and return labels for its ``own`` points and the ``core`` points in its margin.

    ``names`` lists the tile-local clusters that reach a point. ``seam`` is the position of a core point shared with
    other tiles. The margin is wide enough to determine whether any neighbour of an ``own`` point is core.
    """

    def label_tile(table):
        ids = (
            table["point_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        is_core, cluster_ids = cluster_tile(
            ids,
            table["x"].to_numpy(),
            table["y"].to_numpy(),
            side,
            squared_radius,
            min_points,
        )
        labelled = table.append_column("core", pa.array(is_core)).append_column(
            "names", cluster_ids
        )
        return labelled.filter(is_core | table["own"].to_numpy())

    replicated = located.selectExpr(
        "point_id",
        "at.*",
        "home",
        "size(tiles) > 1 AS shared",
        "explode(tiles) AS tile",
    )
    replicated = (
        replicated.where(~col("tile").isin(skewed_tiles))
        .withColumn("own", expr("tile = home"))
        .drop("home")
    )
    schema = ", ".join(
        [*map(" ".join, replicated.dtypes), "core boolean, names array<bigint>"]
    )
    labelled = replicated.groupBy("tile").applyInArrow(label_tile, schema)
    return labelled.selectExpr(
        "point_id",
        "own",
        "core",
        "names",
        "if(core AND shared, struct(x, y), NULL) AS seam",
    )


def _merge_local_clusters(local_labels: DataFrame) -> DataFrame:
    """Merge local clusters that share a ``seam``, and assign each ``own`` point the smallest cluster id reaching it."""
    shared_cores = (
        local_labels.where("seam IS NOT NULL")
        .groupBy("seam")
        .agg(expr("collect_set(names[0]) AS names"))
    )
    components = compute_component_labels(
        shared_cores.selectExpr("array_min(names) AS src", "explode(names) AS dst")
    )
    with materialized(
        components.rows.groupBy("name").agg(F.min("id").alias("cluster_id"))
    ) as min_ids:
        id_mapping = materialize_and_release(
            components,
            lookup_join(components.rows, min_ids, "name").selectExpr(
                "id AS name", "cluster_id"
            ),
        )

    def with_global_cluster_id(df: DataFrame) -> DataFrame:
        return lookup_join(df, id_mapping, "name", "left").withColumn(
            "cluster_id", coalesce("cluster_id", "name")
        )

    kind_sql = "CASE WHEN core THEN 'core' WHEN size(names) > 0 THEN 'border' ELSE 'noise' END AS kind"
    owned_points = local_labels.where("own").selectExpr(
        "point_id", kind_sql, "names", "get(names, 1) IS NOT NULL AS contested"
    )
    unambiguous = with_global_cluster_id(
        owned_points.where("NOT contested").selectExpr(
            "point_id", "kind", "get(names, 0) AS name"
        )
    )
    candidates = with_global_cluster_id(
        owned_points.where("contested").selectExpr(
            "*", "posexplode(names) AS (place, name)"
        )
    )
    min_id_per_row = expr(
        "array_repeat(min(cluster_id), int(count_if(place = 0))) AS winners"
    )
    resolved = (
        candidates.groupBy("point_id", "kind", "names")
        .agg(min_id_per_row)
        .select("point_id", "kind", explode("winners"))
    )
    return unambiguous.select("point_id", "kind", "cluster_id").union(resolved)


def _cluster_by_joins(
    located: DataFrame, side: float, squared_radius: float, min_points: int
) -> MaterializedFrame:
    """Return each non-noise position ``at`` with its ``core`` flag and ``names``, the ids of clusters reaching it."""
    deduplicated = located.groupBy("at").agg(
        F.min("point_id").alias("id"), count("*").alias("n")
    )
    positions = materialize(deduplicated.withColumn("cell", _cell_key(side)))
    extreme_points_sql = [
        f"{agg_name}(at, struct(at.{axis}, id))"
        for axis in "xy"
        for agg_name in ("min_by", "max_by")
    ]
    cell_aggs = (
        F.min("id").alias("full"),
        F.sum("n").alias("n"),
        array(*map(expr, extreme_points_sql)).alias("rim"),
    )
    full_cells = materialize(
        positions.rows.groupBy("cell")
        .agg(*cell_aggs)
        .where(f"n >= {min_points}")
        .drop("n")
    )

    # A graph node is a full cell or a position outside any full cell. Its id is its smallest point id.
    with_cell_ids = lookup_join(
        positions.rows,
        CountedFrame(full_cells.rows.drop("rim"), full_cells.count),
        "cell",
        "left",
    )
    positions = materialize_and_release(
        positions,
        with_cell_ids.selectExpr(
            "at", "n", "coalesce(full, id) AS id", "full IS NULL AS alone"
        ),
    )
    pairs = _join_neighbouring_cells(
        positions.rows.where("alone"), positions.rows, side
    ).where(_points_within_radius_sql("a.at", "b.at", squared_radius))
    edges = materialize(
        pairs.groupBy(expr("a.id AS src"), expr("b.id AS dst")).agg(
            F.sum("b.n").alias("n")
        )
    )
    core_positions = (
        edges.rows.groupBy("src").agg(F.sum("n").alias("n")).where(f"n >= {min_points}")
    )
    core_nodes = materialize(
        core_positions.select("src")
        .union(full_cells.rows.select("full"))
        .selectExpr("src AS id", "true AS core")
    )

    core_edges = (
        join_endpoint_labels(edges.rows, core_nodes, "core")
        .where("src_core AND dst_core")
        .select("src", "dst")
    )
    components = compute_component_labels(
        core_edges.union(
            _find_connected_cells(full_cells.rows, positions.rows, side, squared_radius)
        )
    )
    component_key_sql = "struct(name, if(name IS NULL, id, 0) AS id) AS name"
    core_components = lookup_join(core_nodes.rows, components, "id", "left").selectExpr(
        "id", component_key_sql
    )
    min_ids = materialize(
        core_components.groupBy("name").agg(F.min("id").alias("cluster_id"))
    )
    clusters = materialize(
        lookup_join(core_components, min_ids, "name").selectExpr(
            "id AS dst", "cluster_id"
        )
    )

    candidates = lookup_join(edges.rows, clusters, "dst").selectExpr(
        "src AS id", "cluster_id", "false AS core"
    )
    labels_by_node = candidates.union(clusters.rows.selectExpr("*", "true")).groupBy(
        "id"
    )
    nodes = materialize(
        labels_by_node.agg(
            F.max("core").alias("core"), collect_set("cluster_id").alias("names")
        )
    )
    position_labels = lookup_join(positions.rows, nodes, "id").select(
        "at", "core", "names"
    )
    return materialize_and_release(
        [
            positions,
            full_cells,
            edges,
            core_nodes,
            components,
            min_ids,
            clusters,
            nodes,
        ],
        position_labels,
    )


def _cell_key(side: float, di: int = 0, dj: int = 0) -> Column:
    return struct(
        (cell_index("at.x", side) + di).alias("i"),
        (cell_index("at.y", side) + dj).alias("j"),
    )


def _points_within_radius_sql(left: str, right: str, squared_radius: float) -> str:
    return _offset_within_radius_sql(
        f"{left}.x - {right}.x", f"{left}.y - {right}.y", squared_radius
    )


def _offset_within_radius_sql(dx: str, dy: str, squared_radius: float) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {float(squared_radius)!r}D"


def _join_neighbouring_cells(
    left: DataFrame, right: DataFrame, side: float
) -> DataFrame:
    """Join each ``left`` row ``a`` to every ``right`` row ``b`` within four cells. ``left`` must have bounded rows per cell."""
    join_keys = array_distinct(
        array(*(_cell_key(4 * side, di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)))
    )
    exploded_left = left.select(
        struct("*").alias("a"), explode(join_keys).alias("square")
    )
    return inner_join(
        exploded_left,
        right.select(struct("*").alias("b"), _cell_key(4 * side).alias("square")),
        "square",
    )


def _find_connected_cells(
    cells: DataFrame, positions: DataFrame, side: float, squared_radius: float
) -> DataFrame:
    """Return ``src`` and ``dst`` edges between full cells that have a pair of points within the radius."""

    def bbox_within_radius_sql(
        lower: tuple[str, str], upper: tuple[str, str], extremes: str
    ) -> str:
        """Build a predicate for whether a box is within the radius of the bounding box of a cell's extreme points."""
        dx = f"greatest({extremes}[0].x - {upper[0]}.x, {lower[0]}.x - {extremes}[1].x, 0)"
        dy = f"greatest({extremes}[2].y - {upper[1]}.y, {lower[1]}.y - {extremes}[3].y, 0)"
        return _offset_within_radius_sql(dx, dy, squared_radius)

    cell_bounds = cells.selectExpr("full AS id", "rim", "rim[0] AS at")
    bbox_filter_sql = bbox_within_radius_sql(
        ("a.rim[0]", "a.rim[2]"), ("a.rim[1]", "a.rim[3]"), "b.rim"
    )
    is_confirmed_sql = f"exists(a.rim, p -> exists(b.rim, q -> {_points_within_radius_sql('p', 'q', squared_radius)})) AS sure"
    candidates = _join_neighbouring_cells(cell_bounds, cell_bounds, side).where(
        f"a.id < b.id AND {bbox_filter_sql}"
    )
    pairs = materialize(
        candidates.selectExpr(
            "struct(a.id AS src, b.id AS dst) AS pair", "a", "b", is_confirmed_sql
        )
    ).rows

    def get_candidate_points(cell_alias: str, other_alias: str) -> DataFrame:
        """For each unconfirmed pair, return one cell's points within the radius of the other's bounding box."""
        unconfirmed = pairs.where("NOT sure").selectExpr(
            "pair", f"{cell_alias}.id", f"{other_alias}.rim"
        )
        nearby_points = inner_join(unconfirmed, positions, "id").where(
            bbox_within_radius_sql(("at", "at"), ("at", "at"), "rim")
        )
        return nearby_points.selectExpr("pair", f"at AS {cell_alias}")

    verified_pairs = inner_join(
        get_candidate_points("a", "b"), get_candidate_points("b", "a"), "pair"
    ).where(_points_within_radius_sql("a", "b", squared_radius))
    return pairs.where("sure").select("pair.*").union(verified_pairs.select("pair.*"))
