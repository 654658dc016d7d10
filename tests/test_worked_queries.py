"""Compare queries with pure-Python references on data with ties, self-loops, duplicates and unreachable vertices."""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from catchment.queries.catalogue import get_all_queries
from tests import brute_force
from tests.datasets import HIGHEST, LOWEST, make_edge_case_tables, write_dataset
from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_tables_equal

TABLES = make_edge_case_tables()
REFERENCE_IMPLEMENTATIONS = {}


def worked(function):
    """Register the function as the reference implementation for the query of the same name."""
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def rank_by_count(counts: dict) -> list:
    return sorted(counts, key=lambda key: (-counts[key], key))


EDGES = [(src, dst) for src, dst, *_ in TABLES["graph_edges"] if None not in (src, dst)]
VERTEX_ROW_COUNTS = Counter(vertex for vertex, _, _ in TABLES["graph_vertices"])
VERTICES = {*VERTEX_ROW_COUNTS, *(endpoint for edge in EDGES for endpoint in edge)}
TARGETS = group_by_key(EDGES)
SOURCES = group_by_key(edge[::-1] for edge in EDGES)
IN_DEGREE = Counter(dst for _, dst in EDGES)
NEIGHBOURS = {
    vertex: {*TARGETS[vertex], *SOURCES[vertex]} - {vertex} for vertex in VERTICES
}
VERTICES_BY_SPLIT = group_by_key(
    (split, (line_no, vertex)) for vertex, split, line_no in TABLES["graph_vertices"]
)
SEEDS = {
    vertex
    for split_rows in VERTICES_BY_SPLIT.values()
    for _, vertex in sorted(split_rows)[:10]
} - {-1}
LABEL_AND_DEPTH_BY_VERTEX = {
    vertex: (label, depth)
    for vertex, label, depth in brute_force.compute_labels(EDGES, SEEDS, 8)
}
LABEL_BY_VERTEX = {
    vertex: LABEL_AND_DEPTH_BY_VERTEX.get(vertex, [-1])[0] for vertex in VERTICES
}


@worked
def graph_partition_refine():
    def choose_label(vertex, labels):
        votes = Counter(
            labels[neighbour] for neighbour in NEIGHBOURS[vertex] if neighbour in labels
        )
        keep_label = vertex in SEEDS or votes[labels[vertex]] == max(
            votes.values(), default=0
        )
        return labels[vertex] if keep_label else rank_by_count(votes)[0]

    labels = {vertex: LABEL_BY_VERTEX[vertex] for vertex in LABEL_AND_DEPTH_BY_VERTEX}
    for _ in range(3):
        labels = {vertex: choose_label(vertex, labels) for vertex in labels}
    return [
        (vertex, LABEL_BY_VERTEX[vertex], label) for vertex, label in labels.items()
    ]


@worked
def graph_partition_hub_seeds():
    hubs = rank_by_count(IN_DEGREE)[:10]
    adjacency = brute_force.build_adjacency(EDGES)
    for vertex in VERTICES:
        hops = brute_force.compute_hop_distances(vertex, adjacency, 8)
        depth, hub = min(
            ((hops[hub], hub) for hub in hubs if hub in hops), default=(None, None)
        )
        yield vertex, hub, depth


@worked
def partition_paths():
    paths = {None: []}
    for vertex, (label, depth) in sorted(
        LABEL_AND_DEPTH_BY_VERTEX.items(), key=lambda item: item[1][1]
    ):
        parent = min(
            (
                src
                for src in SOURCES[vertex]
                if LABEL_AND_DEPTH_BY_VERTEX.get(src) == (label, depth - 1)
            ),
            default=None,
        )
        paths[vertex] = [*paths[parent], vertex]
        yield vertex, label, parent, paths[vertex]


@worked
def partition_edge_cut():
    for label, size in Counter(LABEL_BY_VERTEX.values()).items():
        edge_counts = Counter(
            (LABEL_BY_VERTEX[src] == label, LABEL_BY_VERTEX[dst] == label)
            for src, dst in EDGES
        )
        internal = edge_counts[True, True]
        outgoing = edge_counts[True, False]
        incoming = edge_counts[False, True]
        volume = 2 * internal + outgoing + incoming
        yield label, size, internal, outgoing, incoming, (
            (outgoing + incoming) / volume if volume else None
        )


@worked
def partition_quotient_graph():
    edges_by_label_pair = group_by_key(
        ((LABEL_BY_VERTEX[src], LABEL_BY_VERTEX[dst]), (src, dst)) for src, dst in EDGES
    )
    return [
        (*labels, len(edges), len(set(edges)))
        for labels, edges in edges_by_label_pair.items()
    ]


@worked
def partition_halo_vertices():
    external_labels = group_by_key(
        (dst, LABEL_BY_VERTEX[src])
        for src, dst in EDGES
        if LABEL_BY_VERTEX[src] not in (-1, LABEL_BY_VERTEX[dst])
    )
    return [
        (vertex, LABEL_BY_VERTEX[vertex], len(set(labels)), len(labels))
        for vertex, labels in external_labels.items()
    ]


@worked
def partition_top_in_degree():
    for label, members in group_by_key(
        (LABEL_BY_VERTEX[vertex], vertex)
        for vertex in rank_by_count(IN_DEGREE)
        if vertex in LABEL_AND_DEPTH_BY_VERTEX
    ).items():
        yield from (
            (label, rank, vertex, IN_DEGREE[vertex])
            for rank, vertex in enumerate(members[:10], 1)
        )


@worked
def partition_growth_by_round():
    added_counts = Counter(LABEL_AND_DEPTH_BY_VERTEX.values())
    for (label, depth), count in added_counts.items():
        yield label, depth, count, sum(
            added_counts[label, level] for level in range(depth + 1)
        )


@worked
def landmark_distances():
    adjacency = brute_force.build_adjacency(EDGES)
    for landmark in rank_by_count(
        {src: len(targets) for src, targets in adjacency.items()}
    )[:10]:
        yield from (
            (landmark, *vertex_hops)
            for vertex_hops in brute_force.compute_hop_distances(
                landmark, adjacency, 8
            ).items()
        )


@worked
def vertex_degrees():
    for vertex in VERTICES:
        sources = SOURCES[vertex]
        targets = TARGETS[vertex]
        yield vertex, len(sources), len(targets), len(set(sources)), len(
            set(targets)
        ), targets.count(vertex)


@worked
def in_degree_distribution():
    degrees = [IN_DEGREE[vertex] for vertex in VERTICES]
    return [
        (
            degree,
            degrees.count(degree),
            sum(other >= degree for other in degrees) / len(degrees),
        )
        for degree in set(degrees)
    ]


@worked
def in_degree_top_nodes():
    counts = Counter(dst for _, dst, *_ in TABLES["graph_edges"] if dst is not None)
    top_nodes = rank_by_count(counts)[:100]
    for rank, (node, running_total) in enumerate(
        zip(top_nodes, accumulate(map(counts.get, top_nodes))), 1
    ):
        yield rank, node, counts[node], counts[
            node
        ] / counts.total(), running_total / counts.total()


@worked
def graph_integrity_report():
    sources, targets = map(set, zip(*EDGES))
    edge_counts = [
        len(TABLES["graph_edges"]) - len(EDGES),
        len(EDGES),
        len(EDGES) - len(set(EDGES)),
    ]
    loop_and_vertex_counts = [
        sum(src == dst for src, dst in EDGES),
        len(VERTEX_ROW_COUNTS),
        sum(count > 1 for count in VERTEX_ROW_COUNTS.values()),
    ]
    endpoints = sources | targets
    yield *edge_counts, *loop_and_vertex_counts, len(
        VERTEX_ROW_COUNTS.keys() - endpoints
    ), len(endpoints - VERTEX_ROW_COUNTS.keys()), len(targets - sources)


@worked
def graph_symmetrize():
    counts = Counter(EDGES)
    pairs = [(low, high) for low in VERTICES for high in NEIGHBOURS[low] if low < high]
    return [(low, high, counts[low, high], counts[high, low]) for low, high in pairs]


@worked
def vertex_triangles():
    for vertex, neighbours in NEIGHBOURS.items():
        wedge_is_closed = [v in NEIGHBOURS[u] for u, v in combinations(neighbours, 2)]
        yield vertex, len(neighbours), sum(wedge_is_closed), sum(wedge_is_closed) / max(
            len(wedge_is_closed), 1
        )


@worked
def strongly_connected_components():
    return brute_force.strong_components(EDGES, VERTICES)


def is_integer(field: str) -> bool:
    return bool(re.fullmatch("[+-]?[0-9]+", field)) and LOWEST <= int(field) <= HIGHEST


def adjacency_ids(line: str) -> list[int]:
    fields = line.rstrip(",").split(",")
    return list(map(int, fields)) if all(map(is_integer, fields)) else []


@worked
def adjacency_merge_lists():
    parsed_lines = filter(
        None, (adjacency_ids(line) for *_, line in sorted(TABLES["adjacency_lines"]))
    )
    for vertex, neighbour_lists in group_by_key(
        (ids[0], ids[1:]) for ids in parsed_lines
    ).items():
        merged = [
            neighbour for neighbours in neighbour_lists for neighbour in neighbours
        ]
        yield vertex, merged, len(merged), len(neighbour_lists)


@worked
def graph_partition_byte_splits_job():
    splits = defaultdict(list)
    for file_id, lines in group_by_key(
        (file_id, line) for file_id, _, line in sorted(TABLES["adjacency_lines"])
    ).items():
        *offsets, file_size = accumulate(
            (len(line.encode()) + 1 for line in lines), initial=0
        )
        for offset, ids in zip(offsets, map(adjacency_ids, lines)):
            splits[
                file_id, max(0, (offset - 1) // min(file_size // 2, 32_768))
            ] += filter(None, [ids])
    parsed_lines = [ids for split_lines in splits.values() for ids in split_lines]
    seeds = {ids[0] for split_lines in splits.values() for ids in split_lines[:5]} - {
        -1
    }
    label_rows = brute_force.compute_labels(
        [(ids[0], dst) for ids in parsed_lines for dst in ids[1:]], seeds, 6
    )
    return Counter(
        (
            {ids[0]: -1 for ids in parsed_lines}
            | {vertex: label for vertex, label, _ in label_rows}
        ).values()
    ).items()


def filter_finite_vectors(rows) -> dict[int, np.ndarray]:
    return {
        key: np.array(values)
        for key, values in sorted(rows)
        if None not in values and np.isfinite(values).all()
    }


def assign_to_nearest_centroid(
    points: dict, centroids: dict
) -> dict[int, tuple[float, int]]:
    """Map each point id to the (distance, centroid id) of its nearest centroid."""
    return {
        key: min((math.dist(point, centre), cid) for cid, centre in centroids.items())
        for key, point in points.items()
    }


def run_five_kmeans_steps(points: dict, centroids: dict) -> list[dict]:
    """Return the initial centroids followed by the centroids after each of five k-means iterations."""
    models = [centroids]
    for _ in range(5):
        points_by_cluster = group_by_key(
            (cid, points[key])
            for key, (_, cid) in assign_to_nearest_centroid(points, models[-1]).items()
        )
        models.append(
            {
                cid: np.mean(members, axis=0)
                for cid, members in points_by_cluster.items()
            }
        )
    return models


def compute_sse(assignments: dict) -> float:
    return sum(distance**2 for distance, _ in assignments.values())


POINTS, GIVEN = (
    filter_finite_vectors((row[0], row[1:3]) for row in TABLES[name])
    for name in ("points", "centroids")
)
CENTROID_HISTORY = run_five_kmeans_steps(POINTS, GIVEN)
FINAL_ASSIGNMENTS = assign_to_nearest_centroid(POINTS, CENTROID_HISTORY[-1])
POINT_IDS_BY_CLUSTER = group_by_key(
    (cid, key) for key, (_, cid) in FINAL_ASSIGNMENTS.items()
)


@worked
def cluster_outliers():
    for cid, members in POINT_IDS_BY_CLUSTER.items():
        distances = {key: FINAL_ASSIGNMENTS[key][0] for key in members}
        rms_distance = math.hypot(*distances.values()) / math.sqrt(len(members))
        yield from (
            (key, cid, distance, distance / rms_distance)
            for key, distance in distances.items()
            if distance > 3 * rms_distance
        )


@worked
def cluster_migration():
    for initial_cid, final_cids in group_by_key(
        (cid, FINAL_ASSIGNMENTS[key][1])
        for key, (_, cid) in assign_to_nearest_centroid(POINTS, GIVEN).items()
    ).items():
        yield from (
            (initial_cid, final_cid, count, count / len(final_cids))
            for final_cid, count in Counter(final_cids).items()
        )


@worked
def cluster_spread_report():
    for cid, members in POINT_IDS_BY_CLUSTER.items():
        distances, x, y = np.array(
            [(FINAL_ASSIGNMENTS[key][0], *POINTS[key]) for key in members]
        ).T
        stats = len(members), distances @ distances, distances.mean(), distances.max()
        yield cid, *stats, x.min(), x.max(), y.min(), y.max()


@worked
def kmeans_cost_per_step():
    assignments = [
        assign_to_nearest_centroid(POINTS, model) for model in CENTROID_HISTORY
    ]
    for step, model in enumerate(CENTROID_HISTORY[1:]):
        num_reassigned = (
            sum(
                assignments[step][key][1] != assignments[step - 1][key][1]
                for key in POINTS
            )
            if step
            else None
        )
        max_shift = max(
            math.dist(centre, CENTROID_HISTORY[step][cid])
            for cid, centre in model.items()
        )
        yield step + 1, compute_sse(assignments[step]), num_reassigned, len(
            model
        ), max_shift


@worked
def kmeans_cost_by_k():
    for k in (10, 25, 50, 75, 100):
        model = run_five_kmeans_steps(POINTS, dict(list(GIVEN.items())[:k]))[-1]
        yield k, len(model), compute_sse(assign_to_nearest_centroid(POINTS, model))


@worked
def kmeans_vectors():
    valid_embeddings = filter_finite_vectors(
        (key, embedding)
        for key, embedding in TABLES["embeddings"]
        if embedding and len(embedding) == 64
    )
    vectors = {
        key: embedding.astype(np.float32).astype(float)
        for key, embedding in valid_embeddings.items()
    }
    *_, previous_centroids, final_centroids = run_five_kmeans_steps(
        vectors, dict(list(vectors.items())[:10])
    )
    cluster_sizes = Counter(
        cid
        for _, cid in assign_to_nearest_centroid(vectors, previous_centroids).values()
    )
    return [
        (cid, centre.tolist(), cluster_sizes[cid])
        for cid, centre in final_centroids.items()
    ]


@worked
def centroid_candidates():
    for key, point in POINTS.items():
        yield key, *point, [
            (math.dist(point, centre), *centre) for centre in GIVEN.values()
        ]


@worked
def centroid_nearest_points():
    for cid, centre in GIVEN.items():
        nearest = sorted(
            (math.dist(point, centre), key) for key, point in POINTS.items()
        )[:10]
        yield from (
            (cid, rank, key, distance)
            for rank, (distance, key) in enumerate(nearest, 1)
        )


@worked
def density_clusters():
    return brute_force.dbscan_clusters(POINTS, 10_000 / len(POINTS))


def parse_staff_lines(table: str, num_fields: int) -> list[tuple]:
    """Return the file id, line number, dno, name and address (if any) of each valid line."""
    split_rows = (
        (position, line.split(",")[:num_fields]) for *position, line in TABLES[table]
    )
    complete_rows = (
        (position, fields)
        for position, fields in split_rows
        if len(fields) == num_fields and all(fields)
    )
    return [
        (*position, int(dno), name, *rest)
        for position, (name, dno, *rest) in complete_rows
        if is_integer(dno)
    ]


EMPLOYEES = parse_staff_lines("employee_lines", 3)
DEPARTMENTS = parse_staff_lines("department_lines", 2)
HEADCOUNT, DEPARTMENT_LINES = (
    Counter(row[2] for row in rows) for rows in (EMPLOYEES, DEPARTMENTS)
)


@worked
def department_headcount():
    counts = {(dno, name): HEADCOUNT[dno] for _, _, dno, name in DEPARTMENTS}
    return [
        (*department, counts[department], rank)
        for rank, department in enumerate(rank_by_count(counts), 1)
    ]


@worked
def join_unmatched_rows():
    yield from (
        ("employee", *row[:4], DEPARTMENT_LINES[row[2]])
        for row in EMPLOYEES
        if DEPARTMENT_LINES[row[2]] != 1
    )
    yield from (("department", *row, 0) for row in DEPARTMENTS if not HEADCOUNT[row[2]])


@worked
def union_tagged():
    return [
        *((row[2], 0, row[3:], None) for row in EMPLOYEES),
        *((row[2], 1, None, row[3:]) for row in DEPARTMENTS),
    ]


@pytest.fixture(scope="module")
def results(spark, awkward_data):
    """Return a future for each query's result. Queries run concurrently because on small data they mostly wait."""

    def run_query(name):
        return get_all_queries()[name](spark, awkward_data).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name) for name in REFERENCE_IMPLEMENTATIONS
        }


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(results, name):
    actual = results[name].result()
    expected = list(REFERENCE_IMPLEMENTATIONS[name]())
    assert expected
    assert_tables_equal(
        actual, pa.Table.from_struct_array(pa.array(expected, pa.struct(actual.schema)))
    )


@pytest.mark.parametrize(
    "name",
    sorted(
        REFERENCE_IMPLEMENTATIONS.keys() - {query.__name__ for query in EXACT_QUERIES}
    ),
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert get_all_queries()[name](spark, write_dataset(tmp_path, {})).collect() == []
