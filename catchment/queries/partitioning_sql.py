"""DuckDB reference SQL for the graph partitioning queries."""

from catchment.queries.dataset_sql import ADJACENCY, EDGES, VERTICES


def seeds(
    per_split: int = 10,
    vertex_table: str = "graph_vertices",
    split_col: str = "split_id",
) -> str:
    """Build the ``seeds`` CTE from the first ``per_split`` vertex records of each split."""
    return f"""seeds AS MATERIALIZED (
        SELECT DISTINCT id
        FROM (SELECT id FROM {vertex_table} QUALIFY row_number() OVER (PARTITION BY {split_col} ORDER BY line_no) <= {per_split})
        WHERE id <> -1)"""


def labels_cte(rounds: int | str, edge_table: str = "edges") -> str:
    """Build the ``labels`` CTE, with each reached vertex's depth and its smallest and ``largest`` nearest seed ID."""
    return f"""labels(id, centroid, largest, depth) USING KEY (id) AS (
        SELECT id, id, id, 0 FROM seeds
        UNION ALL
        SELECT dst, min(centroid), max(largest), min(depth) + 1
        FROM labels JOIN {edge_table} ON src = id
        WHERE depth < {rounds} AND dst NOT IN (SELECT id FROM recurring.labels)
        GROUP BY dst)"""


def _ctes_from_tables(rounds: int | str = 8, per_split: int = 10) -> str:
    return (
        f"WITH RECURSIVE {EDGES}, {VERTICES}, {seeds(per_split)}, {labels_cte(rounds)}"
    )


def _ctes_from_files(rounds: int, per_split: int) -> str:
    return f"""WITH RECURSIVE {ADJACENCY},
        edges AS MATERIALIZED (SELECT id AS src, unnest(adjacent) AS dst FROM adjacency),
        {seeds(per_split, "adjacency", "file_id")}, {labels_cte(rounds)}"""


def _state_sql(vertex_table: str = "graph_vertices") -> str:
    return f"SELECT id, centroid, depth FROM (SELECT DISTINCT id FROM {vertex_table}) FULL JOIN labels USING (id)"


def _partition_sizes_sql(vertex_table: str = "graph_vertices") -> str:
    return f"SELECT coalesce(centroid, -1) AS centroid, count(*) AS size FROM ({_state_sql(vertex_table)}) GROUP BY ALL"


_LABELLED_EDGES = f"""{_ctes_from_tables()},
labelled AS MATERIALIZED (
    SELECT src, dst, coalesce(a.centroid, -1) AS src_centroid, coalesce(b.centroid, -1) AS dst_centroid
    FROM edges LEFT JOIN labels a ON a.id = src LEFT JOIN labels b ON b.id = dst)"""

SIZES_FROM_FILES = f"{_ctes_from_files(8, 10)} {_partition_sizes_sql('adjacency')}"
SIZES_FROM_FILES_WITH_FIVE_SEEDS = (
    f"{_ctes_from_files(6, 5)} {_partition_sizes_sql('adjacency')}"
)
STATE_FROM_FILES = f"{_ctes_from_files(8, 10)} {_state_sql('adjacency')}"

FIRST_VERTICES_PER_SPLIT = """
SELECT id, split_id, line_no, (row_number() OVER (PARTITION BY split_id ORDER BY line_no))::INT AS position
FROM graph_vertices QUALIFY position <= 10"""

INITIAL_STATE = f"{_ctes_from_tables(0)} {_state_sql()}"
INITIAL_LABELS = f"{_ctes_from_tables(0)} SELECT id, centroid, depth FROM labels"
LABELS_AFTER_ONE_ROUND = (
    f"{_ctes_from_tables(1)} SELECT id, centroid, depth FROM labels"
)
STATE_AFTER_TWO_ROUNDS = f"{_ctes_from_tables(2)} {_state_sql()}"
FINAL_LABELS = f"{_ctes_from_tables()} SELECT id, centroid, depth FROM labels"
FINAL_STATE = f"{_ctes_from_tables()} {_state_sql()}"
CONVERGED_STATE = (
    f"{_ctes_from_tables('(SELECT count(*) FROM vertices)')} {_state_sql()}"
)
SIZES = f"{_ctes_from_tables()} {_partition_sizes_sql()}"
SIZES_WITH_FIVE_SEEDS = f"{_ctes_from_tables(6, 5)} {_partition_sizes_sql()}"

NEAREST_HUBS = f"""
WITH RECURSIVE {EDGES}, {VERTICES},
seeds AS (SELECT dst AS id FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 10),
reversed AS MATERIALIZED (SELECT edges.dst AS src, edges.src AS dst FROM edges), {labels_cte(8, "reversed")}
{_state_sql("vertices")}"""

_VOTING_ROUNDS = ",\n".join(
    f"""r{round_no} AS MATERIALIZED (
        SELECT id, first_centroid,
            CASE WHEN id IN (SELECT id FROM seeds) THEN centroid
                 ELSE coalesce(first(label ORDER BY votes DESC, label <> centroid, label), centroid) END AS centroid
        FROM r{round_no - 1} LEFT JOIN (
            SELECT dst AS id, centroid AS label, count(*) AS votes
            FROM neighbours JOIN r{round_no - 1} ON src = id GROUP BY dst, centroid) USING (id)
        GROUP BY id, first_centroid, r{round_no - 1}.centroid)"""
    for round_no in range(1, 4)
)
REFINED_LABELS = f"""{_ctes_from_tables()},
neighbours AS MATERIALIZED (
    SELECT * FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges) WHERE src <> dst),
r0 AS MATERIALIZED (SELECT id, centroid AS first_centroid, centroid FROM labels), {_VOTING_ROUNDS}
SELECT * FROM r3"""

LABELLED_EDGES = f"{_LABELLED_EDGES} SELECT * FROM labelled"

GROWTH_BY_ROUND = f"""{_ctes_from_tables()}
SELECT centroid, depth, count(*) AS added, (sum(count(*)) OVER (PARTITION BY centroid ORDER BY depth))::BIGINT AS size
FROM labels GROUP BY centroid, depth"""

EDGE_CUT = f"""{_LABELLED_EDGES}
SELECT *, (outgoing + incoming) / nullif(2 * internal + outgoing + incoming, 0) AS cut_share
FROM (
    SELECT centroid, size,
        (SELECT count(*) FROM labelled WHERE src_centroid = centroid AND dst_centroid = centroid) AS internal,
        (SELECT count(*) FROM labelled WHERE src_centroid = centroid AND dst_centroid <> centroid) AS outgoing,
        (SELECT count(*) FROM labelled WHERE src_centroid <> centroid AND dst_centroid = centroid) AS incoming
    FROM ({_partition_sizes_sql("vertices")}))"""

QUOTIENT_GRAPH = f"""{_LABELLED_EDGES}
SELECT src_centroid, dst_centroid, count(*) AS edge_count, count(DISTINCT (src, dst)) AS distinct_edges
FROM labelled GROUP BY ALL"""

HALO_VERTICES = f"""{_LABELLED_EDGES}
SELECT dst AS id, dst_centroid AS centroid, count(DISTINCT src_centroid) AS copies, count(*) AS foreign_edges
FROM labelled WHERE src_centroid <> -1 AND src_centroid <> dst_centroid GROUP BY ALL"""

TOP_IN_DEGREE_PER_PARTITION = f"""{_ctes_from_tables()}
SELECT centroid, (row_number() OVER (PARTITION BY centroid ORDER BY count(*) DESC, id))::INT AS position,
    id, count(*) AS cnt
FROM labels JOIN edges ON dst = id GROUP BY centroid, id QUALIFY position <= 10"""

CONTESTED_VERTICES = f"""{_ctes_from_tables()}
SELECT id, depth, centroid AS smallest_seed, largest AS largest_seed FROM labels WHERE centroid <> largest"""

SEED_PATHS = f"""{_ctes_from_tables()},
parents AS MATERIALIZED (
    SELECT b.id, min(a.id) AS parent
    FROM edges JOIN labels a ON a.id = src JOIN labels b ON b.id = dst
    WHERE a.centroid = b.centroid AND a.depth + 1 = b.depth GROUP BY b.id),
paths AS (
    SELECT id, id AS centroid, NULL::BIGINT AS parent, [id] AS path FROM seeds
    UNION ALL
    SELECT parents.id, centroid, parents.parent, list_append(path, parents.id)
    FROM paths JOIN parents ON parents.parent = paths.id)
SELECT * FROM paths"""
