"""DuckDB SQL equivalents of the graph structure queries."""

from catchment.queries.dataset_sql import ADJACENCY, EDGES, VERTICES
from catchment.queries.partitioning_sql import seeds

EDGES_BY_DESTINATION = (
    "SELECT dst AS node, src AS source, batch_no AS delivery FROM graph_edges"
)

ADJACENCY_EDGES = (
    f"WITH {ADJACENCY} SELECT id AS src, unnest(adjacent) AS dst FROM adjacency"
)

ADJACENCY_EDGES_WITH_POSITION = f"""
WITH {ADJACENCY}
SELECT file_id, line_no, generate_subscripts(adjacent, 1)::INT AS position, id AS src, unnest(adjacent) AS dst
FROM adjacency"""

NEIGHBOUR_LIST_PARTS = f"""
WITH {ADJACENCY}
SELECT file_id, line_no, adjacent[1] AS first_neighbour, adjacent[2:] AS other_neighbours,
    len(adjacent)::INT AS degree, len(adjacent) = 0 AS is_dead_end, [id] || adjacent AS neighbourhood
FROM adjacency"""

ADJACENCY_LISTS = f"""
WITH {EDGES}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS adjacent
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges) LEFT JOIN edges ON src = id GROUP BY id"""

MERGED_LISTS = f"""
WITH {ADJACENCY}
SELECT id, flatten(list(adjacent ORDER BY file_id, line_no)) AS adjacent,
    sum(len(adjacent))::BIGINT AS degree, count(*) AS line_count
FROM adjacency GROUP BY id"""

IN_NEIGHBOUR_CHUNKS = f"""
WITH {EDGES}
SELECT dst AS node, piece, list(src ORDER BY src) AS sources
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS piece FROM edges)
GROUP BY ALL"""

UNDIRECTED_PAIRS = f"""
WITH {EDGES}
SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id,
    count(*) FILTER (src < dst) AS forward_edges, count(*) FILTER (src > dst) AS backward_edges
FROM edges WHERE src <> dst GROUP BY ALL"""

INTEGRITY_REPORT = f"""
WITH {EDGES}, ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT
    (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS broken_rows,
    (SELECT count(*) FROM edges) AS edge_count,
    (SELECT count(*) - count(DISTINCT (src, dst)) FROM edges) AS repeated_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
    (SELECT count(DISTINCT id) FROM graph_vertices) AS listed,
    (SELECT count(*) FROM (SELECT id FROM graph_vertices GROUP BY id HAVING count(*) > 1)) AS listed_again,
    (SELECT count(*) FROM (SELECT id FROM graph_vertices EXCEPT SELECT id FROM ends)) AS isolated,
    (SELECT count(*) FROM (SELECT id FROM ends EXCEPT SELECT id FROM graph_vertices)) AS unlisted,
    (SELECT count(*) FROM (SELECT dst FROM edges EXCEPT SELECT src FROM edges)) AS dead_ends"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {EDGES}, {VERTICES}, {seeds()},
neighbours AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
lowest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(sender.component)
    FROM lowest sender JOIN neighbours ON src = sender.id JOIN recurring.lowest held ON held.id = dst
    WHERE sender.component < held.component GROUP BY dst)
SELECT id, component, count(*) OVER own AS size, count(seeds.id) OVER own AS seeds
FROM lowest LEFT JOIN seeds USING (id) WINDOW own AS (PARTITION BY component)"""

LANDMARK_DISTANCES = f"""
WITH RECURSIVE {EDGES},
landmarks AS (SELECT src FROM edges GROUP BY src ORDER BY count(DISTINCT dst) DESC, src LIMIT 10),
walks AS (
    SELECT src AS landmark, src AS id, 0 AS hops FROM landmarks
    UNION
    SELECT landmark, dst, hops + 1 FROM walks JOIN edges ON src = id WHERE hops < 8)
SELECT landmark, id, min(hops) AS hops FROM walks GROUP BY ALL"""
