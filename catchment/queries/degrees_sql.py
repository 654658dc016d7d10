"""Reference DuckDB SQL for the degree queries."""

from catchment.queries.dataset_sql import EDGES, FILE_EDGES, VERTICES

IN_DEGREES = "SELECT dst AS node, count(dst) AS cnt FROM graph_edges GROUP BY dst"

IN_DEGREES_FROM_FILES = (
    f"WITH {FILE_EDGES} SELECT dst AS node, count(dst) AS cnt FROM loaded GROUP BY dst"
)

IN_DEGREE_POSITIONS_FROM_FILES = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, node) AS position, * FROM ({IN_DEGREES_FROM_FILES})"""

OUT_DEGREE_POSITIONS = f"""
WITH {EDGES}
SELECT src AS node, count(*) AS cnt, row_number() OVER (ORDER BY count(*) DESC, src) AS position
FROM edges GROUP BY src"""

TOP_NODES = """
SELECT (row_number() OVER ranking)::INT AS position, node, cnt, cnt / sum(cnt) OVER () AS share,
    sum(cnt) OVER ranking / sum(cnt) OVER () AS running_share
FROM (SELECT dst AS node, count(*) AS cnt FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst)
WINDOW ranking AS (ORDER BY cnt DESC, node) QUALIFY position <= 100"""

VERTEX_DEGREES = f"""
WITH {EDGES}, {VERTICES}
SELECT id,
    (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
    (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
    (SELECT count(DISTINCT src) FROM edges WHERE dst = id) AS in_neighbours,
    (SELECT count(DISTINCT dst) FROM edges WHERE src = id) AS out_neighbours,
    (SELECT count(*) FROM edges WHERE src = id AND dst = id) AS self_loops
FROM vertices"""

IN_DEGREE_DISTRIBUTION = f"""
SELECT in_degree, count(*) AS nodes,
    sum(count(*)) OVER (ORDER BY in_degree DESC) / sum(count(*)) OVER () AS share_at_least
FROM ({VERTEX_DEGREES}) GROUP BY in_degree"""

_PAGERANK_ROUNDS = ",\n".join(
    f"""p{iteration} AS MATERIALIZED (
        SELECT id, degree, n,
            0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, score, 0)) OVER () / n) AS score
        FROM p{iteration - 1} LEFT JOIN (
            SELECT dst AS id, sum(score / degree) AS received
            FROM edges JOIN p{iteration - 1} ON src = id GROUP BY dst) USING (id))"""
    for iteration in range(1, 11)
)
PAGERANK = f"""
WITH {EDGES}, {VERTICES},
p0 AS MATERIALIZED (
    SELECT id, count(src) AS degree, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM vertices LEFT JOIN edges ON src = id GROUP BY id),
{_PAGERANK_ROUNDS}
SELECT id, score FROM p10"""
