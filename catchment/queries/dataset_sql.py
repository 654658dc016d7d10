"""DuckDB common table expressions (CTEs) that select the valid rows of each table."""


def integer(field: str) -> str:
    """Return SQL that parses ``field`` as a 64-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def number(field: str) -> str:
    """Return SQL that parses ``field`` as a finite double, yielding null if it is invalid."""
    cast_expr = f"TRY_CAST({field} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, '[0-9.eE+-]+') AND isfinite({cast_expr}) THEN {cast_expr} END"


def split_fields_sql(table: str) -> str:
    """Return a subquery that splits each line of ``table`` on commas into the list column ``f``."""
    return f"(SELECT *, string_split(line, ',') AS f FROM {table})"


POINTS = "pts AS MATERIALIZED (SELECT * FROM points WHERE isfinite(x) AND isfinite(y))"
CENTROIDS = (
    "c0 AS MATERIALIZED (SELECT * FROM centroids WHERE isfinite(x) AND isfinite(y))"
)
READINGS = (
    "usable AS (SELECT * FROM readings WHERE key_id IS NOT NULL AND isfinite(val))"
)

EDGES = "edges AS MATERIALIZED (SELECT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
VERTICES = """vertices AS MATERIALIZED (
    SELECT id FROM graph_vertices UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

POINT_FIELDS = f"""point_fields AS (
    SELECT file_id, line_no, {number("f[1]")} AS x, {number("f[2]")} AS y FROM {split_fields_sql("point_lines")})"""
FILE_POINTS = f"""{POINT_FIELDS}, pts AS MATERIALIZED (
    SELECT row_number() OVER () AS point_id, * FROM point_fields WHERE x IS NOT NULL AND y IS NOT NULL)"""
FILE_CENTROIDS = f"""c0 AS MATERIALIZED (
    SELECT line_no AS cid, {number("f[1]")} AS x, {number("f[2]")} AS y FROM {split_fields_sql("centroid_lines")}
    WHERE x IS NOT NULL AND y IS NOT NULL)"""

EDGE_FIELDS = f"""edge_fields AS (
    SELECT line, {integer("f[1]")} AS src, {integer("f[2]")} AS dst FROM {split_fields_sql("edge_lines")})"""
FILE_EDGES = f"{EDGE_FIELDS}, loaded AS (SELECT src, dst FROM edge_fields WHERE replace(line, ' ', '') <> '')"

READING_FIELDS = f"""reading_fields AS (
    SELECT {integer("f[1]")} AS key_id, {number("f[2]")} AS val FROM {split_fields_sql("reading_lines")})"""

STAFF_TEXT = f"""employee_text AS (
    SELECT file_id, line_no, nullif(f[1], '') AS name, nullif(f[2], '') AS dno, nullif(f[3], '') AS address
    FROM {split_fields_sql("employee_lines")}),
department_text AS (
    SELECT file_id, line_no, nullif(f[1], '') AS name, nullif(f[2], '') AS dno
    FROM {split_fields_sql("department_lines")})"""
STAFF_FIELDS = f"""{STAFF_TEXT},
employee_fields AS (SELECT * REPLACE ({integer("dno")} AS dno) FROM employee_text),
department_fields AS (SELECT * REPLACE ({integer("dno")} AS dno) FROM department_text)"""
STAFF = f"""{STAFF_FIELDS},
employees AS (SELECT * FROM employee_fields WHERE name IS NOT NULL AND dno IS NOT NULL AND address IS NOT NULL),
departments AS (SELECT * FROM department_fields WHERE name IS NOT NULL AND dno IS NOT NULL)"""

ADJACENCY = f"""adjacency AS MATERIALIZED (
    SELECT file_id, line_no, ids[1] AS id, ids[2:] AS adjacent
    FROM (SELECT *, [{integer("v")} FOR v IN string_split(rtrim(line, ','), ',')] AS ids FROM adjacency_lines)
    WHERE list_count(ids) = len(ids))"""
