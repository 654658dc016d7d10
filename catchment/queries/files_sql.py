"""Reference DuckDB SQL for the file and table queries."""

from collections.abc import Callable

from catchment.queries.dataset_sql import (
    ADJACENCY,
    EDGE_FIELDS,
    FILE_EDGES,
    POINT_FIELDS,
    READING_FIELDS,
    STAFF_FIELDS,
    STAFF_TEXT,
    split_fields_sql,
    integer,
    number,
)


def _parse_errors_sql(table: str, *parsers: Callable[[str], str]) -> str:
    required_fields = [f"f[{index}]" for index in range(1, len(parsers) + 1)]
    has_missing_field = " OR ".join(
        f"coalesce({field}, '') = ''" for field in required_fields
    )
    has_invalid_field = " OR ".join(
        f"{parse(field)} IS NULL" for parse, field in zip(parsers, required_fields)
    )
    return f"SELECT '{table}', file_id, line_no, line, {has_missing_field}, {has_invalid_field} FROM {split_fields_sql(table)}"


PARSE_STATUS_COUNTS = f"""
WITH faults(dataset, file_id, line_no, line, missing, bad) AS (
    {_parse_errors_sql("point_lines", number, number)} UNION ALL
    {_parse_errors_sql("edge_lines", integer, integer)} UNION ALL
    {_parse_errors_sql("reading_lines", integer, number)} UNION ALL
    {_parse_errors_sql("employee_lines", str, integer, str)} UNION ALL
    {_parse_errors_sql("department_lines", str, integer)} UNION ALL
    SELECT 'adjacency_lines', file_id, line_no, line, list_contains(f, ''),
        list_count([{integer("v")} FOR v IN f]) < len(f)
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM adjacency_lines))
SELECT dataset, file_id,
    CASE WHEN line = '' THEN 'empty' WHEN missing THEN 'missing_field' WHEN bad THEN 'bad_number' ELSE 'ok' END
        AS verdict,
    count(*) AS n, min(line_no) AS first_line_no
FROM faults GROUP BY ALL"""

POINT_LINE_FIELDS = f"WITH {POINT_FIELDS} SELECT * FROM point_fields"
EDGE_LINE_FIELDS = f"WITH {EDGE_FIELDS} SELECT src, dst FROM edge_fields"
NON_BLANK_EDGE_LINE_FIELDS = f"WITH {FILE_EDGES} SELECT * FROM loaded"
READING_LINE_FIELDS = f"WITH {READING_FIELDS} SELECT * FROM reading_fields"
EMPLOYEE_LINE_TEXT = f"WITH {STAFF_TEXT} SELECT name, dno, address FROM employee_text"
DEPARTMENT_LINE_FIELDS = f"WITH {STAFF_FIELDS} SELECT name, dno FROM department_fields"
ADJACENCY_LINE_FIELDS = f"WITH {ADJACENCY} SELECT id, adjacent FROM adjacency"

KEYED_READINGS = "SELECT key_id, val FROM readings WHERE key_id IS NOT NULL"

EDGES_IN_EVERY_FORMAT = """
SELECT concat(src, ',', dst) AS with_comma, concat(src, ' ', dst) AS with_space,
    concat('(', src, ',', dst, ')') AS in_brackets, concat_ws(chr(9), src, dst) AS with_tab
FROM graph_edges"""
EDGES_AS_LINES = "SELECT concat(src, ',', dst, ',', batch_no) AS line FROM graph_edges"
VERTICES_AS_LINES = (
    "SELECT concat('(', id, ',', split_id, ')') AS line FROM graph_vertices"
)
