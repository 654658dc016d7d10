"""DuckDB reference SQL for the employee and department queries."""

from catchment.queries.dataset_sql import STAFF, STAFF_FIELDS, STAFF_TEXT

PAIRS_WITH_ADDRESS = f"""
WITH {STAFF}
SELECT dno, e.name AS ename, d.name AS dname, address FROM employees e JOIN departments d USING (dno)"""

KEYED_PAIRS = f"SELECT dno, ename, dname FROM ({PAIRS_WITH_ADDRESS})"

NAME_LINES = f"SELECT ename || ' ' || dname AS line FROM ({PAIRS_WITH_ADDRESS})"

PAIRS_BY_TEXT = f"""
WITH {STAFF_TEXT}
SELECT e.name AS ename, d.name AS dname, address FROM employee_text e JOIN department_text d USING (dno)"""

LENIENT_PAIRS = f"""
WITH {STAFF_FIELDS}
SELECT e.name AS ename, d.name AS dname FROM employee_fields e JOIN department_fields d USING (dno)"""

TAGGED_RECORDS = f"""
WITH {STAFF}
SELECT dno, 0 AS tag, struct_pack(name, address) AS employee, NULL::STRUCT(name VARCHAR) AS department
FROM employees
UNION ALL
SELECT dno, 1, NULL, struct_pack(name) FROM departments"""

LISTS_PER_DEPARTMENT = f"""
SELECT dno,
    coalesce(list(employee ORDER BY employee) FILTER (tag = 0), []) AS employees,
    coalesce(list(department.name ORDER BY department) FILTER (tag = 1), []) AS departments
FROM ({TAGGED_RECORDS}) GROUP BY dno"""

LIST_CHUNKS_PER_DEPARTMENT = f"""
SELECT dno, piece,
    coalesce(list(employee ORDER BY employee) FILTER (tag = 0), []) AS employees,
    coalesce(list(department.name ORDER BY department) FILTER (tag = 1), []) AS departments
FROM (SELECT *, (row_number() OVER (PARTITION BY dno, tag ORDER BY employee, department) - 1) // 1000 AS piece
      FROM ({TAGGED_RECORDS}))
GROUP BY dno, piece"""

HEADCOUNT_RANKING = f"""
WITH {STAFF}
SELECT *, row_number() OVER (ORDER BY headcount DESC, dno, dname) AS position
FROM (SELECT DISTINCT dno, name AS dname, (SELECT count(*) FROM employees e WHERE e.dno = d.dno) AS headcount
      FROM departments d)"""

UNMATCHED_ROWS = f"""
WITH {STAFF}
SELECT * FROM (
    SELECT 'employee' AS side, file_id, line_no, dno, name,
        (SELECT count(*) FROM departments d WHERE d.dno = e.dno) AS partners
    FROM employees e) WHERE partners <> 1
UNION ALL
SELECT 'department', file_id, line_no, dno, name, 0 FROM departments ANTI JOIN employees USING (dno)"""
