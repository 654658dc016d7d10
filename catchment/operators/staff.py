"""Joins between employees (``name``, ``dno``, ``address``) and departments (``name``, ``dno``) on ``dno``.

The join key may be duplicated on either side, and may have no match on the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from catchment.operators.joins import inner_join, lookup_join, sorted_join
from catchment.operators.ordering import add_row_number
from catchment.plans.lineage import materialize


def join_employees_to_departments(
    employees: DataFrame,
    departments: DataFrame,
    *,
    with_address: bool = False,
    by_number: bool = False
) -> DataFrame:
    """Return ``dno``, ``ename``, ``dname`` and optionally ``address`` for each matching employee and department.

    With ``by_number``, the result is sorted by ascending ``dno``. The inputs are sampled before the join, so they
    should be materialized.
    """
    extra_cols = ["address"] if with_address else []
    left = employees.selectExpr("dno", "name AS ename", *extra_cols)
    right = departments.selectExpr("dno", "name AS dname")
    return (sorted_join if by_number else inner_join)(left, right, "dno").select(
        "dno", "ename", "dname", *extra_cols
    )


def rank_by_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each distinct ``dno`` and ``dname`` with its ``headcount`` and its ``position`` by descending headcount."""
    headcounts = materialize(
        employees.groupBy("dno").agg(count("*").alias("headcount"))
    )
    distinct_departments = departments.selectExpr("dno", "name AS dname").distinct()
    with_headcount = lookup_join(
        distinct_departments, headcounts, "dno", "left", keys_like=departments
    ).fillna({"headcount": 0})
    return add_row_number(with_headcount, [desc("headcount"), "dno", "dname"])


def find_unmatched_rows(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the rows that a join would drop or duplicate, with their ``side`` and match count (``partners``).

    These are employees that do not match exactly one department, and departments with no employees. Columns
    common to both inputs are kept.
    """
    common_cols = [
        column for column in departments.columns if column in employees.columns
    ]
    combined = employees.selectExpr("'employee' AS side", *common_cols).union(
        departments.selectExpr("'department' AS side", *common_cols)
    )
    key_counts = combined.groupBy("dno").agg(
        expr("count_if(side = 'employee') AS employees"),
        expr("count_if(side = 'department') AS departments"),
    )
    mismatched_keys = materialize(key_counts.where("employees = 0 OR departments != 1"))
    return (
        lookup_join(combined, mismatched_keys, "dno")
        .where("side = 'employee' OR employees = 0")
        .selectExpr(
            "side",
            *common_cols,
            "if(side = 'employee', departments, employees) AS partners"
        )
    )
