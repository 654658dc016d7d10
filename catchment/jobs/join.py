"""Join employee files (``name,dno,address``) with department files (``name,dno``)."""

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.formatting import format_delimited, format_key_value
from catchment.jobs.run import Run, running
from catchment.operators.staff import join_employees_to_departments
from catchment.plans.lineage import cached, materialize
from catchment.sources.catalog import TextTable
from catchment.sources.layouts import DEPARTMENT, EMPLOYEE
from catchment.sources.text import read_lines, scan_untyped


def _pairs(
    spark: SparkSession,
    run: Run,
    employees: str,
    departments: str,
    by_number: bool = False,
) -> DataFrame:
    return join_employees_to_departments(
        run.accept("employees", read_lines(spark, employees), EMPLOYEE),
        run.accept("departments", read_lines(spark, departments), DEPARTMENT),
        by_number=by_number,
    )


def join_keyed(
    spark: SparkSession,
    employees: str,
    departments: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Join on the department number, and write dno<TAB>ename dname lines in ascending dno order."""
    with running(spark, output, strict=strict, replace=replace) as run:
        joined = _pairs(spark, run, employees, departments, by_number=True)
        run.write(
            joined,
            format_key_value("dno", format_delimited("ename", "dname", separator=" ")),
        )
    return joined


def join_names(
    spark: SparkSession,
    employees: str,
    departments: str,
    output: str,
    *,
    separator: str = " ",
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Join on the department number, and write the employee and department names, one line per match."""
    with running(spark, output, strict=strict, replace=replace) as run:
        joined = _pairs(spark, run, employees, departments)
        run.write(joined, format_delimited("ename", "dname", separator=separator))
    return joined


def join_as_text(
    spark: SparkSession,
    employees: str,
    departments: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Join on the department number as a string, and write ename,dname,address lines. No lines are rejected."""
    with (
        running(spark, output, strict=False, replace=replace) as run,
        cached(scan_untyped(spark, employees, EMPLOYEE)) as left,
        cached(scan_untyped(spark, departments, DEPARTMENT)) as right,
    ):
        joined = join_employees_to_departments(left, right, with_address=True).drop(
            "dno"
        )
        run.write(joined, format_delimited(*joined.columns))
    return joined


def join_tables(
    spark: SparkSession,
    employees: str,
    departments: str,
    *,
    employee_table: str = "employee",
    department_table: str = "department",
    storage: str | None = None,
) -> DataFrame:
    """Recreate the employee and department tables from files, and join them. Malformed fields become null."""
    left = TextTable(spark, employee_table, EMPLOYEE, storage)
    right = TextTable(spark, department_table, DEPARTMENT, storage)
    for table, path in ((left, employees), (right, departments)):
        table.recreate()
        table.load(path)
    parsed = (
        materialize(table.read().select("dno", "name")).rows for table in (left, right)
    )
    return join_employees_to_departments(*parsed).select("ename", "dname")
