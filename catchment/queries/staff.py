"""Employee and department queries. Names and addresses are kept verbatim, and lines are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from catchment.jobs import join as jobs
from catchment.operators import bags, joins, staff
from catchment.plans.lineage import materialize
from catchment.queries.dataset import Dataset
from catchment.sources.layouts import DEPARTMENT, EMPLOYEE, TEXT, RecordLayout
from catchment.sources.text import read_lines, scan_lenient


def _get_input_paths(dataset: Dataset) -> tuple[str, str]:
    return dataset.as_files("employee_lines"), dataset.as_files("department_lines")


def _get_cogroup_inputs(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return (
        dataset.employees().select("dno", struct("name", "address").alias("employees")),
        dataset.departments().selectExpr("dno", "name AS departments"),
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join employees to departments on the department number."""
    dataset = Dataset(spark, data_dir)
    return staff.join_employees_to_departments(
        materialize(dataset.employees()).rows,
        materialize(dataset.departments()).rows,
        with_address=True,
    )


def join_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the text files and return the name pairs, also writing them keyed and sorted by department number."""
    dataset = Dataset(spark, data_dir)
    return jobs.join_keyed(spark, *_get_input_paths(dataset), dataset.new_folder())


def join_name_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the name join job and read back its lines of space-separated employee and department names."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.new_folder()
    jobs.join_names(spark, *_get_input_paths(dataset), output_dir)
    return read_lines(spark, output_dir).select("line")


def join_untyped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and addresses, comparing the join key as a string so that ``007`` does not match ``7``."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.new_folder()
    jobs.join_as_text(spark, *_get_input_paths(dataset), output_dir)
    return scan_lenient(
        spark, output_dir, RecordLayout(ename=TEXT, dname=TEXT, address=TEXT)
    )


def join_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the ``employee`` and ``department`` tables from text files and return the joined name pairs."""
    dataset = Dataset(spark, data_dir)
    return jobs.join_tables(
        spark, *_get_input_paths(dataset), storage=dataset.new_folder("tables")
    )


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union employee records (tag 0) and department records (tag 1) into one DataFrame."""
    dataset = Dataset(spark, data_dir)
    employees = dataset.employees().select(EMPLOYEE.columns)
    departments = dataset.departments().select(DEPARTMENT.columns)
    return joins.union_tagged("dno", employee=employees, department=departments)


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup employees and department names by department number, in sorted chunks of up to 1,000."""
    return bags.cogroup_chunks(*_get_cogroup_inputs(Dataset(spark, data_dir)), "dno")


def cogroup_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per department number in either input, with its sorted employees and department names."""
    return bags.cogroup(*_get_cogroup_inputs(Dataset(spark, data_dir)), "dno")


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by headcount, including those with no employees."""
    dataset = Dataset(spark, data_dir)
    return staff.rank_by_headcount(dataset.employees(), dataset.departments())


def join_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee and department lines that the inner join would silently drop or duplicate."""
    dataset = Dataset(spark, data_dir)
    unmatched_df = staff.find_unmatched_rows(dataset.employees(), dataset.departments())
    return unmatched_df.select("side", "file_id", "line_no", "dno", "name", "partners")
