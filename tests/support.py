"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from catchment.settings import BROADCAST_ROWS, SLICE_ROWS

# Force the large-data plans: nothing is small enough to broadcast, many keys are hot, and each task gets several point blocks.
CLUSTER_PLAN_CONF = {
    BROADCAST_ROWS.key: "-1",
    SLICE_ROWS.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def mock_fail_once(func: Callable, after: int = 0, completes: bool = False) -> Mock:
    """Wrap ``func`` in a mock that raises ``InterruptedError`` once, on call number ``after + 1``.

    If ``completes`` is true, the failing call runs ``func`` before raising.
    """

    def side_effect(*args, **kwargs):
        if mock.call_count != after + 1:
            return func(*args, **kwargs)
        if completes:
            func(*args, **kwargs)
        raise InterruptedError

    mock = Mock(side_effect=side_effect)
    return mock


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def measure_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result and the shuffle bytes written while it ran. Requires a local session."""

    def get_total_shuffle_write() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    return action(), get_total_shuffle_write() - bytes_before


def run_duckdb_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    sort_columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual_rows, expected_rows = (
        sorted(table.select(sort_columns).to_pylist(), key=_sort_key)
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return _is_close(list(one.values()), list(other.values()))
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
