"""Incremental join of the employee and department streams."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchment.operators.joins import union_tagged
from catchment.operators.staff import join_employees_to_departments
from catchment.plans.lineage import CountedFrame, materialized
from catchment.sources.history import BucketedAppendTable
from catchment.sources.layouts import DEPARTMENT, EMPLOYEE
from catchment.sources.versioned import AppendTable
from catchment.streaming.runner import for_each_batch


class StaffStreamJoin:
    """Appends each joined row (``dno``, ``ename``, ``dname``, ``address``) to ``table`` once both sides have arrived.

    A matching row may arrive at any time, so state can never be evicted. A stream-stream join would hold all rows
    of a hot department in a single state partition, so records are stored in bucketed tables instead. Each
    micro-batch looks up the stored rows for its join keys and passes them to the batch join, which splits hot keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._employees = BucketedAppendTable(
            spark,
            f"{folder}/employees",
            "dno bigint, name string, address string",
            ["dno"],
        )
        self._departments = BucketedAppendTable(
            spark, f"{folder}/departments", "dno bigint, name string", ["dno"]
        )
        self.table = AppendTable(
            spark,
            f"{folder}/table",
            "dno bigint, ename string, dname string, address string",
        )

    def start(
        self, employees: DataFrame, departments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Both inputs must be streams with a ``line`` column."""
        records = union_tagged(
            "dno",
            employee=EMPLOYEE.accepted(employees.select("line")),
            department=DEPARTMENT.accepted(departments.select("line")),
        )
        return for_each_batch(records, self._folder, self._match, interval)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        with materialized(batch_df) as batch, ExitStack() as stack:
            employees = batch.rows.where("tag = 0").select("dno", "employee.*")
            departments = batch.rows.where("tag = 1").select("dno", "department.*")
            self._employees.append(employees, batch_id)
            self._departments.append(departments, batch_id)

            def lookup_history(
                history: BucketedAppendTable, probe_df: DataFrame
            ) -> DataFrame:
                join_keys = CountedFrame(probe_df.select("dno").distinct(), batch.count)
                return stack.enter_context(
                    materialized(history.join(join_keys, batch_id - 1))
                ).rows

            join_inputs = [(employees, departments)]
            if batch_id > 0:
                all_departments = departments.union(
                    lookup_history(self._departments, employees)
                )
                join_inputs = [
                    (employees, all_departments),
                    (lookup_history(self._employees, departments), departments),
                ]
            self.table.append(
                reduce(
                    DataFrame.union,
                    (
                        join_employees_to_departments(*pair, with_address=True)
                        for pair in join_inputs
                    ),
                ),
                batch_id,
            )
