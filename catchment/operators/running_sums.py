"""Per-key sums that are updated incrementally with each batch, without rereading earlier batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from catchment.plans.lineage import broadcast_if_small, materialize
from catchment.sources.versioned import UpsertTable


class RunningSums:
    """A persisted table with ``key``, the double columns named in ``sums``, a count ``n`` and ``last_batch_no``.

    The merged batch numbers are stored as ranges and committed atomically with the sums. Merges are therefore
    idempotent, batches can arrive in any order, and an interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, sums: Sequence[str]):
        columns = [
            f"{key} bigint",
            *(f"{name} double" for name in sums),
            "n bigint",
            "last_batch_no int",
        ]
        self._table = UpsertTable(spark, folder, ", ".join(columns), [key])
        self._key = key
        self._sums = list(sums)

    def merge(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Merge the batches in ``df`` that have not been merged yet and return their batch numbers.

        Each batch must be complete. ``aggregate_fn`` aggregates rows into the sums and ``n`` per ``batch_no`` and key.
        """
        version = self._table.version()
        merged_ranges = _merge_into_ranges(
            self._table.notes(version).get("deliveries", [])
        )
        new_batch_filter = (
            " AND ".join(
                f"batch_no NOT BETWEEN {first} AND {last}"
                for first, last in merged_ranges
            )
            or "true"
        )
        partial_sums = materialize(
            aggregate_fn(df.where(new_batch_filter)), deliveries=collect_set("batch_no")
        )
        new_batches = sorted(partial_sums.metrics["deliveries"])
        if new_batches:
            affected_keys = broadcast_if_small(
                partial_sums.rows.select(self._key), partial_sums.count
            )
            totals = (
                self._table.read(version)
                .join(affected_keys, self._key, "semi")
                .unionByName(
                    partial_sums.rows.withColumnRenamed("batch_no", "last_batch_no")
                )
                .groupBy(self._key)
                .agg(
                    *(F.sum(name).alias(name) for name in [*self._sums, "n"]),
                    F.max("last_batch_no").alias("last_batch_no"),
                )
            )
            self._table.upsert(
                totals,
                version + 1,
                {"deliveries": _merge_into_ranges(merged_ranges + new_batches)},
            )
        partial_sums.discard()
        return new_batches

    def read(self) -> DataFrame:
        """Return the current sums."""
        return self._table.read()


def _merge_into_ranges(batches: Sequence[int | list[int]]) -> list[list[int]]:
    """Merge non-overlapping batch numbers and inclusive ``[first, last]`` ranges into the fewest possible ranges."""
    ranges = []
    for first, last in sorted(
        [entry, entry] if isinstance(entry, int) else entry for entry in batches
    ):
        if ranges and ranges[-1][1] + 1 == first:
            first = ranges.pop()[0]
        ranges.append([first, last])
    return ranges
