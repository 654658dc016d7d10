"""What all file-to-file jobs share: checked inputs, a side output of rejected lines, and a safe output."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, when

from catchment.folders import publishing
from catchment.plans.lineage import cached
from catchment.sources.layouts import OK, LineLayout
from catchment.sources.sinks import format_text_lines

# Readers of an output directory skip names that start with an underscore.
_REJECTED_DIR = "_rejected"


class RejectedLinesError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


class Run:
    """Context for a running job. Create one with :func:`running`."""

    def __init__(self, staging_path: str, strict: bool, caches: ExitStack):
        self._draft = staging_path
        self._strict = strict
        self._caches = caches

    def accept(
        self, input_name: str, lines: DataFrame, layout: LineLayout, *extra_cols: str
    ) -> DataFrame:
        """Validate the ``lines`` of ``input_name``, and return the typed columns and ``extra_cols`` of the valid rows.

        Malformed lines go to the side output, or fail the job in strict mode. The text is parsed once, and the
        parsed rows stay cached until the job ends or calls :meth:`release_inputs`.
        """
        return (
            self.check(input_name, lines, layout, *extra_cols)
            .where("is_accepted")
            .drop("is_accepted")
        )

    def check(
        self, input_name: str, lines: DataFrame, layout: LineLayout, *extra_cols: str
    ) -> DataFrame:
        """Like :meth:`accept`, but return a row for every line, with an ``is_accepted`` flag marking the valid ones."""
        is_rejected = col("verdict") != OK
        error_json = when(
            is_rejected, to_json(struct("file", *extra_cols, "verdict", "line"))
        ).alias("_fault")
        validated = self._caches.enter_context(
            cached(layout.check(lines).select(*extra_cols, *layout.columns, error_json))
        )
        rejected = validated.select("_fault").dropna()
        if self._strict:
            count, example = rejected.agg(F.count("*"), F.min("_fault")).first()
            if count:
                raise RejectedLinesError(
                    f"{count} rejected line(s) in {input_name}, such as {example}"
                )
        # Rejected lines are sparse, so rebalance to avoid writing one small file per input block.
        rejected.hint("rebalance").write.text(
            f"{self._draft}/{_REJECTED_DIR}/{input_name}"
        )
        return validated.withColumn("is_accepted", isnull("_fault")).drop("_fault")

    def release_inputs(self) -> None:
        """Unpersist the cached inputs. Any partition needed again, e.g. after executor loss, is parsed again."""
        self._caches.close()

    def write(self, df: DataFrame, line: Column) -> None:
        """Write the job's result, one line per row."""
        format_text_lines(df, line).write.mode("append").text(self._draft)


@contextmanager
def running(
    spark: SparkSession, output: str, *, strict: bool, replace: bool
) -> Iterator[Run]:
    """Run a job whose result and rejected lines appear together in ``output`` if it succeeds, or not at all."""
    with publishing(
        spark, output, replace=replace
    ) as staging_path, ExitStack() as caches:
        yield Run(staging_path, strict, caches)


def read_rejected_lines(spark: SparkSession, output: str, input_name: str) -> DataFrame:
    """Read the lines (``file``, ``verdict``, ``line``) rejected from ``input_name`` by the job that wrote ``output``."""
    return spark.read.json(
        f"{output}/{_REJECTED_DIR}/{input_name}",
        "file string, verdict string, line string",
    )
