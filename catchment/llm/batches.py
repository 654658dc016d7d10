"""Helpers for applying NumPy and Arrow functions to text in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.llm.columns import text_or_empty

SLICE_BYTES = 2 << 20

# Maps an array of texts to output columns, each with one value per text.
TextFunction = Callable[[pa.StringArray], Sequence]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to twice :data:`SLICE_BYTES`, unless a limit is already set.

    Spark's default batches use about 100 MB of off-heap memory per task, which a small executor may not have.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, 2 * SLICE_BYTES)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into chunks whose ``sizes``, excluding each chunk's last item, sum to less than ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about :data:`SLICE_BYTES` in ``column``. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in chunk_by_size(sizes, SLICE_BYTES):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(col("doc_id").cast("bigint"), _valid_utf8_text().alias("text"))


def map_texts(
    docs: DataFrame, func_factory: Callable[[], TextFunction], output_ddl: str
) -> DataFrame:
    """Apply a function to each row's text, returning ``doc_id`` and the columns declared in ``output_ddl``.

    ``func_factory`` is called once per task to create the function, which receives only the texts.
    """
    schema = StructType.fromDDL(f"doc_id bigint, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = func_factory()
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                [batch["doc_id"], *func(batch["text"])], schema=arrow_schema
            )

    return select_id_and_text(docs).mapInArrow(map_partition, schema)


def apply_text_udf(func: TextFunction, output_ddl: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, returning a struct of the fields declared in ``output_ddl``.

    The text is sanitised as in :func:`select_id_and_text`. The other columns stay in the JVM, so unlike with
    :func:`map_texts` the results do not need to be joined back.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def text_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), "text"
        ):
            yield pa.record_batch(
                list(func(batch["text"])), schema=arrow_schema
            ).to_struct_array()

    return text_udf(_valid_utf8_text())
