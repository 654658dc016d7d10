"""Tests for passing text to Python UDFs in batches of a few megabytes."""

import pyarrow.compute as pc

from catchment.llm.batches import SLICE_BYTES, apply_text_udf
from tests.support import configured


def test_text_udf_preserves_row_alignment_and_bounds_batch_size(spark):
    def measure_sizes(texts):
        return [pc.binary_length(texts), [texts.get_total_buffer_size()] * len(texts)]

    docs = spark.range(0, 3000, numPartitions=1).selectExpr(
        "id", "nullif(repeat('x', int(id) * 10), '') AS text"
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    ):
        rows = docs.select(
            "id",
            apply_text_udf(measure_sizes, "length int, batch bigint").alias("seen"),
        ).collect()
    assert [row.seen.length for row in rows] == [10 * n for n in range(3000)]
    assert SLICE_BYTES < max(row.seen.batch for row in rows) < 3 * SLICE_BYTES
