"""Expressions about a row's place in the task that produces it."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# monotonically_increasing_id counts the rows of a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """The number of rows that precede a row in its partition."""
    return expr(f"monotonically_increasing_id() & {_ROW_INDEX_MASK}")
