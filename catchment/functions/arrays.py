"""Array functions that are safe on empty arrays."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    size,
    split,
    when,
)


def first_element(values: Column | str) -> Column:
    """Return the first element, or null if the array is empty."""
    return get(values, 0)


def tail(values: Column | str) -> Column:
    """Return all elements except the first."""
    return F.slice(values, 2, greatest(size(values), lit(0)))


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal. It is sent to Spark as a single string, which stays fast for large arrays."""
    return split(lit(",".join(map(json.dumps, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def find_range_index(value: Column, lower_bounds: Sequence[float]) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last one <= ``value``, or 0 if none is."""
    bounds = array_literal(lower_bounds, "double")
    steps = [1 << bit for bit in range(len(lower_bounds).bit_length())]
    return aggregate(
        array_literal(reversed(steps), "int"),
        lit(0),
        lambda index, step: when(
            get(bounds, index + step) <= value, index + step
        ).otherwise(index),
    )
