"""Predicates and distance functions for floating-point columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array_max, expr, get, size, sort_array, sqrt


def is_finite(*names: str) -> Column:
    """Return true if all the named columns are finite, and false or null otherwise.

    Spark orders NaN above infinity, so a range predicate also excludes NaN and can be pushed down
    to a Parquet scan.
    """
    return expr(
        " AND ".join(
            f"`{name}` > double('-inf') AND `{name}` < double('inf')" for name in names
        )
    )


def is_finite_vector(name: str, length: int) -> Column:
    """Return true if the array column has exactly ``length`` elements, all finite, and false or null otherwise."""
    # Ascending order puts nulls first and NaN last, so checking the two extremes is sufficient.
    min_value = get(sort_array(name), 0)
    max_value = array_max(name)
    return (
        (size(name) == length)
        & (min_value > float("-inf"))
        & (max_value < float("inf"))
    )


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance between two points, each given as one column per coordinate."""
    deltas = [left - right for left, right in zip(a, b, strict=True)]
    return reduce(add, (delta * delta for delta in deltas))


def euclidean_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Return the square root of :func:`squared_distance`. ``hypot`` rounds differently and would alter tie-breaking."""
    return sqrt(squared_distance(a, b))
