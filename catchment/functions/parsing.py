"""Parse text fields into typed values.

Spark's casts alone are too lenient for input validation: they trim whitespace and accept ``NaN`` or ``1d``. Each
cast here is guarded by a regex and returns null for non-matching input, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import split, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_fields(line: Column, num_fields: int | None = None) -> Column:
    """Split on commas, with no quote handling. If ``num_fields`` is set, text after those fields is left unsplit."""
    return split(line, ",", -1 if num_fields is None else num_fields + 1)


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer written as an optional sign followed by ASCII digits."""
    return when(field.rlike(rf"\A{INTEGER_PATTERN}\z"), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a double in ASCII decimal or scientific notation. Values that overflow become infinite."""
    return when(field.rlike(rf"\A{NUMBER_PATTERN}\z"), field.try_cast("double"))


def parse_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)
