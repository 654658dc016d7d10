"""Layouts for parsing and validating headerless comma-separated lines.

A layout works on any batch or streaming DataFrame with a ``line`` column and preserves its other columns.
Quoting is not supported: every comma is a delimiter.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    assert_true,
    col,
    forall,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    rtrim,
    size,
    struct,
    trim,
    when,
)

from catchment.functions.arrays import first_element, tail
from catchment.functions.numbers import is_finite
from catchment.functions.parsing import (
    parse_integer,
    parse_number,
    parse_text,
    split_fields,
)

OK = "ok"


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type, parser and validation rule."""

    sql_type: str
    parse: Callable[[Column], Column]
    is_valid: Callable[[str], Column]


INTEGER = FieldType("bigint", parse_integer, isnotnull)
NUMBER = FieldType("double", parse_number, is_finite)
TEXT = FieldType("string", parse_text, isnotnull)


def _with_pushdown_barrier(*cols: Column) -> Column:
    """Wrap ``cols`` in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would split and
    parse each line again for every field reference. Filters on a generator's output are not pushed below it.
    """
    return inline(array(struct(*cols)))


def _classify_line(is_incomplete: Column, is_valid: Column) -> Column:
    return (
        when(col("line") == "", "empty")
        .when(is_incomplete, "missing_field")
        .when(is_valid, OK)
        .otherwise("bad_number")
        .alias("verdict")
    )


class LineLayout(ABC):
    """Base class for line formats, defining how a line is validated and parsed into typed columns."""

    columns: list[str]

    @abstractmethod
    def check(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line, adding the typed columns and a ``verdict`` column with the validation status.

        The status is the first match among ``empty``, ``missing_field`` (a required field is absent or
        empty), ``bad_number`` and ``ok``. The typed columns are reliable only when it is ``ok``.
        """

    def accepted(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line`` into typed columns, dropping malformed lines."""
        return self.check(lines_df).where(col("verdict") == OK).drop("line", "verdict")

    def strict(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``line`` into typed columns, failing the query when it reads a malformed line."""
        error_message = format_string("rejected line (%s): %s", "verdict", "line")
        assertion = assert_true(col("verdict") == OK, error_message).isNull()
        return self.check(lines_df).where(assertion).drop("line", "verdict")


class RecordLayout(LineLayout):
    """A layout with a fixed list of positional fields. Extra fields are ignored."""

    def __init__(self, **fields: FieldType):
        self._fields = fields
        self.columns = list(fields)
        self.schema = ", ".join(
            f"`{name}` {field_type.sql_type}" for name, field_type in fields.items()
        )

    def check(self, lines_df: DataFrame) -> DataFrame:
        num_fields = len(self._fields)
        parsed_cols = [
            field_type.parse(get("_fields", index)).alias(name)
            for index, (name, field_type) in enumerate(self._fields.items())
        ]
        is_incomplete = (size("_fields") < num_fields) | array_position(
            "_fields", ""
        ).between(1, num_fields)
        is_valid = reduce(
            and_,
            (field_type.is_valid(name) for name, field_type in self._fields.items()),
        )
        return (
            lines_df.withColumn("_fields", split_fields(col("line"), num_fields))
            .select(
                *lines_df.columns,
                _with_pushdown_barrier(
                    *parsed_cols, is_incomplete.alias("_incomplete")
                ),
            )
            .select(
                *lines_df.columns,
                *self.columns,
                _classify_line(col("_incomplete"), is_valid),
            )
        )

    def lenient(self, lines_df: DataFrame, *, skip_blank: bool = False) -> DataFrame:
        """Parse ``line`` into typed columns, setting empty, missing or malformed fields to null."""
        if skip_blank:
            lines_df = lines_df.where(trim("line") != "")
        cleaned = {
            name: when(field_type.is_valid(name), col(name))
            for name, field_type in self._fields.items()
        }
        return self.check(lines_df).withColumns(cleaned).drop("line", "verdict")

    def untyped(self) -> "RecordLayout":
        """Return a layout with the same columns typed as strings, so that ``07`` and ``7`` stay distinct."""
        return RecordLayout(**dict.fromkeys(self.columns, TEXT))


class AdjacencyLayout(LineLayout):
    """A layout for ``id,n1,n2,...``: a vertex and any number of out-neighbours. Trailing commas are ignored."""

    def __init__(self):
        self.columns = ["id", "adjacent"]

    def check(self, lines_df: DataFrame) -> DataFrame:
        # With input restricted to digits and signs, the cast accepts only valid integers and returns null otherwise.
        ids = when(
            ~col("line").rlike("[^0-9,+-]"), col("_fields").try_cast("array<bigint>")
        )
        is_incomplete = array_contains("_fields", "")
        is_valid = forall("_ids", lambda vertex_id: vertex_id.isNotNull())
        return (
            lines_df.withColumn("_fields", split_fields(rtrim("line", lit(","))))
            .select(
                *lines_df.columns,
                _with_pushdown_barrier(
                    ids.alias("_ids"), is_incomplete.alias("_incomplete")
                ),
            )
            .select(
                *lines_df.columns,
                first_element("_ids").alias("id"),
                tail("_ids").alias("adjacent"),
                _classify_line(col("_incomplete"), is_valid),
            )
        )


POINT = RecordLayout(x=NUMBER, y=NUMBER)
EDGE = RecordLayout(src=INTEGER, dst=INTEGER)
READING = RecordLayout(key_id=INTEGER, val=NUMBER)
EMPLOYEE = RecordLayout(name=TEXT, dno=INTEGER, address=TEXT)
DEPARTMENT = RecordLayout(name=TEXT, dno=INTEGER)
ADJACENCY = AdjacencyLayout()
