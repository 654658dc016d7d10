"""Column expressions for splitting text into words and for passing input columns through an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into an array of words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``docs`` in a ``row`` struct to avoid name collisions, then append ``columns``."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_row(packed: DataFrame, **columns: Column) -> DataFrame:
    """Reverse :func:`pack_row`. Each of ``columns`` replaces the column of the same name, or is appended."""
    original_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            original_columns
            | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )
