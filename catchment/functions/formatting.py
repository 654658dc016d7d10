"""Format rows as lines of text. Values are not trimmed, quoted or escaped, and doubles keep full precision."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit


def _cast_to_string(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("string")


def format_delimited(*values: Column | str, separator: str = ",") -> Column:
    """Format values as ``a,b,c``, rendering nulls as empty fields."""
    return concat_ws(
        separator, *(coalesce(_cast_to_string(value), lit("")) for value in values)
    )


def format_tuple(*values: Column | str) -> Column:
    """Format values as ``(a,b,c)``, rendering nulls as empty fields."""
    return concat(lit("("), format_delimited(*values), lit(")"))


def format_key_value(key: Column | str, value: Column | str) -> Column:
    """Format a pair as ``key<TAB>value``. If either is null, it is omitted along with the tab."""
    return concat_ws("\t", _cast_to_string(key), _cast_to_string(value))


def format_adjacency_line(vertex_col: str, neighbours_col: str) -> Column:
    """Format an adjacency list as ``id,n1,n2,...``, or just the id if there are no neighbours."""
    return concat_ws(
        ",", _cast_to_string(vertex_col), col(neighbours_col).cast("array<string>")
    )
