"""Tests for column expression helpers."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from catchment.functions import arrays, formatting, numbers, parsing, times
from tests.support import configured


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_optional_sign_and_ascii_digits_within_int64(
    spark, ansi
):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["", " 7", "7 ", "7.0", "1e3", "+", "٧", "7L", str(2**63), None]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(
            spark, parsing.parse_integer(col("v")), [*valid, *invalid]
        ) == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_accepts_only_decimal_or_scientific_notation(spark):
    valid = {
        "1.5": 1.5,
        "+2": 2.0,
        "5.": 5.0,
        ".5": 0.5,
        "-1.5E+2": -150.0,
        "1e999": inf,
    }
    invalid = ["", ".", "1e", " 1", "1d", "NaN", "Infinity", "0x1p3", None]
    assert evaluate_expression(
        spark, parsing.parse_number(col("v")), [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_finite_checks_reject_invalid_numbers_and_vectors(spark):
    assert evaluate_expression(
        spark, numbers.is_finite("v"), [1e308, nan, inf, -inf], "double"
    ) == [True, False, False, False]
    vectors = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
        [],
        None,
    ]
    results = evaluate_expression(
        spark, numbers.is_finite_vector("v", 2), vectors, "array<float>"
    )
    assert [bool(result) for result in results] == [True] + [False] * 7


def test_squared_and_euclidean_distance(spark):
    a = [lit(1.0), lit(2.0)]
    b = [lit(4.0), lit(6.0)]
    assert spark.range(1).select(
        numbers.squared_distance(a, b), numbers.euclidean_distance(a, b)
    ).first() == (25, 5)


def test_array_functions_handle_empty_and_null_arrays(spark):
    inputs = [[1, 2, 3], [1], [], None]
    assert evaluate_expression(
        spark, arrays.first_element("v"), inputs, "array<int>"
    ) == [1, 1, None, None]
    assert evaluate_expression(spark, arrays.tail("v"), inputs, "array<int>") == [
        [2, 3],
        [],
        [],
        None,
    ]
    assert evaluate_expression(
        spark, arrays.coalesce_to_empty_array("v"), inputs, "array<int>"
    ) == [[1, 2, 3], [1], [], []]


def test_line_formats(spark):
    df = spark.sql(
        "SELECT 7 AS id, 0.1D + 0.2D AS x, string(NULL) AS none, array(1, 1) AS two, array() AS empty"
    )
    assert df.select(
        formatting.format_delimited("id", "none", "x"),
        formatting.format_tuple("id", "x"),
        formatting.format_key_value("id", "x"),
        formatting.format_key_value("id", "none"),
        formatting.format_adjacency_line("id", "two"),
        formatting.format_adjacency_line("id", "empty"),
    ).first() == (
        "7,,0.30000000000000004",
        "(7,0.30000000000000004)",
        "7\t0.30000000000000004",
        "7",
        "7,1,1",
        "7",
    )


def test_time_buckets_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate_expression(
            spark, times.utc_day("v"), timestamps, "timestamp"
        ) == [date(2025, 3, 3), date(1969, 12, 31)]
        hours = evaluate_expression(
            spark, unix_seconds(times.utc_hour("v")), timestamps, "timestamp"
        )
    assert hours == [datetime(2025, 3, 3, 23, tzinfo=UTC).timestamp(), -3_600]
