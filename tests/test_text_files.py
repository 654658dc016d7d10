"""Tests for layouts, text readers, sinks and catalog tables. The malformed lines are synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from catchment.sources import sinks, text
from catchment.sources.catalog import TextTable, get_shared_warehouse_dir
from catchment.sources.layouts import ADJACENCY, EDGE, EMPLOYEE, POINT
from catchment.sources.tables import LINES_SCHEMA
from tests.support import configured, read_output_lines, collect_sorted_rows, write_text

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def get_line_verdicts(spark, layout, lines):
    checked_df = layout.check(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    return dict(checked_df.select("line", "verdict").collect())


def test_validation_returns_first_matching_verdict(spark):
    expected = {
        "": "empty",
        "x": "missing_field",
        "x,": "missing_field",
        ",1": "missing_field",
        "1,x": "bad_number",
        "1,1e999": "bad_number",
        "1,2": "ok",
        "1,2,": "ok",
        "1,2,,x": "ok",
    }
    assert get_line_verdicts(spark, POINT, expected) == expected


def test_adjacency_layout_requires_every_field_but_ignores_trailing_commas(spark):
    expected = {
        "": "empty",
        ",,": "missing_field",
        "1,,x": "missing_field",
        "1, 2": "bad_number",
        "1,2-3": "bad_number",
        f"1,{2**63}": "bad_number",
        "1": "ok",
        "1,+2,-3,,": "ok",
    }
    assert get_line_verdicts(spark, ADJACENCY, expected) == expected


def test_lenient_scan_returns_nulls_and_ignores_extra_fields(spark, tmp_path):
    path = write_text(tmp_path / "edges", ["1,2", "3,x", "4", "5,6,7", "  "])
    non_blank_rows = [(1, 2), (3, None), (4, None), (5, 6)]
    assert (
        collect_sorted_rows(text.scan_lenient(spark, path, EDGE, skip_blank=True))
        == non_blank_rows
    )
    assert collect_sorted_rows(text.scan_lenient(spark, path, EDGE)) == [
        (None, None),
        *non_blank_rows,
    ]


@pytest.mark.parametrize("faulty", ["3,x", "4", ""])
def test_strict_scan_fails_on_malformed_field_even_if_not_selected(
    spark, tmp_path, faulty
):
    assert collect_sorted_rows(
        text.scan_strict(spark, write_text(tmp_path / "good", ["5,6,7"]), EDGE)
    ) == [(5, 6)]
    with pytest.raises(PySparkException, match="rejected line"):
        text.scan_strict(
            spark, write_text(tmp_path / "bad", ["1,2", faulty]), EDGE
        ).select("src").collect()


def test_untyped_scan_preserves_raw_strings(spark, tmp_path):
    path = write_text(tmp_path / "edges", ["01, 1", ",x"])
    assert collect_sorted_rows(text.scan_untyped(spark, path, EDGE)) == [
        (None, "x"),
        ("01", " 1"),
    ]


def test_adjacency_scan_preserves_order_and_duplicates_for_any_list_length(
    spark, tmp_path
):
    long_list = list(range(200_000))
    path = write_text(
        tmp_path / "graph", ["1,3,2,3,", "2", ",".join(map(str, [3, *long_list]))]
    )
    assert dict(text.scan_adjacency(spark, path).collect()) == {
        1: [3, 2, 3],
        2: [],
        3: long_list,
    }


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    for name, num_lines in (("a", 900), ("b", 7)):
        write_text(tmp_path / name, map(str, range(num_lines)))
    with configured(spark, SMALL_SPLIT_CONF):
        numbered_rows = text.read_numbered_lines(spark, str(tmp_path)).collect()
        small_file_rows = text.read_small_file(
            spark, str(tmp_path / "a"), 900
        ).collect()
    assert (len(numbered_rows), len(small_file_rows)) == (907, 900)
    assert all(row.line == str(row.line_no) for row in numbered_rows + small_file_rows)


def test_read_small_file_fails_over_line_limit_instead_of_truncating(spark, tmp_path):
    with pytest.raises(PySparkException, match="more than 2 lines"):
        text.read_small_file(spark, write_text(tmp_path / "long", "abc"), 2).collect()


def test_restored_files_read_back_in_line_order(spark, tmp_path, cluster_plans):
    rows = [
        (file_id, line_no, f"{file_id}:{line_no}")
        for file_id in (1, 2)
        for line_no in range(0, 300 * file_id, 3)
    ]
    sinks.restore_files(
        spark.createDataFrame(rows[::-1], LINES_SCHEMA), str(tmp_path / "files")
    )
    lines = (
        text.read_lines(spark, str(tmp_path / "files"))
        .orderBy(*text.get_line_sort_keys())
        .collect()
    )
    assert [row.line for row in lines] == [line for _, _, line in rows]
    assert len(list(tmp_path.glob("files/file_id=2/part-*"))) > 1


def test_sinks_do_not_quote_or_trim_values(spark, tmp_path):
    df = spark.createDataFrame(
        [(' "a,b" ', 1.5), ("c", None)], "name string, value double"
    ).coalesce(1)
    sinks.write_delimited(df, str(tmp_path / "delimited"))
    sinks.write_key_value(df, str(tmp_path / "keyed"), "name", "value")
    assert read_output_lines(tmp_path / "delimited") == [' "a,b" ,1.5', "c,"]
    assert read_output_lines(tmp_path / "keyed") == [' "a,b" \t1.5', "c"]


def test_leading_bom_character_round_trips_through_files_and_tables(spark, tmp_path):
    rows = [("\ufeffAnn", dno, "Road") for dno in range(6)]
    sinks.write_delimited(
        spark.createDataFrame(rows, EMPLOYEE.schema).coalesce(2),
        str(tmp_path / "files"),
    )
    assert (
        collect_sorted_rows(text.scan_strict(spark, str(tmp_path / "files"), EMPLOYEE))
        == rows
    )
    table = TextTable(spark, "marked", EMPLOYEE, str(tmp_path))
    table.recreate()
    table.load(str(tmp_path / "files"))
    assert collect_sorted_rows(table.read()) == rows


def test_existing_output_raises_by_default_and_is_backed_up_on_replace(spark, tmp_path):
    output = tmp_path / "output"
    write_text(output / "part-0", ["old"])
    with pytest.raises(FileExistsError):
        sinks.write_delimited(spark.range(1), str(output))
    sinks.write_delimited(spark.range(1), f"{output}/", replace=True)
    assert read_output_lines(output) == ["0"]
    assert [
        read_output_lines(backup_dir)
        for backup_dir in tmp_path.glob("output.replaced-*")
    ] == [["old"]]


def test_failed_write_preserves_existing_output_and_removes_staging_dir(
    spark, tmp_path
):
    write_text(tmp_path / "output" / "part-0", ["old"])
    with pytest.raises(PySparkException):
        sinks.write_lines(
            spark.range(1),
            str(tmp_path / "output"),
            raise_error("no").cast("string"),
            replace=True,
        )
    assert [folder.name for folder in tmp_path.iterdir()] == ["output"]
    assert read_output_lines(tmp_path / "output") == ["old"]


def test_partitioned_write_evaluates_once_splits_skew_and_allows_single_partition_reads(
    spark, tmp_path
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    skewed_df = (
        spark.range(0, 3_000, 1, 8)
        .mapInArrow(count_rows, "id bigint")
        .selectExpr("id", "if(id < 2000, 0, id % 5) part")
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        sinks.write_partitioned(skewed_df, str(tmp_path / "output"), "part")
    assert rows_evaluated.value == 3_000
    assert len(list(tmp_path.glob("output/part=0/part-*"))) > 3
    assert spark.read.parquet(str(tmp_path / "output" / "part=3")).count() == 200


def test_table_load_overwrites_rows_and_preserves_text_verbatim(spark, tmp_path):
    table = TextTable(spark, "people", EMPLOYEE, str(tmp_path / "it's stored here"))
    table.recreate()
    assert table.read().collect() == []
    table.load(write_text(tmp_path / "old", ["Stale,1,Road"]))
    table.create_if_missing()
    table.load(write_text(tmp_path / "new", ['" Ann,007,#1\\ ', ",x"]))
    assert collect_sorted_rows(spark.sql("SELECT * FROM people")) == [
        (None, None, None),
        ('" Ann', 7, "#1\\ "),
    ]


def test_table_with_different_format_must_be_recreated_before_load(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE links (src bigint, dst bigint) USING parquet LOCATION '{tmp_path}/older'"
    )
    table = TextTable(spark, "links", EDGE, str(tmp_path))
    path = write_text(tmp_path / "edges", ["1,2"])
    with pytest.raises(ValueError, match="recreate"):
        table.load(path)
    table.recreate()
    table.load(path)
    assert collect_sorted_rows(spark.table("links")) == [(1, 2)]


def test_table_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a table name"):
        TextTable(spark, "a; DROP TABLE b", EDGE)


def test_cluster_requires_explicit_warehouse_dir(spark):
    cluster_session = SimpleNamespace(
        conf=spark.conf, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ValueError, match="spark.sql.warehouse.dir"):
        get_shared_warehouse_dir(cluster_session)
    cluster_session.conf = {"spark.sql.warehouse.dir": "file:/mounted/tables"}
    assert get_shared_warehouse_dir(cluster_session) == "file:/mounted/tables"
