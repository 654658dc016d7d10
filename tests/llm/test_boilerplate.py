"""Tests for boilerplate line removal, checked against hand-written cases and reference SQL."""

from collections import Counter

from pyspark.sql.functions import expr, lit, parse_url

from catchment.llm import queries, queries_sql
from catchment.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import (
    assert_no_python_udfs,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_sorted_rows, run_duckdb_sql


def test_removes_only_lines_on_at_least_min_sites(spark, cluster_plans):
    many_lines = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (1, "a", "menu\nown words\n\n  menu\r\nlast\n", "own words\n\nlast\n", [0, 3]),
        (2, "", "menu", "", [0]),
        (3, None, "Menu\nmenu\npair", "Menu\npair", [1]),
        (3, None, "Menu\nmenu\npair", "Menu\npair", [1]),
        (3, None, "pair\n\nmenu", "pair\n", [2]),
        (None, "a", "pair\npair\nmenu\n \npair", "pair\npair\n \npair", [2]),
        (4, "b", None, None, []),
        (5, "b", "", "", []),
        (6, "b", "\n \n", "\n \n", []),
        *(
            (7, site, f"{many_lines}\n{site}", site, list(range(20_000)))
            for site in "xyz"
        ),
        *((n, "hot", "site footer\nmenu", "site footer", [1]) for n in range(100, 200)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(doc_id, text, None, site) for doc_id, site, text, *_ in cases]
        )
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    result = cleaned.select(
        "doc_id", "text", "removed_lines", "n_lines", "site", "key"
    ).collect()
    expected = [
        (case[0], *case[3:], case[2].count("\n") + 1 if case[2] else 0, "site", "key")
        for case in cases
    ]
    assert sorted(repr(tuple(row)) for row in result) == sorted(map(repr, expected))
    assert cleaned.columns == [*docs.columns, "n_lines", "removed_lines"]
    assert_no_python_udfs(cleaned)


def test_keep_first_retains_each_line_in_its_first_document(spark, cluster_plans):
    cases = [
        (2, "a", "own words\nmenu", "own words\nmenu"),
        (5, "a", "title\nstory\nmenu\ntitle", "title\nstory\ntitle"),
        (5, "a", "title\nstory\nmenu\ntitle", "title\nstory\ntitle"),
        (6, "b", "title\nstory\nmenu", ""),
        (7, None, "title\nstory\ncomment\nnotice", "comment"),
        (None, "b", "notice", "notice"),
        (1, "b", None, None),
    ]
    docs = make_documents_df(
        spark, [(doc_id, text, None, site) for doc_id, site, text, _ in cases]
    )
    cleaned = remove_boilerplate(
        docs.withColumn("first", lit(0)), min_sites=2, keep_first=True
    )
    assert Counter(row[:2] for row in cleaned.collect()) == Counter(
        (case[0], case[3]) for case in cases
    )


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines = spark.range(1, 900).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS n"
    )
    occurrences = lines.selectExpr("line_hash", "concat(line_hash, '.', n) AS site")
    estimates = occurrences.groupBy("line_hash").agg(
        expr("hll_sketch_estimate(hll_sketch_agg(site, 7)) AS sites")
    )
    assert not estimates.where("(sites >= 400) != (line_hash >= 400)").isEmpty()
    assert collect_sorted_rows(
        find_boilerplate_lines(occurrences, 400, lg_registers=7).rows
    ) == [(n,) for n in range(400, 900)]


def test_site_accepts_column_expression(spark):
    # These URLs are fictitious.
    urls = ["https://a.example/1", "https://a.example/2", "https://b.example/1"]
    rows = list(zip(range(3), ["local\nwide", "local", "wide\nown"], urls))
    pages = spark.createDataFrame(rows, "doc_id bigint, text string, url string")
    cleaned = remove_boilerplate(pages, site=parse_url("url", lit("HOST")), min_sites=2)
    assert collect_sorted_rows(cleaned.select("doc_id", "text")) == [
        (0, "local"),
        (1, "local"),
        (2, "own"),
    ]


def test_query_matches_reference_sql(spark, corpus):
    cleaned = queries.texts_without_boilerplate(spark, corpus).toArrow()
    assert_tables_equal(
        cleaned, run_duckdb_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, corpus)
    )
    assert any(cleaned["n_removed_lines"].to_pylist())
