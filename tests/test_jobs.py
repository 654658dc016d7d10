"""End-to-end tests for the file-based jobs, run through the CLI. All personal data and malformed lines are synthetic."""

from pathlib import Path

import pytest

from catchment import cli, folders
from catchment.jobs import kmeans, partition
from catchment.jobs.run import read_rejected_lines
from catchment.operators.clustering import lloyd
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.graph import traversal
from catchment.queries import partitioning
from tests.datasets import write_dataset
from tests.support import (
    CLUSTER_PLAN_CONF,
    configured,
    mock_fail_once,
    read_output_lines,
    collect_sorted_rows,
    write_text,
)

INPUT_LINES = {
    "points": ["1,1", "3,3", "10,0.1", "10,0.2,extra", "x,y"],
    "centroids": ["0,0", "", "100,100", "9,0"],
    "graph": [
        "1,3,3",
        "oops",
        "2,3,4,",
        "3,3,5",
        "4,2,6",
        "5,6",
        "6,7",
        "7",
        "8,1",
        "9",
    ],
    "edges": ["1,2", "1,02", "x,3", "1,10", "1,10", "2,2", "4,", ""],
    "readings": ["10,2.5", "2,3.5", "+2,3.0", "10,4.5", "3,NaN"],
    "employees": [
        "Ann,10,1 Hill Road, Town",
        "Bo,2,Quay",
        "Cy,002,Lane",
        "Di,5,Walk",
        "Ed,2",
    ],
    "departments": ["Sales,10", "Stores,2", "Idle,3"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its exit code. ``@name`` expands to ``tmp_path / name``."""
    for name, lines in INPUT_LINES.items():
        write_text(tmp_path / name, lines)

    def run_command(command: str, *extra_args: str) -> int:
        return cli.main(
            [
                *(
                    str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                    for arg in command.split()
                ),
                *extra_args,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "kmeans-step @points @centroids @out",
            ["10.0,0.15000000000000002", "2.0,2.0"],
        ),
        (
            "kmeans-step-combined @points @centroids @out",
            ["NaN,NaN", "10.0,0.15000000000000002", "2.0,2.0"],
        ),
        ("kmeans @points @centroids @out", ["(2.0,2.0)", "(10.0,0.15000000000000002)"]),
        (
            "partition @graph @rounds @out --seeds-per-split 2 --rounds 3",
            ["-1\t2", "1\t3", "2\t4"],
        ),
        ("in-degree @edges @out", ["2,3", "10,2", "3,1", ",0"]),
        ("average @readings @out", ["2\t3.25", "10\t3.5"]),
    ],
)
def test_sorted_outputs(run, tmp_path, cluster_plans, command, expected):
    assert run(command) == 0
    assert read_output_lines(tmp_path / "out") == expected


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "partition-sizes @graph @out --seeds-per-split 2",
            ["(-1,2)", "(1,3)", "(2,4)"],
        ),
        (
            "join-names @employees @departments @out",
            ["Ann Sales", "Bo Stores", "Cy Stores"],
        ),
        (
            "join-text @employees @departments @out",
            ["Ann,Sales,1 Hill Road", "Bo,Stores,Quay", "Ed,Stores,"],
        ),
        ("edges-to-adjacency @edges @out", ["1,2,2,10,10", "10", "2,2"]),
        (
            "edges-to-adjacency @edges @out --line-neighbours 3",
            ["1,10", "1,2,2,10", "10", "2,2"],
        ),
        (
            "adjacency-to-edges @graph @out",
            "1,3 1,3 2,3 2,4 3,3 3,5 4,2 4,6 5,6 6,7 8,1".split(),
        ),
    ],
)
def test_unsorted_outputs(run, tmp_path, command, expected):
    assert run(command) == 0
    assert sorted(read_output_lines(tmp_path / "out")) == expected


def test_keyed_join_output_is_sorted_numerically_across_files(
    run, tmp_path, cluster_plans
):
    assert run("join-keyed @employees @departments @out") == 0
    *stores_lines, sales_line = read_output_lines(tmp_path / "out")
    assert (sorted(stores_lines), sales_line) == (
        ["2\tBo Stores", "2\tCy Stores"],
        "10\tAnn Sales",
    )


def test_join_names_accepts_two_space_separator(run, tmp_path):
    assert run("join-names @employees @departments @out --separator", "  ") == 0
    assert min(read_output_lines(tmp_path / "out")) == "Ann  Sales"


def test_table_jobs_write_output_and_register_queryable_tables(spark, run, tmp_path):
    for _ in range(2):
        assert (
            run(
                "in-degree-table @edges @out --table ranked --storage @tables --replace"
            )
            == 0
        )
        assert read_output_lines(tmp_path / "out") == ["2\t3", "10\t2", "3\t1", "\t0"]
    assert spark.sql("SELECT count(id), count(node), count(*) FROM ranked").first() == (
        6,
        6,
        7,
    )

    assert run("join-tables @employees @departments @pairs --storage @tables") == 0
    assert sorted(read_output_lines(tmp_path / "pairs")) == [
        "Ann\tSales",
        "Bo\tStores",
        "Cy\tStores",
        "Ed\tStores",
    ]
    assert (spark.table("employee").count(), spark.table("department").count()) == (
        5,
        3,
    )


def test_large_results_are_not_truncated(run, tmp_path):
    for node in range(150):
        write_text(tmp_path / "many" / str(node), [f"0,{node},x"])
    assert run("in-degree-table @many @out --storage @tables") == 0
    assert read_output_lines(tmp_path / "out") == [f"{node}\t1" for node in range(150)]
    assert run("join-tables @many @many @pairs --storage @tables") == 0
    assert run("validate edge_lines @many @quarantine @report") == 0
    assert (
        len(read_output_lines(tmp_path / "pairs"))
        == len(read_output_lines(tmp_path / "report"))
        == 150
    )


def test_table_is_not_created_if_output_path_exists(spark, run):
    assert (
        run("in-degree-table @edges @points --table untouched --storage @tables") == 1
    )
    assert not spark.catalog.tableExists("untouched")


@pytest.fixture
def tables(tmp_path):
    """Write Parquet tables to ``@data`` with three well-separated point clusters and a small graph."""
    x_coords = [0.25, 0.75, 10.5, 10.5, 10.5, 40.0, 40.0, 41.0, 41.0]
    write_dataset(
        tmp_path / "data",
        {
            "points": [(point_id, x, 1.0, 1) for point_id, x in enumerate(x_coords)],
            "centroids": [(0, 0.0, 1.0), (1, 1.0, 1.0)],
            "graph_vertices": [(1, 0, 0), (3, 0, 1)],
            "graph_edges": [(1, 2, None, 1), (3, 2, None, 1)],
        },
    )


@pytest.mark.parametrize("job", ["grid-centroids", "learn-centroids"])
def test_derived_centroids_can_initialize_kmeans_job(run, tmp_path, tables, job):
    assert run(f"{job} @data @start --clusters 3") == 0
    assert sorted(read_output_lines(tmp_path / "start")) == [
        "0.5,1.0",
        "10.5,1.0",
        "40.5,1.0",
    ]
    assert run("kmeans @points @start @out") == 0
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "(10.0,0.15000000000000002)",
        "(2.0,2.0)",
    ]


def test_cluster_tree_is_saved_with_mean_and_size_per_node(
    spark, run, tmp_path, tables
):
    assert run("cluster-tree @data @out --clusters 3") == 0
    tree_df, points_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("tree", "points")
    )
    expected_nodes = [
        (0, 194.5 / 9, 9),
        (1, 6.5, 5),
        (1, 40.5, 4),
        (2, 0.5, 2),
        (2, 10.5, 3),
    ]
    assert (
        collect_sorted_rows(tree_df.selectExpr("length(path)", "x", "n"))
        == expected_nodes
    )
    assert collect_sorted_rows(
        points_df.groupBy("leaf").count()
    ) == collect_sorted_rows(tree_df.where("cid IS NOT NULL").select("path", "n"))


def test_interrupted_kmeans_converge_resumes_from_last_iteration(
    run, tmp_path, tables, monkeypatch
):
    monkeypatch.setattr(lloyd, "step", mock_fail_once(lloyd.step, after=2))
    with pytest.raises(InterruptedError):
        run("kmeans-converge @data @state @out")
    assert run("kmeans-converge @data @state @out") == 0
    assert read_output_lines(tmp_path / "out") == ["6.5,1.0", "40.5,1.0"]
    assert lloyd.step.call_count == len(list((tmp_path / "state").glob("model-*"))) + 1


def test_label_points_and_export_partitions_write_partitioned_parquet(
    spark, run, tmp_path, tables
):
    assert run("label-points @data @clusters") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/clusters/points/cid=1").select("x")
    ) == [(40,), (40,), (41,), (41,)]
    assert run("export-partitions @data @partitions --seeds-per-split 1") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/partitions/edges/src_centroid=1")
    ) == [(1, 2, 1)]


def test_query_command_runs_built_in_query_by_name(
    spark, run, tmp_path, awkward_data, capsys
):
    assert run("query in_degree_ranking", awkward_data, str(tmp_path / "out")) == 0
    assert spark.read.parquet(str(tmp_path / "out")).orderBy("cnt").tail(1)[0].node == 5
    assert run("query no_such_query @data @other") == 1
    assert "pagerank" in capsys.readouterr().err


def test_in_degree_job_breaks_ties_by_node(run, tmp_path):
    # Map each destination node to the sources of its incoming edges.
    sources_by_dst = {
        8: [8, 9, 10, 11, 12, 13, 14],
        9: [8, 9],
        10: [8, 9, 12],
        11: [8, 9, 11, 13],
        12: [8, 9, 10, 12, 13, 14],
        13: [8, 13, 14],
        14: [8, 10, 15],
        15: [12, 13, 15],
    }
    write_text(
        tmp_path / "small",
        (f"{src},{dst}" for dst in sources_by_dst for src in sources_by_dst[dst]),
    )
    assert run("in-degree @small @out") == 0
    assert read_output_lines(tmp_path / "out") == [
        "8,7",
        "12,6",
        "11,4",
        "10,3",
        "13,3",
        "14,3",
        "15,3",
        "9,2",
    ]


def test_validation_quarantines_malformed_lines_with_line_numbers(spark, run, tmp_path):
    assert run("validate edge_lines @edges @quarantine @out") == 0
    report = sorted(
        line.split("\t")[2:] for line in read_output_lines(tmp_path / "out")
    )
    assert report == [
        ["bad_number", "1", "2"],
        ["empty", "1", "7"],
        ["missing_field", "1", "6"],
        ["ok", "5", "0"],
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_no", "verdict", "line"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "bad_number", "x,3"),
        (6, "missing_field", "4,"),
        (7, "empty", ""),
    ]


def test_rejected_lines_are_saved_with_output_without_affecting_reads(
    spark, run, tmp_path
):
    assert run("kmeans-step @points @centroids @out") == 0
    output_path = str(tmp_path / "out")
    assert collect_sorted_rows(read_rejected_lines(spark, output_path, "points")) == [
        (f"file:{tmp_path}/points", "bad_number", "x,y")
    ]
    assert collect_sorted_rows(
        read_rejected_lines(spark, output_path, "centroids").drop("file")
    ) == [("empty", "")]
    assert kmeans.read_centroids(spark, output_path).positions[:, 0].tolist() == [
        10.0,
        2.0,
    ]


@pytest.mark.parametrize(
    "command",
    [
        "kmeans @points @centroids @out",
        "partition @graph @rounds @out",
        "partition-sizes @graph @out",
        "average @readings @out",
        "join-keyed @employees @departments @out",
    ],
)
def test_strict_mode_fails_before_writing_output(run, tmp_path, capsys, command):
    assert run(f"{command} --strict") == 1
    assert "1 rejected line(s)" in capsys.readouterr().err
    assert {path.name for path in tmp_path.iterdir()} == set(INPUT_LINES)


def test_job_fails_on_existing_output_unless_replace_is_set(run, tmp_path, capsys):
    write_text(tmp_path / "out" / "part-0", ["old"])
    write_text(tmp_path / "clean", ["1,2"])
    assert run("average @clean @out") == 1
    assert "already exists" in capsys.readouterr().err
    assert run("average @clean @out --replace --strict") == 0
    assert read_output_lines(tmp_path / "out") == ["1\t2.0"]


def test_seeds_are_selected_per_input_file(run, tmp_path):
    write_text(tmp_path / "split" / "a", ["9,8", "8", "1,2"])
    write_text(tmp_path / "split" / "b", ["", "5,1", "2"])
    assert run("partition-sizes @split @out --seeds-per-split 1") == 0
    assert sorted(read_output_lines(tmp_path / "out")) == ["(5,3)", "(9,2)"]


@pytest.mark.parametrize("block_bytes", ["35", "1m"])
def test_input_splits_use_byte_offsets_regardless_of_max_partition_bytes(
    spark, run, tmp_path, block_bytes
):
    write_text(tmp_path / "long", ["bad", *map(str, range(101, 130))])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert (
            run("partition-sizes @long @out --seeds-per-split 1 --split-bytes 40") == 0
        )
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "(-1,26)",
        "(101,1)",
        "(111,1)",
        "(121,1)",
    ]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_first_line_with_byte_order_mark_is_rejected_in_every_file(
    spark, tmp_path, partitions
):
    lines = [(1, 0, "\ufeff1,2"), (1, 1, "3,4"), (2, 5, "\ufeff5,6"), (2, 6, "7,8")]
    data_dir = write_dataset(tmp_path, {"adjacency_lines": lines})
    with configured(
        spark, {**CLUSTER_PLAN_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        assert collect_sorted_rows(
            partitioning.graph_partition_per_split_job(spark, data_dir)
        ) == [(3, 2), (7, 2)]
        assert collect_sorted_rows(
            partitioning.graph_partition_job(spark, data_dir)
        ) == [(3, 2), (7, 2)]


def test_partition_job_resumes_after_mid_round_failure_without_recomputing_earlier_rounds(
    spark, run, tmp_path, monkeypatch
):
    command = "partition @graph @rounds @out --seeds-per-split 2 --rounds 4"
    snapshots = partition.open_round_snapshots(spark, str(tmp_path / "rounds"))
    monkeypatch.setattr(
        folders, "write_note", mock_fail_once(folders.write_note, after=2)
    )
    with pytest.raises(InterruptedError):
        run(command)
    assert (
        snapshots.latest() == 1
        and Path(snapshots.path(2)).exists()
        and not (tmp_path / "out").exists()
    )
    committed_files = snapshots.load_all([0, 1]).inputFiles()

    assert run(command) == 1
    assert run("partition @graph @rounds @out --resume") == 1
    assert run(f"{command} --resume") == 0
    assert read_output_lines(tmp_path / "out") == ["-1\t2", "1\t3", "2\t4"]
    assert snapshots.load_all([0, 1]).inputFiles() == committed_files
    assert collect_sorted_rows(snapshots.load(4))[-3:] == [
        (7, 2, 3),
        (8, None, None),
        (9, None, None),
    ]


def test_labelled_points_are_partitioned_by_cluster_and_saved_with_reusable_centroids(
    spark, tmp_path
):
    rows = [(1, 0.0, 0.0), (2, 0.1, 0.0), (3, 9.0, 0.0), (4, None, 0.0)]
    points_df = spark.createDataFrame(rows, "point_id long, x double, y double")
    initial_centroids = Centroids.collect(
        spark.sql("SELECT * FROM VALUES (5, 1D, 0D), (6, 8D, 0D) AS t(cid, x, y)")
    )
    labelled_df = kmeans.fit_and_label_points(
        points_df, initial_centroids, str(tmp_path / "out"), steps=1
    )
    assert collect_sorted_rows(labelled_df.select("point_id", "cid")) == [
        (1, 5),
        (2, 5),
        (3, 6),
        (4, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/points/cid=6")) == [
        (3, 9.0, 0.0, 0.0)
    ]
    assert kmeans.read_centroids(
        spark, f"{tmp_path}/out/centroids"
    ).positions.tolist() == [[0.05, 0.0], [9.0, 0.0]]


def test_exported_partitions_can_be_read_individually(spark, tmp_path):
    edges_df = spark.createDataFrame(
        [(1, 2), (1, 2), (3, 2), (3, 4)], "src long, dst long"
    )
    vertices_df = spark.createDataFrame([(1,), (1,), (3,)], "id long")
    partition.export_partitions(
        vertices_df,
        edges_df,
        traversal.propagate_labels(edges_df, spark.range(1, 2)),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/edges/src_centroid=-1")
    ) == [(3, 2, 1), (3, 4, -1)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/vertices")) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, -1, None),
    ]


def test_kmeans_caches_only_packed_points_after_first_iteration(
    spark, run, monkeypatch
):
    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def step_and_count_cached(*args):
        result = original_step(*args)
        cached_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return result

    original_step = lloyd.step
    cached_counts = []
    initial_rdd_ids = get_cached_rdd_ids()
    monkeypatch.setattr(lloyd, "step", step_and_count_cached)
    assert run("kmeans @points @centroids @out") == 0
    assert cached_counts == [3, 1, 1, 1, 1]
    assert get_cached_rdd_ids() <= initial_rdd_ids
