"""Graph partitioning jobs over adjacency files, seeded with the first vertices of each input split."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    octet_length,
    regexp_extract,
    struct,
)

from catchment import folders
from catchment.functions.formatting import format_tuple, format_key_value
from catchment.jobs.run import Run, running
from catchment.operators.graph import traversal
from catchment.operators.graph.adjacency import explode_adjacency_lists
from catchment.operators.graph.edges import EdgeIndex
from catchment.operators.graph.partitions import label_edges, compute_partition_sizes
from catchment.plans.lineage import CountedFrame, materialize
from catchment.sources.layouts import ADJACENCY
from catchment.sources.sinks import write_partitioned
from catchment.sources.snapshots import SnapshotStore
from catchment.sources.text import get_line_sort_keys, read_lines, add_byte_splits

# An input split is either one file, or one directory whose part files are read in file name order.
SplitMode = Literal["file", "folder"]


def open_round_snapshots(spark: SparkSession, intermediate: str) -> SnapshotStore:
    """Open the store of per-round vertex state snapshots in ``intermediate``. Round 0 is the state after seeding."""
    return SnapshotStore(spark, intermediate, traversal.STATE_SCHEMA, "round")


def save_initial_state(
    snapshots: SnapshotStore, vertices: DataFrame, seeds: DataFrame, origin: str = ""
) -> DataFrame:
    """Save and return round 0. ``origin`` identifies the input, so a resumed run can verify that it matches."""
    state = traversal.add_unreached_vertices(
        traversal.init_seed_labels(seeds), vertices
    )
    snapshots.save(0, state, {"origin": origin}, frontier=count("depth"))
    return snapshots.load(0)


def resume_to_round(
    snapshots: SnapshotStore, edges: DataFrame, last_round: int
) -> DataFrame:
    """Resume from the latest complete round, saving each new one, and return the state after ``last_round``."""
    with EdgeIndex(edges) as index:
        for completed_round in range(snapshots.latest(), last_round):
            metadata, depth = snapshots.notes(completed_round), completed_round + 1
            state = CountedFrame(snapshots.load(completed_round), metadata["count"])
            next_state = traversal.advance_frontier(
                state, metadata.get("frontier", state.count), index, depth
            )
            snapshots.save(depth, next_state, frontier=count_if(col("depth") == depth))
    return snapshots.load(last_round)


def _read_graph(
    spark: SparkSession,
    run: Run,
    graph: str,
    seeds_per_split: int,
    split: SplitMode,
    split_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines = read_lines(spark, graph).withColumn("bytes", octet_length("line") + 1)
    validated = run.check(
        "graph", lines, ADJACENCY, "file", "block", "sequence", "bytes"
    )
    split_id = {"file": col("file"), "folder": regexp_extract("file", "^.*/", 0)}[split]
    vertices = validated.drop("adjacent").withColumn("split_id", split_id)
    if split_bytes is not None:
        vertices = add_byte_splits(vertices, "split_id", split_bytes).withColumn(
            "split_id", struct("split_id", "split")
        )
    seeds = traversal.select_seeds(
        vertices.where("is_accepted"), seeds_per_split, order=get_line_sort_keys()
    )
    adjacency = validated.where("is_accepted")
    return (
        adjacency.select("id"),
        explode_adjacency_lists(adjacency).select("src", "dst"),
        seeds,
    )


def partition_with_saved_rounds(
    spark: SparkSession,
    graph: str,
    intermediate: str,
    output: str,
    *,
    seeds_per_split: int = traversal.SEEDS_PER_SPLIT,
    rounds: int = traversal.DEFAULT_ROUNDS,
    split: SplitMode = "file",
    resume: bool = False,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Partition a graph, saving the vertex state after each round, and write label<TAB>size lines.

    The output is in ascending label order, with unreached vertices counted under -1. With ``resume``, rounds
    already completed in ``intermediate`` are skipped. Returns the final state of every vertex.
    """
    snapshots = open_round_snapshots(spark, intermediate)
    origin = (
        f"{seeds_per_split} seeds per {split} of {folders.qualify_path(spark, graph)}"
    )
    if not (resume or replace):
        folders.raise_if_exists(spark, intermediate)
    if resume and snapshots.is_complete(0) and snapshots.notes(0)["origin"] != origin:
        raise ValueError(
            f"{intermediate} was started from {snapshots.notes(0)['origin']}, not from {origin}"
        )

    with running(spark, output, strict=strict, replace=replace) as run:
        vertices, edges, seeds = _read_graph(spark, run, graph, seeds_per_split, split)
        if not resume:
            folders.backup_if_exists(spark, intermediate)
        if snapshots.latest() is None:
            save_initial_state(snapshots, vertices, seeds, origin)
        state = resume_to_round(snapshots, edges, rounds)
        run.write(
            compute_partition_sizes(state).orderBy("centroid"),
            format_key_value("centroid", "size"),
        )
    return state


def partition(
    spark: SparkSession,
    graph: str,
    output: str,
    *,
    seeds_per_split: int = 5,
    rounds: int = 6,
    split: SplitMode = "file",
    split_bytes: int | None = None,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Partition a graph without saving per-round snapshots, and write one (label,size) line per label.

    With ``split_bytes``, each file is divided into splits of that size (at least two), so larger files produce
    more partitions. Rejected lines count towards the size, and each line terminator counts as one byte.

    Returns ``centroid`` and ``size``, with unreached vertices counted under -1.
    """
    with running(spark, output, strict=strict, replace=replace) as run:
        vertices, edges, seeds = _read_graph(
            spark, run, graph, seeds_per_split, split, split_bytes
        )
        labels = traversal.propagate_labels(edges, seeds, rounds)
        sizes = materialize(
            compute_partition_sizes(
                traversal.add_unreached_vertices(labels.rows, vertices)
            )
        ).rows
        run.write(sizes, format_tuple("centroid", "size"))
    return sizes


def export_partitions(
    vertices: DataFrame,
    edges: DataFrame,
    labels: CountedFrame,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write a graph so that each partition can be processed independently, and return its labelled edges.

    ``<output>/edges`` is partitioned by the label of each edge's source vertex.
    ``<output>/vertices`` has one row per input or reached vertex, with its label or -1.
    """
    spark = edges.sparkSession
    with folders.publishing(spark, output, replace=replace) as staging_path:
        state = traversal.add_unreached_vertices(labels.rows, vertices)
        state.fillna({"centroid": traversal.UNASSIGNED}).write.parquet(
            f"{staging_path}/vertices"
        )
        labelled = label_edges(edges, labels)
        write_partitioned(labelled, f"{staging_path}/edges", "src_centroid")
    return (
        spark.read.schema(labelled.schema)
        .parquet(f"{output}/edges")
        .select(*labelled.columns)
    )
