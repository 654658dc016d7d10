"""Queries that partition a graph around seed vertices and evaluate the partitions.

Unless stated otherwise, the seeds are the first ten listed vertices of each split, and their labels
propagate for eight rounds.
"""

from pyspark.sql import DataFrame, SparkSession

from catchment.jobs import models
from catchment.jobs import partition as jobs
from catchment.operators.graph import balanced, partitions, spectral, traversal
from catchment.operators.graph.degrees import rank_by_in_degree
from catchment.operators.graph.edges import get_all_vertex_ids, reverse_edges
from catchment.operators.joins import lookup_join
from catchment.operators.ordering import get_top_n_per_group
from catchment.plans.lineage import CountedFrame, materialize
from catchment.queries.dataset import Dataset
from catchment.sources.text import read_key_values

_NUM_HUBS = 10


def _compute_labels(dataset: Dataset) -> CountedFrame:
    return traversal.propagate_labels(dataset.edges(), dataset.seeds())


def _resume_from_saved_state(dataset: Dataset, rounds: int) -> DataFrame:
    snapshots = jobs.open_round_snapshots(dataset.spark, dataset.new_folder("rounds"))
    jobs.save_initial_state(snapshots, dataset.listed(), dataset.seeds())
    return jobs.resume_to_round(snapshots, dataset.edges(), rounds)


def graph_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partition job with per-round snapshots on the adjacency files and read back the partition sizes."""
    dataset = Dataset(spark, data_dir)
    graph_path = dataset.as_ordered_files("adjacency_lines")
    output_dir = dataset.new_folder()
    jobs.partition_with_saved_rounds(
        spark, graph_path, dataset.new_folder("rounds"), output_dir, split="folder"
    )
    return read_key_values(spark, output_dir, "centroid bigint, size bigint")


def graph_partition_per_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition sizes for the adjacency files, using five seeds per file and six rounds."""
    dataset = Dataset(spark, data_dir)
    return jobs.partition(
        spark,
        dataset.as_ordered_files("adjacency_lines"),
        dataset.new_folder(),
        split="folder",
    )


def graph_partition_byte_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``graph_partition_per_split_job``, but with 32 KiB input splits, so larger files yield more partitions."""
    dataset = Dataset(spark, data_dir)
    graph_path = dataset.as_ordered_files("adjacency_lines")
    return jobs.partition(
        spark, graph_path, dataset.new_folder(), split="folder", split_bytes=32_768
    )


def graph_partition_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the partition job after round 4, resume it from the snapshot, and return every vertex's final state."""
    dataset = Dataset(spark, data_dir)
    graph_path = dataset.as_ordered_files("adjacency_lines")
    state_dir = dataset.new_folder("rounds")
    jobs.partition_with_saved_rounds(
        spark, graph_path, state_dir, dataset.new_folder(), split="folder", rounds=4
    )
    return jobs.partition_with_saved_rounds(
        spark, graph_path, state_dir, dataset.new_folder(), split="folder", resume=True
    )


def first_n_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten vertex records of each split, from which the seeds are selected."""
    return get_top_n_per_group(
        Dataset(spark, data_dir).listed(),
        ["split_id"],
        ["line_no"],
        traversal.SEEDS_PER_SPLIT,
    )


def seed_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial state of every listed vertex, saved as the round 0 snapshot."""
    return _resume_from_saved_state(Dataset(spark, data_dir), 0)


def bfs_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one BFS round from the saved initial state and return the labelled vertices."""
    return traversal.assigned(_resume_from_saved_state(Dataset(spark, data_dir), 1))


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full vertex state read back from the round 2 snapshot."""
    return _resume_from_saved_state(Dataset(spark, data_dir), 2)


def filter_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled vertices of the initial state, which form the first BFS frontier."""
    dataset = Dataset(spark, data_dir)
    return traversal.assigned(
        traversal.add_unreached_vertices(
            traversal.init_seed_labels(dataset.seeds()), dataset.listed()
        )
    )


def min_depth_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's minimum-depth label among the seeds' own labels and those propagated one hop."""
    dataset = Dataset(spark, data_dir)
    seeds = materialize(dataset.seeds().selectExpr("id", "id AS src"))
    candidates = lookup_join(dataset.edges(), seeds, "src").selectExpr(
        "dst AS id", "src AS centroid", "1 AS depth"
    )
    return traversal.closest_label(
        traversal.init_seed_labels(seeds.rows).union(candidates)
    )


def graph_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and depth of every listed or reached vertex."""
    dataset = Dataset(spark, data_dir)
    return traversal.add_unreached_vertices(
        _compute_labels(dataset).rows, dataset.listed()
    )


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices per label. Listed vertices that were not reached are counted under -1."""
    return partitions.compute_partition_sizes(graph_partition(spark, data_dir))


def graph_partition_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition sizes using five seeds per split and six rounds."""
    dataset = Dataset(spark, data_dir)
    labels = traversal.propagate_labels(
        dataset.edges(), traversal.select_seeds(dataset.listed(), per_split=5), rounds=6
    )
    return partitions.compute_partition_sizes(
        traversal.add_unreached_vertices(labels.rows, dataset.listed())
    )


def graph_partition_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels until convergence, so that only unreachable vertices stay unassigned."""
    dataset = Dataset(spark, data_dir)
    labels = traversal.propagate_labels(dataset.edges(), dataset.seeds(), rounds=None)
    return traversal.add_unreached_vertices(labels.rows, dataset.listed())


def graph_partition_hub_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex with the hub it reaches in the fewest hops. Hubs are the top ten nodes by in-degree."""
    dataset = Dataset(spark, data_dir)
    hubs = rank_by_in_degree(dataset.edges()).limit(_NUM_HUBS).selectExpr("node AS id")
    labels = traversal.propagate_labels(reverse_edges(dataset.edges()), hubs)
    return traversal.add_unreached_vertices(
        labels.rows, get_all_vertex_ids(dataset.listed(), dataset.edges())
    )


def graph_partition_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled vertex's label before and after three rounds of majority voting among its neighbours."""
    dataset = Dataset(spark, data_dir)
    return partitions.refine_labels(dataset.edges(), _compute_labels(dataset).rows)


def graph_partition_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a ``partition`` out of ten, with sizes balanced to within 3% and a small edge cut."""
    dataset = Dataset(spark, data_dir)
    return balanced.compute_balanced_partitions(dataset.listed(), dataset.edges())


def graph_spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a ``community`` out of ten using spectral clustering, which needs no seeds."""
    dataset = Dataset(spark, data_dir)
    return spectral.compute_spectral_clusters(dataset.listed(), dataset.edges())


def partition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every edge with its endpoint labels, one directory per partition, and return the exported rows."""
    return models.export_partitions(
        spark, data_dir, Dataset(spark, data_dir).new_folder()
    )


def partition_growth_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's growth per round, for evaluating the seeds and the round limit."""
    return partitions.compute_growth_by_round(
        _compute_labels(Dataset(spark, data_dir)).rows
    )


def partition_edge_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's size and its number of cross-partition edges."""
    dataset = Dataset(spark, data_dir)
    return partitions.compute_edge_cut(
        dataset.listed(), dataset.edges(), _compute_labels(dataset)
    )


def partition_quotient_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quotient graph, with one node per partition and weighted edges."""
    dataset = Dataset(spark, data_dir)
    return partitions.build_quotient_graph(dataset.edges(), _compute_labels(dataset))


def partition_halo_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that other partitions have edges to and must therefore replicate."""
    dataset = Dataset(spark, data_dir)
    return partitions.find_halo_vertices(dataset.edges(), _compute_labels(dataset))


def partition_top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vertices by in-degree in each partition."""
    dataset = Dataset(spark, data_dir)
    return partitions.get_top_vertices_per_partition(
        dataset.edges(), _compute_labels(dataset).rows
    )


def partition_contested_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with multiple nearest seeds, whose partition is decided only by the tie-breaker."""
    dataset = Dataset(spark, data_dir)
    return traversal.find_contested_vertices(dataset.edges(), dataset.seeds())


def partition_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path to each labelled vertex from its seed, to explain its partition assignment."""
    dataset = Dataset(spark, data_dir)
    return traversal.compute_seed_paths(dataset.edges(), dataset.seeds())
