"""Maps each query with a deterministic result to its reference SQL."""

from catchment.queries import (
    clusters,
    clusters_sql,
    degrees,
    degrees_sql,
    files,
    files_sql,
    kmeans,
    kmeans_sql,
    partitioning,
    partitioning_sql,
    readings,
    readings_sql,
    staff,
    staff_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)

EXACT_QUERIES = {
    kmeans.kmeans_step_job: kmeans_sql.ONE_STEP_FROM_FILES,
    kmeans.kmeans_step_combined_job: kmeans_sql.ONE_STEP_KEEPING_EMPTY_FROM_FILES,
    kmeans.kmeans_five_steps_job: kmeans_sql.FIVE_STEPS_FROM_FILES,
    kmeans.scan_centroids: kmeans_sql.POINTS_PER_FILE_CENTROID,
    kmeans.kmeans_step: kmeans_sql.ONE_STEP,
    kmeans.kmeans_step_combined: kmeans_sql.ONE_STEP_KEEPING_EMPTY,
    kmeans.kmeans: kmeans_sql.FIVE_STEPS,
    kmeans.kmeans_label_points: clusters_sql.NEAREST_FITTED_CENTROID,
    kmeans.kmeans_until_converged: kmeans_sql.STEPS_UNTIL_CONVERGED,
    kmeans.kmeans_per_delivery: kmeans_sql.FIT_PER_BATCH,
    kmeans.kmeans_refill_empty: kmeans_sql.FIT_WITH_RESEEDING,
    kmeans.kmeans_vectors: kmeans_sql.FIVE_STEPS_ON_VECTORS,
    kmeans.gaussian_mixture: kmeans_sql.GAUSSIAN_MIXTURE,
    kmeans.grid_start_centroids: kmeans_sql.DENSITY_PEAKS,
    clusters.nearest_centroid: clusters_sql.NEAREST_INITIAL_CENTROID,
    clusters.centroid_candidates: clusters_sql.CENTROID_CANDIDATES,
    clusters.centroid_nearest_points: clusters_sql.NEAREST_POINTS,
    clusters.euclidean_distance: clusters_sql.DISTANCE_FROM_ORIGIN,
    clusters.squared_distance: clusters_sql.SQUARED_DISTANCE_FROM_MEAN,
    clusters.cluster_mean: clusters_sql.CLUSTER_MEANS,
    clusters.partial_sums: clusters_sql.SUMS_PER_FILE,
    clusters.merge_partial_sums: clusters_sql.MEANS_OVER_FILES,
    clusters.cluster_partial_sums: clusters_sql.SUMS_PER_BATCH,
    clusters.cluster_sums_merge: clusters_sql.MEANS_OVER_BATCHES,
    clusters.kmeans_cost_per_step: clusters_sql.COST_PER_STEP,
    clusters.kmeans_cost_by_k: clusters_sql.COST_BY_K,
    clusters.cluster_spread_report: clusters_sql.CLUSTER_SPREAD,
    clusters.cluster_silhouette: clusters_sql.CLUSTER_SILHOUETTES,
    clusters.cluster_outliers: clusters_sql.CLUSTER_OUTLIERS,
    clusters.cluster_neighbour_pairs: clusters_sql.NEIGHBOUR_PAIRS,
    clusters.cluster_migration: clusters_sql.CLUSTER_MIGRATION,
    partitioning.graph_partition_job: partitioning_sql.SIZES_FROM_FILES,
    partitioning.graph_partition_per_split_job: partitioning_sql.SIZES_FROM_FILES_WITH_FIVE_SEEDS,
    partitioning.graph_partition_resume_job: partitioning_sql.STATE_FROM_FILES,
    partitioning.first_n_per_split: partitioning_sql.FIRST_VERTICES_PER_SPLIT,
    partitioning.seed_vertices: partitioning_sql.INITIAL_STATE,
    partitioning.bfs_round: partitioning_sql.LABELS_AFTER_ONE_ROUND,
    partitioning.state_snapshot: partitioning_sql.STATE_AFTER_TWO_ROUNDS,
    partitioning.filter_assigned: partitioning_sql.INITIAL_LABELS,
    partitioning.min_depth_label: partitioning_sql.LABELS_AFTER_ONE_ROUND,
    partitioning.graph_partition: partitioning_sql.FINAL_STATE,
    partitioning.partition_sizes: partitioning_sql.SIZES,
    partitioning.graph_partition_per_split: partitioning_sql.SIZES_WITH_FIVE_SEEDS,
    partitioning.graph_partition_until_settled: partitioning_sql.CONVERGED_STATE,
    partitioning.graph_partition_hub_seeds: partitioning_sql.NEAREST_HUBS,
    partitioning.graph_partition_refine: partitioning_sql.REFINED_LABELS,
    partitioning.partition_export: partitioning_sql.LABELLED_EDGES,
    partitioning.partition_growth_by_round: partitioning_sql.GROWTH_BY_ROUND,
    partitioning.partition_edge_cut: partitioning_sql.EDGE_CUT,
    partitioning.partition_quotient_graph: partitioning_sql.QUOTIENT_GRAPH,
    partitioning.partition_halo_vertices: partitioning_sql.HALO_VERTICES,
    partitioning.partition_top_in_degree: partitioning_sql.TOP_IN_DEGREE_PER_PARTITION,
    partitioning.partition_contested_vertices: partitioning_sql.CONTESTED_VERTICES,
    partitioning.partition_paths: partitioning_sql.SEED_PATHS,
    degrees.in_degree_ranking: degrees_sql.IN_DEGREES,
    degrees.in_degree_ranking_job: degrees_sql.IN_DEGREE_POSITIONS_FROM_FILES,
    degrees.in_degree_ranking_table_job: degrees_sql.IN_DEGREES_FROM_FILES,
    degrees.order_by_desc: degrees_sql.OUT_DEGREE_POSITIONS,
    degrees.in_degree_top_nodes: degrees_sql.TOP_NODES,
    degrees.in_degree_distribution: degrees_sql.IN_DEGREE_DISTRIBUTION,
    degrees.vertex_degrees: degrees_sql.VERTEX_DEGREES,
    degrees.pagerank: degrees_sql.PAGERANK,
    structure.project_rename: structure_sql.EDGES_BY_DESTINATION,
    structure.explode_adjacency: structure_sql.ADJACENCY_EDGES,
    structure.array_ops: structure_sql.NEIGHBOUR_LIST_PARTS,
    structure.adjacency_to_edges: structure_sql.ADJACENCY_EDGES_WITH_POSITION,
    structure.edges_to_adjacency: structure_sql.ADJACENCY_LISTS,
    structure.adjacency_merge_lists: structure_sql.MERGED_LISTS,
    structure.in_neighbour_bags: structure_sql.IN_NEIGHBOUR_CHUNKS,
    structure.graph_symmetrize: structure_sql.UNDIRECTED_PAIRS,
    structure.graph_integrity_report: structure_sql.INTEGRITY_REPORT,
    structure.connected_components: structure_sql.CONNECTED_COMPONENTS,
    structure.landmark_distances: structure_sql.LANDMARK_DISTANCES,
    staff.join_inner: staff_sql.PAIRS_WITH_ADDRESS,
    staff.join_keyed_job: staff_sql.KEYED_PAIRS,
    staff.join_name_lines_job: staff_sql.NAME_LINES,
    staff.join_untyped_job: staff_sql.PAIRS_BY_TEXT,
    staff.join_table_job: staff_sql.LENIENT_PAIRS,
    staff.union_tagged: staff_sql.TAGGED_RECORDS,
    staff.cogroup: staff_sql.LIST_CHUNKS_PER_DEPARTMENT,
    staff.cogroup_by_department: staff_sql.LISTS_PER_DEPARTMENT,
    staff.department_headcount: staff_sql.HEADCOUNT_RANKING,
    staff.join_unmatched_rows: staff_sql.UNMATCHED_ROWS,
    readings.average_per_key_job: readings_sql.MEANS_FROM_FILES,
    readings.group_avg: readings_sql.MEANS,
    readings.order_by_key: readings_sql.MEANS_IN_KEY_ORDER,
    readings.group_count: readings_sql.VALUE_COUNTS,
    readings.group_bag: readings_sql.VALUE_CHUNKS,
    readings.average_per_key_merge: readings_sql.MEANS_OVER_DELIVERIES,
    readings.readings_off_key_mean: readings_sql.OUTLIER_READINGS,
    files.validate_input_files: files_sql.PARSE_STATUS_COUNTS,
    files.split_cast: files_sql.POINT_LINE_FIELDS,
    files.format_record: files_sql.EDGES_IN_EVERY_FORMAT,
    files.scan_lenient: files_sql.EDGE_LINE_FIELDS,
    files.scan_untyped: files_sql.EMPLOYEE_LINE_TEXT,
    files.scan_adjacency: files_sql.ADJACENCY_LINE_FIELDS,
    files.sink_delimited: files_sql.EDGES_AS_LINES,
    files.sink_key_value: files_sql.KEYED_READINGS,
    files.sink_lines: files_sql.VERTICES_AS_LINES,
    files.table_recreate: files_sql.DEPARTMENT_LINE_FIELDS,
    files.table_load_overwrite: files_sql.READING_LINE_FIELDS,
    files.edge_table_reload: files_sql.NON_BLANK_EDGE_LINE_FIELDS,
    streams.stream_in_degree: streams_sql.IN_DEGREES_WITH_LAST_SEEN,
    streams.stream_daily_top_nodes: streams_sql.DAILY_TOP_NODES,
    streams.stream_distinct_edges: streams_sql.DISTINCT_EDGES,
    streams.stream_graph_partition: partitioning_sql.FINAL_LABELS,
    streams.stream_hourly_average: streams_sql.HOURLY_AVERAGES,
    streams.stream_employee_join: staff_sql.PAIRS_WITH_ADDRESS,
    streams.stream_label_point_files: streams_sql.LABELLED_POINT_LINES,
    streams.stream_kmeans_update: streams_sql.ONLINE_CENTROIDS,
}
