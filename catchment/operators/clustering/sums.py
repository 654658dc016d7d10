"""Cluster means, computed directly or from partial sums that can be stored and merged later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr


def compute_cluster_means(assigned: DataFrame) -> DataFrame:
    """Return the mean ``x`` and ``y`` and the point count ``n`` for each ``cid``."""
    return (
        assigned.where("cid IS NOT NULL")
        .groupBy("cid")
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("n"))
    )


def compute_partial_sums(assigned: DataFrame, group_column: str) -> DataFrame:
    """Return ``sum_x``, ``sum_y`` and ``n``, grouped by ``group_column`` and ``cid``."""
    return (
        assigned.where("cid IS NOT NULL")
        .groupBy(group_column, "cid")
        .agg(
            F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), count("*").alias("n")
        )
    )


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums to match :func:`compute_cluster_means`, dividing once to avoid averaging averages."""
    return partial_sums.groupBy("cid").agg(
        expr("try_divide(sum(sum_x), sum(n)) AS x"),
        expr("try_divide(sum(sum_y), sum(n)) AS y"),
        F.sum("n").alias("n"),
    )
