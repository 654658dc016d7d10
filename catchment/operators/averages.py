"""Per-key summary statistics over rows of ``key_id`` and ``val``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    stddev_pop,
)

from catchment.functions.numbers import is_finite
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import CountedFrame, materialize, materialize_and_release

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000

# When the mean is this many standard deviations from 0, a z-score loses about 4 of its 16 significant digits.
_MAX_MEAN_TO_STDDEV_RATIO = 10_000


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null key and a finite value, as the other functions in this module require."""
    return readings.where(isnotnull("key_id") & is_finite("val"))


def mean_per_key(readings: DataFrame) -> DataFrame:
    """Compute the ``mean`` per ``key_id``. Each task emits one partial sum and count per key, so hot keys add no cost."""
    return readings.groupBy("key_id").agg(avg("val").alias("mean"))


def sums_per_delivery(readings: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates for the mean: ``total`` and ``n`` per ``batch_no`` and ``key_id``."""
    return readings.groupBy("batch_no", "key_id").agg(
        F.sum("val").alias("total"), count("*").alias("n")
    )


def quartiles_per_key(readings: DataFrame) -> DataFrame:
    """Compute each key's exact ``n`` and ``mean``, and approximate ``p25``, ``p50`` and ``p75`` from a mergeable sketch."""
    quartiles = percentile_approx("val", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        readings.groupBy("key_id")
        .agg(count("*").alias("n"), avg("val").alias("mean"), quartiles.alias("q"))
        .selectExpr("key_id", "n", "mean", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75")
    )


def find_zscore_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from their key's mean, with ``mean`` and ``score``.

    The moments lose precision when a key's mean is much larger than its standard deviation, so they are recomputed
    for those keys after centering on the first-pass mean. Only keys whose minimum or maximum is an outlier are
    joined back to the readings.
    """
    is_ill_conditioned = expr(f"abs(excess) > {_MAX_MEAN_TO_STDDEV_RATIO} * deviation")
    first_pass = materialize(
        _compute_moments(readings.withColumn("origin", lit(0.0))),
        blurred=count_if(is_ill_conditioned),
    )
    origins = CountedFrame(
        first_pass.rows.where(is_ill_conditioned).selectExpr(
            "key_id", "excess AS origin"
        ),
        first_pass.metrics["blurred"],
    )
    second_pass = _compute_moments(
        lookup_join(readings.select("key_id", "val"), origins, "key_id")
    )
    outlier_keys = (
        first_pass.rows.where(~is_ill_conditioned)
        .union(second_pass)
        .where(col("reach") > col("deviation") * threshold)
    )
    return (
        lookup_join(
            readings,
            materialize_and_release(first_pass, outlier_keys.drop("reach")),
            "key_id",
        )
        .select(
            *readings.columns,
            expr("origin + excess AS mean"),
            expr("try_divide(val - origin - excess, deviation) AS score"),
        )
        .where(F.abs("score") > threshold)
    )


def _compute_moments(readings: DataFrame) -> DataFrame:
    """Compute moments relative to ``origin`` for each key whose values are not all equal.

    ``excess`` is the mean minus ``origin``, ``deviation`` is the population standard deviation, and ``reach`` is
    the maximum absolute deviation from the mean.
    """
    shifted = col("val") - col("origin")
    return (
        readings.groupBy("key_id", "origin")
        .agg(
            avg(shifted).alias("excess"),
            stddev_pop(shifted).alias("deviation"),
            F.min(shifted).alias("low"),
            F.max(shifted).alias("high"),
        )
        .where("low < high")
        .selectExpr(
            "key_id",
            "origin",
            "excess",
            "deviation",
            "greatest(high - excess, excess - low) AS reach",
        )
    )
