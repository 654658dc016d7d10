"""Per-key aggregations. Unless stated otherwise, readings without a key or a finite value are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from catchment.jobs.average import average_per_key
from catchment.operators import averages
from catchment.operators.bags import collect_sorted_chunks
from catchment.operators.ordering import sort_with_row_number
from catchment.operators.running_sums import RunningSums
from catchment.queries.dataset import Dataset
from catchment.queries.deliveries import merge_batches_with_retry
from catchment.sources.text import read_key_values


def average_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the average job on the reading files and read back the mean per key."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.new_folder()
    average_per_key(spark, dataset.as_files("reading_lines"), output_dir)
    return read_key_values(spark, output_dir, "key_id bigint, mean double")


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per key from the typed table."""
    return averages.mean_per_key(Dataset(spark, data_dir).readings())


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means in ascending key order, with the row number in ``position``."""
    return sort_with_row_number(group_avg(spark, data_dir), ["key_id"])


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values per key, including the null key."""
    return (
        Dataset(spark, data_dir)
        .table("readings")
        .groupBy("key_id")
        .agg(count("val").alias("cnt"))
    )


def group_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's values in ascending order, in chunks of up to 1,000."""
    return collect_sorted_chunks(
        Dataset(spark, data_dir).readings(), "key_id", "val"
    ).withColumnRenamed("val", "vals")


def average_per_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into a persisted table of running sums and return the mean per key."""
    dataset = Dataset(spark, data_dir)
    sums_table = RunningSums(spark, dataset.new_folder("sums"), "key_id", ["total"])
    merge_batches_with_retry(sums_table, dataset.readings(), averages.sums_per_delivery)
    return sums_table.read().selectExpr(
        "key_id", "n", "total / n AS mean", "last_batch_no"
    )


def readings_off_key_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers that skew their key's mean: readings more than three standard deviations from it."""
    return averages.find_zscore_outliers(Dataset(spark, data_dir).readings())


def approx_key_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's mean with its approximate median and quartiles, which are robust to outliers."""
    return averages.quartiles_per_key(Dataset(spark, data_dir).readings())
