"""SparkSession factories for command-line jobs and local development."""

from pyspark.sql import SparkSession

# Tuned for many short tasks: small memory pages and a codegen cache large enough for every plan of an iterative job.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _create_session_builder(app_name: str) -> SparkSession.Builder:
    # Recording the Python call site of every expression triples the time to build a plan.
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def get_job_session(app_name: str) -> SparkSession:
    """Return a session that takes its master, memory and shuffle partitions from ``spark-submit`` or the cluster."""
    return _create_session_builder(app_name).getOrCreate()


def get_local_session(
    cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """Return a local-mode session with minimal logging, for tests and experiments."""
    conf = {**_LOCAL_SETTINGS, "spark.driver.memory": driver_memory}
    spark = (
        _create_session_builder("catchment")
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
