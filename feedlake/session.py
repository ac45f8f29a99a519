"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings tuned for the workload and downstream readers. They do not affect results.
SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches are grouped by month and topic or by source. That exceeds the default of 128 groups,
    # above which a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Static settings that can only be set at application startup.
STARTUP_CONFIG = {
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles more classes than the default cache size of 100, and streams load every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Iterative algorithms checkpoint at every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "feedlake") -> SparkSession:
    """Get or create a session, applying ``SESSION_CONFIG`` for keys the cluster does not set."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
