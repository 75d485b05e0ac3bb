"""Spark session configuration required by the jobs, and a helper for running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # Dates, hours and file names are all in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Tables that grow have no broadcast hints. AQE broadcasts a join side that is small at runtime; otherwise it
    # shuffles and splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `SPARK_CONF` to a session. Every job calls this itself."""
    for key, value in SPARK_CONF.items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before this returns or raises, so the caller can safely clean up its staging data.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
