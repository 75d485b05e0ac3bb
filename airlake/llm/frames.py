"""Spark helpers shared by the operators: staging, row keys and row ordering."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.session import configure_session
from airlake.sources.folders import Staging

MAX_DOC_ID = 2**63 - 1

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and cap Arrow batch bytes so that batches stay small for long texts."""
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure_session(spark)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Staging]:
    """Yield a staging area with eager shuffle file cleanup, for jobs that write each step to a table."""
    previous_value = configure_for_text(spark).conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Staging(spark) as staging:
            yield staging
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` as bigint and `text` as string, to avoid name collisions with intermediate columns."""
    configure_for_text(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def doc_id_sort_key() -> Column:
    """Return a sort key for `doc_id` that treats null as the largest id."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def row_key() -> Column:
    """Return a key that sorts like `doc_id_sort_key` and identifies a row's text even for null or duplicate ids."""
    # Cast to the nullable type the key has in a stored table, so a join can reuse its partitioning.
    return F.struct(doc_id_sort_key(), F.xxhash64(F.col("text").cast("string"))).cast(
        "struct<id: bigint, text_hash: bigint>"
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Pack each input row into a `row` struct alongside its `row_key`. Unpack it with `select("row.*")`."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
