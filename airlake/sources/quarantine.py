"""Quarantine for rejected input records, so that nothing is dropped silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources.folders import Staging
from airlake.sources.tables import Table

_SCHEMA = "source STRING, reason STRING, record STRING, digest BINARY"


class Quarantine:
    """A table of rejected records stored as JSON, each with its source and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def add(self, source: str, df: DataFrame) -> int:
        """Quarantine the `record` of each row with a non-null `reason`, and return the number of those rows.

        Records are deduplicated by digest, so rerunning a load or replaying a batch is idempotent.
        """
        digest = F.unhex(
            F.sha2(F.concat_ws("\n", F.lit(source), "reason", "record"), 256)
        )
        rejected_df = df.filter(F.col("reason").isNotNull())
        entries_df = rejected_df.select(
            F.lit(source).alias("source"), "reason", "record", digest.alias("digest")
        )
        existing_df = self._table.read().selectExpr("digest", "true AS seen")
        counts_df = (
            entries_df.groupBy(entries_df.columns)
            .count()
            .join(existing_df, "digest", "left")
        )
        is_new = F.col("seen").isNull()
        with Staging(self._table.spark) as staging:
            counts_df, metrics = staging.keep_with(
                counts_df, n_refused=F.sum("count"), n_unseen=F.count_if(is_new)
            )
            if metrics["n_unseen"]:
                self._table.append(counts_df.filter(is_new))
        return metrics["n_refused"] or 0

    def read(self) -> DataFrame:
        """Read all quarantined records as `source`, `reason` and `record`."""
        return self._table.read().drop("digest")
