"""Base class and shared helpers for streaming jobs.

Backfills deliver readings up to a year late, so no job uses a watermark. State that would grow with history
is kept in partitioned tables rather than in the state store, and each micro-batch reads only the affected
partitions. New keys are appended, and a partition is rewritten only to update an existing row. Batch processing
is idempotent, which together with checkpointing gives every job exactly-once semantics.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.session import configure_session
from airlake.sources.folders import Staging

# For long-running jobs, prefer a callable that reloads the registry so newly added cities are picked up.
Registry = DataFrame | Callable[[], DataFrame]


def current(registry: Registry) -> DataFrame:
    """Return the registry DataFrame for the current micro-batch."""
    return registry if isinstance(registry, DataFrame) else registry()


class StreamJob(ABC):
    """Base class for jobs that update tables from a stream. Tables and the checkpoint are stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Run every `trigger_interval`, or if unset, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.absorb(batch_df))
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def replay(self, df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Replay a static table as a stream through a new job and return the result.

        Rows arrive in an input directory in arbitrary batches, so duplicates may be split across batches. The
        job stops after each batch and resumes from its checkpoint for the next.
        """
        batch_id_expr = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_batches)
        with Staging(self.spark) as staging:
            df.withColumn("instalment", batch_id_expr).write.parquet(
                f"{staging.path}/due", partitionBy="instalment"
            )
            staging.create("inbox")
            reader = self.spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            stream_df = reader.parquet(f"{staging.path}/inbox")
            for batch_id in range(n_batches):
                if staging.exists(f"due/instalment={batch_id}"):
                    staging.rename(f"due/instalment={batch_id}", f"inbox/{batch_id}")
                    self.catch_up(stream_df)
        return self.result()
