"""Base class for streaming jobs: checkpointing, triggers and idempotent micro-batch processing."""

import logging
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderlens.sources.deliveries import Subscription

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    To resume after a stop, create the job with the same folder and start it on the same source.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        """Write one micro-batch. After a restart, the same rows may be replayed with the same ``commit_label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``"10 seconds"``); if unset, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_step)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data, blocking until the query finishes."""
        self.start(stream_df).awaitTermination()
        return self

    def follow(
        self, subscription: Subscription, trigger_interval: str | None = None
    ) -> Self:
        """Consume the award stream from the saved offset until caught up, or indefinitely with ``trigger_interval``."""
        self.start(
            subscription.open(self.spark, self.folder), trigger_interval
        ).awaitTermination()
        return self

    def _run_step(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch IDs reset with a new checkpoint, so the commit label also includes the checkpoint's query ID.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(batch_df, f"{query_id}-{epoch_id}")
        log.info("%s finished step %d", type(self).__name__, epoch_id)
